"""Reports that must stay light on large tables: how often rows are moved, and how many one task holds."""

import pytest

from liftlens.operators.attribution import lift_results_all_studies
from liftlens.operators.studies import campaign_bridge
from liftlens.plans import matching, quality
from liftlens.sources.schemas import IMPRESSION_LOGS
from liftlens.sources.tables import Inputs


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def inputs(spark, sf001):
    return Inputs(spark, sf001)


@pytest.fixture
def lift(inputs):
    return lift_results_all_studies(inputs.study_campaigns, inputs.survey_responses, inputs.impression_logs)


def ad(time, ip="a", campaign=1):
    return campaign, "n", f"12/01/2025 {time}", ip, 1, True, True, True


def test_viewing_before_answers_needs_no_running_total(inputs, lift):
    found = matching.with_other_ads(lift, campaign_bridge(inputs.study_campaigns), inputs.impression_logs)
    assert "windowspecdefinition(_kc" not in plan_of(found)


def test_matched_lift_reads_the_log_for_viewing_once(inputs, lift):
    respondents = matching.with_other_ads(lift, campaign_bridge(inputs.study_campaigns), inputs.impression_logs)
    found = matching.matched_lift(respondents, matching.matched_control_group(respondents))
    assert plan_of(respondents).count("is_imp#") == 2 * plan_of(lift).count("is_imp#")
    assert {"pairs", "absolute_lift"} <= set(found.columns)


def test_screens_are_found_without_running_totals(spark, lift):
    # one pair of ads plays across a full hour, another follows without a gap
    rows = [ad("10:59:50"), ad("11:00:10", campaign=2), ad("11:00:40"), ad("11:00:10", "b"), ad("11:00:40", "b")]
    found = quality.shared_address_screens(spark.createDataFrame(rows, IMPRESSION_LOGS), lift)
    assert "windowspecdefinition(_kc" not in plan_of(found)
    assert [(r["mock_ip_address"], r["peak_ads"], str(r["peak_at"])) for r in found.collect()] == [("a", 2, "2025-12-01 11:00:10")]
    longer = quality.shared_address_screens(spark.createDataFrame(rows, IMPRESSION_LOGS), lift, 5000)
    assert {r["mock_ip_address"]: r["peak_ads"] for r in longer.collect()} == {"a": 3, "b": 2}


def test_larger_tables_are_grouped_by_more_tasks(inputs, monkeypatch):
    found = quality.duplicate_impression_rows(inputs.impression_logs)
    expected = sorted(map(str, found.collect()))
    monkeypatch.setattr(quality, "GROUPED_BYTES", 1000)
    dealt = quality.duplicate_impression_rows(inputs.impression_logs)
    assert dealt.rdd.getNumPartitions() > found.rdd.getNumPartitions()
    assert sorted(map(str, dealt.collect())) == expected


def test_checks_deal_large_logs_to_more_tasks(inputs, monkeypatch):
    monkeypatch.setattr(quality, "GROUPED_BYTES", 1000)
    found = quality.validate_impression_logs(inputs.impression_logs, inputs.study_campaigns)
    assert "RepartitionByExpression" in plan_of(found)
    assert found.count() == len(quality.IMPRESSION_RULES)


def test_only_busy_addresses_are_split_to_count_viewing(spark):
    # a gateway among viewers of one ad each, all made up for the test
    rows = [ad(f"{hour}:00:00", "gateway", campaign) for hour in range(10) for campaign in (1, 2)]
    log = spark.createDataFrame(rows + [ad("10:00:00", f"v{i}") for i in range(5000)], IMPRESSION_LOGS)
    assert matching.busy_addresses(log) == ["gateway"]
    lift = spark.sql("""SELECT 1L AS measurement_study_id, ip AS mock_ip_address, t AS response_dt, true AS positive_response, false AS exposed
        FROM VALUES ('gateway', TIMESTAMP_NTZ'2025-12-01 05:00:00'), ('v1', TIMESTAMP_NTZ'2025-12-01 09:59:59'),
                    ('v2', TIMESTAMP_NTZ'2025-12-01 10:00:00'), ('unseen', TIMESTAMP_NTZ'2025-12-01 10:00:00') AS _(ip, t)""")
    found = matching.with_other_ads(lift, spark.sql("SELECT 1L AS study_id, 2L AS ad_campaign_id"), log)
    assert {r["mock_ip_address"]: r["other_ads"] for r in found.collect()} == {"gateway": 6, "v1": 0, "v2": 1, "unseen": 0}


def test_logs_that_pack_well_are_grouped_by_as_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "GROUPED_BYTES", 1_000_000)
    copies = spark.createDataFrame([ad("10:00:00")], IMPRESSION_LOGS).selectExpr("*", "explode(sequence(1, 100000)) AS i").drop("i")
    copies.write.parquet(str(tmp_path / "log"))
    found = quality.duplicate_impression_rows(spark.read.parquet(str(tmp_path / "log")))
    assert found.rdd.getNumPartitions() > 20
    assert [r["copies"] for r in found.collect()] == [100_000]
