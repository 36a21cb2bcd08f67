"""The study dimension and the holdout choice on hand-written rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from liftlens import jobs
from liftlens.operators.studies import build_study_dimension, dimension_integrity_report, link_periods
from liftlens.plans.configuration import STUDY_CAMPAIGN_PERIODS_SQL
from liftlens.plans.experiments import holdout_assignment
from liftlens.sources.schemas import STUDY_CAMPAIGNS, STUDY_SETUP
from sqlcheck import assert_same


def test_integrity_report(spark):
    dims = spark.createDataFrame([
        (1, "s", "q", "{}", "{}", [101, 102]),
        (2, "s", "q", "{}", "{}", [102, 103, 103]), (2, "s", "q", "{}", "{}", []),
        (3, "s", "q", "{}", "{}", None),
    ], STUDY_CAMPAIGNS)
    assert sorted(tuple(r) for r in dimension_integrity_report(dims).collect()) == [
        (1, 1, 2, False, False, 1, False),
        (2, 2, 2, True, True, 1, True),
        (3, 1, 0, True, False, 0, False),
    ]


def test_dimension_follows_the_latest_version_of_each_link(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    setup = spark.createDataFrame([
        (1, "old", "q1", "{}", 10, "ten", True, day(1)), (1, "new", "q2", "{}", 10, "TEN", True, day(2)),
        (1, "old", "q1", "{}", 11, "eleven", True, day(1)), (1, "old", "q1", "{}", 11, "eleven", False, day(1)),
        (1, "old", "q1", "{}", 9, "nine", True, day(1)), (1, "new", "q2", "{}", 9, "nine", False, day(2)),
        (2, "none", "q", "{}", None, None, True, day(1)),
    ], "study_id long, study_name string, question string, response_names string, campaign_id long, "
       "campaign_name string, is_active boolean, updated_at timestamp").where("NOT (campaign_id = 11 AND is_active)"
                                                                              " OR campaign_id IS NULL")
    got = {r.study_id: (r.name, r.question, json.loads(r.campaigns_json), r.campaign_id_array)
           for r in build_study_dimension(setup).collect()}
    assert got == {1: ("new", "q2", {"10": "TEN"}, [10]), 2: ("none", "q", {}, [])}


def test_holdout_shares_are_stable_and_independent(spark):
    bridge = spark.createDataFrame([(1, 7), (2, 7)], "study_id long, ad_campaign_id long")
    logs = spark.range(20_000).select(F.lit(7).cast("long").alias("ad_campaign_id"), F.lit(True).alias("is_imp"),
                                      F.concat(F.lit("Host"), "id").alias("mock_ip_address"))
    draw = lambda rows: {(r[0], r[1]): r[2] for r in holdout_assignment(rows, bridge).collect()}
    chosen = draw(logs)
    both = sum(chosen[1, ip] and chosen[2, ip] for s, ip in chosen if s == 1) / 20_000
    assert abs(sum(chosen.values()) / 40_000 - 0.3) < 0.0115 and abs(both - 0.09) < 0.0101
    upper = draw(logs.limit(500).withColumn("mock_ip_address", F.upper("mock_ip_address")))
    assert all(chosen[s, ip.replace("HOST", "Host")] == held for (s, ip), held in upper.items())


def test_a_tie_between_versions_does_not_depend_on_row_order(spark):
    rows = [(1, "s", "q", "{}", 10, "ten", active, dt.datetime(2025, 1, 1)) for active in (True, False, None)]
    for order in (rows, rows[::-1]):
        setup = spark.createDataFrame(order, STUDY_SETUP).coalesce(1)
        assert build_study_dimension(setup).first().campaign_id_array == []


def test_periods_end_only_when_a_link_does(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    link = lambda name, active, at, campaign=10: (1, "s", "q", "{}", campaign, name, active, day(at))
    setup = spark.createDataFrame([
        link("a", False, 1), link("a", True, 2), link("a", True, 2), link("renamed", True, 3), link("a", False, 5),
        link("a", None, 6), link("a", True, 7), link("b", False, 7), link(None, False, 7),  # the name "a" decides day 7
        link("x", True, 4, 11), link("x", False, 4, 11), link(None, True, 4, None)], STUDY_SETUP)
    utc = lambda t: t and t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    found = sorted((r.campaign_id, utc(r.valid_from), utc(r.valid_to)) for r in link_periods(setup).collect())
    assert found == [(10, day(2), day(5)), (10, day(7), None)]


def test_campaign_periods_match_reference_sql(spark, sf01):
    assert_same(jobs.study_campaign_periods(spark, sf01), sf01, STUDY_CAMPAIGN_PERIODS_SQL)
