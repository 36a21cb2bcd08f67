"""Reports against their reference SQL on the sf0.01 tables."""

import math

import pytest

from liftlens import jobs
from liftlens.plans import delivery, exposure_windows, inference, lift_reports, matching, over_time, quality, table_writes
from sqlcheck import assert_same, rows_of_spark, rows_of_sql

CASES = [
    ("positive_response_rate", lift_reports.POSITIVE_RESPONSE_RATE_SQL),
    ("ad_exposure", lift_reports.AD_EXPOSURE_SQL),
    ("brand_lift", lift_reports.BRAND_LIFT_SQL),
    ("study_lift_summary", lift_reports.STUDY_LIFT_SUMMARY_SQL),
    ("lift_by_frequency_bucket", lift_reports.LIFT_BY_FREQUENCY_BUCKET_SQL),
    ("lift_by_recency", lift_reports.LIFT_BY_RECENCY_SQL),
    ("study_lift_by_daypart", lift_reports.STUDY_LIFT_BY_DAYPART_SQL),
    ("response_distribution", lift_reports.RESPONSE_DISTRIBUTION_SQL),
    ("cross_study_exposure", lift_reports.CROSS_STUDY_EXPOSURE_SQL),
    ("study_lift_trend", lift_reports.STUDY_LIFT_TREND_SQL),
    ("lift_rollup_study_week", lift_reports.LIFT_ROLLUP_STUDY_WEEK_SQL),
    ("cost_per_lifted_respondent", lift_reports.COST_PER_LIFTED_RESPONDENT_SQL),
    ("control_reached_later", lift_reports.CONTROL_REACHED_LATER_SQL),
    ("study_sample_coverage", lift_reports.STUDY_SAMPLE_COVERAGE_SQL),
    ("lift_confidence_interval", inference.LIFT_CONFIDENCE_INTERVAL_SQL),
    ("pre_response_exposure", exposure_windows.PRE_RESPONSE_EXPOSURE_SQL),
    ("respondent_campaign_exposure", exposure_windows.RESPONDENT_CAMPAIGN_EXPOSURE_SQL),
    ("brand_lift_by_campaign", exposure_windows.BRAND_LIFT_BY_CAMPAIGN_SQL),
    ("lift_by_campaign_count", exposure_windows.LIFT_BY_CAMPAIGN_COUNT_SQL),
    ("attribution_window_lift", exposure_windows.ATTRIBUTION_WINDOW_LIFT_SQL),
    ("completed_view_lift", exposure_windows.COMPLETED_VIEW_LIFT_SQL),
    ("post_response_impressions", exposure_windows.POST_RESPONSE_IMPRESSIONS_SQL),
    ("frequency_capped_lift", exposure_windows.FREQUENCY_CAPPED_LIFT_SQL),
    ("multi_touch_attribution", exposure_windows.MULTI_TOUCH_ATTRIBUTION_SQL),
    ("matched_control_group", matching.MATCHED_CONTROL_GROUP_SQL),
    ("matched_lift", matching.MATCHED_LIFT_SQL),
    ("sequential_lift_monitor", over_time.SEQUENTIAL_LIFT_MONITOR_SQL),
    ("time_to_answer_curve", over_time.TIME_TO_ANSWER_CURVE_SQL),
    ("scheduled_study_runs", table_writes.STUDIES_IN_TURN_SQL),
    ("ad_funnel", delivery.AD_FUNNEL_SQL),
    ("daily_campaign_delivery", delivery.DAILY_CAMPAIGN_DELIVERY_SQL),
    ("campaign_spend_pacing", delivery.CAMPAIGN_SPEND_PACING_SQL),
    ("campaign_reach_frequency", delivery.CAMPAIGN_REACH_FREQUENCY_SQL),
    ("cumulative_campaign_reach", delivery.CUMULATIVE_CAMPAIGN_REACH_SQL),
    ("frequency_distribution", delivery.FREQUENCY_DISTRIBUTION_SQL),
    ("campaign_overlap", delivery.CAMPAIGN_OVERLAP_SQL),
    ("campaign_incremental_reach", delivery.CAMPAIGN_INCREMENTAL_REACH_SQL),
    ("top_ips_by_impressions", delivery.TOP_IPS_BY_IMPRESSIONS_SQL),
    ("viewing_sessions", delivery.VIEWING_SESSIONS_SQL),
    ("orphan_campaign_impressions", delivery.ORPHAN_CAMPAIGN_IMPRESSIONS_SQL),
    ("daily_study_responses", delivery.DAILY_STUDY_RESPONSES_SQL),
    ("respondent_repeat_rate", delivery.RESPONDENT_REPEAT_RATE_SQL),
    ("duplicate_impression_rows", quality.DUPLICATE_IMPRESSION_ROWS_SQL),
    ("campaign_name_conflicts", quality.CAMPAIGN_NAME_CONFLICTS_SQL),
    ("answer_label_mismatches", quality.ANSWER_LABEL_MISMATCHES_SQL),
    ("shared_address_screens", quality.SHARED_ADDRESS_SCREENS_SQL),
    ("ip_case_variants", quality.IP_CASE_VARIANTS_SQL),
    ("validate_impression_logs", quality.VALIDATE_IMPRESSION_LOGS_SQL),
    ("validate_survey_responses", quality.VALIDATE_SURVEY_RESPONSES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(jobs, name)(spark, sf01), sf01, sql)


def test_significance_z_and_p_value(spark, sf01):
    got = rows_of_spark(jobs.lift_significance(spark, sf01))
    want = rows_of_sql(sf01, inference.LIFT_SIGNIFICANCE_Z_SQL)
    assert [r[:4] for r in got] == want
    for _, _, _, z, p in got:
        if z is None:
            assert p is None
        else:
            assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-6)


def test_incremental_reach_on_built_rows(spark):
    from liftlens.operators.studies import chosen_study_rows
    from liftlens.sources.schemas import IMPRESSION_LOGS, STUDY_CAMPAIGNS

    dims = spark.createDataFrame([
        (1, "s1", "q", "{}", "{}", [101, 102, 103, None, 101]),
        (2, "s2", "q", "{}", "{}", [102]),
    ], STUDY_CAMPAIGNS)
    t = "12/01/2025 10:00:00"
    imps = spark.createDataFrame([
        (101, "x", t, "a", 1, True, True, True),
        (101, "x", t, "a", 1, True, True, True),  # repeated row
        (102, "x", t, "a", 1, True, True, True),
        (101, "x", t, "b", 1, True, True, True),
        (102, "x", None, "c", 1, True, True, True),
        (103, "x", t, None, 1, True, True, True),  # no address: reaches nobody
        (103, "x", t, "d", 1, False, False, False),  # not a real impression
        (999, "x", t, "e", 1, True, True, True),  # campaign of no study
    ], IMPRESSION_LOGS)
    got = {(r.study_id, r.ad_campaign_id): (r.reach, r.exclusive_reach, r.study_reach, r.incremental_share)
           for r in delivery.campaign_incremental_reach(imps, chosen_study_rows(dims)).collect()}
    assert got == {
        (1, 101): (2, 1, 3, 1 / 3),
        (1, 102): (2, 1, 3, 1 / 3),
        (1, 103): (0, 0, 3, 0.0),
        (2, 102): (2, 2, 2, 1.0),
    }


def test_daypart_lift_band_edges_and_missing_control(spark):
    import datetime as dt

    from liftlens.sources.schemas import LIFT_RESULTS

    def row(study, hour_minute, positive, exposed=True):
        first = None if hour_minute is None else dt.datetime(2025, 12, 1, *hour_minute)
        return (study, "ip", dt.datetime(2025, 12, 2), 1, "a", positive, "q", first, 1, 1, exposed,
                dt.datetime(2026, 2, 1))

    lift = spark.createDataFrame([
        row(1, (5, 59), True), row(1, (6, 0), False), row(1, (17, 59), True),
        row(1, (18, 0), True), row(1, (23, 59), False), row(1, (18, 30), None),
        row(1, None, True, False), row(1, None, False, False), row(1, None, None, False),
        row(2, (0, 0), True),
    ], LIFT_RESULTS)
    got = {(r.measurement_study_id, r.daypart): (r.exposed_respondents, r.exposed_rate, r.control_respondents,
                                                 r.control_rate, r.absolute_lift, r.relative_lift)
           for r in lift_reports.study_lift_by_daypart(lift).collect()}
    assert got == {
        (1, "night"): (1, 1.0, 3, 0.5, 0.5, 1.0),
        (1, "morning"): (1, 0.0, 3, 0.5, -0.5, -1.0),
        (1, "afternoon"): (1, 1.0, 3, 0.5, 0.5, 1.0),
        (1, "evening"): (3, 0.5, 3, 0.5, 0.0, 0.0),
        (2, "night"): (1, 1.0, None, None, None, None),
    }
