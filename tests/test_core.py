"""Core jobs against their reference SQL on the sf0.01 tables."""

import pytest

from liftlens import jobs
from liftlens.plans import core
from sqlcheck import assert_same

CASES = [
    ("study_campaign_lookup", core.STUDY_CAMPAIGN_LOOKUP_SQL),
    ("missing_studies", core.MISSING_STUDIES_SQL),
    ("first_responses", core.FIRST_RESPONSES_SQL),
    ("study_impressions", core.STUDY_IMPRESSIONS_SQL),
    ("impression_stats", core.IMPRESSION_STATS_SQL),
    ("study_campaign_bridge", core.STUDY_CAMPAIGN_BRIDGE_SQL),
    ("campaign_catalog", core.CAMPAIGN_CATALOG_SQL),
    ("enriched_responses", core.ENRICHED_RESPONSES_SQL),
    ("enriched_impressions", core.ENRICHED_IMPRESSIONS_SQL),
    ("reached_audience", core.REACHED_AUDIENCE_SQL),
    ("exposure_timelines", core.EXPOSURE_TIMELINES_SQL),
    ("lift_results_all", core.LIFT_RESULTS_ALL_STUDIES_SQL),
    ("lift_results_study", core.LIFT_RESULTS_FOR_STUDY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(jobs, name)(spark, sf01), sf01, sql)


def test_ranked_responses_ranks(spark, sf01):
    # ranks of fully tied rows may be permuted, so compare everything but the tie order
    from sqlcheck import rows_of_spark, rows_of_sql
    assert rows_of_spark(jobs.ranked_responses(spark, sf01)) == rows_of_sql(sf01, core.RANKED_RESPONSES_SQL)
