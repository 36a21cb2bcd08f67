"""Temporal attribution: the ``lift_results`` table.

Each first respondent of a study is *exposed* when an impression of one of
the study's campaigns reached the same address (exact text) at or before the
answer time, and *control* otherwise.  Exposure totals come from the whole
log, so they include ads served after the answer; for control respondents
they are NULL, not 0.

Both join sides are reduced to one row per (study, address) before the join,
which keeps the join free of skew however busy an address is.  The time
inequality is part of the join condition (a left outer join), never a filter
afterwards, so respondents first reached after answering stay in the table as
control.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.operators.impressions import (
    qualifying_impressions,
    roll_up_by_viewer,
    study_impressions,
    usable_impressions,
)
from liftlens.operators.joins import broadcast_if_small
from liftlens.operators.responses import first_responses
from liftlens.operators.studies import study_campaign_ids

LIFT_COLUMNS = [
    "measurement_study_id", "mock_ip_address", "response_dt", "response_value", "response_name",
    "positive_response", "question", "first_imp_dt", "ad_cost", "impressions", "exposed", "processed_at",
]


def run_time(processed_at=None) -> Column:
    """The run's ``processed_at`` as a ``TIMESTAMP_NTZ`` literal.

    ``processed_at`` may be a naive ``datetime`` or ``yyyy-MM-dd HH:mm:ss``
    text; by default the current UTC wall clock, taken once so that every row
    of a run carries the same stamp.
    """
    if processed_at is None:
        processed_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(processed_at, _dt.datetime):
        processed_at = processed_at.isoformat(sep=" ")
    return F.lit(str(processed_at)).cast("timestamp_ntz")


def attribute(first: DataFrame, stats: DataFrame, processed_at=None) -> DataFrame:
    """Left-join first respondents to per-viewer stats under the time condition."""
    r = first.alias("r")
    i = stats.withColumn("_reached", F.lit(True)).alias("i")
    cond = (
        (F.col("r.measurement_study_id") == F.col("i.measurement_study_id"))
        & (F.col("r.mock_ip_address") == F.col("i.mock_ip_address"))
        & (F.col("r.response_dt") >= F.col("i.first_imp_dt"))
    )
    return r.join(i, cond, "left").select(
        F.col("r.measurement_study_id").alias("measurement_study_id"),
        F.col("r.mock_ip_address").alias("mock_ip_address"),
        F.col("r.response_dt").alias("response_dt"),
        F.col("r.response_value").alias("response_value"),
        F.col("r.response_name").alias("response_name"),
        F.col("r.positive_response").alias("positive_response"),
        F.col("r.question").alias("question"),
        F.col("i.first_imp_dt").alias("first_imp_dt"),
        F.col("i.ad_cost").alias("ad_cost"),
        F.col("i.impressions").alias("impressions"),
        F.col("i._reached").isNotNull().alias("exposed"),
        run_time(processed_at).alias("processed_at"),
    )


def known_study_responses(survey_responses: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    """Answers whose study has a dimension row (semi-join to the small id set)."""
    ids = broadcast_if_small(
        study_campaigns.select(F.col("study_id").alias("measurement_study_id")).distinct()
    )
    return survey_responses.join(ids, "measurement_study_id", "left_semi")


def lift_results_all_studies(study_campaigns: DataFrame, survey_responses: DataFrame,
                             impression_logs: DataFrame, processed_at=None,
                             completed_only: bool = False) -> DataFrame:
    """``lift_results`` for every study with a dimension row, in one plan.

    Each answer is judged against its own study's chosen campaigns; answers
    of unknown or NULL studies are left out.  ``completed_only`` counts only
    fully watched ads as exposure.
    """
    first = first_responses(known_study_responses(survey_responses, study_campaigns))
    stats = roll_up_by_viewer(qualifying_impressions(impression_logs, study_campaigns, completed_only))
    return attribute(first, stats, processed_at)


def lift_results_for_study(study_campaigns: DataFrame, survey_responses: DataFrame,
                           impression_logs: DataFrame, study_id: int, processed_at=None) -> DataFrame:
    """``lift_results`` for one study.

    The study's campaign ids are looked up first (raising ``StudyNotFound``
    when the study has no dimension row) and bound as literals, so both the
    study and the campaign predicates are pushed into the Parquet scans.
    """
    ids = study_campaign_ids(study_campaigns, study_id)
    sid = F.lit(study_id).cast("bigint")
    first = first_responses(survey_responses.where(F.col("measurement_study_id") == sid))
    stats = roll_up_by_viewer(usable_impressions(study_impressions(impression_logs, ids)), keys=()) \
        .withColumn("measurement_study_id", sid)
    return attribute(first, stats, processed_at)
