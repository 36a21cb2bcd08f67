"""Continuous attribution: keep ``lift_results`` current from two streams.

Survey answers and impressions arrive as streams; the study dimension is a
static table.  Two streaming aggregations maintain, per (study, address),
the first answer and the whole-log impression roll-up.  Each writes the keys
that changed, so late data corrects earlier output: an earlier answer
arriving late replaces the first answer, and a late impression changes the
totals or turns control into exposed.  The attribution table is the
time-conditioned join of the two maintained tables, the same join the batch
job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.operators.attribution import LIFT_COLUMNS, attribute, known_study_responses
from liftlens.operators.impressions import qualifying_impressions, rejected_impressions, roll_up_by_viewer
from liftlens.operators.responses import rejected_responses
from liftlens.streaming.common import append_changes, append_stream, current_rows, run_available
from liftlens.streaming.responses import KEYS, first_response_updates


def run_continuous_attribution(responses: DataFrame, impressions: DataFrame, study_campaigns: DataFrame,
                               root: str, database: str) -> None:
    """Advance both maintained tables over everything available; resumable from ``root``."""
    first = first_response_updates(known_study_responses(responses, study_campaigns))
    run_available(first.writeStream.outputMode("update").foreachBatch(
        append_changes(f"{database}.first_responses", f"{root}/first_responses", KEYS)),
        f"{root}/_checkpoints/first_responses")
    stats = roll_up_by_viewer(qualifying_impressions(impressions, study_campaigns))
    run_available(stats.writeStream.outputMode("update").foreachBatch(
        append_changes(f"{database}.impression_stats", f"{root}/impression_stats", KEYS)),
        f"{root}/_checkpoints/impression_stats")
    append_stream(rejected_responses(responses), f"{root}/quarantine/survey_responses",
                  f"{root}/_checkpoints/quarantine_responses")
    append_stream(rejected_impressions(impressions.where(F.col("is_imp"))), f"{root}/quarantine/impression_logs",
                  f"{root}/_checkpoints/quarantine_impressions")


def current_attribution(spark: SparkSession, database: str) -> DataFrame:
    """``lift_results`` from the maintained tables (without a run time)."""
    first = current_rows(spark, f"{database}.first_responses", KEYS)
    stats = current_rows(spark, f"{database}.impression_stats", KEYS)
    return attribute(first, stats).select(*[c for c in LIFT_COLUMNS if c != "processed_at"])
