"""Incremental views over the survey response stream.

First answers and per-respondent counts are streaming aggregations whose
state is one row per (study, address); each micro-batch writes the changed
keys, so a late answer that is earlier than the stored one replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.functions.rates import count_true
from liftlens.operators.responses import FIRST_RESPONSE_COLUMNS, ORDER_COLUMNS, usable_responses
from liftlens.streaming.common import append_changes, current_rows, run_available

KEYS = ["measurement_study_id", "mock_ip_address"]


def first_response_updates(responses: DataFrame) -> DataFrame:
    """First answer per (study, address) as a streaming (or batch) aggregation."""
    best = F.min(F.struct(*[F.col(c) for c in ORDER_COLUMNS])).alias("first")
    return (
        usable_responses(responses.where(F.col("measurement_study_id").isNotNull()))
        .groupBy(*KEYS).agg(best)
        .select(*KEYS, *[F.col(f"first.{c}").alias(c) for c in ORDER_COLUMNS])
    )


def run_first_responses(stream: DataFrame, table: str, location: str, checkpoint: str):
    writer = first_response_updates(stream).writeStream.outputMode("update").foreachBatch(
        append_changes(table, location, KEYS))
    return run_available(writer, checkpoint)


def respondent_counts(responses: DataFrame) -> DataFrame:
    """Rows and positive answers per (study, address); every row counts."""
    return responses.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("responses"), count_true("positive_response").alias("positives"))


def run_response_counts(stream: DataFrame, table: str, location: str, checkpoint: str):
    writer = respondent_counts(stream).writeStream.outputMode("update").foreachBatch(
        append_changes(table, location, KEYS))
    return run_available(writer, checkpoint)


def study_response_counts(spark: SparkSession, table: str) -> DataFrame:
    """Per study, from the maintained per-respondent counts."""
    return current_rows(spark, table, KEYS).groupBy("measurement_study_id").agg(
        F.sum("responses").cast("long").alias("responses"),
        F.count("mock_ip_address").alias("respondents"),
        F.sum("positives").cast("long").alias("positives"),
    )


def read_first_responses(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, KEYS).select(*FIRST_RESPONSE_COLUMNS)
