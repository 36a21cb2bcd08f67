"""Ingest the landed impression stream into the impression log.

Each micro-batch is classified once: invalid deliveries go to the
quarantine table with their first failing reason, and valid ones are reduced
to the earliest delivery per ``event_id`` and appended unless the log holds
the event from that delivery or an earlier one.  A delivery processed late
but received earlier is thus added, and readers take each event's earliest
one.  The log is partitioned by event day and redeliveries carry the same
payload time, so the check reads only the days a batch touches; the
quarantine is partitioned by the day of receipt likewise.  Both writes skip
rows already present, so a batch replayed after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from liftlens.functions.timetext import parse_log_time, utc_wall_clock
from liftlens.operators.events import INGESTED_COLUMNS, classify_events, earliest_delivery
from liftlens.operators.joins import broadcast_if_small, null_safe_keys
from liftlens.sources import sinks
from liftlens.sources.schemas import IMPRESSION_EVENTS, IMPRESSION_LOGS
from liftlens.streaming.common import run_available

QUARANTINE_SCHEMA = StructType(
    IMPRESSION_EVENTS.fields + [StructField("reason", StringType(), True), StructField("received_day", DateType(), True)])
INGESTED_SCHEMA = StructType(
    [StructField("event_id", StringType(), True)] + IMPRESSION_LOGS.fields
    + [StructField("received_at", TimestampType(), True), StructField("delivery_id", LongType(), True),
       StructField("event_day", DateType(), True)]
)


def _same_days(table: DataFrame, rows: DataFrame, day: str) -> DataFrame:
    """Rows of ``table`` in the day partitions that ``rows`` touch."""
    days = broadcast_if_small(rows.select(day).distinct())
    return table.join(days, null_safe_keys(table, days, [day]), "left_semi")


def ingest_batch(batch: DataFrame, log_table: str, log_location: str,
                 quarantine_table: str, quarantine_location: str) -> None:
    spark = batch.sparkSession
    sinks.create_table(spark, quarantine_table, QUARANTINE_SCHEMA, quarantine_location, ["received_day"])
    sinks.create_table(spark, log_table, INGESTED_SCHEMA, log_location, ["event_day"])
    classified = classify_events(batch).persist()
    try:
        bad = classified.where(F.col("reason").isNotNull()).withColumn(
            "received_day", F.to_date(utc_wall_clock("received_at")))
        seen_bad = _same_days(spark.table(quarantine_table), bad, "received_day").select("delivery_id")
        sinks.append(bad.join(seen_bad, "delivery_id", "left_anti"), quarantine_table)

        valid = classified.where(F.col("reason").isNull())
        fresh = earliest_delivery(valid).withColumn("event_day", F.to_date(parse_log_time("date_time")))
        delivery = F.struct("received_at", "delivery_id")
        logged = (_same_days(spark.table(log_table), fresh, "event_day")
                  .groupBy("event_id").agg(F.min(delivery).alias("logged")))
        earlier = fresh.join(logged, "event_id", "left").where(F.col("logged").isNull() | (delivery < F.col("logged")))
        sinks.append(earlier, log_table)
    finally:
        classified.unpersist()


def ingest_impression_stream(events: DataFrame, log_table: str, log_location: str, quarantine_table: str,
                             quarantine_location: str, checkpoint: str):
    """Run the ingestion over everything that has landed; resumable from ``checkpoint``."""
    writer = events.writeStream.foreachBatch(
        lambda batch, _id: ingest_batch(batch, log_table, log_location, quarantine_table, quarantine_location))
    return run_available(writer, checkpoint)


def ingested_impressions(spark: SparkSession, log_table: str) -> DataFrame:
    """The ingested impressions in their published columns, each event from its earliest delivery."""
    return earliest_delivery(sinks.read_table(spark, log_table, INGESTED_SCHEMA)).select(*INGESTED_COLUMNS)
