"""Hourly delivery counts from the ingested impression stream, with a lateness allowance.

An event counts in its hour window only if it arrived (``received_at`` as a
UTC wall clock) at most ``allowance`` after the window closed; later events
are dropped.  The rule is a per-row predicate on the event's earliest
delivery, which may be processed after a later one.  So each micro-batch of
new log rows says which days changed, and these days are counted anew from
the log and replaced; the result does not depend on how events are grouped
into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.functions.rates import count_true
from liftlens.functions.timetext import ntz_micros, parse_log_time, utc_wall_clock
from liftlens.operators.events import earliest_delivery
from liftlens.operators.joins import broadcast_if_small
from liftlens.sources import sinks
from liftlens.streaming.common import run_available


def hourly_delivery(events: DataFrame, allowance_hours: int = 6) -> DataFrame:
    """Counts per campaign and hour of ingested events, given once each."""
    t = parse_log_time("date_time")
    start = F.timestamp_add("MICROSECOND", -F.pmod(ntz_micros(t), F.lit(3_600_000_000)), t)
    # window end (start + 1 hour) plus the allowance
    deadline = F.timestamp_add("HOUR", F.lit(allowance_hours + 1), F.col("window_start"))
    on_time = (events.where(F.col("is_imp")).withColumn("window_start", start)
               .where(utc_wall_clock("received_at") <= deadline))
    return on_time.groupBy("ad_campaign_id", "window_start").agg(
        F.count(F.lit(1)).alias("impressions"),
        count_true("ad_started").alias("starts"),
        count_true("ad_completed").alias("completions"),
        F.sum("ad_cost").alias("ad_cost"),
    )


def run_hourly_delivery(log_stream: DataFrame, log_table: str, table: str, location: str, checkpoint: str,
                        allowance_hours: int = 6):
    """Maintain the hourly table from the ingested log, read as a stream of its new rows."""
    def recount(batch: DataFrame, _id: int) -> None:
        spark = batch.sparkSession
        days = broadcast_if_small(batch.select("event_day").distinct())
        spark.sql(f"REFRESH TABLE {log_table}")
        changed = earliest_delivery(spark.table(log_table).join(days, "event_day", "left_semi"))
        counts = hourly_delivery(changed, allowance_hours).withColumn("event_day", F.to_date("window_start"))
        sinks.create_table(spark, table, counts.schema, location, ["event_day"])
        sinks.replace_partitions(counts, table)

    return run_available(log_stream.writeStream.foreachBatch(recount), checkpoint)


def read_hourly_delivery(spark: SparkSession, table: str) -> DataFrame:
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table).drop("event_day")
