"""Reach over any range of days, from small summaries that are stored once per campaign and day.

A summary is a HyperLogLog sketch of the addresses reached.  Sketches of several days can be united, and an
address seen on more than one of them still counts once, so a range is answered without reading the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StructField, StructType

from liftlens.operators.impressions import usable_impressions
from liftlens.sources import sinks

DAILY_REACH = StructType([StructField("ad_campaign_id", LongType()), StructField("sketch", BinaryType()),
                          StructField("day", DateType())])
# 2 ** 14 registers: a standard error of 0.8 %
SKETCH_BITS = 14


def daily_reach_sketches(impression_logs: DataFrame) -> DataFrame:
    """One sketch of the reached addresses for each campaign and day of the log.

    Sketches pass over empty text, so each address gets a sign before it.
    """
    reached = impression_logs.where("is_imp AND ad_campaign_id IS NOT NULL AND mock_ip_address IS NOT NULL")
    return (usable_impressions(reached).where(F.col("imp_dt").isNotNull())
            .groupBy("ad_campaign_id", F.to_date("imp_dt").alias("day"))
            .agg(F.hll_sketch_agg(F.concat(F.lit("="), "mock_ip_address"), SKETCH_BITS).alias("sketch")).select("ad_campaign_id", "sketch", "day"))


def add_daily_reach(impression_logs: DataFrame, table: str, location: str) -> None:
    """Store the summaries of all days that ``table`` doesn't have yet; those it has stay as they are."""
    spark = impression_logs.sparkSession
    sinks.create_table(spark, table, DAILY_REACH, location, ["day"])
    stored = sinks.read_table(spark, table, DAILY_REACH).select("day").distinct()
    sinks.append(daily_reach_sketches(impression_logs).join(F.broadcast(stored), "day", "left_anti"), table)


def rolling_campaign_reach(spark: SparkSession, table: str, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Approximate reach of each campaign in the last 1, 7, 28 or other number of days up to each of its days."""
    day = F.unix_date("day")

    def reach(days: int):
        rows = Window.partitionBy("ad_campaign_id").orderBy(day).rangeBetween(1 - days, 0)
        return F.struct(F.lit(days).alias("days"), F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rows)).alias("approx_reach"))

    ranges = sinks.read_table(spark, table, DAILY_REACH).select(
        "ad_campaign_id", "day", F.array(*[reach(n) for n in lengths]).alias("ranges"))
    return ranges.select("ad_campaign_id", "day", F.inline("ranges"))
