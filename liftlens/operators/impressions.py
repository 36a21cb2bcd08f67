"""Ad impressions: qualification for a study and the per-viewer roll-up.

An impression qualifies for a study when ``is_imp`` is true (false and NULL
are dropped) and its campaign is one of the study's chosen campaigns.  An ad
that never started still counts.  The roll-up per (study, address) covers the
whole log, including ads served after the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.timetext import is_bad_time_text, parse_log_time
from liftlens.operators.joins import broadcast_if_small, compute_once
from liftlens.operators.studies import campaign_bridge, catalog_names, study_campaign_ids
from liftlens.functions.timetext import format_log_time


def with_impression_time(impression_logs: DataFrame) -> DataFrame:
    parsed = compute_once(impression_logs, "imp_dt", parse_log_time("date_time"))
    return parsed.withColumn("bad_time", is_bad_time_text("date_time", "imp_dt"))


def usable_impressions(impression_logs: DataFrame) -> DataFrame:
    """Impressions whose time text is NULL or valid, with ``imp_dt`` parsed."""
    return with_impression_time(impression_logs).where(~F.col("bad_time")).drop("bad_time")


def rejected_impressions(impression_logs: DataFrame) -> DataFrame:
    """Impressions set aside because their time text is not valid."""
    return with_impression_time(impression_logs).where(F.col("bad_time")).drop("bad_time", "imp_dt")


def study_impressions(impression_logs: DataFrame, campaign_ids: list[int]) -> DataFrame:
    """Raw impressions qualifying for one study, all columns unchanged.

    Both predicates are plain column filters, so they reach the Parquet scan
    as pushed filters and skip row groups of other campaigns.
    """
    return impression_logs.where(F.col("is_imp") & F.col("ad_campaign_id").isin(list(campaign_ids)))


def qualifying_impressions(impression_logs: DataFrame, study_campaigns: DataFrame,
                           completed_only: bool = False) -> DataFrame:
    """Usable impressions tagged with every study whose campaigns include them.

    The study-campaign bridge is dimension-sized and broadcast after a size
    check, so the fact table is never shuffled for this join.  A campaign in
    two studies yields a row for each.
    """
    imps = impression_logs.where(F.col("is_imp"))
    if completed_only:
        imps = imps.where(F.col("ad_completed"))
    bridge = broadcast_if_small(campaign_bridge(study_campaigns))
    return usable_impressions(imps).join(bridge, "ad_campaign_id").withColumnRenamed(
        "study_id", "measurement_study_id"
    )


def roll_up_by_viewer(impressions: DataFrame, keys=("measurement_study_id",)) -> DataFrame:
    """First exposure, total cost and count per (keys, address).

    ``ad_cost`` is NULL when every cost is NULL; the count includes repeated
    rows.  A plain hash aggregate with map-side partial aggregation, so a
    gateway address holding a large share of the log adds one row per task
    to the shuffle.
    """
    return impressions.groupBy(*keys, "mock_ip_address").agg(
        F.min("imp_dt").alias("first_imp_dt"),
        F.sum("ad_cost").alias("ad_cost"),
        F.count(F.lit(1)).alias("impressions"),
    )


def impression_stats(impression_logs: DataFrame, study_campaigns: DataFrame, study_id: int) -> DataFrame:
    """Roll one study's qualifying impressions up to one row per address."""
    ids = study_campaign_ids(study_campaigns, study_id)
    imps = usable_impressions(study_impressions(impression_logs, ids))
    return roll_up_by_viewer(imps, keys=())


def enriched_impressions(impression_logs: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    """Attach the catalogue campaign name and rewrite the time zero-padded."""
    names = broadcast_if_small(catalog_names(study_campaigns))
    return impression_logs.join(names, "ad_campaign_id", "left").select(
        "ad_campaign_id",
        "catalog_name",
        format_log_time(parse_log_time("date_time")).alias("log_time"),
        "mock_ip_address",
        "ad_cost",
        "is_imp",
        "ad_started",
        "ad_completed",
    )


def reached_audience(impression_logs: DataFrame) -> DataFrame:
    """Distinct non-NULL addresses in the whole log, exact text."""
    return impression_logs.where(F.col("mock_ip_address").isNotNull()).select("mock_ip_address").distinct()


def exposure_timelines(impression_logs: DataFrame) -> DataFrame:
    """Per address, every valid ad time in the log, ascending, repeats kept.

    The list of a busy address is as long as its history: that is the
    report's content, so it is built in one row with no cap.  Only a count
    for each second is shuffled and sorted; repeats are written out last.
    """
    seconds = (
        usable_impressions(impression_logs.where(F.col("mock_ip_address").isNotNull()))
        .where(F.col("imp_dt").isNotNull())
        .groupBy("mock_ip_address", "imp_dt")
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
    )
    return seconds.groupBy("mock_ip_address").agg(
        F.sort_array(F.collect_list(F.struct("imp_dt", "n"))).alias("seconds")
    ).select("mock_ip_address", F.flatten(
        F.transform("seconds", lambda s: F.array_repeat(s["imp_dt"], s["n"]))).alias("imp_times"))
