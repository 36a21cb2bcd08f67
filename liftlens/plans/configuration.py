"""Reports on how the studies' configuration changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.timetext import utc_wall_clock
from liftlens.operators.impressions import usable_impressions
from liftlens.operators.joins import broadcast_if_small
from liftlens.operators.studies import link_periods
from liftlens.plans.sqltext import log_time


def study_campaign_periods(study_setup: DataFrame, impression_logs: DataFrame) -> DataFrame:
    """Each period in which a campaign belonged to a study, with the ads served during it.

    The log is counted per campaign and second first.  A campaign has few periods, so joining them by campaign
    and keeping the seconds inside a period adds few rows.
    """
    periods = link_periods(study_setup)
    seconds = (usable_impressions(impression_logs.where(F.col("is_imp"))).where(F.col("imp_dt").isNotNull())
               .groupBy(F.col("ad_campaign_id").alias("campaign_id"), "imp_dt")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("ad_cost").alias("cost")))
    start, end = utc_wall_clock("valid_from"), utc_wall_clock("valid_to")
    served = (seconds.join(broadcast_if_small(periods), "campaign_id")
              .where((F.col("imp_dt") >= start) & (F.col("valid_to").isNull() | (F.col("imp_dt") < end)))
              .groupBy("study_id", "campaign_id", "valid_from").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost")))
    return periods.join(served, ["study_id", "campaign_id", "valid_from"], "left").select(
        "study_id", "campaign_id", "valid_from", "valid_to", F.coalesce("n", F.lit(0)).alias("impressions"),
        F.coalesce("cost", F.lit(0)).alias("ad_cost"))


STUDY_CAMPAIGN_PERIODS_SQL = f"""
WITH versions AS (
  SELECT study_id, campaign_id, updated_at, COALESCE(is_active, FALSE) AS active FROM study_setup
  WHERE campaign_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY study_id, campaign_id, updated_at
                             ORDER BY campaign_name ASC NULLS LAST, COALESCE(is_active, FALSE)) = 1),
starts AS (
  SELECT v.study_id, v.campaign_id, v.updated_at AS valid_from FROM (
    SELECT *, lag(active, 1, FALSE) OVER (PARTITION BY study_id, campaign_id ORDER BY updated_at) AS before FROM versions) v
  WHERE v.active AND NOT v.before),
periods AS (
  SELECT s.*, (SELECT min(v.updated_at) FROM versions v WHERE v.study_id = s.study_id AND v.campaign_id = s.campaign_id
               AND v.updated_at > s.valid_from AND NOT v.active) AS valid_to FROM starts s),
ads AS (SELECT ad_campaign_id, ad_cost, {log_time('date_time')} AS t FROM impression_logs WHERE is_imp)
SELECT study_id, campaign_id, valid_from, valid_to, CAST(count(t) AS BIGINT) AS impressions,
       CAST(COALESCE(sum(ad_cost), 0) AS BIGINT) AS ad_cost
FROM periods LEFT JOIN ads ON ad_campaign_id = campaign_id AND t >= valid_from AT TIME ZONE 'UTC'
  AND (valid_to IS NULL OR t < valid_to AT TIME ZONE 'UTC')
GROUP BY ALL"""
