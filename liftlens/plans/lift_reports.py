"""Reports over the attribution table (``lift_results``).

Every report takes ``R``, the rows of ``lift_results`` (one per study and
respondent), and aggregates it; positive rates use ``positive_response`` as
stored, over rows where it is not NULL.  Rates with an empty denominator are
NULL.  Exposure labels are observational, so lift is an association between
observed exposure and answers, not a randomised effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.rates import count_true, positive_rate, ratio, sum_when
from liftlens.functions.timetext import minutes_between, ntz_micros
from liftlens.operators.joins import broadcast_if_small
from liftlens.operators.studies import chosen_study_rows
from liftlens.plans.sqltext import CHOSEN_STUDIES, LIFT, QUALIFYING, positive_rate as sql_rate, rate

STUDY = "measurement_study_id"
def _exposed():
    return F.col("exposed")


def _control():
    return ~F.col("exposed")


def positive_response_rate(lift: DataFrame) -> DataFrame:
    return lift.groupBy(STUDY, "exposed").agg(
        F.count(F.lit(1)).alias("respondents"),
        count_true("positive_response").alias("positives"),
        positive_rate().alias("positive_rate"),
    )


def ad_exposure(lift: DataFrame) -> DataFrame:
    return (
        lift.groupBy(STUDY)
        .agg(
            F.count(F.lit(1)).alias("respondents"),
            F.count_if(_exposed()).alias("exposed_respondents"),
            F.coalesce(sum_when("impressions", _exposed()), F.lit(0)).cast("long").alias("impressions"),
            sum_when("ad_cost", _exposed()).alias("ad_cost"),
        )
        .select(
            STUDY, "respondents", "exposed_respondents",
            ratio("exposed_respondents", "respondents").alias("exposure_rate"),
            "impressions",
            ratio("impressions", "exposed_respondents").alias("avg_frequency"),
            "ad_cost",
        )
    )


def _lift_columns(exposed_rate="exposed_rate", control_rate="control_rate"):
    e, c = F.col(exposed_rate), F.col(control_rate)
    return [(e - c).alias("absolute_lift"), F.try_divide(e - c, c).alias("relative_lift")]


def brand_lift(lift: DataFrame) -> DataFrame:
    return lift.groupBy(STUDY).agg(
        positive_rate(where=_exposed()).alias("exposed_rate"),
        positive_rate(where=_control()).alias("control_rate"),
    ).select(STUDY, "exposed_rate", "control_rate", *_lift_columns())


def study_lift_summary(lift: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    names = broadcast_if_small(chosen_study_rows(study_campaigns).select(F.col("study_id").alias(STUDY), "name"))
    per_study = lift.groupBy(STUDY).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(_exposed()).alias("exposed"),
        F.count_if(_control()).alias("control"),
        positive_rate(where=_exposed()).alias("exposed_rate"),
        positive_rate(where=_control()).alias("control_rate"),
        F.coalesce(sum_when("impressions", _exposed()), F.lit(0)).cast("long").alias("impressions"),
        sum_when("ad_cost", _exposed()).alias("ad_cost"),
    )
    abs_lift, rel_lift = _lift_columns()
    return per_study.join(names, STUDY, "left").select(
        STUDY, "name", "respondents", "exposed", "control", "exposed_rate", "control_rate",
        abs_lift, rel_lift, "impressions", "ad_cost",
    )


def _bucketed_rate(rows: DataFrame, bucket) -> DataFrame:
    return rows.withColumn("bucket", bucket).groupBy(STUDY, "bucket").agg(
        F.count(F.lit(1)).alias("respondents"), positive_rate().alias("positive_rate")
    )


def frequency_bucket(impressions, exposed) -> "F.Column":
    n = F.col(impressions)
    return (F.when(~F.col(exposed), "0").when(n <= 1, "1").when(n <= 3, "2-3")
            .when(n <= 7, "4-7").otherwise("8+"))


def lift_by_frequency_bucket(lift: DataFrame) -> DataFrame:
    return _bucketed_rate(lift, frequency_bucket("impressions", "exposed"))


def lift_by_recency(lift: DataFrame) -> DataFrame:
    hours = (ntz_micros("response_dt") - ntz_micros("first_imp_dt")) / F.lit(3_600_000_000.0)
    bucket = (F.when(hours < 1, "<1h").when(hours < 6, "1-6h").when(hours < 24, "6-24h")
              .when(hours < 168, "1-7d").otherwise("7d+"))
    return _bucketed_rate(lift.where(_exposed()), bucket)


# Hour bands of the day used to split exposed respondents by when they were first reached.
DAYPARTS = [("night", 0, 5), ("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 23)]


def daypart(ts) -> "F.Column":
    """Name of the :data:`DAYPARTS` band holding the hour of ``ts``; NULL for a NULL time."""
    hour = F.hour(ts)
    band = None
    for name, first, last in DAYPARTS:
        cond = hour.between(first, last)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    return band


def study_lift_by_daypart(lift: DataFrame) -> DataFrame:
    """Lift per study and daypart of the first qualifying exposure.

    Exposed respondents are split by the hour band of ``first_imp_dt``; each
    band is compared with the study's whole control group, which has no
    exposure time to split by.  One aggregation yields both the band cells
    and the control cell (daypart NULL); a window over each study's few cells
    hands the control figures to the band rows.
    """
    band = F.when(_exposed(), daypart(F.col("first_imp_dt")))
    cells = lift.groupBy(STUDY, band.alias("daypart")).agg(
        F.count(F.lit(1)).alias("respondents"), positive_rate().alias("rate"))
    study = Window.partitionBy(STUDY)
    is_control = F.col("daypart").isNull()
    return cells.select(
        STUDY, "daypart",
        F.col("respondents").alias("exposed_respondents"), F.col("rate").alias("exposed_rate"),
        F.max(F.when(is_control, F.col("respondents"))).over(study).alias("control_respondents"),
        F.max(F.when(is_control, F.col("rate"))).over(study).alias("control_rate"),
    ).where(~is_control).select(
        STUDY, "daypart", "exposed_respondents", "exposed_rate", "control_respondents", "control_rate",
        *_lift_columns())


def response_distribution(lift: DataFrame) -> DataFrame:
    counts = lift.groupBy(STUDY, "exposed", "response_value").agg(F.count(F.lit(1)).alias("respondents"))
    group = Window.partitionBy(STUDY, "exposed")
    return counts.withColumn("share", ratio("respondents", F.sum("respondents").over(group)))


def cross_study_exposure(lift: DataFrame) -> DataFrame:
    return (
        lift.where(F.col("mock_ip_address").isNotNull())
        .groupBy("mock_ip_address")
        .agg(
            F.count(F.lit(1)).alias("studies"),
            F.count_if(_exposed()).alias("exposed_studies"),
            F.count_if(_control()).alias("control_studies"),
        )
        .where(F.col("studies") >= 2)
    )


def study_lift_trend(lift: DataFrame) -> DataFrame:
    """Cumulative lift by answer day; the day rows are few, so the running window is cheap."""
    daily = (
        lift.where(F.col("response_dt").isNotNull())
        .withColumn("day", F.to_date("response_dt"))
        .groupBy(STUDY, "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_true(F.when(_exposed(), F.col("positive_response"))).alias("xe"),
            F.count(F.when(_exposed(), F.col("positive_response"))).alias("ne"),
            count_true(F.when(_control(), F.col("positive_response"))).alias("xc"),
            F.count(F.when(_control(), F.col("positive_response"))).alias("nc"),
        )
    )
    upto = Window.partitionBy(STUDY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select(STUDY, "day", *[F.sum(c).over(upto).alias(c) for c in ["n", "xe", "ne", "xc", "nc"]])
    return cum.select(
        STUDY, "day", F.col("n").alias("respondents"),
        ratio("xe", "ne").alias("exposed_rate"), ratio("xc", "nc").alias("control_rate"),
    ).withColumn("absolute_lift", F.col("exposed_rate") - F.col("control_rate"))


def answer_week(ts) -> "F.Column":
    """Monday on or before the date of ``ts``."""
    d = F.to_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def lift_rollup_study_week(lift: DataFrame) -> DataFrame:
    rolled = (
        lift.withColumn("week", answer_week("response_dt"))
        .rollup(STUDY, "week")
        .agg(
            F.grouping_id().alias("g"),
            F.count(F.lit(1)).alias("respondents"),
            F.count_if(_exposed()).alias("exposed"),
            positive_rate(where=_exposed()).alias("exposed_rate"),
            positive_rate(where=_control()).alias("control_rate"),
        )
    )
    level = F.when(F.col("g") == 0, "study_week").when(F.col("g") == 1, "study").otherwise("all")
    return rolled.select(level.alias("level"), STUDY, "week", "respondents", "exposed",
                         "exposed_rate", "control_rate")


def cost_per_lifted_respondent(lift: DataFrame, impression_logs: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    from liftlens.operators.studies import campaign_bridge

    bridge = broadcast_if_small(campaign_bridge(study_campaigns))
    spend = (
        impression_logs.where(F.col("is_imp")).join(bridge, "ad_campaign_id")
        .groupBy(F.col("study_id").alias(STUDY)).agg(F.sum("ad_cost").alias("spend"))
    )
    per_study = lift.groupBy(STUDY).agg(
        F.count_if(_exposed()).alias("exposed_respondents"),
        positive_rate(where=_exposed()).alias("exposed_rate"),
        positive_rate(where=_control()).alias("control_rate"),
    )
    lifted = (F.col("exposed_rate") - F.col("control_rate")) * F.col("exposed_respondents")
    return per_study.join(spend, STUDY, "left").select(
        STUDY,
        F.coalesce("spend", F.lit(0)).cast("long").alias("spend"),
        lifted.alias("lifted"),
    ).withColumn("cost_per_lifted", F.when(F.col("lifted") > 0, F.col("spend") / F.col("lifted")))


def _reached_keys(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("mock_ip_address").isNotNull()).select(
        STUDY, "mock_ip_address", F.lit(True).alias("_reached"))


def control_reached_later(lift: DataFrame, stats: DataFrame) -> DataFrame:
    """``stats``: per-(study, address) roll-up of qualifying impressions."""
    control = lift.where(_control())
    flagged = control.join(_reached_keys(stats), [STUDY, "mock_ip_address"], "left")
    return flagged.groupBy(STUDY).agg(
        F.count(F.lit(1)).alias("control"),
        F.count(F.col("_reached")).alias("reached_later"),
    ).withColumn("never_reached", F.col("control") - F.col("reached_later"))


def study_sample_coverage(lift: DataFrame, stats: DataFrame) -> DataFrame:
    reached = _reached_keys(stats)
    viewers = reached.groupBy(STUDY).agg(F.count(F.lit(1)).alias("reached_viewers"))
    resp = lift.select(STUDY, "mock_ip_address").join(reached, [STUDY, "mock_ip_address"], "left")
    per_study = resp.groupBy(STUDY).agg(
        F.count("mock_ip_address").alias("respondents"),
        F.count(F.when(F.col("mock_ip_address").isNotNull(), F.col("_reached"))).alias("reached_respondents"),
    )
    return per_study.join(viewers, STUDY, "left").select(
        STUDY,
        F.coalesce("reached_viewers", F.lit(0)).cast("long").alias("reached_viewers"),
        "respondents", "reached_respondents",
        ratio("reached_respondents", "reached_viewers").alias("coverage"),
        (F.col("respondents") - F.col("reached_respondents")).alias("never_reached"),
    )


def approx_response_latency_quantiles(lift: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate latency percentiles; ``percentile_approx`` merges sketches, never sorting a group."""
    q = F.percentile_approx(minutes_between("first_imp_dt", "response_dt"), [0.5, 0.9, 0.99], accuracy)
    return lift.where(_exposed()).groupBy(STUDY).agg(q.alias("q")).select(
        STUDY, F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- reference SQL

POSITIVE_RESPONSE_RATE_SQL = f"""{LIFT}
SELECT measurement_study_id, exposed, CAST(count(*) AS BIGINT) AS respondents,
       CAST(count(*) FILTER (WHERE positive_response) AS BIGINT) AS positives,
       {sql_rate()} AS positive_rate
FROM lift GROUP BY ALL"""

AD_EXPOSURE_SQL = f"""{LIFT}
SELECT measurement_study_id, CAST(count(*) AS BIGINT) AS respondents,
       CAST(count(*) FILTER (WHERE exposed) AS BIGINT) AS exposed_respondents,
       {rate("count(*) FILTER (WHERE exposed)", "count(*)")} AS exposure_rate,
       CAST(COALESCE(sum(impressions) FILTER (WHERE exposed), 0) AS BIGINT) AS impressions,
       {rate("COALESCE(sum(impressions) FILTER (WHERE exposed), 0)", "count(*) FILTER (WHERE exposed)")}
         AS avg_frequency,
       CAST(sum(ad_cost) FILTER (WHERE exposed) AS BIGINT) AS ad_cost
FROM lift GROUP BY ALL"""

_RATES = f"""{sql_rate('exposed')} AS exposed_rate, {sql_rate('NOT exposed')} AS control_rate"""

BRAND_LIFT_SQL = f"""{LIFT}, r AS (SELECT measurement_study_id, {_RATES} FROM lift GROUP BY ALL)
SELECT *, exposed_rate - control_rate AS absolute_lift,
       (exposed_rate - control_rate) / NULLIF(control_rate, 0) AS relative_lift FROM r"""

STUDY_LIFT_SUMMARY_SQL = f"""{LIFT}, r AS (
  SELECT measurement_study_id, CAST(count(*) AS BIGINT) AS respondents,
         CAST(count(*) FILTER (WHERE exposed) AS BIGINT) AS exposed,
         CAST(count(*) FILTER (WHERE NOT exposed) AS BIGINT) AS control, {_RATES},
         CAST(COALESCE(sum(impressions) FILTER (WHERE exposed), 0) AS BIGINT) AS impressions,
         CAST(sum(ad_cost) FILTER (WHERE exposed) AS BIGINT) AS ad_cost
  FROM lift GROUP BY ALL)
SELECT r.measurement_study_id, c.name, respondents, exposed, control, exposed_rate, control_rate,
       exposed_rate - control_rate AS absolute_lift,
       (exposed_rate - control_rate) / NULLIF(control_rate, 0) AS relative_lift, impressions, ad_cost
FROM r LEFT JOIN chosen c ON r.measurement_study_id = c.study_id"""

LIFT_BY_FREQUENCY_BUCKET_SQL = f"""{LIFT}
SELECT measurement_study_id, CASE WHEN NOT exposed THEN '0' WHEN impressions <= 1 THEN '1'
         WHEN impressions <= 3 THEN '2-3' WHEN impressions <= 7 THEN '4-7' ELSE '8+' END AS bucket,
       CAST(count(*) AS BIGINT) AS respondents, {sql_rate()} AS positive_rate
FROM lift GROUP BY ALL"""

LIFT_BY_RECENCY_SQL = f"""{LIFT}, g AS (
  SELECT *, epoch_us(response_dt - first_imp_dt) / 3600000000.0 AS h FROM lift WHERE exposed)
SELECT measurement_study_id, CASE WHEN h < 1 THEN '<1h' WHEN h < 6 THEN '1-6h' WHEN h < 24 THEN '6-24h'
         WHEN h < 168 THEN '1-7d' ELSE '7d+' END AS bucket,
       CAST(count(*) AS BIGINT) AS respondents, {sql_rate()} AS positive_rate
FROM g GROUP BY ALL"""

RESPONSE_DISTRIBUTION_SQL = f"""{LIFT}, c AS (
  SELECT measurement_study_id, exposed, response_value, CAST(count(*) AS BIGINT) AS respondents
  FROM lift GROUP BY ALL)
SELECT *, respondents / sum(respondents) OVER (PARTITION BY measurement_study_id, exposed) AS share FROM c"""

CROSS_STUDY_EXPOSURE_SQL = f"""{LIFT}
SELECT mock_ip_address, CAST(count(*) AS BIGINT) AS studies,
       CAST(count(*) FILTER (WHERE exposed) AS BIGINT) AS exposed_studies,
       CAST(count(*) FILTER (WHERE NOT exposed) AS BIGINT) AS control_studies
FROM lift WHERE mock_ip_address IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

STUDY_LIFT_TREND_SQL = f"""{LIFT}, d AS (
  SELECT measurement_study_id, CAST(response_dt AS DATE) AS day, count(*) AS n,
    count(*) FILTER (WHERE exposed AND positive_response) AS xe,
    count(positive_response) FILTER (WHERE exposed) AS ne,
    count(*) FILTER (WHERE NOT exposed AND positive_response) AS xc,
    count(positive_response) FILTER (WHERE NOT exposed) AS nc
  FROM lift WHERE response_dt IS NOT NULL GROUP BY ALL),
c AS (SELECT measurement_study_id, day,
    sum(n) OVER w AS n, sum(xe) OVER w AS xe, sum(ne) OVER w AS ne, sum(xc) OVER w AS xc, sum(nc) OVER w AS nc
  FROM d WINDOW w AS (PARTITION BY measurement_study_id ORDER BY day
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT measurement_study_id, day, CAST(n AS BIGINT) AS respondents, {rate('xe', 'ne')} AS exposed_rate,
       {rate('xc', 'nc')} AS control_rate, {rate('xe', 'ne')} - {rate('xc', 'nc')} AS absolute_lift FROM c"""

LIFT_ROLLUP_STUDY_WEEK_SQL = f"""{LIFT}, w AS (
  SELECT *, CAST(date_trunc('week', response_dt) AS DATE) AS week FROM lift)
SELECT CASE grouping(measurement_study_id, week) WHEN 0 THEN 'study_week' WHEN 1 THEN 'study' ELSE 'all' END
         AS level, measurement_study_id, week, CAST(count(*) AS BIGINT) AS respondents,
       CAST(count(*) FILTER (WHERE exposed) AS BIGINT) AS exposed, {_RATES}
FROM w GROUP BY ROLLUP (measurement_study_id, week)"""

COST_PER_LIFTED_RESPONDENT_SQL = f"""{LIFT}, s AS (
  SELECT b.study_id, sum(i.ad_cost) AS spend FROM impression_logs i JOIN bridge b
    ON i.ad_campaign_id = b.ad_campaign_id WHERE i.is_imp GROUP BY ALL),
r AS (SELECT measurement_study_id, count(*) FILTER (WHERE exposed) AS ne, {_RATES} FROM lift GROUP BY ALL),
l AS (SELECT r.measurement_study_id, CAST(COALESCE(s.spend, 0) AS BIGINT) AS spend,
             (exposed_rate - control_rate) * ne AS lifted
      FROM r LEFT JOIN s ON r.measurement_study_id = s.study_id)
SELECT *, CASE WHEN lifted > 0 THEN spend / lifted END AS cost_per_lifted FROM l"""

CONTROL_REACHED_LATER_SQL = f"""{LIFT}
SELECT l.measurement_study_id, CAST(count(*) AS BIGINT) AS control,
       CAST(count(s.mock_ip_address) AS BIGINT) AS reached_later,
       CAST(count(*) - count(s.mock_ip_address) AS BIGINT) AS never_reached
FROM lift l LEFT JOIN stats s ON l.measurement_study_id = s.measurement_study_id
  AND l.mock_ip_address = s.mock_ip_address
WHERE NOT l.exposed GROUP BY ALL"""

STUDY_SAMPLE_COVERAGE_SQL = f"""{LIFT},
v AS (SELECT measurement_study_id, count(*) AS reached_viewers FROM stats
      WHERE mock_ip_address IS NOT NULL GROUP BY ALL),
p AS (SELECT l.measurement_study_id, count(l.mock_ip_address) AS respondents,
             count(s.mock_ip_address) AS reached_respondents
      FROM lift l LEFT JOIN stats s ON l.measurement_study_id = s.measurement_study_id
        AND l.mock_ip_address = s.mock_ip_address GROUP BY ALL)
SELECT p.measurement_study_id, CAST(COALESCE(v.reached_viewers, 0) AS BIGINT) AS reached_viewers,
       CAST(respondents AS BIGINT) AS respondents, CAST(reached_respondents AS BIGINT) AS reached_respondents,
       {rate('reached_respondents', 'v.reached_viewers')} AS coverage,
       CAST(respondents - reached_respondents AS BIGINT) AS never_reached
FROM p LEFT JOIN v ON p.measurement_study_id = v.measurement_study_id"""

STUDY_LIFT_BY_DAYPART_SQL = f"""{LIFT}, cells AS (
  SELECT measurement_study_id,
         CASE WHEN NOT exposed THEN NULL
              WHEN hour(first_imp_dt) BETWEEN 0 AND 5 THEN 'night'
              WHEN hour(first_imp_dt) BETWEEN 6 AND 11 THEN 'morning'
              WHEN hour(first_imp_dt) BETWEEN 12 AND 17 THEN 'afternoon'
              WHEN hour(first_imp_dt) BETWEEN 18 AND 23 THEN 'evening' END AS daypart,
         CAST(count(*) AS BIGINT) AS respondents, {sql_rate()} AS rate
  FROM lift GROUP BY ALL)
SELECT e.measurement_study_id, e.daypart, e.respondents AS exposed_respondents, e.rate AS exposed_rate,
       c.respondents AS control_respondents, c.rate AS control_rate,
       e.rate - c.rate AS absolute_lift, (e.rate - c.rate) / NULLIF(c.rate, 0) AS relative_lift
FROM cells e LEFT JOIN cells c ON c.measurement_study_id = e.measurement_study_id AND c.daypart IS NULL
WHERE e.daypart IS NOT NULL"""
