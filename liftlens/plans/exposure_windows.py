"""Exposure measured at answer time: as-of totals, per-campaign reach and windows.

These reports relate each first respondent to the individual qualifying
impressions of its study and address, not just to the whole-log roll-up.
Impressions are first collapsed to one row per (study, address, campaign,
second) with counts, so the join carries pre-aggregated rows.  Exposure up to
the answer is joined on (study, address, slice), where a slice holds every
32nd day, so that a shared gateway address is spread over many tasks
and only partial results per slice meet again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.rates import count_true, positive_rate, ratio
from liftlens.operators.windows import running_total_within
from liftlens.plans.sqltext import LIFT, rate

STUDY = "measurement_study_id"
KEY = [STUDY, "mock_ip_address"]
DAY_SLICES = 32
RANKS_PER_BLOCK = 100_000


def collapse_impressions(qual: DataFrame) -> DataFrame:
    """Qualifying impressions with a time, as counts per (study, address, campaign, second)."""
    return (
        qual.where(F.col("imp_dt").isNotNull() & F.col("mock_ip_address").isNotNull())
        .groupBy(STUDY, "mock_ip_address", "ad_campaign_id", "imp_dt")
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_true("ad_completed").alias("completions"),
            F.sum("ad_cost").alias("cost"),
        )
    )


def before_answer(lift: DataFrame, impressions: DataFrame, *carried: str) -> DataFrame:
    """Each exposed respondent, with columns ``carried``, paired with its study's ``impressions`` up to the answer.

    Respondents are repeated for the slices of the days from first exposure to answer, at most ``DAY_SLICES``
    times; answers are far fewer than impressions.
    """
    first, last = [F.unix_date(F.to_date(c)) for c in ["first_imp_dt", "response_dt"]]
    slices = F.transform(F.sequence(F.lit(0), F.least(last - first, F.lit(DAY_SLICES - 1))),
                         lambda i: F.pmod(first + i, F.lit(DAY_SLICES)))
    exposed = lift.where(F.col("exposed")).select(*KEY, "response_dt", *carried, F.explode(slices).alias("slice"))
    sliced = impressions.withColumn("slice", F.pmod(F.unix_date(F.to_date("imp_dt")), F.lit(DAY_SLICES)))
    return exposed.join(sliced, [*KEY, "slice"]).where(F.col("imp_dt") <= F.col("response_dt")).drop("slice")


def pre_response_exposure(lift: DataFrame, qual: DataFrame) -> DataFrame:
    before = (
        before_answer(lift, collapse_impressions(qual))
        .groupBy(*KEY)
        .agg(F.sum("n").alias("pre_impressions"), F.sum("cost").alias("pre_ad_cost"),
             F.max("imp_dt").alias("last_imp_dt"))
    )
    return lift.select(*KEY, "response_dt").join(before, KEY, "left").select(
        *KEY, "response_dt",
        F.coalesce("pre_impressions", F.lit(0)).cast("long").alias("pre_impressions"),
        F.coalesce("pre_ad_cost", F.lit(0)).cast("long").alias("pre_ad_cost"),
        "last_imp_dt",
    )


def respondent_campaign_exposure(lift: DataFrame, qual: DataFrame) -> DataFrame:
    return (
        before_answer(lift, collapse_impressions(qual))
        .groupBy(*KEY, "ad_campaign_id")
        .agg(
            F.sum("n").alias("impressions"),
            F.sum("completions").alias("completions"),
            F.min("imp_dt").alias("first_dt"),
            F.max("imp_dt").alias("last_dt"),
        )
    )


def _control_rates(lift: DataFrame) -> DataFrame:
    return lift.groupBy(STUDY).agg(positive_rate(where=~F.col("exposed")).alias("control_rate"))


def brand_lift_by_campaign(lift: DataFrame, qual: DataFrame, bridge: DataFrame) -> DataFrame:
    """Answers of the respondents each campaign reached in time, against the study's control group.

    ``bridge``: the study's campaigns, each of which gets a row.
    """
    reached = (
        before_answer(lift, collapse_impressions(qual), "positive_response")
        .select(*KEY, "ad_campaign_id", "positive_response").distinct()
        .groupBy(STUDY, "ad_campaign_id")
        .agg(F.count(F.lit(1)).alias("reached_respondents"), positive_rate().alias("reached_rate"))
    )
    pairs = bridge.select(F.col("study_id").alias(STUDY), "ad_campaign_id")
    return (
        pairs.join(reached, [STUDY, "ad_campaign_id"], "left")
        .join(_control_rates(lift), STUDY, "left")
        .select(
            F.col(STUDY).alias("study_id"), "ad_campaign_id",
            F.coalesce("reached_respondents", F.lit(0)).cast("long").alias("reached_respondents"),
            "reached_rate", "control_rate",
            (F.col("reached_rate") - F.col("control_rate")).alias("absolute_lift"),
        )
    )


def lift_by_campaign_count(lift: DataFrame, exposure: DataFrame) -> DataFrame:
    seen = exposure.groupBy(*KEY).agg(F.count(F.lit(1)).alias("campaigns_seen"))
    n = F.coalesce(F.col("campaigns_seen"), F.lit(0))
    bucket = F.when(n == 0, "0").when(n == 1, "1").when(n == 2, "2").otherwise("3+")
    return (
        lift.join(seen, KEY, "left").withColumn("bucket", bucket)
        .groupBy(STUDY, "bucket")
        .agg(F.count(F.lit(1)).alias("respondents"), positive_rate().alias("positive_rate"))
    )


def _lift_summary(labelled: DataFrame, flag: str) -> DataFrame:
    f = F.col(flag)
    return labelled.groupBy(STUDY).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(f).alias("exposed_respondents"),
        positive_rate(where=f).alias("exposed_rate"),
        positive_rate(where=~f).alias("control_rate"),
    ).withColumn("absolute_lift", F.col("exposed_rate") - F.col("control_rate"))


def attribution_window_lift(lift: DataFrame, qual: DataFrame, window_days: float = 7.0) -> DataFrame:
    """Lift when exposure requires a qualifying ad in ``[answer - window, answer]``."""
    micros = int(window_days * 86_400_000_000)
    start = F.timestamp_add("MICROSECOND", F.lit(-micros), F.col("response_dt"))
    hits = (
        before_answer(lift, collapse_impressions(qual)).where(F.col("imp_dt") >= start)
        .select(*KEY).distinct().withColumn("_hit", F.lit(True))
    )
    labelled = lift.join(hits, KEY, "left").withColumn("windowed", F.col("_hit").isNotNull())
    return _lift_summary(labelled, "windowed")


def completed_view_lift(completed_lift: DataFrame) -> DataFrame:
    """``completed_lift``: lift_results built from fully watched ads only."""
    return _lift_summary(completed_lift, "exposed")


def post_response_impressions(lift: DataFrame, qual: DataFrame) -> DataFrame:
    """Exposed respondents' impressions after the answer: all of them less those before it and those without a time."""
    exposed = lift.where(F.col("exposed"))
    before = before_answer(exposed, collapse_impressions(qual)).groupBy(STUDY).agg(F.sum("n").alias("before"))
    untimed = (qual.where("imp_dt IS NULL").groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
               .join(exposed.select(*KEY), KEY, "left_semi").groupBy(STUDY).agg(F.sum("n").alias("untimed")))
    totals = exposed.groupBy(STUDY).agg(
        F.count(F.lit(1)).alias("exposed_respondents"), F.sum("impressions").alias("impressions"))
    after = F.col("impressions") - F.coalesce("before", F.lit(0)) - F.coalesce("untimed", F.lit(0))
    return totals.join(before, STUDY, "left").join(untimed, STUDY, "left").select(
        STUDY, "exposed_respondents", "impressions", after.alias("post_response_impressions"),
    ).withColumn("post_share", ratio("post_response_impressions", "impressions"))


def frequency_capped_lift(lift: DataFrame, qual: DataFrame) -> DataFrame:
    """What a cap on ads per respondent would save, next to the answers of those within and over it.

    One row per study and cap, for every number of ads that a respondent had seen by the answer.  Ads count in
    order of time, the cheapest first within a second.  Ads of equal time and cost are ranked as one row that
    stands for several, and costs are added up by rank in blocks, so neither a busy address nor its long list
    of ranks gathers in one task.
    """
    ads = qual.where(F.col("imp_dt").isNotNull() & F.col("mock_ip_address").isNotNull()).groupBy(
        *KEY, "imp_dt", "ad_cost").agg(F.count(F.lit(1)).alias("n"))
    seen = before_answer(lift, ads, "positive_response").withColumn(
        "viewer", F.concat(F.col(STUDY).cast("string"), F.lit(" "), F.col("mock_ip_address")))
    order = [F.col("imp_dt"), F.col("ad_cost").asc_nulls_first()]
    ranked = running_total_within(seen, "viewer", "imp_dt", order, F.col("n"), "last")
    costs = (
        ranked.select(STUDY, "ad_cost", F.explode(F.sequence(F.col("last") - F.col("n") + 1, F.col("last"))).alias("cap"))
        .groupBy(STUDY, "cap").agg(F.coalesce(F.sum("ad_cost"), F.lit(0)).alias("cost"))
        .withColumn("block", F.floor(F.col("cap") / RANKS_PER_BLOCK))
    )
    earlier = Window.partitionBy(STUDY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = costs.groupBy(STUDY, "block").agg(F.sum("cost").alias("cost")).select(
        STUDY, "block", F.coalesce(F.sum("cost").over(earlier), F.lit(0)).alias("before"))
    upto_cap = F.sum("cost").over(Window.partitionBy(STUDY, "block").orderBy("cap"))
    capped = costs.withColumn("upto", upto_cap).join(blocks, [STUDY, "block"]).select(
        STUDY, "cap", (F.col("upto") + F.col("before")).alias("capped_ad_cost"))

    counts = {"respondents": F.count(F.lit(1)), "positives": count_true("positive_response"),
              "answers": F.count("positive_response")}
    within, study = Window.partitionBy(STUDY).orderBy("cap"), Window.partitionBy(STUDY)
    caps = seen.groupBy(*KEY, "positive_response").agg(F.sum("n").alias("cap")).groupBy(STUDY, "cap").agg(
        *[c.alias(name) for name, c in counts.items()])
    caps = caps.select(STUDY, "cap", *[F.sum(c).over(within).alias(f"within_{c}") for c in counts],
                       *[F.sum(c).over(study).alias(f"all_{c}") for c in counts])
    over = {c: F.col(f"all_{c}") - F.col(f"within_{c}") for c in counts}
    return caps.join(capped, [STUDY, "cap"]).select(
        STUDY, "cap", "capped_ad_cost",
        (F.max("capped_ad_cost").over(study) - F.col("capped_ad_cost")).alias("saved_ad_cost"),
        "within_respondents", over["respondents"].alias("over_respondents"),
        ratio("within_positives", "within_answers").alias("within_rate"),
        ratio(over["positives"], over["answers"]).alias("over_rate"),
    )


def multi_touch_attribution(lift: DataFrame, qual: DataFrame, bridge: DataFrame) -> DataFrame:
    """Share the credit for each exposed respondent's positive answer among the study's campaigns.

    Every respondent gives one credit each by first touch, by last touch and by share of all touches.  Campaigns
    with a touch at the same first (or last) time share that credit equally.  ``bridge``: the study's campaigns,
    each of which gets a row.
    """
    touched = respondent_campaign_exposure(lift.where(F.col("positive_response")), qual)
    own = Window.partitionBy(*KEY)
    ends = touched.select(
        *KEY, "ad_campaign_id", (F.col("impressions") / F.sum("impressions").over(own)).alias("linear"),
        (F.col("first_dt") == F.min("first_dt").over(own)).cast("int").alias("first"),
        (F.col("last_dt") == F.max("last_dt").over(own)).cast("int").alias("last"))
    credit = ends.select(
        F.col(STUDY).alias("study_id"), "ad_campaign_id", "linear",
        (F.col("first") / F.sum("first").over(own)).alias("first_touch"),
        (F.col("last") / F.sum("last").over(own)).alias("last_touch"),
    ).groupBy("study_id", "ad_campaign_id").agg(
        F.count(F.lit(1)).alias("touched_positives"), *[F.sum(c).alias(c) for c in ["first_touch", "last_touch", "linear"]])
    return bridge.join(credit, ["study_id", "ad_campaign_id"], "left").select(
        "study_id", "ad_campaign_id", F.coalesce("touched_positives", F.lit(0)).cast("long").alias("touched_positives"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["first_touch", "last_touch", "linear"]])


# ---------------------------------------------------------------- reference SQL

_PAIRS = """, pairs AS (
  SELECT l.measurement_study_id, l.mock_ip_address, l.response_dt, l.positive_response, l.exposed,
         l.impressions AS total_impressions, q.ad_campaign_id, q.imp_dt, q.ad_cost, q.ad_completed
  FROM lift l JOIN qual q ON l.measurement_study_id = q.measurement_study_id
   AND l.mock_ip_address = q.mock_ip_address
  WHERE l.response_dt IS NOT NULL AND q.imp_dt IS NOT NULL)"""

PRE_RESPONSE_EXPOSURE_SQL = f"""{LIFT}{_PAIRS}, b AS (
  SELECT measurement_study_id, mock_ip_address, count(*) AS n, sum(ad_cost) AS c, max(imp_dt) AS m
  FROM pairs WHERE imp_dt <= response_dt GROUP BY ALL)
SELECT l.measurement_study_id, l.mock_ip_address, l.response_dt,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS pre_impressions, CAST(COALESCE(b.c, 0) AS BIGINT) AS pre_ad_cost,
       b.m AS last_imp_dt
FROM lift l LEFT JOIN b ON l.measurement_study_id = b.measurement_study_id
  AND l.mock_ip_address = b.mock_ip_address"""

RESPONDENT_CAMPAIGN_EXPOSURE_SQL = f"""{LIFT}{_PAIRS}
SELECT measurement_study_id, mock_ip_address, ad_campaign_id, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE ad_completed) AS BIGINT) AS completions,
       min(imp_dt) AS first_dt, max(imp_dt) AS last_dt
FROM pairs WHERE imp_dt <= response_dt GROUP BY ALL"""

BRAND_LIFT_BY_CAMPAIGN_SQL = f"""{LIFT}{_PAIRS},
reach AS (SELECT DISTINCT measurement_study_id, mock_ip_address, ad_campaign_id, positive_response
          FROM pairs WHERE imp_dt <= response_dt),
r AS (SELECT measurement_study_id, ad_campaign_id, count(*) AS n,
             {rate("count(*) FILTER (WHERE positive_response)", "count(positive_response)")} AS reached_rate
      FROM reach GROUP BY ALL),
c AS (SELECT measurement_study_id, {rate("count(*) FILTER (WHERE NOT exposed AND positive_response)",
                                         "count(positive_response) FILTER (WHERE NOT exposed)")} AS control_rate
      FROM lift GROUP BY ALL)
SELECT b.study_id, b.ad_campaign_id, CAST(COALESCE(r.n, 0) AS BIGINT) AS reached_respondents,
       r.reached_rate, c.control_rate, r.reached_rate - c.control_rate AS absolute_lift
FROM bridge b LEFT JOIN r ON b.study_id = r.measurement_study_id AND b.ad_campaign_id = r.ad_campaign_id
LEFT JOIN c ON b.study_id = c.measurement_study_id"""

LIFT_BY_CAMPAIGN_COUNT_SQL = f"""{LIFT}{_PAIRS},
s AS (SELECT measurement_study_id, mock_ip_address, count(DISTINCT ad_campaign_id) AS k
      FROM pairs WHERE imp_dt <= response_dt GROUP BY ALL),
b AS (SELECT l.*, CASE WHEN COALESCE(s.k, 0) = 0 THEN '0' WHEN s.k = 1 THEN '1' WHEN s.k = 2 THEN '2'
                       ELSE '3+' END AS bucket
      FROM lift l LEFT JOIN s ON l.measurement_study_id = s.measurement_study_id
        AND l.mock_ip_address = s.mock_ip_address)
SELECT measurement_study_id, bucket, CAST(count(*) AS BIGINT) AS respondents,
       {rate("count(*) FILTER (WHERE positive_response)", "count(positive_response)")} AS positive_rate
FROM b GROUP BY ALL"""

_SUMMARY = f"""SELECT measurement_study_id, CAST(count(*) AS BIGINT) AS respondents,
       CAST(count(*) FILTER (WHERE f) AS BIGINT) AS exposed_respondents,
       {rate("count(*) FILTER (WHERE f AND positive_response)", "count(positive_response) FILTER (WHERE f)")}
         AS exposed_rate,
       {rate("count(*) FILTER (WHERE NOT f AND positive_response)", "count(positive_response) FILTER (WHERE NOT f)")}
         AS control_rate,
       {rate("count(*) FILTER (WHERE f AND positive_response)", "count(positive_response) FILTER (WHERE f)")} -
       {rate("count(*) FILTER (WHERE NOT f AND positive_response)", "count(positive_response) FILTER (WHERE NOT f)")}
         AS absolute_lift
FROM labelled GROUP BY ALL"""

ATTRIBUTION_WINDOW_LIFT_SQL = f"""{LIFT}{_PAIRS},
h AS (SELECT DISTINCT measurement_study_id, mock_ip_address FROM pairs
      WHERE imp_dt <= response_dt AND imp_dt >= response_dt - INTERVAL 7 DAY),
labelled AS (SELECT l.*, h.mock_ip_address IS NOT NULL AS f FROM lift l LEFT JOIN h
             ON l.measurement_study_id = h.measurement_study_id AND l.mock_ip_address = h.mock_ip_address)
{_SUMMARY}"""

COMPLETED_VIEW_LIFT_SQL = f"""{LIFT.replace("WHERE i.is_imp AND", "WHERE i.is_imp AND i.ad_completed AND")},
labelled AS (SELECT *, exposed AS f FROM lift)
{_SUMMARY}"""

FREQUENCY_CAPPED_LIFT_SQL = f"""{LIFT}{_PAIRS},
ads AS (SELECT measurement_study_id, mock_ip_address, positive_response, ad_cost,
               row_number() OVER (PARTITION BY measurement_study_id, mock_ip_address
                                  ORDER BY imp_dt, ad_cost NULLS FIRST) AS k
        FROM pairs WHERE exposed AND imp_dt <= response_dt),
viewers AS (SELECT measurement_study_id, mock_ip_address, positive_response, count(*) AS n FROM ads GROUP BY ALL),
caps AS (SELECT DISTINCT measurement_study_id, n AS cap FROM viewers),
costs AS (SELECT c.measurement_study_id, c.cap,
                 CAST(COALESCE(sum(ad_cost) FILTER (WHERE k <= cap), 0) AS BIGINT) AS capped_ad_cost,
                 CAST(COALESCE(sum(ad_cost) FILTER (WHERE k > cap), 0) AS BIGINT) AS saved_ad_cost
          FROM caps c JOIN ads a ON c.measurement_study_id = a.measurement_study_id GROUP BY ALL),
answers AS (SELECT c.measurement_study_id, c.cap, CAST(count(*) FILTER (WHERE n <= cap) AS BIGINT) AS within_respondents,
                   CAST(count(*) FILTER (WHERE n > cap) AS BIGINT) AS over_respondents,
                   {rate("count(*) FILTER (WHERE n <= cap AND positive_response)",
                         "count(positive_response) FILTER (WHERE n <= cap)")} AS within_rate,
                   {rate("count(*) FILTER (WHERE n > cap AND positive_response)",
                         "count(positive_response) FILTER (WHERE n > cap)")} AS over_rate
            FROM caps c JOIN viewers v ON c.measurement_study_id = v.measurement_study_id GROUP BY ALL)
SELECT measurement_study_id, cap, capped_ad_cost, saved_ad_cost, within_respondents, over_respondents,
       within_rate, over_rate FROM costs JOIN answers USING (measurement_study_id, cap)"""

MULTI_TOUCH_ATTRIBUTION_SQL = f"""{LIFT}{_PAIRS},
touches AS (SELECT measurement_study_id AS study_id, mock_ip_address AS ip, ad_campaign_id, imp_dt FROM pairs
            WHERE exposed AND positive_response AND imp_dt <= response_dt),
ends AS (SELECT study_id, ip, min(imp_dt) AS lo, max(imp_dt) AS hi, count(*) AS n FROM touches GROUP BY ALL),
c AS (SELECT t.study_id, t.ip, t.ad_campaign_id, e.n, bool_or(imp_dt = lo) AS f, bool_or(imp_dt = hi) AS l, count(*) AS k
      FROM touches t JOIN ends e ON t.study_id = e.study_id AND t.ip = e.ip GROUP BY ALL),
s AS (SELECT study_id, ip, count(*) FILTER (WHERE f) AS fs, count(*) FILTER (WHERE l) AS ls FROM c GROUP BY ALL)
SELECT b.study_id, b.ad_campaign_id, CAST(count(c.ip) AS BIGINT) AS touched_positives,
       COALESCE(sum({rate("1", "fs")}) FILTER (WHERE f), 0) AS first_touch,
       COALESCE(sum({rate("1", "ls")}) FILTER (WHERE l), 0) AS last_touch,
       COALESCE(sum({rate("k", "n")}), 0) AS linear
FROM bridge b LEFT JOIN c ON b.study_id = c.study_id AND b.ad_campaign_id = c.ad_campaign_id
LEFT JOIN s ON c.study_id = s.study_id AND c.ip = s.ip GROUP BY ALL"""

POST_RESPONSE_IMPRESSIONS_SQL = f"""{LIFT}{_PAIRS},
p AS (SELECT measurement_study_id, count(*) AS n FROM pairs WHERE exposed AND imp_dt > response_dt GROUP BY ALL),
t AS (SELECT measurement_study_id, count(*) AS e, sum(impressions) AS i FROM lift WHERE exposed GROUP BY ALL)
SELECT t.measurement_study_id, CAST(t.e AS BIGINT) AS exposed_respondents, CAST(t.i AS BIGINT) AS impressions,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS post_response_impressions,
       {rate("COALESCE(p.n, 0)", "t.i")} AS post_share
FROM t LEFT JOIN p ON t.measurement_study_id = p.measurement_study_id"""
