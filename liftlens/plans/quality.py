"""Data-quality checks on the raw inputs.

Rule counts are computed in one aggregation: rows are first grouped on all
their columns (which also counts exact repeats), each rule is evaluated once
per distinct row and weighted by its copies.  Every rule always appears in
the output, with 0 when nothing fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.timetext import is_bad_time_text, ntz_micros, utc_wall_clock
from liftlens.operators.impressions import usable_impressions
from liftlens.operators.joins import broadcast_if_small
from liftlens.operators.studies import catalog_names, chosen_study_rows
from liftlens.plans.core import CATALOG_NAMES
from liftlens.plans.sqltext import CHOSEN_STUDIES, LIFT, log_time

IMPRESSION_RULES = ["null_campaign", "unknown_campaign", "null_ip", "null_time", "bad_time", "null_cost",
                    "null_is_imp", "completed_not_started", "duplicate_row"]
RESPONSE_RULES = ["null_ip", "null_study", "unknown_study", "null_time", "bad_time", "null_value",
                  "bad_value", "positive_mismatch", "duplicate_row"]

# Size in memory of the rows that one task groups by all their columns, and of one value in them
GROUPED_BYTES, VALUE_BYTES = 64 * 1024 * 1024, 32


def _rule_counts(distinct_rows: DataFrame, rules: dict, order: list) -> DataFrame:
    n = F.col("_copies")
    agg = [F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long").alias(name) for name, cond in rules.items()]
    agg.append(F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("duplicate_row"))
    return distinct_rows.agg(*agg).unpivot([], order, "rule", "failing_rows")


def _grouped(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies.

    Nearly all rows differ, so a task has to hold all that it groups.  Rows are dealt out first, to more tasks the
    more there are.  They are counted, which Parquet files answer from their footers: how large the files are says
    little, as some logs pack far better than others.
    """
    size = df.count() * len(df.columns) * VALUE_BYTES
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-size // GROUPED_BYTES))
    return df.repartition(tasks, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def validate_impression_logs(impression_logs: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    claimed = broadcast_if_small(
        study_campaigns.select(F.explode("campaign_id_array").alias("ad_campaign_id"))
        .where(F.col("ad_campaign_id").isNotNull()).distinct().withColumn("_claimed", F.lit(True)))
    rows = _grouped(impression_logs).join(claimed, "ad_campaign_id", "left")
    ip = F.col("mock_ip_address")
    rules = {
        "null_campaign": F.col("ad_campaign_id").isNull(),
        "unknown_campaign": F.col("ad_campaign_id").isNotNull() & F.col("_claimed").isNull(),
        "null_ip": ip.isNull() | (ip == ""),
        "null_time": F.col("date_time").isNull(),
        "bad_time": is_bad_time_text("date_time"),
        "null_cost": F.col("ad_cost").isNull(),
        "null_is_imp": F.col("is_imp").isNull(),
        "completed_not_started": F.coalesce(F.col("ad_completed"), F.lit(False))
        & ~F.coalesce(F.col("ad_started"), F.lit(False)),
    }
    return _rule_counts(rows, rules, IMPRESSION_RULES)


def validate_survey_responses(survey_responses: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    known = broadcast_if_small(study_campaigns.select(F.col("study_id").alias("measurement_study_id"))
                               .distinct().withColumn("_known", F.lit(True)))
    rows = _grouped(survey_responses).join(known, "measurement_study_id", "left")
    ip, value = F.col("mock_ip_address"), F.col("response_value")
    rules = {
        "null_ip": ip.isNull() | (ip == ""),
        "null_study": F.col("measurement_study_id").isNull(),
        "unknown_study": F.col("measurement_study_id").isNotNull() & F.col("_known").isNull(),
        "null_time": F.col("date_time").isNull(),
        "bad_time": is_bad_time_text("date_time"),
        "null_value": value.isNull(),
        "bad_value": value.isNotNull() & ~value.between(1, 4),
        "positive_mismatch": value.isNotNull() & F.col("positive_response").isNotNull()
        & (F.col("positive_response") != (value >= 3)),
    }
    return _rule_counts(rows, rules, RESPONSE_RULES)


def duplicate_impression_rows(impression_logs: DataFrame) -> DataFrame:
    return _grouped(impression_logs).where(F.col("_copies") >= 2).withColumnRenamed("_copies", "copies")


def campaign_name_conflicts(impression_logs: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    """Campaigns whose logged names disagree with each other or the catalogue.

    Names are counted per (campaign, exact name) first, so the per-campaign
    name list holds distinct variants only.
    """
    names = (
        impression_logs.where(F.col("ad_campaign_id").isNotNull())
        .groupBy("ad_campaign_id", "ad_campaign_name").agg(F.count(F.lit(1)).alias("n"))
        .join(broadcast_if_small(catalog_names(study_campaigns)), "ad_campaign_id", "left")
    )
    name = F.col("ad_campaign_name")
    mismatch = name.isNotNull() & (F.col("catalog_name").isNull() | (name != F.col("catalog_name")))
    return (
        names.groupBy("ad_campaign_id", "catalog_name")
        .agg(F.array_sort(F.collect_list(name)).alias("log_names"),
             F.coalesce(F.sum(F.when(mismatch, F.col("n"))), F.lit(0)).cast("long").alias("mismatched_rows"))
        .where((F.size("log_names") > 1) | (F.col("mismatched_rows") > 0))
    )


def answer_label_mismatches(survey_responses: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    studies = broadcast_if_small(chosen_study_rows(study_campaigns).select(
        F.col("study_id").alias("measurement_study_id"), F.col("question").alias("study_question"),
        F.from_json("response_names", "map<string,string>").alias("labels")))
    rows = survey_responses.join(studies, "measurement_study_id", "left")
    label = F.try_element_at("labels", F.col("response_value").cast("string"))
    differs = {
        "label": ~F.col("response_name").eqNullSafe(label),
        "question": ~F.col("question").eqNullSafe(F.col("study_question")),
        "positive": ~F.col("positive_response").eqNullSafe(F.col("response_value") >= 3),
    }
    counts = rows.groupBy("measurement_study_id").agg(
        *[F.count_if(c).alias(k) for k, c in differs.items()])
    return (counts.unpivot(["measurement_study_id"], list(differs), "kind", "rows")
            .where(F.col("rows") > 0))


def ip_case_variants(impression_logs: DataFrame, survey_responses: DataFrame) -> DataFrame:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    ip = "mock_ip_address"
    imp = impression_logs.where(F.col(ip).isNotNull()).groupBy(ip).agg(F.count(F.lit(1)).alias("i"))
    resp = survey_responses.where(F.col(ip).isNotNull()).groupBy(ip).agg(F.count(F.lit(1)).alias("r"))
    texts = imp.join(resp, ip, "full")
    return (
        texts.groupBy(F.translate(ip, upper, lower).alias("normalized_ip"))
        .agg(F.count(F.lit(1)).alias("variants"),
             F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("impression_rows"),
             F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("response_rows"))
        .where(F.col("variants") >= 2)
    )


def shared_address_screens(impression_logs: DataFrame, lift: DataFrame, ad_seconds: int = 30) -> DataFrame:
    """Addresses where two or more ads played at once: how many at most, when first, and the studies they answered.

    Most ads play when one starts, so the ads of the last ``ad_seconds`` are counted at each start.  An address is taken
    in spans of time, so that one with a large part of the log is no single task; an ad that may still play in the next
    span is counted there too.  Rows equal in every column are double logging and count once.
    """
    length = max(3600, ad_seconds)
    ads = usable_impressions(impression_logs.where("is_imp AND ad_started AND mock_ip_address IS NOT NULL").drop("is_imp", "ad_started"))
    start = F.floor(ntz_micros("imp_dt") / 1_000_000)
    spans = F.floor(F.col("start") / length)
    spread = ads.where("imp_dt IS NOT NULL").withColumn("start", start).drop("imp_dt").withColumn("span", F.explode(
        F.sequence(spans, F.floor((F.col("start") + ad_seconds - 1) / length)))).repartition("mock_ip_address", "span").distinct()
    playing = F.count(F.lit(1)).over(Window.partitionBy("mock_ip_address", "span").orderBy("start").rangeBetween(1 - ad_seconds, 0))
    # an ad carried over from the span before has been judged there
    peaks = spread.select("mock_ip_address", "start", "span", playing.alias("playing")).where(
        (F.col("playing") >= 2) & (F.col("span") == spans)).groupBy("mock_ip_address").agg(
        F.max(F.struct("playing", (-F.col("start")).alias("before"))).alias("peak"))
    answers = lift.groupBy("mock_ip_address").agg(F.count(F.lit(1)).alias("answered"), F.count_if("exposed").alias("exposed"))
    return peaks.join(answers, "mock_ip_address", "left").select(
        "mock_ip_address", F.col("peak.playing").alias("peak_ads"),
        utc_wall_clock(F.timestamp_seconds(-F.col("peak.before"))).alias("peak_at"),
        F.coalesce("answered", F.lit(0)).alias("answered_studies"), F.coalesce("exposed", F.lit(0)).alias("exposed_studies"))


# ---------------------------------------------------------------- reference SQL

VALIDATE_IMPRESSION_LOGS_SQL = f"""
WITH c AS (SELECT DISTINCT unnest(campaign_id_array) AS id FROM study_campaigns),
d AS (SELECT *, count(*) AS k FROM impression_logs GROUP BY ALL),
f AS (SELECT
  sum(k) FILTER (WHERE ad_campaign_id IS NULL) AS null_campaign,
  sum(k) FILTER (WHERE ad_campaign_id IS NOT NULL AND ad_campaign_id NOT IN (SELECT id FROM c WHERE id IS NOT NULL))
    AS unknown_campaign,
  sum(k) FILTER (WHERE mock_ip_address IS NULL OR mock_ip_address = '') AS null_ip,
  sum(k) FILTER (WHERE date_time IS NULL) AS null_time,
  sum(k) FILTER (WHERE date_time IS NOT NULL AND {log_time('date_time')} IS NULL) AS bad_time,
  sum(k) FILTER (WHERE ad_cost IS NULL) AS null_cost,
  sum(k) FILTER (WHERE is_imp IS NULL) AS null_is_imp,
  sum(k) FILTER (WHERE ad_completed AND NOT COALESCE(ad_started, FALSE)) AS completed_not_started,
  sum(k - 1) AS duplicate_row FROM d)
SELECT rule, CAST(COALESCE(failing_rows, 0) AS BIGINT) AS failing_rows FROM f
UNPIVOT INCLUDE NULLS (failing_rows FOR rule IN ({", ".join(IMPRESSION_RULES)}))"""

VALIDATE_SURVEY_RESPONSES_SQL = f"""
WITH d AS (SELECT *, count(*) AS k FROM survey_responses GROUP BY ALL),
f AS (SELECT
  sum(k) FILTER (WHERE mock_ip_address IS NULL OR mock_ip_address = '') AS null_ip,
  sum(k) FILTER (WHERE measurement_study_id IS NULL) AS null_study,
  sum(k) FILTER (WHERE measurement_study_id IS NOT NULL
                   AND measurement_study_id NOT IN (SELECT study_id FROM study_campaigns)) AS unknown_study,
  sum(k) FILTER (WHERE date_time IS NULL) AS null_time,
  sum(k) FILTER (WHERE date_time IS NOT NULL AND {log_time('date_time')} IS NULL) AS bad_time,
  sum(k) FILTER (WHERE response_value IS NULL) AS null_value,
  sum(k) FILTER (WHERE response_value IS NOT NULL AND response_value NOT BETWEEN 1 AND 4) AS bad_value,
  sum(k) FILTER (WHERE positive_response <> (response_value >= 3)) AS positive_mismatch,
  sum(k - 1) AS duplicate_row FROM d)
SELECT rule, CAST(COALESCE(failing_rows, 0) AS BIGINT) AS failing_rows FROM f
UNPIVOT INCLUDE NULLS (failing_rows FOR rule IN ({", ".join(RESPONSE_RULES)}))"""

DUPLICATE_IMPRESSION_ROWS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM impression_logs GROUP BY ALL HAVING count(*) >= 2"""

CAMPAIGN_NAME_CONFLICTS_SQL = f"""WITH {CATALOG_NAMES}
SELECT i.ad_campaign_id, c.catalog_name,
       list_sort(list(DISTINCT i.ad_campaign_name) FILTER (WHERE i.ad_campaign_name IS NOT NULL)) AS log_names,
       CAST(count(*) FILTER (WHERE i.ad_campaign_name IS NOT NULL
            AND (c.catalog_name IS NULL OR i.ad_campaign_name <> c.catalog_name)) AS BIGINT) AS mismatched_rows
FROM impression_logs i LEFT JOIN catalog c ON i.ad_campaign_id = c.ad_campaign_id
WHERE i.ad_campaign_id IS NOT NULL GROUP BY ALL
HAVING len(log_names) > 1 OR mismatched_rows > 0"""

ANSWER_LABEL_MISMATCHES_SQL = f"""WITH {CHOSEN_STUDIES},
e AS (SELECT r.*, c.question AS sq,
        json_extract_string(c.response_names, '$."' || CAST(r.response_value AS VARCHAR) || '"') AS al
      FROM survey_responses r LEFT JOIN chosen c ON r.measurement_study_id = c.study_id),
k AS (SELECT measurement_study_id,
        count(*) FILTER (WHERE response_name IS DISTINCT FROM al) AS label,
        count(*) FILTER (WHERE question IS DISTINCT FROM sq) AS question,
        count(*) FILTER (WHERE positive_response IS DISTINCT FROM (response_value >= 3)) AS positive
      FROM e GROUP BY ALL)
SELECT measurement_study_id, kind, CAST(rows AS BIGINT) AS rows FROM k
UNPIVOT (rows FOR kind IN (label, question, positive)) WHERE rows > 0"""

IP_CASE_VARIANTS_SQL = """
WITH i AS (SELECT mock_ip_address AS ip, count(*) AS n FROM impression_logs
           WHERE mock_ip_address IS NOT NULL GROUP BY ALL),
r AS (SELECT mock_ip_address AS ip, count(*) AS n FROM survey_responses
      WHERE mock_ip_address IS NOT NULL GROUP BY ALL),
t AS (SELECT COALESCE(i.ip, r.ip) AS ip, i.n AS ni, r.n AS nr FROM i FULL JOIN r ON i.ip = r.ip)
SELECT translate(ip, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normalized_ip,
       CAST(count(*) AS BIGINT) AS variants, CAST(COALESCE(sum(ni), 0) AS BIGINT) AS impression_rows,
       CAST(COALESCE(sum(nr), 0) AS BIGINT) AS response_rows
FROM t GROUP BY ALL HAVING count(*) >= 2"""

SHARED_ADDRESS_SCREENS_SQL = f"""{LIFT},
ads AS (SELECT mock_ip_address AS ip, {log_time('date_time')} AS t FROM (SELECT DISTINCT * FROM impression_logs)
        WHERE is_imp AND ad_started AND mock_ip_address IS NOT NULL AND {log_time('date_time')} IS NOT NULL),
m AS (SELECT a.ip, a.t, (SELECT count(*) FROM ads b WHERE b.ip = a.ip AND b.t <= a.t AND b.t > a.t - INTERVAL 30 SECOND) AS n
      FROM (SELECT DISTINCT * FROM ads) a),
p AS (SELECT ip, max(n) AS peak, arg_min(t, (-n, t)) AS first_at FROM m GROUP BY ip HAVING max(n) >= 2)
SELECT ip AS mock_ip_address, CAST(peak AS BIGINT) AS peak_ads, first_at AS peak_at, CAST(count(l.exposed) AS BIGINT) AS answered_studies,
       CAST(count(*) FILTER (WHERE l.exposed) AS BIGINT) AS exposed_studies
FROM p LEFT JOIN lift l ON l.mock_ip_address = ip GROUP BY ip, peak, first_at"""
