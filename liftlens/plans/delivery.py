"""Delivery, reach and frequency reports over the impression log.

All of them are aggregations with map-side partial aggregation, so a busy
address or campaign costs one partial row per task.  Distinct counts over
addresses are exact unless the report is named approximate, in which case a
HyperLogLog++ sketch (``approx_count_distinct``) or a quantile sketch
(``percentile_approx``) keeps memory independent of the audience size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.rates import count_true, ratio
from liftlens.functions.timetext import ntz_micros
from liftlens.operators.impressions import usable_impressions
from liftlens.operators.joins import broadcast_if_small
from liftlens.operators.responses import usable_responses
from liftlens.operators.windows import sessionize
from liftlens.plans.sqltext import CHOSEN_STUDIES, QUALIFYING, log_time, rate, usable

IP = "mock_ip_address"
CAMPAIGN = "ad_campaign_id"


def _imps(impression_logs: DataFrame) -> DataFrame:
    return impression_logs.where(F.col("is_imp"))


def _timed(impression_logs: DataFrame) -> DataFrame:
    """Real impressions with a valid time, with ``imp_dt`` and ``day``."""
    return (usable_impressions(_imps(impression_logs)).where(F.col("imp_dt").isNotNull())
            .withColumn("day", F.to_date("imp_dt")))


def ad_funnel(impression_logs: DataFrame) -> DataFrame:
    return (
        _imps(impression_logs).groupBy(CAMPAIGN)
        .agg(F.count(F.lit(1)).alias("impressions"), count_true("ad_started").alias("starts"),
             count_true("ad_completed").alias("completions"))
        .withColumn("start_rate", ratio("starts", "impressions"))
        .withColumn("completion_rate", ratio("completions", "starts"))
    )


def daily_campaign_delivery(impression_logs: DataFrame) -> DataFrame:
    return _timed(impression_logs).groupBy(CAMPAIGN, "day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct(IP).alias("viewers"),
        count_true("ad_started").alias("starts"),
        count_true("ad_completed").alias("completions"),
        F.sum("ad_cost").alias("ad_cost"),
    )


def campaign_spend_pacing(impression_logs: DataFrame) -> DataFrame:
    daily = (
        _timed(impression_logs).where(F.col(CAMPAIGN).isNotNull())
        .groupBy(CAMPAIGN, "day").agg(F.coalesce(F.sum("ad_cost"), F.lit(0)).cast("long").alias("ad_cost"))
    )
    upto = Window.partitionBy(CAMPAIGN).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(CAMPAIGN)
    return daily.select(
        CAMPAIGN, "day", "ad_cost",
        F.sum("ad_cost").over(upto).cast("long").alias("cumulative_cost"),
        F.sum("ad_cost").over(whole).alias("_total"),
    ).select(CAMPAIGN, "day", "ad_cost", "cumulative_cost",
             ratio("cumulative_cost", "_total").alias("cumulative_share"))


def _reached_rows(impression_logs: DataFrame) -> DataFrame:
    return _imps(impression_logs).where(F.col(IP).isNotNull())


def campaign_reach_frequency(impression_logs: DataFrame) -> DataFrame:
    return (
        _reached_rows(impression_logs).groupBy(CAMPAIGN)
        .agg(F.count(F.lit(1)).alias("impressions"), F.count_distinct(IP).alias("reach"))
        .withColumn("avg_frequency", ratio("impressions", "reach"))
    )


def approx_campaign_reach(impression_logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    return _reached_rows(impression_logs).groupBy(CAMPAIGN).agg(
        F.approx_count_distinct(IP, rsd).cast("long").alias("approx_reach"))


def approx_daily_reach(impression_logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    return _timed(impression_logs).where(F.col(IP).isNotNull()).groupBy("day").agg(
        F.approx_count_distinct(IP, rsd).cast("long").alias("approx_viewers"))


def cumulative_campaign_reach(impression_logs: DataFrame) -> DataFrame:
    rows = _timed(impression_logs).where(F.col(CAMPAIGN).isNotNull() & F.col(IP).isNotNull())
    first_days = rows.groupBy(CAMPAIGN, IP).agg(F.min("day").alias("day"))
    new = first_days.groupBy(CAMPAIGN, "day").agg(F.count(F.lit(1)).alias("new_viewers"))
    days = rows.select(CAMPAIGN, "day").distinct()
    upto = Window.partitionBy(CAMPAIGN).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(new, [CAMPAIGN, "day"], "left").select(
        CAMPAIGN, "day", F.coalesce("new_viewers", F.lit(0)).cast("long").alias("new_viewers"),
    ).withColumn("cumulative_reach", F.sum("new_viewers").over(upto).cast("long"))


def frequency_distribution(stats: DataFrame) -> DataFrame:
    """``stats``: per-(study, address) roll-up of qualifying impressions."""
    return (
        stats.where(F.col(IP).isNotNull())
        .groupBy(F.col("measurement_study_id").alias("study_id"), "impressions")
        .agg(F.count(F.lit(1)).alias("viewers"))
    )


def approx_frequency_quantiles(stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("impressions", [0.5, 0.9, 0.99], accuracy)
    return (
        stats.where(F.col(IP).isNotNull())
        .groupBy(F.col("measurement_study_id").alias("study_id")).agg(q.alias("q"))
        .select("study_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def _study_campaign_ids(chosen: DataFrame) -> DataFrame:
    """Each chosen study's distinct non-NULL campaign ids, sorted: ``study_id, ids``."""
    ids = F.array_sort(F.array_distinct(F.filter("campaign_id_array", lambda x: x.isNotNull())))
    return chosen.select("study_id", ids.alias("ids"))


def _audience_combos(impression_logs: DataFrame, study_ids: DataFrame) -> DataFrame:
    """How many addresses saw exactly each set of a study's campaigns: ``study_id, combo, n``.

    Each (study, address) is reduced to the sorted set of the study's
    campaigns it saw (at most the study's campaign count, whatever the
    address's traffic; partial aggregation merges it per task), and the sets
    are counted.  The result is bounded by the distinct sets, not the audience.
    """
    bridge = broadcast_if_small(study_ids.select("study_id", F.explode("ids").alias(CAMPAIGN)))
    return (
        _reached_rows(impression_logs).select(CAMPAIGN, IP).join(bridge, CAMPAIGN)
        .groupBy("study_id", IP).agg(F.array_sort(F.collect_set(CAMPAIGN)).alias("combo"))
        .groupBy("study_id", "combo").agg(F.count(F.lit(1)).alias("n"))
    )


def _pairs(ids) -> "F.Column":
    """All pairs (a, b) with a < b of an ascending array of ids."""
    return F.flatten(F.transform(ids, lambda a: F.transform(
        F.filter(ids, lambda b: b > a), lambda b: F.struct(a.alias("campaign_a"), b.alias("campaign_b")))))


def campaign_overlap(impression_logs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Audience overlap of every pair of campaigns within a study.

    Each distinct set of campaigns that an audience saw adds its count to
    its own campaigns and pairs only, so the work follows what was seen
    together and not the number of pairs in a study.
    """
    study_ids = _study_campaign_ids(chosen)
    seen = _audience_combos(impression_logs, study_ids)
    reach = seen.select("study_id", F.explode("combo").alias("campaign"), "n").groupBy("study_id", "campaign").agg(
        F.sum("n").alias("reach"))
    both = seen.select("study_id", "n", F.inline(_pairs("combo"))).groupBy("study_id", "campaign_a", "campaign_b").agg(
        F.sum("n").alias("reach_both"))
    pairs = study_ids.select("study_id", F.inline(_pairs("ids")))
    for side in ("a", "b"):
        pairs = pairs.join(reach.select("study_id", F.col("campaign").alias(f"campaign_{side}"), F.col("reach").alias(f"reach_{side}")),
                           ["study_id", f"campaign_{side}"], "left")
    return pairs.join(both, ["study_id", "campaign_a", "campaign_b"], "left").select(
        "study_id", "campaign_a", "campaign_b", *[F.coalesce(c, F.lit(0)).alias(c) for c in ["reach_a", "reach_b", "reach_both"]])


def campaign_incremental_reach(impression_logs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Reach each campaign adds beyond the other campaigns of its study.

    Per study and campaign: ``reach`` (addresses with a real impression of
    the campaign), ``exclusive_reach`` (those reached by no other campaign of
    the study, so the study would lose them without this campaign),
    ``study_reach`` (addresses reached by any of its campaigns) and
    ``incremental_share`` = exclusive / study reach.  Exact distinct counts:
    the audience sets are exploded into their campaigns, so each address
    counts once per campaign it saw.  Campaigns that reached nobody get zeros.
    """
    study_ids = _study_campaign_ids(chosen)
    combos = _audience_combos(impression_logs, study_ids)
    # One pass over the sets: each set also yields a NULL-campaign row, whose
    # sum is the study's reach; the result has one row per (study, campaign).
    members = F.concat(F.col("combo"), F.array(F.lit(None).cast("long")))
    counts = (
        combos.select("study_id", F.explode(members).alias(CAMPAIGN), "n", (F.size("combo") == 1).alias("only"))
        .groupBy("study_id", CAMPAIGN)
        .agg(F.sum("n").alias("reach"), F.sum(F.when(F.col("only"), F.col("n"))).alias("exclusive_reach"))
    )
    # Every campaign of the study plus its NULL total row, matched null-safely.
    slots = study_ids.select("study_id", F.explode(F.concat("ids", F.array(F.lit(None).cast("long")))).alias(CAMPAIGN))
    cond = (slots["study_id"] == counts["study_id"]) & slots[CAMPAIGN].eqNullSafe(counts[CAMPAIGN])
    zero = F.lit(0)
    study_total = F.max(F.when(slots[CAMPAIGN].isNull(), counts["reach"])).over(Window.partitionBy(slots["study_id"]))
    return (
        slots.join(counts, cond, "left")
        .select(slots["study_id"], slots[CAMPAIGN], counts["reach"], counts["exclusive_reach"],
                study_total.alias("study_reach"))
        .where(F.col(CAMPAIGN).isNotNull())
        .select(
            "study_id", CAMPAIGN,
            F.coalesce("reach", zero).cast("long").alias("reach"),
            F.coalesce("exclusive_reach", zero).cast("long").alias("exclusive_reach"),
            F.coalesce("study_reach", zero).cast("long").alias("study_reach"),
        )
        .withColumn("incremental_share", ratio("exclusive_reach", "study_reach"))
    )


def top_ips_by_impressions(impression_logs: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` busiest addresses; the per-partition top-k keeps the final sort tiny."""
    per_ip = _reached_rows(impression_logs).groupBy(IP).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct(CAMPAIGN).alias("campaigns"),
        F.sum("ad_cost").alias("ad_cost"),
    )
    order = [F.col("impressions").desc(), F.col(IP).asc()]
    top_rows = per_ip.orderBy(*order).limit(top)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), IP,
                           "impressions", "campaigns", "ad_cost")


def viewing_sessions(impression_logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each address's impressions into sessions at gaps above ``gap_minutes``.

    Impressions are first counted per (address, second, campaign), which
    bounds the rows of an address's hour whatever its traffic.  Sessionising
    runs per (address, hour) with state carried between hours, so a gateway
    address is spread over many tasks; the per-session totals are then
    partial aggregations.
    """
    rows = _timed(impression_logs).where(F.col(IP).isNotNull()).groupBy(IP, "imp_dt", CAMPAIGN).agg(
        F.count(F.lit(1)).alias("n"), F.sum("ad_cost").alias("ad_cost"))
    sessions = sessionize(rows, IP, "imp_dt", gap_minutes * 60_000_000)
    return sessions.groupBy(IP, "session_start").agg(
        F.max("imp_dt").alias("session_end"),
        F.sum("n").alias("impressions"),
        F.count_distinct(CAMPAIGN).alias("campaigns"),
        F.sum("ad_cost").alias("ad_cost"),
    )


def orphan_campaign_impressions(impression_logs: DataFrame, study_campaigns: DataFrame) -> DataFrame:
    claimed = broadcast_if_small(
        study_campaigns.select(F.explode("campaign_id_array").alias(CAMPAIGN))
        .where(F.col(CAMPAIGN).isNotNull()).distinct())
    imp = F.coalesce(F.col("is_imp"), F.lit(False))
    return (
        impression_logs.where(F.col(CAMPAIGN).isNotNull()).join(claimed, CAMPAIGN, "left_anti")
        .groupBy(CAMPAIGN)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(imp).alias("impressions"),
             F.sum(F.when(imp, F.col("ad_cost"))).alias("ad_cost"))
    )


def daily_study_responses(survey_responses: DataFrame) -> DataFrame:
    return (
        usable_responses(survey_responses).where(F.col("response_dt").isNotNull())
        .groupBy("measurement_study_id", F.to_date("response_dt").alias("day"))
        .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct(IP).alias("respondents"),
             count_true("positive_response").alias("positives"))
    )


def respondent_repeat_rate(survey_responses: DataFrame) -> DataFrame:
    per = (
        usable_responses(survey_responses.where(F.col("measurement_study_id").isNotNull()))
        .groupBy("measurement_study_id", IP).agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per.groupBy("measurement_study_id")
        .agg(F.sum("n").alias("responses"), F.count(F.lit(1)).alias("respondents"),
             F.count_if(F.col("n") > 1).alias("repeat_respondents"))
        .withColumn("repeat_rate", ratio("repeat_respondents", "respondents"))
    )


# ---------------------------------------------------------------- reference SQL

_T = f"""WITH t AS (SELECT *, {log_time('date_time')} AS imp_dt, CAST({log_time('date_time')} AS DATE) AS day
  FROM impression_logs WHERE is_imp AND {log_time('date_time')} IS NOT NULL)"""

AD_FUNNEL_SQL = f"""
SELECT ad_campaign_id, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE ad_started) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE ad_completed) AS BIGINT) AS completions,
       {rate("count(*) FILTER (WHERE ad_started)", "count(*)")} AS start_rate,
       {rate("count(*) FILTER (WHERE ad_completed)", "count(*) FILTER (WHERE ad_started)")} AS completion_rate
FROM impression_logs WHERE is_imp GROUP BY ALL"""

DAILY_CAMPAIGN_DELIVERY_SQL = f"""{_T}
SELECT ad_campaign_id, day, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(DISTINCT mock_ip_address) AS BIGINT) AS viewers,
       CAST(count(*) FILTER (WHERE ad_started) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE ad_completed) AS BIGINT) AS completions,
       CAST(sum(ad_cost) AS BIGINT) AS ad_cost
FROM t GROUP BY ALL"""

CAMPAIGN_SPEND_PACING_SQL = f"""{_T}, d AS (
  SELECT ad_campaign_id, day, CAST(COALESCE(sum(ad_cost), 0) AS BIGINT) AS ad_cost FROM t
  WHERE ad_campaign_id IS NOT NULL GROUP BY ALL)
SELECT ad_campaign_id, day, ad_cost,
       CAST(sum(ad_cost) OVER (PARTITION BY ad_campaign_id ORDER BY day) AS BIGINT) AS cumulative_cost,
       {rate("sum(ad_cost) OVER (PARTITION BY ad_campaign_id ORDER BY day)",
             "sum(ad_cost) OVER (PARTITION BY ad_campaign_id)")} AS cumulative_share
FROM d"""

CAMPAIGN_REACH_FREQUENCY_SQL = f"""
SELECT ad_campaign_id, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(DISTINCT mock_ip_address) AS BIGINT) AS reach,
       {rate("count(*)", "count(DISTINCT mock_ip_address)")} AS avg_frequency
FROM impression_logs WHERE is_imp AND mock_ip_address IS NOT NULL GROUP BY ALL"""

CUMULATIVE_CAMPAIGN_REACH_SQL = f"""{_T}, r AS (SELECT * FROM t WHERE ad_campaign_id IS NOT NULL
                                     AND mock_ip_address IS NOT NULL),
f AS (SELECT ad_campaign_id, mock_ip_address, min(day) AS day FROM r GROUP BY ALL),
n AS (SELECT ad_campaign_id, day, count(*) AS k FROM f GROUP BY ALL),
d AS (SELECT DISTINCT ad_campaign_id, day FROM r)
SELECT d.ad_campaign_id, d.day, CAST(COALESCE(n.k, 0) AS BIGINT) AS new_viewers,
       CAST(sum(COALESCE(n.k, 0)) OVER (PARTITION BY d.ad_campaign_id ORDER BY d.day) AS BIGINT)
         AS cumulative_reach
FROM d LEFT JOIN n ON d.ad_campaign_id = n.ad_campaign_id AND d.day = n.day"""

FREQUENCY_DISTRIBUTION_SQL = f"""WITH {CHOSEN_STUDIES},{QUALIFYING}
SELECT measurement_study_id AS study_id, impressions, CAST(count(*) AS BIGINT) AS viewers
FROM stats WHERE mock_ip_address IS NOT NULL GROUP BY ALL"""

CAMPAIGN_OVERLAP_SQL = f"""WITH {CHOSEN_STUDIES},
reach AS (SELECT DISTINCT b.study_id, i.ad_campaign_id, i.mock_ip_address FROM impression_logs i
          JOIN bridge b ON i.ad_campaign_id = b.ad_campaign_id
          WHERE i.is_imp AND i.mock_ip_address IS NOT NULL),
pairs AS (SELECT a.study_id, a.ad_campaign_id AS campaign_a, b.ad_campaign_id AS campaign_b
          FROM bridge a JOIN bridge b ON a.study_id = b.study_id AND a.ad_campaign_id < b.ad_campaign_id)
SELECT p.study_id, p.campaign_a, p.campaign_b,
  (SELECT CAST(count(*) AS BIGINT) FROM reach r WHERE r.study_id = p.study_id AND r.ad_campaign_id = p.campaign_a)
    AS reach_a,
  (SELECT CAST(count(*) AS BIGINT) FROM reach r WHERE r.study_id = p.study_id AND r.ad_campaign_id = p.campaign_b)
    AS reach_b,
  (SELECT CAST(count(*) AS BIGINT) FROM reach r JOIN reach s ON r.mock_ip_address = s.mock_ip_address
     AND r.study_id = s.study_id
   WHERE r.study_id = p.study_id AND r.ad_campaign_id = p.campaign_a AND s.ad_campaign_id = p.campaign_b)
    AS reach_both
FROM pairs p"""

CAMPAIGN_INCREMENTAL_REACH_SQL = f"""WITH {CHOSEN_STUDIES},
reach AS (SELECT DISTINCT b.study_id, i.ad_campaign_id, i.mock_ip_address FROM impression_logs i
          JOIN bridge b ON i.ad_campaign_id = b.ad_campaign_id
          WHERE i.is_imp AND i.mock_ip_address IS NOT NULL),
k AS (SELECT study_id, mock_ip_address, count(*) AS campaigns FROM reach GROUP BY ALL),
s AS (SELECT study_id, count(*) AS study_reach FROM k GROUP BY ALL),
c AS (SELECT b.study_id, b.ad_campaign_id, CAST(count(r.mock_ip_address) AS BIGINT) AS reach,
             CAST(count(r.mock_ip_address) FILTER (WHERE k.campaigns = 1) AS BIGINT) AS exclusive_reach
      FROM bridge b
      LEFT JOIN reach r ON r.study_id = b.study_id AND r.ad_campaign_id = b.ad_campaign_id
      LEFT JOIN k ON k.study_id = r.study_id AND k.mock_ip_address = r.mock_ip_address
      GROUP BY ALL)
SELECT c.study_id, c.ad_campaign_id, reach, exclusive_reach,
       CAST(COALESCE(s.study_reach, 0) AS BIGINT) AS study_reach,
       {rate('exclusive_reach', 's.study_reach')} AS incremental_share
FROM c LEFT JOIN s ON c.study_id = s.study_id"""

TOP_IPS_BY_IMPRESSIONS_SQL = """
WITH p AS (SELECT mock_ip_address, CAST(count(*) AS BIGINT) AS impressions,
                  CAST(count(DISTINCT ad_campaign_id) AS BIGINT) AS campaigns,
                  CAST(sum(ad_cost) AS BIGINT) AS ad_cost
           FROM impression_logs WHERE is_imp AND mock_ip_address IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, mock_ip_address ASC) AS INTEGER) AS rank,
       mock_ip_address, impressions, campaigns, ad_cost
FROM p ORDER BY impressions DESC, mock_ip_address ASC LIMIT 100"""

VIEWING_SESSIONS_SQL = f"""{_T}, g AS (
  SELECT *, CASE WHEN lag(imp_dt) OVER w IS NULL
              OR epoch_us(imp_dt) - epoch_us(lag(imp_dt) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM t WHERE mock_ip_address IS NOT NULL
  WINDOW w AS (PARTITION BY mock_ip_address ORDER BY imp_dt)),
k AS (SELECT *, sum(s) OVER (PARTITION BY mock_ip_address ORDER BY imp_dt
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT mock_ip_address, min(imp_dt) AS session_start, max(imp_dt) AS session_end,
       CAST(count(*) AS BIGINT) AS impressions, CAST(count(DISTINCT ad_campaign_id) AS BIGINT) AS campaigns,
       CAST(sum(ad_cost) AS BIGINT) AS ad_cost
FROM k GROUP BY mock_ip_address, sid"""

ORPHAN_CAMPAIGN_IMPRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT unnest(campaign_id_array) AS id FROM study_campaigns)
SELECT ad_campaign_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_imp) AS BIGINT) AS impressions,
       CAST(sum(ad_cost) FILTER (WHERE is_imp) AS BIGINT) AS ad_cost
FROM impression_logs WHERE ad_campaign_id IS NOT NULL
  AND ad_campaign_id NOT IN (SELECT id FROM c WHERE id IS NOT NULL) GROUP BY ALL"""

DAILY_STUDY_RESPONSES_SQL = f"""
SELECT measurement_study_id, CAST({log_time('date_time')} AS DATE) AS day, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(DISTINCT mock_ip_address) AS BIGINT) AS respondents,
       CAST(count(*) FILTER (WHERE positive_response) AS BIGINT) AS positives
FROM survey_responses WHERE {log_time('date_time')} IS NOT NULL GROUP BY ALL"""

RESPONDENT_REPEAT_RATE_SQL = f"""
WITH p AS (SELECT measurement_study_id, mock_ip_address, count(*) AS n FROM survey_responses
           WHERE measurement_study_id IS NOT NULL AND {usable('date_time')} GROUP BY ALL)
SELECT measurement_study_id, CAST(sum(n) AS BIGINT) AS responses, CAST(count(*) AS BIGINT) AS respondents,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_respondents,
       {rate("count(*) FILTER (WHERE n > 1)", "count(*)")} AS repeat_rate
FROM p GROUP BY ALL"""


def late_arrival_report(ingested: DataFrame) -> DataFrame:
    """How late ingested events arrive, by event day and delay bucket.

    ``ingested``: one row per event (its earliest valid delivery).  The delay
    is the arrival time read as a UTC wall clock minus the event time.
    """
    from liftlens.functions.timetext import parse_log_time, utc_wall_clock

    t = parse_log_time("date_time")
    delay = ntz_micros(utc_wall_clock("received_at")) - ntz_micros(t)
    minute = 60_000_000
    bucket = (F.when(delay < minute, "<1m").when(delay < 60 * minute, "1-60m")
              .when(delay < 1440 * minute, "1-24h").otherwise(">=24h"))
    return ingested.groupBy(F.to_date(t).alias("event_day"), bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("events"))


_OBJ = "payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'"


def _jt(field: str) -> str:
    return f"json_type(p, '$.{field}')"


_MISSING = " OR ".join(f"COALESCE({_jt(f)}, 'NULL') = 'NULL'" for f in ["event_id", "date_time", "mock_ip_address"])
_BAD_TYPE = " OR ".join(
    [f"COALESCE({_jt(f)}, 'NULL') NOT IN ('NULL', 'VARCHAR')"
     for f in ["event_id", "ad_campaign_name", "date_time", "mock_ip_address"]]
    + [f"COALESCE({_jt(f)}, 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT')" for f in ["ad_campaign_id", "ad_cost"]]
    + [f"COALESCE({_jt(f)}, 'NULL') NOT IN ('NULL', 'BOOLEAN')" for f in ["is_imp", "ad_started", "ad_completed"]])

_CLASSIFIED = f"""c AS (
  SELECT *, CASE WHEN payload IS NULL THEN 'null_payload'
                 WHEN p IS NULL THEN 'bad_json'
                 WHEN {_MISSING} THEN 'missing_field'
                 WHEN {_BAD_TYPE} THEN 'bad_type'
                 WHEN {log_time("json_extract_string(p, '$.date_time')")} IS NULL THEN 'bad_time' END AS reason
  FROM (SELECT *, CASE WHEN {_OBJ} THEN payload END AS p FROM impression_events))"""

QUARANTINE_IMPRESSION_EVENTS_SQL = f"""WITH {_CLASSIFIED}
SELECT delivery_id, received_at, payload, reason FROM c WHERE reason IS NOT NULL"""

INGESTED_EVENTS = f"""{_CLASSIFIED},
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY json_extract_string(payload, '$.event_id')
                                                  ORDER BY received_at, delivery_id) AS rn
                     FROM c WHERE reason IS NULL) WHERE rn = 1),
ingested AS (
  SELECT json_extract_string(payload, '$.event_id') AS event_id,
         CAST(json_extract_string(payload, '$.ad_campaign_id') AS BIGINT) AS ad_campaign_id,
         json_extract_string(payload, '$.ad_campaign_name') AS ad_campaign_name,
         json_extract_string(payload, '$.date_time') AS date_time,
         json_extract_string(payload, '$.mock_ip_address') AS mock_ip_address,
         CAST(json_extract_string(payload, '$.ad_cost') AS BIGINT) AS ad_cost,
         CAST(json_extract_string(payload, '$.is_imp') AS BOOLEAN) AS is_imp,
         CAST(json_extract_string(payload, '$.ad_started') AS BOOLEAN) AS ad_started,
         CAST(json_extract_string(payload, '$.ad_completed') AS BOOLEAN) AS ad_completed,
         received_at
  FROM v)"""

INGEST_IMPRESSION_STREAM_SQL = f"""WITH {INGESTED_EVENTS}
SELECT * FROM ingested"""

HOURLY_DELIVERY_STREAM_SQL = f"""WITH {INGESTED_EVENTS},
h AS (SELECT *, date_trunc('hour', {log_time('date_time')}) AS window_start FROM ingested WHERE is_imp)
SELECT ad_campaign_id, window_start, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE ad_started) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE ad_completed) AS BIGINT) AS completions,
       CAST(sum(ad_cost) AS BIGINT) AS ad_cost
FROM h WHERE (received_at AT TIME ZONE 'UTC') <= window_start + INTERVAL 7 HOUR GROUP BY ALL"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {INGESTED_EVENTS},
d AS (SELECT CAST({log_time('date_time')} AS DATE) AS event_day,
             epoch_us(received_at AT TIME ZONE 'UTC') - epoch_us({log_time('date_time')}) AS us FROM ingested)
SELECT event_day, CASE WHEN us < 60000000 THEN '<1m' WHEN us < 3600000000 THEN '1-60m'
                       WHEN us < 86400000000 THEN '1-24h' ELSE '>=24h' END AS delay_bucket,
       CAST(count(*) AS BIGINT) AS events
FROM d GROUP BY ALL"""

LIVE_VIEWING_SESSIONS_SQL = f"""WITH {INGESTED_EVENTS},
e AS (SELECT *, {log_time('date_time')} AS t FROM ingested WHERE is_imp
      AND (received_at AT TIME ZONE 'UTC') - {log_time('date_time')} <= INTERVAL 72 HOUR),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY mock_ip_address ORDER BY t) > INTERVAL 30 MINUTE AS gap FROM e),
s AS (SELECT *, sum(CAST(COALESCE(gap, FALSE) AS INT)) OVER (PARTITION BY mock_ip_address ORDER BY t) AS k FROM g)
SELECT mock_ip_address, min(t) AS session_start, max(t) AS session_end, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(DISTINCT ad_campaign_id) AS BIGINT) AS campaigns, CAST(sum(ad_cost) AS BIGINT) AS ad_cost
FROM s GROUP BY mock_ip_address, k"""

STREAMING_STUDY_RESPONSE_COUNTS_SQL = """
SELECT measurement_study_id, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(DISTINCT mock_ip_address) AS BIGINT) AS respondents,
       CAST(count(*) FILTER (WHERE positive_response) AS BIGINT) AS positives
FROM survey_responses GROUP BY ALL"""
