"""Carrying impressions that landed late through to the results they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from liftlens.functions.timetext import parse_log_time
from liftlens.operators.attribution import attribute
from liftlens.operators.impressions import qualifying_impressions, roll_up_by_viewer
from liftlens.plans.delivery import INGESTED_EVENTS
from liftlens.plans.sqltext import LIFT, QUALIFYING
from liftlens.plans.table_writes import LIFT_KEYS
from liftlens.session import stored
from liftlens.sources import sinks
from liftlens.sources.schemas import IMPRESSION_LOGS, LIFT_RESULTS

APPLIED = StructType([StructField("event_id", StringType()), StructField("event_day", DateType())])
EXPOSURE = ["first_imp_dt", "ad_cost", "impressions", "exposed"]


def correct_lift_results(landed: DataFrame, impression_logs: DataFrame, study_campaigns: DataFrame, table: str,
                         applied_table: str, applied_location: str, processed_at) -> DataFrame:
    """Correct the rows of ``table`` (``lift_results``) that ``landed`` impressions change; returns these rows.

    ``landed`` has each event once and belongs to the log beside ``impression_logs``.  Only respondents whom an
    event not yet in ``applied_table`` reached are judged again, from the whole log; rows that come out
    as they were are left alone.  Events are noted as applied last.  A run that stops before that is repeated whole,
    which gives the same rows, and a run without new events changes nothing.
    """
    spark = landed.sparkSession
    sinks.create_table(spark, applied_table, APPLIED, applied_location, ["event_day"])
    events = landed.withColumn("event_day", F.to_date(parse_log_time("date_time")))
    new = stored(events.join(sinks.read_table(spark, applied_table, APPLIED), ["event_id", "event_day"], "left_anti"), "new-events")

    results = sinks.read_table(spark, table, LIFT_RESULTS)
    reached = qualifying_impressions(new, study_campaigns).select(*LIFT_KEYS).distinct()
    respondents = stored(results.join(reached, LIFT_KEYS, "left_semi"), "touched-respondents")
    columns = [f.name for f in IMPRESSION_LOGS.fields]
    log = impression_logs.select(columns).unionByName(landed.select(columns))
    seen = qualifying_impressions(log, study_campaigns).join(respondents.select(*LIFT_KEYS), LIFT_KEYS, "left_semi")
    before = respondents.select(*LIFT_KEYS, F.struct(*EXPOSURE).alias("before"))
    judged = attribute(respondents.select(*[c for c in results.columns if c not in [*EXPOSURE, "processed_at"]]),
                       roll_up_by_viewer(seen), processed_at)
    changed = stored(judged.join(before, LIFT_KEYS).where(~F.struct(*EXPOSURE).eqNullSafe(F.col("before"))), "changed-results")
    if not changed.isEmpty():
        sinks.merge_by_key(changed.drop("before"), table, LIFT_KEYS)
    sinks.append(new.select("event_id", "event_day"), applied_table)
    return changed.select(*LIFT_KEYS, F.col("before.exposed").alias("was_exposed"), "exposed", "first_imp_dt", "ad_cost",
                          "impressions", "processed_at")


# The results over the log with and without the landed impressions, row by row
BACKFILL_LANDED_IMPRESSIONS_SQL = f"""{LIFT}, {INGESTED_EVENTS},
enlarged AS (SELECT {', '.join(f.name for f in IMPRESSION_LOGS.fields)} FROM impression_logs UNION ALL
             SELECT {', '.join(f.name for f in IMPRESSION_LOGS.fields)} FROM ingested),
{QUALIFYING.replace('impression_logs', 'enlarged').replace('qual AS', 'all_qual AS').replace('FROM qual', 'FROM all_qual')
           .replace('stats AS', 'all_stats AS')}
SELECT l.measurement_study_id, l.mock_ip_address, l.exposed AS was_exposed, TRUE AS exposed, s.first_imp_dt, s.ad_cost,
       s.impressions, TIMESTAMP '2026-02-02 00:00:00' AS processed_at
FROM lift l JOIN all_stats s ON l.measurement_study_id = s.measurement_study_id AND l.mock_ip_address = s.mock_ip_address
  AND l.response_dt >= s.first_imp_dt
WHERE (l.first_imp_dt, l.ad_cost, l.impressions) IS DISTINCT FROM (s.first_imp_dt, s.ad_cost, s.impressions) OR NOT l.exposed"""
