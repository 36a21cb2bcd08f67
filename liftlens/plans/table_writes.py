"""Write-side jobs: building, loading and maintaining the tables.

Each job computes its rows with the operators, writes them with one of
the sink modes and leaves invalid input rows in a quarantine folder, so no
row is silently dropped: a row either reaches a result or is set aside with
the reason it could not be used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlens.operators import attribution, impressions, responses, studies
from liftlens.plans.quality import validate_impression_logs, validate_survey_responses
from liftlens.plans.sqltext import LIFT, RUN_TIME
from liftlens.sources import sinks
from liftlens.sources.schemas import INPUT_SCHEMAS, LIFT_RESULTS, STUDY_CAMPAIGNS
from liftlens.sources.tables import table_path

LIFT_PARTITIONS = ["measurement_study_id"]
LIFT_KEYS = ["measurement_study_id", "mock_ip_address"]


def ensure_lift_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the ``lift_results`` table, partitioned by study, if it does not exist."""
    sinks.create_table(spark, table, LIFT_RESULTS, location, LIFT_PARTITIONS)


def set_aside(df: DataFrame, folder: str) -> None:
    """Append rows that cannot be used to a quarantine folder."""
    df.write.mode("append").parquet(folder)


def run_lift_results_for_study(study_campaigns, survey_responses, impression_logs, study_id: int,
                               processed_at, table: str, quarantine: str) -> None:
    """Append one study's ``lift_results`` run to ``table``.

    Raises ``StudyNotFound`` before writing anything when the study has no
    dimension row.  Answers and impressions of the study with invalid time
    text are set aside under ``quarantine``; the append is a single write
    job, so a failed run appends nothing.
    """
    result = attribution.lift_results_for_study(
        study_campaigns, survey_responses, impression_logs, study_id, processed_at)
    ids = studies.study_campaign_ids(study_campaigns, study_id)
    sid = F.col("measurement_study_id") == F.lit(study_id)
    set_aside(responses.rejected_responses(survey_responses.where(sid)), f"{quarantine}/survey_responses")
    set_aside(impressions.rejected_impressions(impressions.study_impressions(impression_logs, ids)),
              f"{quarantine}/impression_logs")
    sinks.append(result, table)


def run_studies_in_turn(study_campaigns, survey_responses, impression_logs, first_run: dt.datetime,
                        table: str, location: str, quarantine: str) -> DataFrame:
    """Run every answered study by itself, a minute apart, adding to one lasting ``table``; returns one row per run.

    A study without a dimension row fails its run, which appends nothing, and the later runs go on.
    """
    spark = survey_responses.sparkSession
    ensure_lift_table(spark, table, location)
    study = F.col("measurement_study_id")
    answered = survey_responses.where(study.isNotNull()).select(study).distinct().orderBy(study).collect()
    runs = []
    for minute, (study_id,) in enumerate(answered):
        at = first_run + dt.timedelta(minutes=minute)
        try:
            run_lift_results_for_study(study_campaigns, survey_responses, impression_logs, study_id, at, table, quarantine)
            runs.append((study_id, at, "appended"))
        except studies.StudyNotFound:
            runs.append((study_id, at, "missing_study"))
    key = ["measurement_study_id", "processed_at"]
    added = sinks.read_table(spark, table, LIFT_RESULTS).groupBy(*key).agg(
        F.count(F.lit(1)).alias("appended_rows"), F.count_if("exposed").alias("exposed_rows"))
    done = spark.createDataFrame(runs, "measurement_study_id bigint, processed_at timestamp_ntz, status string")
    return done.join(added, key, "left").fillna(0, ["appended_rows", "exposed_rows"]).withColumn(
        "table_rows", F.sum("appended_rows").over(Window.orderBy("processed_at")))


STUDIES_IN_TURN_SQL = f"""{LIFT},
runs AS (SELECT measurement_study_id AS id, row_number() OVER (ORDER BY measurement_study_id) - 1 AS k
         FROM (SELECT DISTINCT measurement_study_id FROM survey_responses WHERE measurement_study_id IS NOT NULL)),
done AS (SELECT id, k, count(l.measurement_study_id) AS n, count(*) FILTER (WHERE l.exposed) AS e
         FROM runs LEFT JOIN lift l ON id = l.measurement_study_id GROUP BY ALL)
SELECT id AS measurement_study_id, {RUN_TIME} + to_minutes(k) AS processed_at,
       CASE WHEN id IN (SELECT study_id FROM chosen) THEN 'appended' ELSE 'missing_study' END AS status,
       CAST(n AS BIGINT) AS appended_rows, CAST(e AS BIGINT) AS exposed_rows,
       CAST(sum(n) OVER (ORDER BY k) AS BIGINT) AS table_rows FROM done"""


def run_lift_results_all_studies(study_campaigns, survey_responses, impression_logs, processed_at,
                                 table: str, root: str, quarantine: str) -> DataFrame:
    """Rebuild ``table`` with every study's rows; returns the studies missing from the dimension.

    Invalid time text is set aside; the all-studies result replaces the
    table atomically, so reruns leave exactly one copy.
    """
    result = attribution.lift_results_all_studies(study_campaigns, survey_responses, impression_logs, processed_at)
    set_aside(responses.rejected_responses(survey_responses), f"{quarantine}/survey_responses")
    set_aside(impressions.rejected_impressions(impression_logs.where(F.col("is_imp"))),
              f"{quarantine}/impression_logs")
    sinks.replace(result, table, root, LIFT_PARTITIONS)
    return studies.missing_studies(survey_responses, study_campaigns)


def load_input_tables(spark: SparkSession, data_dir: str, database: str, root: str) -> DataFrame:
    """Replace the three warehouse input tables from their raw files.

    Each table is checked against its declared schema and replaced whole
    (atomically), so a rerun or a restart leaves the same contents; a table
    whose file does not match fails while the others still load.
    """
    counts, failures = [], []
    for name in ["study_campaigns", "impression_logs", "survey_responses"]:
        try:
            n = sinks.load_table(spark, table_path(data_dir, name), INPUT_SCHEMAS[name],
                                 f"{database}.{name}", f"{root}/{name}")
            counts.append((name, n))
        except sinks.SchemaMismatch as e:
            failures.append(str(e))
    if failures:
        raise sinks.SchemaMismatch("; ".join(failures))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_study_dimension(study_setup: DataFrame, table: str, root: str) -> None:
    """Upsert freshly built study rows into the loaded dimension by study id.

    Every rebuilt study ends with exactly its new row (old duplicates gone);
    studies not in the configuration keep their rows.  The table is tiny, so
    it is rewritten whole and swapped in atomically.
    """
    fresh = studies.build_study_dimension(study_setup).select(*[f.name for f in STUDY_CAMPAIGNS.fields])
    sinks.merge_by_key(fresh, table, ["study_id"], root)


def validate_and_quarantine_impressions(impression_logs, study_campaigns, quarantine: str) -> DataFrame:
    set_aside(impressions.rejected_impressions(impression_logs), quarantine)
    return validate_impression_logs(impression_logs, study_campaigns)


def validate_and_quarantine_responses(survey_responses, study_campaigns, quarantine: str) -> DataFrame:
    set_aside(responses.rejected_responses(survey_responses), quarantine)
    return validate_survey_responses(survey_responses, study_campaigns)
