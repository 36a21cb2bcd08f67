"""Runnable jobs: one function per report or table-writing job, taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Parameters take
their documented defaults (study 3, run time 2026-02-01 00:00:00); the
library functions they call accept any value.  Jobs that write tables use a
fresh folder under the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from liftlens.operators import attribution, events, impressions, responses, studies
from liftlens.plans import (
    backfill, configuration, core, delivery, experiments, exposure_windows, inference, lift_reports, matching, models, over_time,
    paths, quality, reach, table_writes,
)
from liftlens.session import run_dir, stored
from liftlens.sources import sinks
from liftlens.sources.schemas import LIFT_RESULTS, STUDY_CAMPAIGNS
from liftlens.sources.streams import read_stream
from liftlens.sources.tables import Inputs
from liftlens.streaming import attribution as stream_attribution
from liftlens.streaming import delivery as stream_delivery
from liftlens.streaming import ingest
from liftlens.streaming import responses as stream_responses
from liftlens.streaming import sessions as stream_sessions

log = logging.getLogger(__name__)

STUDY = core.DEFAULT_STUDY
RUN_TIME = "2026-02-01 00:00:00"


def _t(spark, data_dir) -> Inputs:
    return Inputs(spark, data_dir)


def study_campaign_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.study_campaign_lookup(_t(spark, data_dir).study_campaigns, STUDY)


def missing_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return studies.missing_studies(t.survey_responses, t.study_campaigns)


def ranked_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.ranked_responses(_t(spark, data_dir).survey_responses, STUDY)


def first_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.first_responses(_t(spark, data_dir).survey_responses)


def study_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    ids = studies.study_campaign_ids(t.study_campaigns, STUDY)
    return impressions.study_impressions(t.impression_logs, ids)


def impression_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return impressions.impression_stats(t.impression_logs, t.study_campaigns, STUDY)


def study_campaign_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return core.study_campaign_bridge(t.study_campaigns, t.impression_logs)


def campaign_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.campaign_catalog(_t(spark, data_dir).study_campaigns)


def enriched_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return responses.enriched_responses(t.survey_responses, t.study_campaigns)


def enriched_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return impressions.enriched_impressions(t.impression_logs, t.study_campaigns)


def reached_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return impressions.reached_audience(_t(spark, data_dir).impression_logs)


def exposure_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return impressions.exposure_timelines(_t(spark, data_dir).impression_logs)


def build_study_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.build_study_dimension(_t(spark, data_dir).study_setup)


def study_campaign_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return configuration.study_campaign_periods(t.study_setup, t.impression_logs)


def dimension_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.dimension_integrity_report(_t(spark, data_dir).study_campaigns)


def lift_results_all(spark: SparkSession, data_dir: str, processed_at=RUN_TIME) -> DataFrame:
    """All-studies ``lift_results`` at the given run time (not written)."""
    t = _t(spark, data_dir)
    return attribution.lift_results_all_studies(
        t.study_campaigns, t.survey_responses, t.impression_logs, processed_at)


def lift_results_study(spark: SparkSession, data_dir: str, study_id: int = STUDY,
                       processed_at=RUN_TIME) -> DataFrame:
    """One study's ``lift_results`` at the given run time (not written)."""
    t = _t(spark, data_dir)
    return attribution.lift_results_for_study(
        t.study_campaigns, t.survey_responses, t.impression_logs, study_id, processed_at)


# ------------------------------------------------------------ shared inputs

def _lift(t: Inputs, processed_at=RUN_TIME, completed_only: bool = False) -> DataFrame:
    return attribution.lift_results_all_studies(
        t.study_campaigns, t.survey_responses, t.impression_logs, processed_at, completed_only)


def _qual(t: Inputs) -> DataFrame:
    return impressions.qualifying_impressions(t.impression_logs, t.study_campaigns)


def _stats(t: Inputs) -> DataFrame:
    return impressions.roll_up_by_viewer(_qual(t))


# ------------------------------------------------------------ lift reports

def positive_response_rate(spark, data_dir):
    return lift_reports.positive_response_rate(_lift(_t(spark, data_dir)))


def ad_exposure(spark, data_dir):
    return lift_reports.ad_exposure(_lift(_t(spark, data_dir)))


def brand_lift(spark, data_dir):
    return lift_reports.brand_lift(_lift(_t(spark, data_dir)))


def study_lift_summary(spark, data_dir):
    t = _t(spark, data_dir)
    return lift_reports.study_lift_summary(_lift(t), t.study_campaigns)


def lift_by_frequency_bucket(spark, data_dir):
    return lift_reports.lift_by_frequency_bucket(_lift(_t(spark, data_dir)))


def lift_by_recency(spark, data_dir):
    return lift_reports.lift_by_recency(_lift(_t(spark, data_dir)))


def study_lift_by_daypart(spark, data_dir):
    return lift_reports.study_lift_by_daypart(_lift(_t(spark, data_dir)))


def response_distribution(spark, data_dir):
    return lift_reports.response_distribution(_lift(_t(spark, data_dir)))


def cross_study_exposure(spark, data_dir):
    return lift_reports.cross_study_exposure(_lift(_t(spark, data_dir)))


def study_lift_trend(spark, data_dir):
    return lift_reports.study_lift_trend(_lift(_t(spark, data_dir)))


def lift_rollup_study_week(spark, data_dir):
    return lift_reports.lift_rollup_study_week(_lift(_t(spark, data_dir)))


def cost_per_lifted_respondent(spark, data_dir):
    t = _t(spark, data_dir)
    return lift_reports.cost_per_lifted_respondent(_lift(t), t.impression_logs, t.study_campaigns)


def control_reached_later(spark, data_dir):
    t = _t(spark, data_dir)
    return lift_reports.control_reached_later(_lift(t), _stats(t))


def study_sample_coverage(spark, data_dir):
    t = _t(spark, data_dir)
    return lift_reports.study_sample_coverage(_lift(t), _stats(t))


def approx_response_latency_quantiles(spark, data_dir):
    return lift_reports.approx_response_latency_quantiles(_lift(_t(spark, data_dir)))


def time_to_answer_curve(spark, data_dir):
    t = _t(spark, data_dir)
    return over_time.time_to_answer_curve(stored(_lift(t), "lift"), _stats(t))


# ------------------------------------------------------------ inference

def sequential_lift_monitor(spark, data_dir):
    return over_time.sequential_lift_monitor(_lift(_t(spark, data_dir)))


def lift_significance(spark, data_dir):
    return inference.lift_significance(_lift(_t(spark, data_dir)))


def lift_confidence_interval(spark, data_dir):
    return inference.lift_confidence_interval(_lift(_t(spark, data_dir)))


def bayesian_lift_probability(spark, data_dir):
    return inference.bayesian_lift_probability(_lift(_t(spark, data_dir)))


def bootstrap_lift_interval(spark, data_dir):
    return inference.bootstrap_lift_interval(_lift(_t(spark, data_dir)))


# ------------------------------------------------------------ exposure at answer time

def pre_response_exposure(spark, data_dir):
    t = _t(spark, data_dir)
    return exposure_windows.pre_response_exposure(_lift(t), _qual(t))


def respondent_campaign_exposure(spark, data_dir):
    t = _t(spark, data_dir)
    return exposure_windows.respondent_campaign_exposure(_lift(t), _qual(t))


def brand_lift_by_campaign(spark, data_dir):
    t = _t(spark, data_dir)
    return exposure_windows.brand_lift_by_campaign(_lift(t), _qual(t), studies.campaign_bridge(t.study_campaigns))


def multi_touch_attribution(spark, data_dir):
    t = _t(spark, data_dir)
    return exposure_windows.multi_touch_attribution(_lift(t), _qual(t), studies.campaign_bridge(t.study_campaigns))


def removal_effect_attribution(spark, data_dir):
    t = _t(spark, data_dir)
    return paths.removal_effect_attribution(_lift(t), _qual(t), studies.campaign_bridge(t.study_campaigns))


def frequent_campaign_sequences(spark, data_dir):
    return paths.frequent_campaign_sequences(_t(spark, data_dir).impression_logs)


def _with_other_ads(spark, data_dir):
    t = _t(spark, data_dir)
    return stored(matching.with_other_ads(_lift(t), studies.campaign_bridge(t.study_campaigns), t.impression_logs), "respondents")


def matched_control_group(spark, data_dir):
    return matching.matched_control_group(_with_other_ads(spark, data_dir))


def matched_lift(spark, data_dir):
    respondents = _with_other_ads(spark, data_dir)
    return matching.matched_lift(respondents, matching.matched_control_group(respondents))


def frequency_capped_lift(spark, data_dir):
    t = _t(spark, data_dir)
    return exposure_windows.frequency_capped_lift(_lift(t), _qual(t))


def holdout_assignment(spark, data_dir):
    t = _t(spark, data_dir)
    return experiments.holdout_assignment(t.impression_logs, studies.campaign_bridge(t.study_campaigns))


def lift_by_campaign_count(spark, data_dir):
    t = _t(spark, data_dir)
    lift = _lift(t)
    return exposure_windows.lift_by_campaign_count(
        lift, exposure_windows.respondent_campaign_exposure(lift, _qual(t)))


def attribution_window_lift(spark, data_dir):
    t = _t(spark, data_dir)
    return exposure_windows.attribution_window_lift(_lift(t), _qual(t))


def completed_view_lift(spark, data_dir):
    return exposure_windows.completed_view_lift(_lift(_t(spark, data_dir), completed_only=True))


def post_response_impressions(spark, data_dir):
    t = _t(spark, data_dir)
    return exposure_windows.post_response_impressions(_lift(t), _qual(t))


# ------------------------------------------------------------ delivery and reach

def ad_funnel(spark, data_dir):
    return delivery.ad_funnel(_t(spark, data_dir).impression_logs)


def daily_campaign_delivery(spark, data_dir):
    return delivery.daily_campaign_delivery(_t(spark, data_dir).impression_logs)


def campaign_spend_pacing(spark, data_dir):
    return delivery.campaign_spend_pacing(_t(spark, data_dir).impression_logs)


def campaign_reach_frequency(spark, data_dir):
    return delivery.campaign_reach_frequency(_t(spark, data_dir).impression_logs)


def approx_campaign_reach(spark, data_dir):
    return delivery.approx_campaign_reach(_t(spark, data_dir).impression_logs)


def approx_daily_reach(spark, data_dir):
    return delivery.approx_daily_reach(_t(spark, data_dir).impression_logs)


def cumulative_campaign_reach(spark, data_dir):
    return delivery.cumulative_campaign_reach(_t(spark, data_dir).impression_logs)


def rolling_campaign_reach(spark, data_dir, table: str | None = None):
    """Store reach summaries of the days that ``table`` lacks and answer all ranges from it; by default a new table."""
    db, root = _workspace(spark, "rolling-reach")
    table = table or f"{db}.daily_reach"
    reach.add_daily_reach(_t(spark, data_dir).impression_logs, table, f"{root}/daily_reach")
    return reach.rolling_campaign_reach(spark, table)


def frequency_distribution(spark, data_dir):
    return delivery.frequency_distribution(_stats(_t(spark, data_dir)))


def approx_frequency_quantiles(spark, data_dir):
    return delivery.approx_frequency_quantiles(_stats(_t(spark, data_dir)))


def campaign_overlap(spark, data_dir):
    t = _t(spark, data_dir)
    return delivery.campaign_overlap(t.impression_logs, studies.chosen_study_rows(t.study_campaigns))


def campaign_incremental_reach(spark, data_dir):
    t = _t(spark, data_dir)
    return delivery.campaign_incremental_reach(t.impression_logs, studies.chosen_study_rows(t.study_campaigns))


def top_ips_by_impressions(spark, data_dir):
    return delivery.top_ips_by_impressions(_t(spark, data_dir).impression_logs)


def viewing_sessions(spark, data_dir):
    return delivery.viewing_sessions(_t(spark, data_dir).impression_logs)


def orphan_campaign_impressions(spark, data_dir):
    t = _t(spark, data_dir)
    return delivery.orphan_campaign_impressions(t.impression_logs, t.study_campaigns)


def daily_study_responses(spark, data_dir):
    return delivery.daily_study_responses(_t(spark, data_dir).survey_responses)


def respondent_repeat_rate(spark, data_dir):
    return delivery.respondent_repeat_rate(_t(spark, data_dir).survey_responses)


# ------------------------------------------------------------ data quality

def duplicate_impression_rows(spark, data_dir):
    return quality.duplicate_impression_rows(_t(spark, data_dir).impression_logs)


def campaign_name_conflicts(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.campaign_name_conflicts(t.impression_logs, t.study_campaigns)


def answer_label_mismatches(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.answer_label_mismatches(t.survey_responses, t.study_campaigns)


def ip_case_variants(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.ip_case_variants(t.impression_logs, t.survey_responses)


def shared_address_screens(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.shared_address_screens(t.impression_logs, _lift(t))


def quarantine_impression_events(spark, data_dir):
    return events.quarantined_events(_t(spark, data_dir).impression_events)


# ------------------------------------------------------------ tables and sinks

def _workspace(spark: SparkSession, label: str):
    """A fresh database and folder for one run of a table-writing job."""
    root = run_dir(spark, label)
    db = "liftlens_" + root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/warehouse'")
    return db, root


def _lift_table(spark, db, root):
    table = f"{db}.lift_results"
    table_writes.ensure_lift_table(spark, table, f"{root}/lift_results")
    return table


def lift_results_for_study(spark, data_dir, study_id: int = STUDY, processed_at=RUN_TIME, table: str | None = None):
    """Append one study's run to ``table``, created if absent, and return all its rows; by default to a new table."""
    t = _t(spark, data_dir)
    db, root = _workspace(spark, "lift-results-for-study")
    table = table or f"{db}.lift_results"
    table_writes.ensure_lift_table(spark, table, f"{root}/lift_results")
    table_writes.run_lift_results_for_study(t.study_campaigns, t.survey_responses, t.impression_logs, study_id,
                                            processed_at, table, f"{root}/quarantine")
    return sinks.read_table(spark, table, LIFT_RESULTS)


def lift_results_all_studies(spark, data_dir, processed_at=RUN_TIME, table: str | None = None):
    """Replace the rows of ``table``, created if absent, by every study's run; by default in a new table."""
    t = _t(spark, data_dir)
    db, root = _workspace(spark, "lift-results-all-studies")
    table = table or f"{db}.lift_results"
    missing = table_writes.run_lift_results_all_studies(
        t.study_campaigns, t.survey_responses, t.impression_logs, processed_at, table,
        f"{root}/lift_results", f"{root}/quarantine")
    missing.write.parquet(f"{root}/missing_studies")
    return sinks.read_table(spark, table, LIFT_RESULTS)


def scheduled_study_runs(spark, data_dir, first_run=RUN_TIME, table: str | None = None):
    """Run each answered study by itself, as an orchestrator would, into one lasting table; one row per run."""
    t = _t(spark, data_dir)
    db, root = _workspace(spark, "scheduled-runs")
    return table_writes.run_studies_in_turn(
        t.study_campaigns, t.survey_responses, t.impression_logs, dt.datetime.fromisoformat(first_run),
        table or f"{db}.lift_results", f"{root}/lift_results", f"{root}/quarantine")


def append_lift_results_rerun(spark, data_dir):
    t = _t(spark, data_dir)
    db, root = _workspace(spark, "append-rerun")
    table = _lift_table(spark, db, root)
    for study_id, at in [(3, "2026-02-01 00:00:00"), (1, "2026-02-01 01:00:00"), (3, "2026-02-01 02:00:00")]:
        table_writes.run_lift_results_for_study(t.study_campaigns, t.survey_responses, t.impression_logs,
                                             study_id, at, table, f"{root}/quarantine")
    return sinks.read_table(spark, table, LIFT_RESULTS)


def rebuild_lift_results(spark, data_dir):
    t = _t(spark, data_dir)
    db, root = _workspace(spark, "rebuild")
    table = f"{db}.lift_results"
    table_writes.run_lift_results_all_studies(t.study_campaigns, t.survey_responses, t.impression_logs, RUN_TIME,
                                           table, f"{root}/lift_results", f"{root}/quarantine")
    return sinks.read_table(spark, table, LIFT_RESULTS)


def upsert_lift_results(spark, data_dir):
    t = _t(spark, data_dir)
    db, root = _workspace(spark, "upsert")
    table = f"{db}.lift_results"
    table_writes.run_lift_results_all_studies(t.study_campaigns, t.survey_responses, t.impression_logs,
                                           "2026-02-01 00:00:00", table, f"{root}/lift_results",
                                           f"{root}/quarantine")
    update = attribution.lift_results_for_study(t.study_campaigns, t.survey_responses, t.impression_logs,
                                                STUDY, "2026-02-02 00:00:00")
    sinks.merge_by_key(update, table, table_writes.LIFT_KEYS)
    return sinks.read_table(spark, table, LIFT_RESULTS)


def write_lift_results_if_empty(spark, data_dir):
    t = _t(spark, data_dir)
    db, root = _workspace(spark, "if-empty")
    table = _lift_table(spark, db, root)
    for study_id, at in [(3, "2026-02-01 00:00:00"), (1, "2026-02-01 01:00:00")]:
        run = attribution.lift_results_for_study(t.study_campaigns, t.survey_responses, t.impression_logs,
                                                 study_id, at)
        try:
            sinks.write_if_empty(run, table)
        except sinks.TargetNotEmpty as refused:
            log.warning("write refused: %s", refused)
    return sinks.read_table(spark, table, LIFT_RESULTS)


def preview_lift_results_csv(spark, data_dir):
    t = _t(spark, data_dir)
    db, root = _workspace(spark, "preview-csv")
    table = f"{db}.lift_results"
    table_writes.run_lift_results_all_studies(t.study_campaigns, t.survey_responses, t.impression_logs, RUN_TIME,
                                           table, f"{root}/lift_results", f"{root}/quarantine")
    sinks.export_csv(sinks.read_table(spark, table, LIFT_RESULTS), f"{root}/preview_csv", 500)
    return sinks.read_csv(spark, f"{root}/preview_csv", LIFT_RESULTS)


def load_input_tables(spark, data_dir):
    db, root = _workspace(spark, "load-inputs")
    return table_writes.load_input_tables(spark, data_dir, db, f"{root}/inputs")


def refresh_study_dimension(spark, data_dir):
    t = _t(spark, data_dir)
    db, root = _workspace(spark, "refresh-dimension")
    table = f"{db}.study_campaigns"
    sinks.replace(t.study_campaigns, table, f"{root}/study_campaigns")
    table_writes.refresh_study_dimension(t.study_setup, table, f"{root}/study_campaigns")
    return sinks.read_table(spark, table, STUDY_CAMPAIGNS)


def validate_impression_logs(spark, data_dir):
    t = _t(spark, data_dir)
    _, root = _workspace(spark, "validate-impressions")
    return table_writes.validate_and_quarantine_impressions(t.impression_logs, t.study_campaigns,
                                                         f"{root}/quarantine/impression_logs")


def validate_survey_responses(spark, data_dir):
    t = _t(spark, data_dir)
    _, root = _workspace(spark, "validate-responses")
    return table_writes.validate_and_quarantine_responses(t.survey_responses, t.study_campaigns,
                                                       f"{root}/quarantine/survey_responses")


# ------------------------------------------------------------ streaming

def _ingest(spark, data_dir, label):
    db, root = _workspace(spark, label)
    log_table = f"{db}.impression_log"
    stream = read_stream(spark, data_dir, "impression_events")
    ingest.ingest_impression_stream(stream, log_table, f"{root}/impression_log", f"{db}.event_quarantine",
                                    f"{root}/event_quarantine", f"{root}/_checkpoints/ingest")
    return db, root, log_table


def ingest_impression_stream(spark, data_dir):
    _, _, log_table = _ingest(spark, data_dir, "ingest")
    return ingest.ingested_impressions(spark, log_table)


def backfill_landed_impressions(spark, data_dir, processed_at="2026-02-02 00:00:00"):
    """Build ``lift_results`` from the log alone, then correct it by the impressions that landed since."""
    t = _t(spark, data_dir)
    db, root, log_table = _ingest(spark, data_dir, "backfill")
    table = f"{db}.lift_results"
    table_writes.run_lift_results_all_studies(t.study_campaigns, t.survey_responses, t.impression_logs, RUN_TIME,
                                              table, f"{root}/lift_results", f"{root}/quarantine")
    return backfill.correct_lift_results(ingest.ingested_impressions(spark, log_table), t.impression_logs, t.study_campaigns,
                                         table, f"{db}.applied_events", f"{root}/applied_events", processed_at)


def hourly_delivery_stream(spark, data_dir):
    db, root, log_table = _ingest(spark, data_dir, "hourly-delivery")
    ingested = spark.readStream.schema(ingest.INGESTED_SCHEMA).parquet(f"{root}/impression_log")
    table = f"{db}.hourly_delivery"
    stream_delivery.run_hourly_delivery(ingested, log_table, table, f"{root}/hourly_delivery",
                                        f"{root}/_checkpoints/hourly")
    return stream_delivery.read_hourly_delivery(spark, table)


def live_viewing_sessions(spark, data_dir):
    db, root = _workspace(spark, "live-sessions")
    live = stream_sessions.LiveSessions(db, root)
    live.run(read_stream(spark, data_dir, "impression_events"))
    return live.sessions(spark)


def late_arrival_report(spark, data_dir):
    ingested = events.earliest_delivery(events.valid_events(_t(spark, data_dir).impression_events))
    return delivery.late_arrival_report(ingested)


def streaming_first_responses(spark, data_dir):
    db, root = _workspace(spark, "stream-first-responses")
    table = f"{db}.first_responses"
    stream_responses.run_first_responses(read_stream(spark, data_dir, "survey_responses"), table,
                                         f"{root}/first_responses", f"{root}/_checkpoints/first")
    return stream_responses.read_first_responses(spark, table)


def streaming_study_response_counts(spark, data_dir):
    db, root = _workspace(spark, "stream-response-counts")
    table = f"{db}.respondent_counts"
    stream_responses.run_response_counts(read_stream(spark, data_dir, "survey_responses"), table,
                                         f"{root}/respondent_counts", f"{root}/_checkpoints/counts")
    return stream_responses.study_response_counts(spark, table)


def continuous_lift_attribution(spark, data_dir):
    db, root = _workspace(spark, "continuous-attribution")
    stream_attribution.run_continuous_attribution(
        read_stream(spark, data_dir, "survey_responses"), read_stream(spark, data_dir, "impression_logs"),
        _t(spark, data_dir).study_campaigns, root, db)
    return stream_attribution.current_attribution(spark, db)


# ------------------------------------------------------------ models

def positive_response_model(spark, data_dir):
    """Train, save and apply the positive-answer model; one score per training row."""
    t = _t(spark, data_dir)
    _, root = _workspace(spark, "positive-response-model")
    features = stored(models.respondent_features(_lift(t), _qual(t)), "features")
    model, train = models.train_positive_response_model(features)
    model.write().overwrite().save(f"{root}/model")
    return models.score_respondents(model, train)


def exposure_propensity_lift(spark, data_dir):
    t = _t(spark, data_dir)
    features = stored(models.propensity_features(_lift(t), t.impression_logs, _qual(t)), "features")
    return models.exposure_propensity_lift(features)


def viewer_segments(spark, data_dir):
    features = stored(models.viewer_features(_t(spark, data_dir).impression_logs), "features")
    return models.viewer_segments(features)
