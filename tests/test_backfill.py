"""Late impressions carried through to the results."""

from liftlens import jobs
from liftlens.operators import attribution
from liftlens.plans import backfill, table_writes
from liftlens.session import run_dir
from liftlens.sources import sinks
from liftlens.sources.schemas import LIFT_RESULTS
from liftlens.sources.tables import Inputs
from liftlens.streaming import ingest
from sqlcheck import assert_same, rows_of_spark


def test_changed_rows_match_reference_sql(spark, sf01):
    assert_same(jobs.backfill_landed_impressions(spark, sf01), sf01, backfill.BACKFILL_LANDED_IMPRESSIONS_SQL)


def test_results_follow_the_larger_log_and_a_second_run_changes_nothing(spark, sf001):
    t = Inputs(spark, sf001)
    db, root, log_table = jobs._ingest(spark, sf001, "backfill-test")
    table = f"{db}.lift_results"
    table_writes.run_lift_results_all_studies(t.study_campaigns, t.survey_responses, t.impression_logs,
                                              "2026-02-01 00:00:00", table, f"{root}/lift_results", f"{root}/quarantine")
    landed = ingest.ingested_impressions(spark, log_table)

    def run(landed, at):
        return backfill.correct_lift_results(landed, t.impression_logs, t.study_campaigns, table, f"{db}.applied",
                                             f"{root}/applied", at)

    # a first part of the events, then all of them: only what is new is judged again
    first = run(landed.where("event_id < '8'"), "2026-02-02 00:00:00").count()
    second = run(landed, "2026-02-03 00:00:00").count()
    assert first and second
    assert run(landed, "2026-02-04 00:00:00").count() == 0
    found = sinks.read_table(spark, table, LIFT_RESULTS)
    log = t.impression_logs.unionByName(landed.select(t.impression_logs.columns))
    whole = attribution.lift_results_all_studies(t.study_campaigns, t.survey_responses, log, "2026-02-01 00:00:00")
    assert rows_of_spark(found.drop("processed_at")) == rows_of_spark(whole.drop("processed_at"))
    stamps = {str(r["processed_at"]): r["count"] for r in found.groupBy("processed_at").count().collect()}
    assert stamps["2026-02-03 00:00:00"] == second and stamps["2026-02-02 00:00:00"] <= first
