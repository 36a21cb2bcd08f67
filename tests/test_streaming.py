"""Streaming jobs: final results after the streams are fully read."""

import json

import pytest

from liftlens import jobs
from liftlens.plans import core, delivery
from liftlens.sources.schemas import IMPRESSION_EVENTS
from liftlens.streaming import common, ingest
from liftlens.streaming import delivery as stream_delivery
from sqlcheck import assert_same

CONTINUOUS_SQL = core.CONTINUOUS_LIFT_ATTRIBUTION_SQL

CASES = [
    ("quarantine_impression_events", delivery.QUARANTINE_IMPRESSION_EVENTS_SQL),
    ("ingest_impression_stream", delivery.INGEST_IMPRESSION_STREAM_SQL),
    ("hourly_delivery_stream", delivery.HOURLY_DELIVERY_STREAM_SQL),
    ("late_arrival_report", delivery.LATE_ARRIVAL_REPORT_SQL),
    ("streaming_first_responses", core.FIRST_RESPONSES_SQL),
    ("streaming_study_response_counts", delivery.STREAMING_STUDY_RESPONSE_COUNTS_SQL),
    ("continuous_lift_attribution", CONTINUOUS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(jobs, name)(spark, sf01), sf01, sql)


def test_earlier_delivery_processed_later_wins_after_a_restart(spark):
    db, root = jobs._workspace(spark, "late-batch")
    log, hourly = f"{db}.log", f"{db}.hourly"
    event = json.dumps({"event_id": "e", "date_time": "12/01/2025 10:30:00", "mock_ip_address": "a", "is_imp": True})

    def land_and_run(delivery_id, received):
        (spark.sql(f"SELECT {delivery_id}L AS delivery_id, TIMESTAMP '2025-12-01 {received}' AS received_at, '{event}' AS payload")
         .write.mode("append").parquet(f"{root}/landed"))
        ingest.ingest_impression_stream(spark.readStream.schema(IMPRESSION_EVENTS).parquet(f"{root}/landed"), log,
                                        f"{root}/log", f"{db}.bad", f"{root}/bad", f"{root}/checkpoint-log")
        rows = spark.readStream.schema(ingest.INGESTED_SCHEMA).parquet(f"{root}/log")
        stream_delivery.run_hourly_delivery(rows, log, hourly, f"{root}/hourly", f"{root}/checkpoint-hourly")
        found = [r.received_at.hour for r in ingest.ingested_impressions(spark, log).collect()]
        return found, [r.impressions for r in stream_delivery.read_hourly_delivery(spark, hourly).collect()]

    assert land_and_run(2, "20:00:00") == ([20], [])
    assert land_and_run(1, "11:00:00") == ([11], [1])
    assert land_and_run(3, "12:00:00") == ([11], [1])


def test_changes_keep_the_latest_row_of_a_key(spark):
    db, root = jobs._workspace(spark, "changes")
    add = common.append_changes(f"{db}.t", f"{root}/t", ["k"], compact_every=3)
    for batch_id, rows in enumerate([[("a", 1), (None, 1)], [("a", 2)], [("b", 1)], [(None, 5)], [(None, 5)]]):
        add(spark.createDataFrame(rows, "k string, n int"), min(batch_id, 3))  # the last batch is a retry
    got = {(r.k, r.n) for r in common.current_rows(spark, f"{db}.t", ["k"]).collect()}
    assert got == {("a", 2), ("b", 1), (None, 5)}
