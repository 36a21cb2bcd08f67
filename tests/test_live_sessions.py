"""Live sessions against sessions of the whole table, whatever order files are read in."""

import pytest
from pyspark.sql import functions as F

from liftlens import jobs
from liftlens.plans.delivery import LIVE_VIEWING_SESSIONS_SQL
from liftlens.sources.schemas import IMPRESSION_EVENTS
from liftlens.sources.tables import Inputs
from liftlens.streaming.sessions import LiveSessions
from sqlcheck import assert_same


def test_sessions_match_reference_sql(spark, sf01):
    assert_same(jobs.live_viewing_sessions(spark, sf01), sf01, LIVE_VIEWING_SESSIONS_SQL)


@pytest.mark.parametrize("order", ["received_at", "received_at DESC", "crc32(cast(delivery_id AS string))"])
def test_files_in_any_order_and_a_restart_give_the_same(spark, sf001, tmp_path, order):
    events = Inputs(spark, sf001).impression_events
    parts = events.withColumn("part", F.expr(f"ntile(5) OVER (ORDER BY {order})")).cache()
    db, root = jobs._workspace(spark, "live-sessions-test")
    folder = tmp_path / "events"
    for first, last in ((1, 3), (4, 5)):  # the stream stops after three files and goes on later
        for part in range(first, last + 1):
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(folder))
        stream = spark.readStream.schema(IMPRESSION_EVENTS).option("maxFilesPerTrigger", 1).parquet(str(folder))
        LiveSessions(db, root).run(stream)
    live = LiveSessions(db, root)
    assert_same(live.sessions(spark), sf001, LIVE_VIEWING_SESSIONS_SQL)
    assert live._sessions(spark, live.closed).count() > 0
    parts.unpersist()
