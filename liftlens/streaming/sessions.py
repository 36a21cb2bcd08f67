"""Viewing sessions kept current from the landed impression stream.

A session is a run of ads at one address with gaps of at most half an hour.  It stays open while an ad may still
arrive that belongs to it, and is then moved to the table of closed sessions and out of the state.  How late an ad
may come is judged by its own time of receipt, not by what the stream happened to read before it, so the
sessions are the same in whatever order files are read.  Spark's own session windows drop rows by the latest time
seen, which a file read out of turn would move too far.

The state is two tables of changes: each batch appends the sessions that it changed, with its number, and a row
without impressions for each session that is gone.  A batch reads only what earlier batches wrote, so one that is
repeated after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from liftlens.functions.timetext import ntz_micros, parse_log_time, utc_wall_clock
from liftlens.operators.events import earliest_delivery, valid_events
from liftlens.operators.windows import HOUR_MICROS, sessionize
from liftlens.session import stored
from liftlens.sources import sinks
from liftlens.streaming.common import latest_changes, run_available

KEYS = ["mock_ip_address", "session_start"]
SESSION = StructType([
    StructField("mock_ip_address", StringType()), StructField("session_start", TimestampNTZType()),
    StructField("session_end", TimestampNTZType()), StructField("impressions", LongType()),
    StructField("campaigns", ArrayType(LongType())), StructField("ad_cost", LongType()), StructField("batch_id", LongType())])
COUNTED = StructType([StructField("event_id", StringType()), StructField("batch_id", LongType()),
                      StructField("event_day", DateType())])
CLOCK = StructType([StructField("micros", LongType()), StructField("batch_id", LongType())])
GAP_MICROS = HOUR_MICROS // 2
LATENESS_HOURS = 72
COMPACT_EVERY = 50  # batches


def _sessions_of(events: DataFrame) -> DataFrame:
    """Sessions of a batch's events by themselves; a busy address is spread over tasks by the hour."""
    return sessionize(events, "mock_ip_address", "imp_dt", GAP_MICROS).groupBy(*KEYS).agg(
        F.max("imp_dt").alias("session_end"), F.count(F.lit(1)).alias("impressions"),
        F.sort_array(F.collect_set("ad_campaign_id")).alias("campaigns"), F.sum("ad_cost").alias("ad_cost"))


def _united(sessions: DataFrame) -> DataFrame:
    """Sessions that overlap or lie close enough become one.  An address has few of them a day."""
    order = Window.partitionBy("mock_ip_address").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (ntz_micros("session_start") - ntz_micros(before) > GAP_MICROS)
    numbered = sessions.withColumn("number", F.sum(F.when(opens, 1).otherwise(0)).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("mock_ip_address", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("impressions").alias("impressions"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("campaigns")))).alias("campaigns"),
        F.sum("ad_cost").alias("ad_cost")).drop("number")


class LiveSessions:
    """The state and results of one stream, in tables of ``database`` under ``root``."""

    def __init__(self, database: str, root: str, lateness_hours: int = LATENESS_HOURS):
        self.root, self.lateness = root, lateness_hours * HOUR_MICROS
        self.open, self.closed, self.counted, self.clock, self.late = [
            f"{database}.{name}" for name in ("open_sessions", "closed_sessions", "counted_events", "session_clock", "late_events")]

    def _create(self, spark: SparkSession) -> None:
        late = StructType([f for f in COUNTED.fields if f.name != "event_day"])
        for table, schema, parts in ((self.open, SESSION, None), (self.closed, SESSION, None), (self.clock, CLOCK, None),
                                     (self.late, late, None), (self.counted, COUNTED, ["event_day"])):
            sinks.create_table(spark, table, schema, f"{self.root}/{table.split('.')[-1]}", parts)

    def _sessions(self, spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
        rows = sinks.read_table(spark, table, SESSION)
        rows = rows if before is None else rows.where(F.col("batch_id") < before)
        return latest_changes(rows, KEYS).where("impressions > 0")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take one batch of landed events into the sessions."""
        spark = batch.sparkSession
        self._create(spark)
        if batch_id and batch_id % COMPACT_EVERY == 0:
            sinks.replace(self._sessions(spark, self.open, batch_id), self.open, f"{self.root}/open_sessions-compacted")
        number = F.lit(batch_id).cast("long").alias("batch_id")
        clock = sinks.read_table(spark, self.clock, CLOCK).where(F.col("batch_id") < batch_id).agg(F.max("micros")).first()[0]
        shown = stored(earliest_delivery(valid_events(batch)).where("is_imp").withColumns({
            "imp_dt": parse_log_time("date_time"), "received": ntz_micros(utc_wall_clock("received_at"))}).withColumn(
            "event_day", F.to_date("imp_dt")), "session-events")
        on_time = F.col("received") - ntz_micros("imp_dt") <= self.lateness
        earlier = sinks.read_table(spark, self.counted, COUNTED).where(F.col("batch_id") < batch_id)
        events = stored(shown.where(on_time).join(earlier, ["event_id", "event_day"], "left_anti"), "session-events")
        now = batch.agg(F.max(ntz_micros(utc_wall_clock("received_at")))).first()[0]
        now = max(filter(lambda t: t is not None, [now, clock]), default=None)
        if now is None:  # nothing has landed yet
            return

        held = stored(self._sessions(spark, self.open, batch_id).drop("batch_id"), "open-sessions")
        reopened = self._reopened(spark, events, clock, batch_id)
        addresses = events.select("mock_ip_address").distinct()
        changed = _united(held.join(addresses, "mock_ip_address", "left_semi").unionByName(_sessions_of(events)).unionByName(reopened))
        after = stored(changed.withColumn("changed", F.lit(True)).unionByName(
            held.join(addresses, "mock_ip_address", "left_anti").withColumn("changed", F.lit(False))).withColumn(
            "closes", ntz_micros("session_end") + GAP_MICROS < now - self.lateness), "sessions")

        def write(table: str, rows: DataFrame, was: DataFrame, still: DataFrame) -> None:
            gone = was.join(still.select(*KEYS), KEYS, "left_anti").withColumn("impressions", F.lit(0).cast("long"))
            sinks.append(rows.select(*held.columns, number).unionByName(gone.select(*held.columns, number)), table)

        write(self.closed, after.where("closes"), reopened, after.where("closes"))
        write(self.open, after.where("changed AND NOT closes"), held, after.where("NOT closes"))
        sinks.append(shown.where(~on_time).select("event_id", number), self.late)
        sinks.append(events.select("event_id", number, "event_day"), self.counted)
        sinks.append(spark.range(1).select(F.lit(now).cast("long").alias("micros"), number), self.clock)

    def _reopened(self, spark: SparkSession, events: DataFrame, clock: int | None, batch_id: int) -> DataFrame:
        """Closed sessions that events belong to after all, because files were not read in the order of receipt."""
        closed = self._sessions(spark, self.closed, batch_id).drop("batch_id")
        old = events.where(ntz_micros("imp_dt") < F.lit(clock) - self.lateness).select("mock_ip_address", "imp_dt").distinct()
        if clock is None or old.isEmpty():
            return closed.limit(0)
        at = ntz_micros("imp_dt")
        near = (at >= ntz_micros("session_start") - GAP_MICROS) & (at <= ntz_micros("session_end") + GAP_MICROS)
        touched = closed.join(old, "mock_ip_address").where(near).select(*KEYS).distinct()
        return stored(closed.join(touched, KEYS, "left_semi"), "reopened-sessions")

    def run(self, events: DataFrame) -> None:
        """Take in everything that has landed since the last run."""
        run_available(events.writeStream.foreachBatch(self.process), f"{self.root}/_checkpoints/sessions")

    def sessions(self, spark: SparkSession) -> DataFrame:
        """All sessions so far, closed and open."""
        return self._sessions(spark, self.closed).unionByName(self._sessions(spark, self.open)).select(
            *KEYS, "session_end", "impressions", F.size("campaigns").cast("long").alias("campaigns"), "ad_cost")
