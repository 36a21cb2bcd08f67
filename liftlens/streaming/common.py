"""Shared pieces of the streaming jobs: tables of changed keys and run helpers.

Streaming aggregations run in update mode: each micro-batch carries the new
absolute value of every key it changed.  Only these rows are appended, with
the number of their batch; readers take each key's row of the latest batch.
Writing absolute values makes a retried batch harmless, and the checkpoint
lets a stopped job resume where it left off.  A table belongs to one
checkpoint, whose batch numbers order its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftlens.sources import sinks

COMPACT_EVERY = 50  # batches


def append_changes(table: str, location: str, keys: list[str], compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function that adds each micro-batch's changed keys to ``table``.

    Every ``compact_every`` batches the outdated rows are left behind by replacing the table.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        sinks.create_table(spark, table, changes.schema, location)
        sinks.append(changes, table)
        if (batch_id + 1) % compact_every == 0:
            sinks.replace(_latest(spark, table, keys), table, f"{location}-compacted")

    return process


def latest_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key that the latest batch wrote."""
    values = [c for c in changes.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*[c if c in keys else F.col(f"latest.{c}").alias(c) for c in changes.columns])


def _latest(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    spark.sql(f"REFRESH TABLE {table}")
    return latest_changes(spark.table(table), keys)


def current_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The latest row of each key (NULL is a key like any other) of a table of changes."""
    return _latest(spark, table, keys).drop("batch_id")


def run_available(stream_writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_stream(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder (exactly once via the file sink log)."""
    return run_available(df.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)
