"""Session settings and the shared working folder.

Jobs that write tables or run streams need a folder every executor can
reach.  They use a fresh subfolder of the folder named by the session's
``spark.checkpoint.dir``, which a cluster points at shared storage, or else of
the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, or one in its warehouse folder, which executors share as well."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/liftlens/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back, so that later steps start from there."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
