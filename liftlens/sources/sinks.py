"""Writing result tables: append, write-if-empty, atomic replace, merge and CSV export.

Tables are catalog tables over Parquet folders.  Each write mode is one
Spark write job, which either commits all of its files or none, so a failed
run leaves the target as it was.

* :func:`append` adds a run's rows; reruns add a second copy.
* :func:`write_if_empty` refuses a target that already holds rows.
* :func:`replace` writes a new version folder and then repoints the table at
  it in one catalog operation: readers see the old or the new rows, never a
  mix, and a stop part-way leaves the old version current.
* :func:`merge_by_key` upserts by key.  ``lift_results`` is partitioned by
  study, so a merge reads and rewrites only the partitions of the studies it
  touches (dynamic partition overwrite); the merged rows are written to
  the shared working folder first, so the rewrite never reads the files it
  replaces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftlens.operators.joins import broadcast_if_small, null_safe_keys
from liftlens.session import stored


class TargetNotEmpty(RuntimeError):
    """Raised when a write-if-empty target already holds rows."""


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, table: str, schema: StructType, location: str,
                 partition_by: list[str] | None = None) -> None:
    """Register ``table`` over ``location`` if it is not registered yet.

    The folders under the location define the partitions, not the catalog, so that a change of
    location is all it takes to replace a table.
    """
    if spark.catalog.tableExists(table):
        return
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    listed = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(listed)
    spark.conf.set(listed, "false")
    try:
        spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet{parts} LOCATION '{location}'")
    finally:
        spark.conf.set(listed, before)


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Current rows of ``table`` in the declared column order."""
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def append(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing catalog table (by column name)."""
    spark = df.sparkSession
    cols = [c.name for c in spark.catalog.listColumns(table)]
    df.select(*cols).write.insertInto(table)


def is_empty(spark: SparkSession, table: str) -> bool:
    if not spark.catalog.tableExists(table):
        return True
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table).isEmpty()


def write_if_empty(df: DataFrame, table: str) -> None:
    """Append only when ``table`` is absent or has no rows; otherwise raise.

    The emptiness check and the write are two steps, so this assumes a
    single writer per table.
    """
    spark = df.sparkSession
    if not is_empty(spark, table):
        raise TargetNotEmpty(f"{table} already holds rows; write refused")
    append(df, table)


def replace(df: DataFrame, table: str, root: str, partition_by: list[str] | None = None) -> str:
    """Replace the whole contents of ``table`` atomically; returns the new version folder.

    The rows are written to a fresh folder under ``root``; only after that
    write commits is the table repointed to it.  Earlier version folders are
    left in place for readers still holding them.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        create_table(spark, table, df.schema, version, partition_by)
    return version


def merge_by_key(updates: DataFrame, table: str, keys: list[str], root: str | None = None) -> None:
    """Upsert ``updates`` into ``table`` by ``keys`` (NULL matches NULL).

    Matched rows are replaced, new keys inserted, other rows kept.  Only the
    table partitions that ``updates`` touch are read and rewritten.  Merging
    the same rows again leaves the table unchanged.  An unpartitioned table
    is rewritten whole through :func:`replace` under ``root``.
    """
    spark = updates.sparkSession
    parts = _partition_columns(spark, table)
    cols = [c.name for c in spark.catalog.listColumns(table)]
    updates = updates.select(*cols)
    spark.sql(f"REFRESH TABLE {table}")
    current = spark.table(table)
    if parts:
        touched = broadcast_if_small(updates.select(*parts).distinct())
        current = current.join(touched, null_safe_keys(current, touched, parts), "left_semi")
    kept = current.join(updates, null_safe_keys(current, updates, keys), "left_anti")
    merged = stored(kept.unionByName(updates), "merged")
    if not parts:
        if root is None:
            raise ValueError("merging into an unpartitioned table needs a root folder for the new version")
        replace(merged.select(*cols), table, root)
        return
    replace_partitions(merged, table)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows for; others stay.

    ``df`` must not read the files it replaces.
    """
    spark = df.sparkSession
    cols = [c.name for c in spark.catalog.listColumns(table)]
    conf = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*cols).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", conf)
    spark.sql(f"REFRESH TABLE {table}")


CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def export_csv(df: DataFrame, path: str, rows: int | None = 500) -> None:
    """Write up to ``rows`` rows as one CSV file with a header line.

    NULL is an empty field, an empty string is written quoted, times as
    ``yyyy-MM-dd HH:mm:ss``.  The preview is bounded, so gathering it into a
    single file is cheap.
    """
    out = df.limit(rows) if rows is not None else df
    (out.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", CSV_TIME_FORMAT)
     .option("timestampFormat", CSV_TIME_FORMAT).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # nullValue unset: an unquoted empty field is NULL, a quoted "" stays an empty string
    return (spark.read.schema(schema).option("header", True).option("nullValue", None).option("emptyValue", "")
            .option("timestampNTZFormat", CSV_TIME_FORMAT).option("timestampFormat", CSV_TIME_FORMAT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True).option("mode", "FAILFAST").csv(path))


class SchemaMismatch(ValueError):
    """Raised when a source file's columns or types differ from the declared schema."""


def load_table(spark: SparkSession, source: str, schema: StructType, table: str, root: str) -> int:
    """Replace ``table`` with the rows of Parquet ``source``; returns the rows written.

    The file's own schema is checked against the declared one (names, order
    and types) before anything is written.  The rows written are counted from
    the new version's Parquet footers, which needs no pass over the data.
    """
    found = spark.read.parquet(source).schema
    want = [(f.name, f.dataType) for f in schema.fields]
    got = [(f.name, f.dataType) for f in found.fields]
    if got != want:
        raise SchemaMismatch(f"{source}: columns {got} differ from declared {want}")
    version = replace(spark.read.schema(schema).parquet(source), table, root)
    return spark.read.schema(schema).parquet(version).count()
