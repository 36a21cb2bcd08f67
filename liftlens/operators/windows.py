"""Per-address ordered computations that stay balanced when one address is huge.

A window partitioned by address alone puts all of an address's rows in one
task; a shared gateway holding a large share of the log would then be
processed by a single executor.  These helpers partition by (address, time
bucket) instead, and carry what a bucket needs from earlier buckets (row
counts, the last time seen, the last session start) through a small
per-bucket summary, whose window per address is bounded by the time span of
the data, not by its rows.  The results are exact.

The summary is aggregated from the windowed rows, which are already
partitioned by (address, bucket), and joined back on keys that are never
NULL, so the join can reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from liftlens.functions.timetext import ntz_micros

# NULL times sort before every bucket
_NULL_BUCKET = -(2 ** 62)
HOUR_MICROS = 3_600_000_000
# partition keys: the key with NULL replaced, a NULL flag, and the bucket
_KEYS = ["_kc", "_kn", "_b"]


def time_bucket(ts, bucket_micros: int = HOUR_MICROS):
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts.isNull(), F.lit(_NULL_BUCKET)).otherwise(F.floor(ntz_micros(ts) / F.lit(bucket_micros)))


def _with_keys(df: DataFrame, key: str, ts: str, bucket_micros: int) -> DataFrame:
    """Add non-NULL partition keys: a NULL key becomes (default, true), others (key, false)."""
    dtype = df.schema[key].dataType
    if isinstance(dtype, StringType):
        default = F.lit("")
    elif isinstance(dtype, NumericType):
        default = F.lit(0).cast(dtype)
    else:
        raise TypeError(f"unsupported key type {dtype.simpleString()} for {key}")
    k = F.col(key)
    return df.select("*", F.coalesce(k, default).alias("_kc"), k.isNull().alias("_kn"),
                     time_bucket(ts, bucket_micros).alias("_b"))


def _per_key():
    return Window.partitionBy("_kc", "_kn").orderBy("_b")


def running_total_within(df: DataFrame, key: str, ts: str, order, value, total_col: str,
                         bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Sum of ``value`` up to each row in ``order`` (led by ``ts``, NULLs first) within each ``key``.

    Total = total inside the (key, bucket) partition + that of the key's earlier buckets.  NULL is one key.
    """
    upto = Window.partitionBy(*_KEYS).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = _with_keys(df, key, ts, bucket_micros).withColumn("_r", F.sum(value).over(upto))
    before = _per_key().rowsBetween(Window.unboundedPreceding, -1)
    summary = (inside.groupBy(*_KEYS).agg(F.sum(value).alias("_n"))
               .select(*_KEYS, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    return (inside.join(summary, _KEYS)
            .withColumn(total_col, F.col("_r") + F.col("_off"))
            .drop("_r", "_off", *_KEYS))


def ranked_within(df: DataFrame, key: str, ts: str, order, rank_col: str,
                  bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """``row_number`` over ``order`` (led by ``ts``, NULLs first) within each ``key`` (NULL one group)."""
    ranked = running_total_within(df, key, ts, order, F.lit(1), rank_col, bucket_micros)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def sessionize(df: DataFrame, key: str, ts: str, gap_micros: int, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``session_start``: a session is a maximal run with gaps of at most ``gap_micros``.

    ``ts`` must be non-NULL.  Starts after a row of the same bucket are found
    by the row window; whether a bucket's first row starts a session, and
    which start its rows inherit otherwise, come from the latest earlier
    bucket of the same key.
    """
    t = F.col(ts)
    per_bucket = Window.partitionBy(*_KEYS).orderBy(ts)
    # a RANGE frame includes rows with the same time, so ties all see a start at that time
    running = per_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    gap = ntz_micros(t) - ntz_micros(F.lag(t).over(per_bucket))
    rows = (_with_keys(df, key, ts, bucket_micros)
            .withColumn("_inner", F.when(gap > gap_micros, t))
            .withColumn("_inner_so_far", F.max("_inner").over(running)))
    buckets = rows.groupBy(*_KEYS).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                       F.max("_inner").alias("_last_inner"))
    prev_last = F.lag("_last").over(_per_key())
    first_starts = prev_last.isNull() | (ntz_micros("_first") - ntz_micros(prev_last) > gap_micros)
    buckets = buckets.withColumn("_opens", F.when(first_starts, F.col("_first")))
    earlier = _per_key().rowsBetween(Window.unboundedPreceding, -1)
    summary = buckets.select(
        *_KEYS,
        F.coalesce("_opens", F.last(F.coalesce("_last_inner", "_opens"), ignorenulls=True).over(earlier))
        .alias("_bucket_start"))
    return (rows.join(summary, _KEYS)
            .withColumn("session_start", F.coalesce("_inner_so_far", "_bucket_start"))
            .drop("_inner", "_inner_so_far", "_bucket_start", *_KEYS))
