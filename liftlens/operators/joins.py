"""Join helpers.

Dimension-derived frames (studies, their campaigns) are broadcast to avoid
shuffling the fact tables, but only after their size has been checked: a
frame above ``max_rows`` is joined with an ordinary shuffle join instead, so
a dimension that outgrows memory degrades to a slower plan, not a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bounds on a side that may be broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_BROADCAST_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and operators); no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                       max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is known to be small.

    First the optimizer's estimate is checked, which costs nothing and, for
    frames derived from a small file by filters, aggregation and explode, is
    an upper bound.  When the estimate is over ``max_bytes`` the rows are
    counted (at most ``max_rows + 1`` of them, one small job); above
    ``max_rows`` the frame is returned unmarked and joins shuffle instead.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_keys(left: DataFrame, right: DataFrame, keys):
    """Join condition equating ``keys`` with NULL matching NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def compute_once(df: DataFrame, name: str, expr) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    The optimizer inlines a projected expression into every filter and
    projection that refers to it, so an expensive value (a parsed JSON
    payload) used many times would be recomputed for each use.  Producing it
    from a one-element generator makes it an attribute that later operators
    read instead of recompute; the row count is unchanged.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
