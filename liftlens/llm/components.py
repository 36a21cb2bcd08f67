"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node of ``edges`` (``a``, ``b``: long).

    Every node points at a smaller or equal one.  A round lets each node, and the node it points at,
    adopt the smallest grandparent among its neighbours, then shortens all paths by half; the number of
    rounds grows with the logarithm of the longest chain.  Each round is written to shared storage.
    No edges give no rows.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")), "edges")
    parents = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("parent")), "parents")
    total = _total(parents)
    while total is not None:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        grand = written(parents.join(up, "parent").select("node", "parent", "grand"), "grandparents")
        near = both.join(grand, F.col("b") == F.col("node")).groupBy("a").agg(F.min("grand").alias("low"))
        seen = grand.join(near, F.col("node") == F.col("a"))
        moves = seen.select(F.explode(F.array(
            F.struct("node", F.least("grand", "low").alias("parent")),
            F.struct(F.col("parent").alias("node"), F.least("grand", "low").alias("parent")))).alias("m")).select("m.*")
        parents = written(moves.groupBy("node").agg(F.min("parent").alias("parent")), "parents")
        before, total = total, _total(parents)
        if total == before:  # parents only ever fall, so an equal sum means that none moved
            break
    return parents.select("node", F.col("parent").alias("component"))


def _total(parents: DataFrame):
    return parents.agg(F.sum(F.col("parent").cast("decimal(38,0)"))).first()[0]
