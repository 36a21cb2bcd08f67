"""Mixing sources to target weights by weighted fair queueing.

Each source gets a share of the budget.  Its documents are shuffled by a hash, and each gets a
virtual finish time: the source's words up to and including it, divided by the source's target.
In order of that time all sources progress evenly, whatever their sizes; the mix is this order,
cut off at time 1, where every source has its target and together they have used up the budget.  A source smaller than its target starts over, as often as
its target asks for.  What a source then lacks is filled by the one document that fits best, so a source of few,
long documents comes near its target too, and none with a target is left out.

Sums along an order are made from the sums of many small stretches of it, so a source with a
third of all documents is spread over many tasks.  A NULL text has no words; NULL is a source
of its own.  Equal rows are taken one by one, like others.  Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from liftlens.llm.storage import written

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
STRETCH_DOCS = 2_000


def words_in(text: Column) -> Column:
    """Number of words, as runs of anything but white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, value: str, groups: list[str], stretch: str, order: list[str]) -> DataFrame:
    """Add ``total``: the sum of ``value`` up to and including each row, per group, by ``stretch`` then ``order``."""
    sums = rows.groupBy(*groups, stretch).agg(F.sum(value).alias("_sum"))
    along = Window.partitionBy(*groups).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*[F.col(c).alias(f"_{c}") for c in [*groups, stretch]],
                         F.coalesce(F.sum("_sum").over(along), F.lit(0)).alias("_before"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*groups, stretch]]
    inside = Window.partitionBy(*groups, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("total", F.sum(value).over(inside)).join(before, same)
            .withColumn("total", F.col("total") + F.col("_before"))
            .drop("_before", *[f"_{c}" for c in [*groups, stretch]]))


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``source_docs`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, NULL last, get the weights in turn and share the sum of all sizes.  No target
    is above ``max_repeats`` times its source's size; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = totals.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1))
    # Sources reach their limit in order of limit / weight.  The common level, words for each unit of weight, is
    # what the sources not yet at their limit would share.  It rises until the first source that stays below its
    # limit, whose share is the one that holds, and never rises again.
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levels = weighted.withColumn("share", share).withColumn(
        "level", F.max(F.when(F.col("share") * F.col("weight") <= limit, F.col("share"))).over(everything))
    return levels.select("source", "source_size", "source_docs",
                         F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row for each row of ``docs``: its ids, ``size``, ``source_size``, ``target`` and ``finish_times``.

    ``finish_times`` has the virtual finish time of each copy that the mix takes, at most ``max_repeats``.
    """
    sizes = written(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                                words_in(F.col("text")).alias("size")), "document-sizes")
    shares = written(targets(sizes, weights, max_repeats), "source-targets").withColumnRenamed("source", "_source")
    rows = sizes.join(F.broadcast(shares) if shares.count() <= 100_000 else shares,
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    place = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(1 << 40))
    rows = rows.withColumn("place", place).withColumn("stretch", F.floor(
        F.col("place") * F.ceil(F.col("source_docs") / STRETCH_DOCS) / F.lit(1 << 40)))
    queued = running_total(rows, "size", ["source"], "stretch", ["place", "doc_id", "text_hash"])
    # every copy that could be taken, with its finish time; a source without words costs nothing
    copies = queued.select("doc_id", "source", "text_hash", "size", "source_size", "target", F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: F.when(F.col("target") > 0, (
            k * F.col("source_size") + F.col("total")) / F.col("target")).otherwise(k + 1.0)).alias("times"))
    copies = written(copies.withColumn("row", F.monotonically_increasing_id()), "queued-documents")
    taken = copies.withColumn("finish_times", F.filter("times", lambda t: t <= 1))
    also = _best_fits(taken, max_repeats)
    also = F.broadcast(also) if also.count() <= 100_000 else also
    more = F.when(F.col("fits").isNotNull(), F.slice("times", F.size("finish_times") + 1, 1)).otherwise(F.array().cast("array<double>"))
    return taken.join(also, "row", "left").withColumn("finish_times", F.concat("finish_times", more)).drop("times", "row", "fits")


def _best_fits(taken: DataFrame, max_repeats: int) -> DataFrame:
    """``row`` of the document of each source that brings it nearest to its target with one more copy.

    Sources that are nearer without it have none, unless they would be left empty.
    """
    words = F.col("size") * F.size("finish_times")
    lacks = written(taken.groupBy("source").agg(F.sum(words).alias("has"), (F.first("target") - F.sum(words)).alias("lacks")).where(
        "lacks > 0").withColumnRenamed("source", "_source"), "source-gaps")
    free = taken.where((F.col("size") > 0) & (F.size("finish_times") < max_repeats)).join(
        F.broadcast(lacks) if lacks.count() <= 100_000 else lacks, F.col("source").eqNullSafe(F.col("_source")))
    left = F.abs(F.col("lacks") - F.col("size"))
    best = free.where((left < F.col("lacks")) | (F.col("has") == 0)).groupBy("source").agg(
        F.min(F.struct(left.alias("left"), F.element_at("times", 1).alias("time"), "doc_id", "text_hash", "row")).alias("best"))
    return written(best.select("best.row", F.lit(True).alias("fits")), "best-fits")


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows that the mix takes in its order, all columns as they are, repeated as often as they are taken."""
    equal = ["doc_id", "source", "text_hash"]
    nth = F.row_number().over(Window.partitionBy(*equal).orderBy(F.lit(0)))  # equal rows are told apart by number
    taken = mix(docs, seed).withColumn("nth", nth).where(F.size("finish_times") > 0).select(
        *[F.col(c).alias(f"_{c}") for c in [*equal, "nth"]], "finish_times")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*equal, "nth"]]
    return (rows.withColumn("nth", nth).join(taken, same)
            .select("row", F.explode("finish_times").alias("time")).orderBy("time").select("row.*"))
