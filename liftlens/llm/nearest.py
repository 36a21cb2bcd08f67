"""Approximate nearest neighbours by inner product, with forests of hash prefixes.

Each tree gives every vector a string of 64 bits, the sides of random planes it lies on, and keeps
the strings in a sorted array.  Vectors that share a prefix are then neighbours in the array.  A query
descends to its longest matching prefixes and ascends in all trees together, one bit at a time, until
the shared prefixes hold enough candidates; these are compared exactly.

Vectors are indexed in shards of bounded size, each with a forest of its own, and queries come in blocks.
Every block meets every shard in a task of its own, and the best of all shards are merged, so recall does
not fall as the table grows.  A shard with few vectors is searched completely.

NULL, empty and zero vectors, vectors with a NULL or non-finite component and rows without an id take no
part.  Equal rows count once.  Vectors are compared with vectors of the same length only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from liftlens.llm.storage import written

SHARD_VECTORS = 50_000
BLOCK_QUERIES = 20_000
TREES = 32
CANDIDATES = 48_000  # over all trees, with repeats
_DEPTH = 24  # longer prefixes hold no more than single vectors


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def candidates(vectors: np.ndarray, queries: np.ndarray, seed: int = 0) -> np.ndarray:
    """Flags (queries, vectors) of the vectors that share a long enough prefix with a query in some tree."""
    random = np.random.default_rng(seed)
    centre = vectors.mean(axis=0)
    trees = []
    for _ in range(TREES):
        planes = random.standard_normal((vectors.shape[1], 64))
        keys, asked = (np.packbits((x - centre) @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)
                       for x in (vectors, queries))
        order = np.argsort(keys, kind="stable")
        trees.append((order, keys[order], asked))
    enough = np.zeros(len(queries), bool)
    chosen = np.zeros((len(queries), vectors.shape[0]), bool)
    for bits in range(_DEPTH, -1, -1):
        free = np.uint64((1 << (64 - bits)) - 1)
        rows = np.flatnonzero(~enough)
        ranges = [(order, np.searchsorted(keys, asked[rows] & ~free, "left"),
                   np.searchsorted(keys, asked[rows] | free, "right")) for order, keys, asked in trees]
        full = sum(b - a for _, a, b in ranges) >= min(CANDIDATES, TREES * len(vectors))
        for order, a, b in ranges:
            for i in np.flatnonzero(full):
                chosen[rows[i], order[a[i]: b[i]]] = True
        enough[rows[full]] = True
    return chosen


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Best ``k`` found for each query as arrays (query_id, vec_id, score)."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # of many equal vectors only the k + 1 smallest ids can be in a result, and only they are indexed
    same = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    by_vector = np.argsort(same, kind="stable")
    sizes = np.bincount(same)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = np.sort(by_vector[place <= k])
    ids, vectors = ids[kept], vectors[kept]
    longest = np.linalg.norm(vectors, axis=1).max(initial=0)
    out = []
    for at in range(0, len(queries), 512):
        asked, names = queries[at: at + 512], query_ids[at: at + 512]
        flags = candidates(vectors, asked) & (ids != names[:, None])
        near = np.where(flags, asked @ vectors.T, -np.inf)
        last = np.partition(near, -min(k, near.shape[1]), axis=1)[:, -min(k, near.shape[1])]
        # all that may tie with the last place, whose products can differ by rounding
        margin = 1e-12 * longest * np.linalg.norm(asked, axis=1)
        rows, found = np.nonzero(flags & (near >= (last - margin)[:, None]))
        score = np.einsum("id,id->i", vectors[found], asked[rows])
        order = np.lexsort((ids[found], -score, rows))
        rows, found, score = rows[order], found[order], score[order]
        best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        out.append((names[rows[best]], ids[found[best]], score[best]))
    return [np.concatenate(x) for x in zip(*out)]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the query rows.  A query is not its own result;
    ties go to the smaller id.
    """
    rows = written(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("length"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).distinct(), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = n // SHARD_VECTORS + 1, asked // BLOCK_QUERIES + 1
    number = F.xxhash64("vec_id")
    table = rows.select("vec_id", "embedding", "length", F.pmod(number, F.lit(shards)).alias("shard"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    queries = rows.where("asks").select("vec_id", "embedding", "length", F.pmod(number, F.lit(blocks)).alias("block"),
                                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))

    def search(indexed: pa.Table, asking: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if indexed.num_rows and asking.num_rows:
            size = indexed.column("length")[0].as_py()
            found = search_shard(indexed.column("vec_id").to_numpy(), _matrix(indexed.column("embedding"), size),
                                 asking.column("vec_id").to_numpy(), _matrix(asking.column("embedding"), size), k)
        return pa.table(dict(zip(["query_id", "vec_id", "score"], found)))

    cell = ["length", "shard", "block"]
    found = table.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
