"""Compressing vectors: each is cut into parts, and a part is stored as the number of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds in whole numbers, so equal input gives equal codes on any cluster.
A round looks only where something can have changed.  A part whose entry stayed where it was keeps its stored
distance and compares it with the entries that moved; a part whose entry moved is compared with all of them.
Ties go to the lower number either way.

Vectors and their codes are written after each round, and a round moves nothing between tasks but sums for each entry.

Vectors that are NULL or hold NULL or non-finite components are left out.  Shorter vectors, and those whose length
the number of parts does not divide, are filled up with zeros.  Components beyond 8,192 in size count as 8,192, which
keeps every sum exact.  The first codebook takes the vectors with the smallest ids, NULL ids first; equal ids go
by their components.  With fewer vectors than entries there are fewer entries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.storage import written

SCALE = 4096
_LIMIT = 2 ** 25
_WIDE = 4096  # part rows compared with all entries at once


class Codebooks(NamedTuple):
    """``entries`` (part, entry, component) and which of them ``moved`` in the last round."""

    entries: np.ndarray
    moved: np.ndarray


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the components as whole numbers (``x``) of all vectors that can be compressed."""
    x = F.col("embedding")
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    size = F.lit(float(_LIMIT))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, size), -size)).cast("int"))
    return vectors.where(usable).select("vec_id", "label", whole.alias("x"))


def _matrix(column, width: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows of one matrix, with zeros after short ones."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype("i8")
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), "i8")
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each row, the lowest in a tie, and its squared distance."""
    best, distance = np.zeros(len(parts), "i8"), np.full(len(parts), np.iinfo("i8").max)
    for at in range(0, len(parts), _WIDE):
        rows = slice(at, at + _WIDE)
        every = ((parts[rows, None, :] - entries[None]) ** 2).sum(axis=2)
        best[rows] = every.argmin(axis=1)
        distance[rows] = every[np.arange(len(every)), best[rows]]
    return best, distance


def reassigned(parts: np.ndarray, code: np.ndarray, distance: np.ndarray, entries: np.ndarray,
               moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New entry and distance of one part of each vector, from those of the last round."""
    code, distance = code.copy(), distance.copy()
    lost = moved[code]
    code[lost], distance[lost] = _nearest(parts[lost], entries)
    if moved.any() and not lost.all():
        numbers = np.flatnonzero(moved)
        near, far = _nearest(parts[~lost], entries[moved])
        near = numbers[near]
        closer = (far < distance[~lost]) | (far == distance[~lost]) & (near < code[~lost])
        kept = np.flatnonzero(~lost)[closer]
        code[kept], distance[kept] = near[closer], far[closer]
    return code, distance


def _assigned(state: DataFrame, books: Codebooks) -> DataFrame:
    """``state`` with each part at its nearest entry; ``codes`` and ``distances`` are NULL before the first round."""
    shared = state.sparkSession.sparkContext.broadcast(books)
    n_parts, _, width = books.entries.shape

    def batch_of(batches):
        entries, moved = shared.value
        for batch in batches:
            x, first = _matrix(batch.column(2), n_parts * width), batch.column(3).null_count > 0
            if first:
                codes, distances = np.zeros((2, len(x), n_parts), "i8")
            else:
                codes, distances = (_matrix(batch.column(i), n_parts).copy() for i in (3, 4))
            for p in range(n_parts):
                codes[:, p], distances[:, p] = reassigned(
                    x[:, p * width: (p + 1) * width], codes[:, p], distances[:, p], entries[p],
                    np.ones_like(moved[p]) if first else moved[p])
            ends = pa.array(np.arange(len(x) + 1) * n_parts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype("i4"))),
                 pa.ListArray.from_arrays(ends, pa.array(distances.ravel()))], batch.schema.names)

    return state.mapInArrow(batch_of, state.schema)


def _updated(state: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry at the mean of its parts, rounded down; unused ones stay.  One row of sums comes from each task."""
    n_parts, n_entries, width = books.entries.shape

    def sums_of(batches):
        total = np.zeros((n_parts, n_entries, width + 1), "i8")
        for batch in batches:
            x, codes = _matrix(batch.column(0), n_parts * width), _matrix(batch.column(1), n_parts)
            for p in range(n_parts):
                np.add.at(total[p, :, :width], codes[:, p], x[:, p * width: (p + 1) * width])
                total[p, :, width] += np.bincount(codes[:, p], minlength=n_entries)
        used = np.argwhere(total[:, :, width])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0], pa.int32()), pa.array(used[:, 1], pa.int32()),
             pa.array(total[used[:, 0], used[:, 1]].tolist(), pa.list_(pa.int64()))], ["part", "entry", "sums"])

    sums = state.select("x", "codes").mapInArrow(sums_of, "part int, entry int, sums array<long>")
    totals = sums.groupBy("part", "entry").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums")).collect()
    entries = books.entries.copy()
    for part, entry, (*components, n) in totals:
        entries[part, entry] = [c // n for c in components]
    return Codebooks(entries, (entries != books.entries).any(axis=2))


def compressed(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors and the codebooks that they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  The result has ``vec_id``, ``label``, ``codes`` (one
    entry number for each part) and ``distances`` (squared, for each part, in units of 1/4096 squared); the codebooks
    are an array by part, entry and component.
    """
    whole = written(whole_vectors(vectors).withColumns({
        "codes": F.lit(None).cast("array<int>"), "distances": F.lit(None).cast("array<long>")}), "vectors")
    longest = whole.agg(F.max(F.size("x"))).first()[0] or 0
    width = -(-longest // n_parts)
    first = whole.orderBy("vec_id", "x").limit(n_entries).select("x").collect()
    entries = np.zeros((len(first), n_parts * width), "i8")
    for row, (x,) in zip(entries, first):
        row[: len(x)] = x
    entries = np.ascontiguousarray(entries.reshape(len(first), n_parts, width).swapaxes(0, 1))
    books = Codebooks(entries, np.ones(entries.shape[:2], bool))
    state = whole
    if first:
        for _ in range(rounds):
            state = written(_assigned(state, books), "codes")
            books = _updated(state, books)
        state = written(_assigned(state, books), "codes")
    return state.drop("x"), books.entries
