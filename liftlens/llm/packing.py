"""Packing documents into training sequences of a fixed number of tokens, with as little padding as possible.

Documents are encoded and cut into pieces that fit a sequence.  Sequences are then planned by minimum bin
slack: each takes the longest piece left and, by dynamic programming over a bitset of reachable sums, the
fullest combination of other lengths beside it.  Pieces of equal length are interchangeable, so the plan needs
only how many there are of each length, a table no longer than a sequence, and one combination serves as many
sequences as its lengths last for.  Each piece finds its own place from its number among the pieces of its
length, so no piece is moved for the packing.

A NULL text counts as empty and gives only the end id.  Repeated rows and ids are packed as often as they come.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from liftlens.llm.token_files import WordEncoder
from liftlens.llm.words import slices
from liftlens.operators.joins import broadcast_if_small
from liftlens.session import run_dir

# Rows of three numbers that are broadcast at most; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


@cache
def _encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(definition)


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every document, cut into pieces of ``capacity`` ids; only the last one may be shorter.

    The rows are written and read back: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``tokens`` (little-endian unsigned 32-bit integers), ``shard`` and ``nth``, which numbers the pieces
    of equal length in each shard from 0.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def batch_of(batches):
        encoder, size = _encoder(shared.value), 4 * capacity
        seen = [0] * (capacity + 1)
        for batch in slices(batches, 2):
            of, number, tokens, nth = [], [], [], []
            ids, ends = encoder.encode(batch.column(2), end_id)
            ids, ends = ids.tobytes(), (4 * ends).tolist()
            for row, (start, stop) in enumerate(zip(ends, ends[1:])):
                for i, at in enumerate(range(start, stop, size)):
                    piece = ids[at: min(at + size, stop)]
                    of.append(row)
                    number.append(i)
                    tokens.append(piece)
                    nth.append(seen[len(piece) // 4])
                    seen[len(piece) // 4] += 1
            number, rows = np.array(number, "i4"), pa.array(of, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), pa.array(number), pa.array(number.astype("i8") * capacity),
                 pa.array([len(x) // 4 for x in tokens], pa.int64()), pa.array(tokens, pa.binary()),
                 batch.column(1).take(rows), pa.array(nth, pa.int64())],
                ["doc_id", "piece", "start", "length", "tokens", "shard", "nth"])

    kind, path = docs.schema["doc_id"].dataType.simpleString(), run_dir(spark, "pieces")
    (docs.select("doc_id", F.spark_partition_id().alias("shard"), F.col("text").cast("binary").alias("text"))
     .mapInArrow(batch_of, f"doc_id {kind}, piece int, start long, length long, tokens binary, shard int, nth long")
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best, with no more of a length than ``counts`` has.

    Bit s of ``sums`` says that the lengths so far can add up to s.  A length that n pieces have takes part as
    groups of 1, 2, 4, ... of them.  Long pieces come first, so that short ones are left for later gaps.
    """
    sums, within, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, group = min(counts[length], room // length), 1
        while left and not sums >> room:
            n = min(group, left)
            steps.append((length, n, sums))
            sums |= sums << n * length & within
            left, group = left - n, 2 * group
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, n, before in reversed(steps):
        if not before >> total & 1:
            total -= n * length
            taken[length] = taken.get(length, 0) + n
    return taken


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths, each with the number of sequences that it fills, for ``counts`` pieces of each length."""
    left, found = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        taken = fullest({k: n for k, n in rest.items() if n}, capacity - longest)
        taken[longest] = taken.get(longest, 0) + 1
        times = min(left[k] // n for k, n in taken.items())
        found.append((times, taken))
        for k, n in taken.items():
            left[k] -= times * n
            if not left[k]:
                del left[k]
    return found


def _places(combinations: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, rows of: first piece number, pieces in a sequence, first sequence, offset in a sequence."""
    places: dict[int, list] = {}
    used: dict[int, int] = {}
    first = 0
    for times, taken in combinations:
        offset = 0
        for length, n in sorted(taken.items(), reverse=True):
            places.setdefault(length, []).append((used.get(length, 0), n, first, offset))
            used[length] = used.get(length, 0) + times * n
            offset += n * length
        first += times
    return {k: np.array(v, "i8").T for k, v in places.items()}


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each is put in and its ``offset`` there, from 0 without gaps."""
    spark = pieces.sparkSession
    sizes = pieces.groupBy("shard", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = spark.sparkContext.broadcast(_places(plan(counts, capacity)))

    def batch_of(batches):
        for batch in batches:
            lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.empty_like(lengths), np.empty_like(lengths)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                places = shared.value[length]
                at = np.searchsorted(places[0], numbers[rows], "right") - 1
                before, n, first, start = places[:, at]
                sequence[rows], among = np.divmod(numbers[rows] - before, n)
                sequence[rows] += first
                offset[rows] = start + among * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "tokens"]
    numbered = pieces.join(broadcast_if_small(starts, max_bytes=0, max_rows=BROADCAST_ROWS), ["shard", "length"]).select(
        *kept, (F.col("before") + F.col("nth")).alias("number"))
    kinds = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return numbered.mapInArrow(batch_of, f"{kinds}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence: its ``tokens`` and the lengths of its ``pieces``, at which attention can be cut."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "tokens")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.aggregate("p.tokens", F.lit(b""), lambda a, b: F.concat(a, b)).alias("tokens"),
        F.col("p.length").alias("pieces"))
