"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits; a bit is set when it is set in over half of the
XXH64 hashes (seed 42) of the text's word shingles.  Two texts are linked when
their fingerprints differ in at most ``max_bits`` bits, and linked texts form
groups, also through others.

Links are found by lookup, never by comparing pairs.  The fingerprint is cut into
segments.  For each segment, every value within a small Hamming ball of it is
enumerated while the other segments stay as they are, and the fingerprint is listed
under each resulting key.  Fingerprints two bits apart meet at the key halfway
between them, whichever segments the bits fall in.  As the key covers all segments,
a bucket holds at most one fingerprint for each bit, however many texts resemble each
other, so no bucket has to be capped or split.  Equal texts share one fingerprint,
which is looked up once.

NULL and wordless texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from liftlens.llm.components import connected_components
from liftlens.llm.storage import written

SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
_CHUNK = 255 * 256  # shingles hashed at a time; a byte can count 255 rows


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at white space, shingles with repeats."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        part = words[at: at + _CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        # 64 bytes of 0 or 1 for each hash, added eight at a time as long as no byte can overflow
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view("<u8").reshape(-1, 8)
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def batch_of(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
            .mapInArrow(batch_of, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                  "text_hash long, fingerprint long"))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that connect all those within ``max_bits`` (0 to 2) bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    distinct = prints.select("fingerprint").distinct()
    if max_bits == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("false")
    bits = [F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long")
            for segment in range(SEGMENTS)
            for bit in range(segment * SEGMENT_BITS, (segment + 1) * SEGMENT_BITS)]
    if max_bits == 1:  # both ends of a one-bit link are listed under the value with that bit cleared
        table = distinct.select("fingerprint", F.explode(F.array(*bits)).alias("flip")).select(
            "fingerprint", "flip", F.col("fingerprint").bitwiseAND(F.bitwise_not("flip")).alias("key"))
    else:
        table = distinct.select("fingerprint", F.explode(F.array(F.lit(0).cast("long"), *bits)).alias("f")).select(
            "fingerprint", F.lit(0).alias("flip"), F.col("fingerprint").bitwiseXOR(F.col("f")).alias("key"))
    # each entry of a bucket is tied to the one before it; the complete distance is checked then
    bucket = Window.partitionBy("key", "flip").orderBy("fingerprint")
    tied = table.select(F.col("fingerprint").alias("a"), F.lag("fingerprint").over(bucket).alias("b"))
    return tied.where("b IS NOT NULL").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id``, ``kept``.

    ``component_id`` is the smallest doc_id of the row's group.  ``kept`` marks the rows of one text in each
    group, that of the smallest doc_id (on a tie the smaller text hash); NULL ids come last.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = prints.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    linked = connected_components(links(prints, max_bits))
    named = first.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    best = named.groupBy("component").agg(F.min("first").alias("best"))
    labels = written(named.join(best, "component").select(
        F.col("fingerprint").alias("print"), "best"), "near-duplicate-groups")
    return prints.join(labels, F.col("fingerprint") == F.col("print")).select(
        "doc_id", "text_hash", "fingerprint", F.col("best.doc_id").alias("component_id"),
        (rank == F.col("best")).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs``, all columns as they are, with one row left of each group of near duplicates."""
    kept = groups(docs, shingle_words, max_bits).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct()
    # a row travels in one column, so its own names can't clash with those used here
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
