"""Removing lines that many documents share, such as menus, footers and licence notes.

Lines are compared by two 64-bit hashes of their text without outer white space and with
A-Z in lower case.  The hashes are range-partitioned and sorted by document and position, so
that one pass over each partition sees a line's documents in order and its first occurrence.
A line's occurrences are first divided into PARTS by document; only the counts of the parts
are brought together, so a line that a third of all documents repeat is spread over many tasks.

The result is a bitmap for each document that loses lines, not a copy of its text: 64 flags in
each word, and only words with a dropped line are stored.  Rows with the same id and text are
one document and get the same bitmap.  NULL and empty texts have one empty line.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from liftlens.llm.storage import written

PARTS = 64
_WHITE = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line of at least ``min_chars`` characters as (doc_id, text_hash, part, line, h1, h2)."""
    keys = F.transform(lines_of(F.col("text")), lambda x: F.translate(
        F.btrim(x, F.lit(_WHITE)), ascii_uppercase, ascii_lowercase))
    hashes = F.transform(keys, lambda k: F.when(F.length(k) >= min_chars, F.struct(
        F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"))))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(hashes).alias("line", "h"))
            .where("h IS NOT NULL")
            .select("doc_id", "text_hash", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(PARTS)).alias("part"),
                    "line", "h.h1", "h.h2"))


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``keep`` for the documents that lose lines.

    Lines found in at least ``min_docs`` documents go everywhere, or with ``keep_first`` everywhere but at
    their first occurrence.  ``keep`` maps the number of a word to its flags: bit ``i`` of word ``w`` is set
    if line ``64 * w + i`` stays.  All lines of absent words stay.
    """
    lines = written(line_hashes(docs, min_chars), "line-hashes")
    key = ["h1", "h2", "part"]
    place = F.struct("doc_id", "text_hash", "line")
    in_order = Window.partitionBy(*key).orderBy("doc_id", "text_hash", "line")
    document = F.struct("doc_id", "text_hash")
    streamed = lines.repartitionByRange(*key).select(
        *key, F.when(F.row_number().over(in_order) == 1, place).alias("first"),
        (~F.coalesce(F.lag(document).over(in_order) == document, F.lit(False))).cast("long").alias("opens"))
    parts = streamed.groupBy(*key).agg(F.sum("opens").alias("n"), F.min("first").alias("first"))
    line = Window.partitionBy("h1", "h2")
    frequent = parts.select(*key, F.sum("n").over(line).alias("n"), F.min("first").over(line).alias("first"))
    frequent = written(frequent.where(F.col("n") >= min_docs).select(*key, "first"), "frequent-lines")
    dropped = lines.join(frequent, key)
    if keep_first:
        dropped = dropped.where(place != F.col("first"))
    flag = F.expr("shiftleft(1L, line % 64)")
    return (dropped.select("doc_id", "text_hash", F.expr("line div 64").cast("int").alias("word"), flag.alias("flag"))
            .repartition("doc_id", "text_hash")
            .groupBy("doc_id", "text_hash", "word").agg(F.bitwise_not(F.bit_or("flag")).alias("flags"))
            .groupBy("doc_id", "text_hash")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "flags"))).alias("keep")))


def deduplicated(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines`` before and ``n_dropped`` lines, and ``kept_text``, for every row of ``docs``."""
    marks = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "keep")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(marks, same, "left").select(
        "doc_id", "keep", lines_of(F.col("text")).alias("lines"))
    kept = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(F.expr(
        "filter(lines, (x, i) -> coalesce(shiftright(try_element_at(keep, cast(i div 64 AS int)), i % 64) & 1L, 1L) = 1L)"))
    return lines.select("doc_id", F.size("lines").cast("long").alias("n_lines"), kept.alias("kept"), "lines").select(
        "doc_id", "n_lines", (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"))
