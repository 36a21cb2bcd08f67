"""Token ids of a corpus as Parquet files that can be read in parts.

Documents are range-partitioned by id and written in ascending order, one row each with the
list of token ids and small columns that describe it.  Ids are dictionary-encoded where that
is shorter.  Row groups have a set size and carry page indexes, so a reader that wants some
ids, or only the lengths, reads only those pages.

Tokenization runs in the tasks, some megabytes of text at a time.  White space, and punctuation after a letter, always
separate tokens for the tokenizers this is made for, so each different word is looked up once in a table of words seen
lately, and only new ones are encoded.

A NULL text counts as empty and gives only the end id.  Rows with equal ids are ordered by text.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from liftlens.llm.words import slices, split

ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_BYTES = 256 * 1024
CACHED_WORDS = 600_000
_MARK = "\x01"
_TOGETHER = 256  # new words that are encoded as one text
# Words of these letters alone are never split, and only their case is changed.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level tokenizers write each byte as a sign: itself if it is visible, else the next free one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = np.arange(256, dtype="<u2")
_BYTE_SIGNS[[b for b in range(256) if b not in _VISIBLE]] = np.arange(256, 512 - len(_VISIBLE))
_BYTE_SIGNS[32] = 32  # only between words


def _without_space_rules(definition: str) -> str:
    """The tokenizer without rules that only change one white space to another; words have none."""
    parts = json.loads(definition)
    steps = (parts.get("normalizer") or {}).get("normalizers", [])
    steps[:] = [x for x in steps if (x.get("pattern"), x.get("content")) != ({"Regex": "\\s+"}, " ")]
    return json.dumps(parts)


def _kinds(step: dict | None, inner: str) -> set[str]:
    """Kinds of a tokenizer's step or, if it is a sequence, of the steps in it."""
    step = step or {}
    return {x.get("type") for x in step.get(inner, [step])}


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins what white space separates."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(_without_space_rules(definition))
        parts = json.loads(definition)
        self.lower = "Lowercase" in _kinds(parts.get("normalizer"), "normalizers")
        self.by_letters = self.lower and "ByteLevel" in _kinds(parts.get("pre_tokenizer"), "pretokenizers")
        self.letters = Tokenizer(self.tokenizer.model)  # for words written in signs of bytes
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.special = [x["content"].lower().encode() for x in parts.get("added_tokens", [])]
        self.known: dict[bytes, bytes] = {}
        self.mark = self._alone(_MARK)

    def _alone(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: those of plain letters by the model alone, the others by all steps."""
        plain, others = [], []
        for word in words:
            letters = self.by_letters and (word.isalpha() or _LETTERS.fullmatch(word.decode("utf-8", "replace")))
            (plain if letters else others).append(word)
        self._learn_together(self.letters, plain, lambda text: _BYTE_SIGNS[
            np.frombuffer(text.lower().encode(), np.uint8)].tobytes().decode("utf-16-le"))
        self._learn_together(self.tokenizer, others, str)

    def _learn_together(self, tokenizer: Tokenizer, words: list[bytes], spelled) -> None:
        """Several words go in one text, with a mark between them at which their ids are told apart."""
        groups = [words[i: i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
        texts = [spelled(f" {_MARK} ".join(word.decode("utf-8", "replace") for word in group)) for group in groups]
        for group, found in zip(groups, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            marks = np.flatnonzero(ids == np.frombuffer(self.mark, "<u4")[0]).tolist()
            if len(self.mark) == 4 and len(marks) == len(group) - 1:
                ids, at = ids.tobytes(), 0
                for word, stop in zip(group, [*marks, len(ids) // 4]):
                    self.known[word] = ids[4 * at: 4 * stop]
                    at = stop + 1
            else:  # a word has the mark itself
                self.known |= {word: self._alone(word.decode("utf-8", "replace")) for word in group}

    def encode(self, texts: pa.BinaryArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one run, each text closed by ``end_id``, and where each text begins and the last ends."""
        # capitals would only make more words; special tokens are told apart by theirs
        words = split(texts, self.lower, self.special, punctuation=True)
        coded = words.values.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found = list(map(self.known.get, different))
        if None in found:
            self._learn([word for word, ids in zip(different, found) if ids is None])
            found = [self.known[word] if ids is None else ids for word, ids in zip(different, found)]
        ids = pa.array([*found, np.array([end_id], "<u4").tobytes()], pa.large_binary())
        ends = words.offsets.to_numpy()[1:]
        run = ids.take(pa.array(np.insert(coded.indices.to_numpy(), ends, len(different))))
        bounds = np.frombuffer(run.buffers()[1], np.int64)[np.append(0, ends + np.arange(1, len(ends) + 1))] // 4
        return np.frombuffer(run.buffers()[2], "<u4")[:bounds[-1]], bounds


@cache
def _encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(definition)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write ``doc_id``, ``shard``, ``shard_start``, ``n_tokens`` and ``tokens`` of every document to ``path``.

    ``end_id`` closes each document.  ``shard_start`` counts the ids before the document in its shard.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def batch_of(batches):
        encoder, before = _encoder(shared.value), 0
        for batch in slices(batches, 2):
            ids, ends = encoder.encode(batch.column(2), end_id)
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ends[:-1] + before), pa.array(np.diff(ends)), tokens],
                ["doc_id", "shard", "shard_start", "n_tokens", "tokens"])
            before += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").select(
        "doc_id", F.spark_partition_id().alias("shard"), F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    (ordered.mapInArrow(batch_of, f"doc_id {kind}, shard int, shard_start long, n_tokens long, tokens array<int>")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.dictionary.page.size", PAGE_BYTES).option("compression", "zstd").parquet(path))


def read_token_ids(spark, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids before each document in the whole corpus.

    The offsets are one row for each written file, few enough to broadcast.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("shard").alias("_shard"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), F.col("shard") == F.col("_shard")).select(
        "doc_id", (F.col("offset") + F.col("shard_start")).alias("start"), "n_tokens", "tokens")


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of each document's ids as little-endian 32-bit integers."""

    def batch_of(batches):
        for batch in batches:
            column = batch.column(3)
            ids = memoryview(np.ascontiguousarray(column.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            at = column.offsets.to_numpy()
            sums = [zlib.crc32(ids[4 * a: 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(batch_of, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
