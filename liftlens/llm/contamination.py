"""Benchmark decontamination with suffix arrays over the training texts.

Documents are processed in shards.  A shard's suffix array lists the places in its
texts in the order of the words that follow; only places whose next two words begin
some benchmark window can match and are listed.  A binary search for each benchmark
suffix gives the range of places that continue with the same words, and so every
verbatim occurrence and its location.  Overlapping occurrences join into the longest
matching stretches.

The benchmark is broadcast in blocks of bounded size, and each task goes through all
blocks, so that neither side has to fit into memory.  A NULL text has no words and a
NULL item id stands for no item; repeated items count once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16_000_000
SHARD_BYTES = 8_000_000
_PAIR_BITS = 22

# Words are runs of digits, letters a-z and characters beyond ASCII; A-Z count as a-z.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_PLAIN).split()


@dataclass
class Block:
    """Windows of some benchmark items: their words as codes, their lengths and the items that have them."""

    codes: dict[bytes, int]
    keys: np.ndarray  # (windows, longest) word codes, 0 past the end
    sizes: np.ndarray
    owners: list[np.ndarray]
    pairs: np.ndarray  # flags of the word pairs that begin a window


def block_of(items: list[tuple[int, bytes]], window: int) -> Block:
    codes: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[int]] = {}
    for item, text in items:
        coded = [codes.setdefault(w, len(codes) + 1) for w in words_of(text)]
        size = min(window, len(coded))
        for i in range(len(coded) - size + 1 if size else 0):
            owners.setdefault(tuple(coded[i: i + size]), set()).add(item)
    keys = np.zeros((len(owners), window), np.int64)
    for row, key in zip(keys, owners):
        row[: len(key)] = key
    pairs = np.zeros(1 << _PAIR_BITS, bool)
    sizes = np.array([len(k) for k in owners], np.int64)
    if len(keys):
        known = np.arange(len(codes) + 1)
        pairs[_pair(keys[sizes > 1, 0], keys[sizes > 1, 1] if window > 1 else 0)] = True
        for first in keys[sizes == 1, 0]:
            pairs[_pair(first, known)] = True
    return Block(codes, keys, sizes, [np.array(sorted(x), np.int64) for x in owners.values()], pairs)


def _pair(first, second):
    return (first * 0x9E3779B1 + second * 0x85EBCA6B) & ((1 << _PAIR_BITS) - 1)


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings that compare like the rows."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def occurrences(texts: list[list[bytes]], block: Block, window: int):
    """For every document of the shard the flags of its words inside a window, and its items."""
    ends = np.cumsum([len(t) + window for t in texts])  # zeros separate the texts, so no match spans two
    starts = ends - [len(t) + window for t in texts]
    codes = np.zeros(int(ends[-1]) + 1, np.int64)
    for at, t in zip(starts, texts):
        codes[at: at + len(t)] = np.fromiter((block.codes.get(w, 0) for w in t), np.int64, len(t))
    hit = np.zeros(len(codes) + 1, np.int64)
    places = np.nonzero((codes[:-1] > 0) & block.pairs[_pair(codes[:-1], codes[1:])])[0]
    found: list[set[int]] = [set() for _ in texts]
    if len(places) and len(block.keys):
        suffixes = _sortable(codes[places[:, None] + np.arange(window)])
        order = np.argsort(suffixes, kind="stable")
        places, suffixes = places[order], suffixes[order]
        first = np.searchsorted(suffixes, _sortable(block.keys), "left")
        beyond = np.where(np.arange(window) < block.sizes[:, None], block.keys, 0xFFFFFFFF)
        n = np.searchsorted(suffixes, _sortable(beyond), "right") - first
        which = np.repeat(np.arange(len(n)), n)
        at = places[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + block.sizes[which], -1)
        doc = np.searchsorted(ends, at, "right")
        for pair in np.unique(doc * len(n) + which):
            found[pair // len(n)].update(block.owners[pair % len(n)].tolist())
    inside = np.cumsum(hit) > 0
    return [inside[a: a + len(t)] for a, t in zip(starts, texts)], found


class Finder:
    """Matches texts with all blocks of a benchmark."""

    def __init__(self, blocks, window: int):
        self.blocks, self.window = blocks, window

    def matches(self, texts: list[bytes | None]):
        """For each text its number of words, the flags of words in a window, and its sorted items."""
        start = size = 0
        for i, t in enumerate(texts + [None]):
            if i > start and (i == len(texts) or size + len(t or b"") > SHARD_BYTES):
                yield from self._shard(texts[start:i])
                start, size = i, 0
            size += len(t or b"")

    def _shard(self, texts):
        split = [words_of(t) for t in texts]
        hits, items = [np.zeros(len(t), bool) for t in split], [set() for _ in split]
        for shared in self.blocks:
            inside, found = occurrences(split, shared.value, self.window)
            hits = [a | b for a, b in zip(hits, inside)]
            items = [a | b for a, b in zip(items, found)]
        for t, hit, ids in zip(split, hits, items):
            yield len(t), hit, sorted(ids)


def finder(benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> Finder:
    """Broadcast the items (``item_id``, ``text``) of ``benchmark`` in blocks of about ``block_bytes``."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        "item_id", F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    blocks = []
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        blocks.append(benchmark.sparkSession.sparkContext.broadcast(
            block_of([(r[0], bytes(r[1])) for r in rows], window)))
    return Finder(blocks, window)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    A word is hit if it lies in ``window`` consecutive words of an item, or in the whole of a shorter item.
    ``spans`` are the longest stretches of hit words as [first, end) word numbers.
    """
    search = finder(benchmark, window)

    def batch_of(batches):
        for batch in batches:
            n_words, n_hit, items, spans = [], [], [], []
            for n, hit, ids in search.matches(batch.column(1).to_pylist()):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
                n_words.append(n)
                n_hit.append(int(hit.sum()))
                items.append(ids)
                spans.append(edges.reshape(-1, 2).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(items, pa.list_(pa.int64())), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                ["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        batch_of, f"doc_id {kind}, n_words long, n_hit long, item_ids array<long>, spans array<array<long>>")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window with a benchmark item, all columns as they are."""
    search = finder(benchmark, window)

    def clean(batches):
        for batch in batches:
            texts = batch.column(docs_text).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([not hit.any() for _, hit, _ in search.matches(texts)], pa.bool_()))

    docs_text = docs.columns.index("text")
    return docs.mapInArrow(clean, docs.schema)
