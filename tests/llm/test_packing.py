import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftlens.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_the_fullest_combination_is_found():
    rng = random.Random(5)
    for _ in range(300):
        items = [rng.randrange(1, 15) for _ in range(rng.randrange(9))]
        counts, room = {x: items.count(x) for x in items}, rng.randrange(25)
        best = max(s for n in range(len(items) + 1) for c in itertools.combinations(items, n) if (s := sum(c)) <= room)
        taken = packing.fullest(counts, room)
        assert sum(k * n for k, n in taken.items()) == best
        assert all(0 < n <= counts[k] for k, n in taken.items())


def test_a_plan_uses_every_piece_once_and_wastes_little():
    rng = random.Random(7)
    counts = {length: rng.randrange(1, 2000) for length in rng.sample(range(1, 4097), 900)} | {1: 10 ** 9, 4096: 5}
    combinations = packing.plan(counts, 4096)
    used = {}
    for times, taken in combinations:
        assert sum(k * n for k, n in taken.items()) <= 4096
        for k, n in taken.items():
            used[k] = used.get(k, 0) + times * n
    assert used == counts
    assert sum(t for t, _ in combinations) == -(-sum(k * n for k, n in counts.items()) // 4096)


def test_packed_pieces_are_the_documents(spark, sf001, documents, odd_texts):
    texts = [r["text"] for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()] + odd_texts
    docs = documents(texts).repartition(7).withColumn("shard", F.lit("given"))
    found = packing.packed(packing.pieces(docs, TOKENIZER, end_id=1, capacity=512), 512).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = {}, {}
    for r in found:
        by_doc.setdefault(r["doc_id"], []).append((r["piece"], r["start"], np.frombuffer(r["tokens"], "<u4").tolist()))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(by_doc[i]) == [(n, at, ids[at: at + 512]) for n, at in enumerate(range(0, len(ids), 512))]
    for places in by_sequence.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 512
    assert len(by_sequence) <= 1.01 * sum(r["length"] for r in found) / 512 + 1


def test_sequences_join_their_pieces(documents):
    docs = documents([None, "a b c", "a b c", "harbour " * 20, ""])
    packed = packing.packed(packing.pieces(docs, TOKENIZER, end_id=1, capacity=8), 8)
    rows = packing.sequences(packed).collect()
    assert all(len(r["tokens"]) == 4 * sum(r["pieces"]) <= 32 for r in rows)
    assert sum(sum(r["pieces"]) for r in rows) == 1 + 4 + 4 + 21 + 1 and len(rows) == 4
    assert packing.packed(packing.pieces(docs.limit(0), TOKENIZER, end_id=1, capacity=8), 8).count() == 0
