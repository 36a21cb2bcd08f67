import random
import re

from pyspark.sql import functions as F

from liftlens.llm import contamination


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_result(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at: at + size] == w[i: i + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return len(own), len(hit), sorted(found)


def test_matches_plain_search(spark, documents, odd_texts):
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choices(["aa", "B", "c1", "d", "é"], k=n))
    items = [(i, make(n)) for i, n in enumerate([4, 9, 4, 3, 12, 5, 1])] + [(2, "again and again"), (50, None), (51, " !? "), (None, "aa b")]
    items[-5] = (6, "unique")
    texts = [*odd_texts[:-1], *[make(n) for n in (3, 10, 80, 200)], "so UNIQUE, it is", items[4][1].replace(" ", " -- ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(texts)
    expected = {i: plain_result(t, [x for x in items if x[0] is not None], 4) for i, t in enumerate(texts)}
    found = contamination.contamination(docs, benchmark, window=4).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == expected
    assert all(sum(b - a for a, b in r["spans"]) == r["n_hit"] for r in found)
    assert any(n for _, n, _ in expected.values())
    wide = docs.withColumn("item_id", F.lit("x"))
    left = contamination.without_contaminated(wide, benchmark, window=4)
    assert left.schema == wide.schema
    assert sorted(r["doc_id"] for r in left.collect()) == [i for i, x in expected.items() if not x[1]]


def test_benchmark_in_several_blocks_finds_the_same(spark):
    items = [(i, f"item number {i} says something that no other text says {i}") for i in range(30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [t.encode() for _, t in items] + [b"item number", None]
    one, many = (contamination.finder(benchmark, 10, size) for size in (1 << 20, 300))
    assert len(one.blocks) == 1 < len(many.blocks)
    plain = lambda f: [(n, hit.tolist(), ids) for n, hit, ids in f.matches(texts)]
    assert plain(one) == plain(many) and [ids for *_, ids in plain(one)][:30] == [[i] for i in range(30)]


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contamination(documents(["some text"]), benchmark).first()["n_hit"] == 0
    assert contamination.contamination(documents(["x"]).limit(0), benchmark).count() == 0
