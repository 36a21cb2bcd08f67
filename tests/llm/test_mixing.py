import random

from pyspark.sql import functions as F

from liftlens.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in above}


def test_sources_reach_their_targets(spark, documents):
    rng = random.Random(17)
    names = rng.choices(["big", "mid", "small", "Zed", None, "é"], [50, 20, 1, 5, 5, 2], k=4000)
    docs = documents([(i, " ".join(["w"] * rng.randrange(30)), "en", s) for i, s in enumerate(names)])
    sizes = {}
    for r in docs.collect():
        sizes[r["source"]] = sizes.get(r["source"], 0) + len((r["text"] or "").split())
    rows = mixing.mix(docs).collect()
    assert len(rows) == 4000
    target = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - target[r["source"]]) < 1e-6 * r["target"]
        assert len(r["finish_times"]) <= 3
        taken[r["source"]] += r["size"] * len(r["finish_times"])
    assert all(abs(taken[s] - target[s]) <= 15 for s in sizes)
    again = mixing.mix(docs.repartition(7)).collect()
    plain = lambda found: sorted((r["doc_id"], tuple(r["finish_times"])) for r in found)
    assert plain(rows) == plain(again)


def test_mixed_rows_repeat_as_often_as_taken(documents, odd_texts):
    docs = documents([*[(i, t, "en", "a") for i, t in enumerate(odd_texts)], *[(99, "x y", "en", "b")] * 3, (None, "z", None, None)])
    docs = docs.withColumn("target", F.lit("mine")).withColumn("row", F.lit(1))
    taken = {}
    for r in mixing.mix(docs).collect():
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + len(r["finish_times"])
    rows = mixing.mixed(docs)
    assert rows.columns == docs.columns
    found = {r["doc_id"]: r["count"] for r in rows.groupBy("doc_id").count().collect()}
    assert found == {k: n for k, n in taken.items() if n}


def test_no_words_and_no_rows(documents):
    docs = documents([None, "", " "])
    assert {r["size"] for r in mixing.mix(docs).collect()} == {0}
    assert mixing.mix(docs.limit(0)).count() == mixing.mixed(docs.limit(0)).count() == 0


def test_sources_of_few_long_documents_come_near_their_targets(documents):
    rng = random.Random(23)
    docs = documents([(i, " ".join(["w"] * rng.choice([5, 40, 300, 2500])), "en", f"s{i % 25}") for i in range(200)]
                     + [(900, "w " * 4000, "en", "s999")])
    taken, target, sizes = {}, {}, {}
    for r, source in [(r, f"s{r['doc_id'] % 25}" if r["doc_id"] < 900 else "s999") for r in mixing.mix(docs).collect()]:
        assert len(r["finish_times"]) <= 3
        taken[source] = taken.get(source, 0) + r["size"] * len(r["finish_times"])
        target[source] = r["target"]
        sizes.setdefault(source, []).append(r["size"])
    assert all(taken.values())
    # within half of the smallest document that could be added, or 10 %
    assert all(abs(taken[s] - target[s]) <= max(0.1 * target[s], max(sizes[s]) / 2) for s in taken)
