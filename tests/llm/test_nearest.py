import numpy as np
from pyspark.sql import functions as F

from liftlens.llm import nearest

VECTOR = "vec_id long, embedding array<float>"


def clustered(n, size, seed):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((50, size))
    return (centres[rng.integers(50, size=n)] + 0.4 * rng.standard_normal((n, size))).astype(np.float32)


def exact(vectors, ids, query, k):
    scores = vectors.astype(float) @ vectors[query].astype(float)
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def test_recall_against_all_pairs(spark):
    vectors, ids = clustered(3000, 32, 1), np.arange(3000)
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], VECTOR)
    found = {}
    for r in nearest.nearest(rows, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for q, ranks in found.items():
        assert sorted(ranks) == list(range(1, 21))
        listed = [ranks[i] for i in sorted(ranks)]
        assert listed == sorted(listed, key=lambda x: (-x[1], x[0]))
        assert all(abs(s - vectors[v].astype(float) @ vectors[q].astype(float)) < 1e-9 for v, s in listed)
        hits += len({v for v, _ in listed} & {v for v, _ in exact(vectors, ids, q, 20)})
    assert hits / (20 * len(found)) >= 0.95


def test_prefix_forest_finds_most_of_a_large_shard():
    vectors = clustered(40_000, 32, 2).astype(float)
    ids = np.arange(len(vectors))
    asked = ids[::400]
    query, found, _ = nearest.search_shard(ids, vectors, asked, vectors[asked], 20)
    flags = nearest.candidates(vectors, vectors[asked])
    assert flags.mean() < 0.75  # it does not compare with everything
    hits = sum(len(set(found[query == q]) & {v for v, _ in exact(vectors, ids, q, 20)}) for q in asked)
    assert hits / (20 * len(asked)) >= 0.9


def test_ties_and_vectors_that_take_no_part(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(60, None), (61, [0.0, 0.0]), (62, [1.0, None]), (63, [float("nan"), 1.0]),
                                                   (64, [float("inf"), 1.0]), (None, [1.0, 0.0]), (65, []), (66, [1.0, 2.0, 3.0]), (0, [1.0, 0.0])]
    found = nearest.nearest(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 20 == 0).collect()
    ranked = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 20, 40)}
    assert ranked == {0: list(range(1, 21)), 20: list(range(20)), 40: list(range(20))}
    assert {r["query_id"] for r in found} == {0, 20, 40}
    empty = spark.createDataFrame([], VECTOR)
    assert nearest.nearest(empty, F.lit(True)).count() == 0


def test_ties_among_many_different_vectors(spark):
    # few different products, so that far more than 20 vectors tie for the last places
    signs = np.random.default_rng(6).choice([-1.0, 1.0], (1000, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(signs)], VECTOR)
    found = {}
    for r in nearest.nearest(rows, F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == {q: exact(signs, np.arange(1000), q, 20) for q in range(0, 1000, 20)}
