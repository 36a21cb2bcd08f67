import random

import numpy as np
import pytest

from liftlens.llm import vector_codes

VECTOR = "vec_id long, embedding array<float>, label int, x string"


def plainly(rows, n_parts, n_entries, rounds):
    """The same rounds with every part compared with every entry each time."""
    kept = [(i, [int(np.floor(4096 * np.float64(np.float32(v)))) for v in x]) for i, x, *_ in rows
            if x is not None and all(v is not None and np.isfinite(v) for v in x)]
    width = len(kept[0][1]) // n_parts
    parts = {i: [x[p * width: (p + 1) * width] for p in range(n_parts)] for i, x in kept}
    books = [[parts[i][p] for i in sorted(parts)[:n_entries]] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        codes = {i: [nearest(x[p], books[p])[1] for p in range(n_parts)] for i, x in parts.items()}
        for p in range(n_parts):
            for e in range(len(books[p])):
                if own := [x[p] for i, x in parts.items() if codes[i][p] == e]:
                    books[p][e] = [sum(c) // len(own) for c in zip(*own)]
    return {i: [nearest(x[p], books[p]) for p in range(n_parts)] for i, x in parts.items()}, books


@pytest.mark.parametrize("scale", [1, 1 / 1024])
def test_rounds_give_what_full_comparisons_give(spark, scale):
    # at the small scale components are few whole numbers, so distances tie all the time
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) * scale for _ in range(8)], i % 3, "own column") for i in range(300)]
    rows += [(900 + i, rows[7][1], None, None) for i in range(40)]
    rows += [(-1, None, 1, ""), (-2, [0.5] * 7 + [None], 1, ""), (-3, [float("nan")] * 8, 1, ""), (-4, [float("inf")] * 8, 1, "")]
    codes, books = vector_codes.compressed(spark.createDataFrame(rows, VECTOR).repartition(5), n_parts=4, n_entries=16)
    expected, expected_books = plainly(rows, 4, 16, 6)
    found = {r["vec_id"]: list(zip(r["distances"], r["codes"])) for r in codes.collect()}
    assert found == expected and books.tolist() == expected_books


def test_few_odd_and_no_vectors(spark):
    rows = [(None, [1.0, 2.0, 3.0], 1, ""), (None, [1.0], 1, ""), (5, [], 1, ""), (5, [1e30, -1e30, 0.0], 1, "")]
    vectors = spark.createDataFrame(rows, VECTOR)
    codes, books = vector_codes.compressed(vectors, n_parts=2)
    assert books.shape == (2, 4, 2)
    assert all(r["distances"] == [0, 0] for r in codes.collect()) and codes.count() == 4
    codes, books = vector_codes.compressed(vectors.limit(0))
    assert codes.count() == 0 and books.size == 0
