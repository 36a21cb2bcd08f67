"""Bucketed per-key ordering against a brute-force version."""

import datetime as dt
import random

from pyspark.sql import functions as F

from liftlens.operators.windows import ranked_within, sessionize

BASE = dt.datetime(2025, 12, 1)
TEN_MIN = 600_000_000


def _rows(seed, n=600):
    rng = random.Random(seed)
    keys = ["a", "b", None, "c"]
    out = []
    for i in range(n):
        k = rng.choice(keys)
        t = None if rng.random() < 0.05 else BASE + dt.timedelta(minutes=rng.choice([0, 7, 29, 30, 31, 45, 60, 61, 200, 1000]) * rng.randint(0, 3) + rng.randint(0, 5) * 30)
        out.append((k, t, rng.randint(0, 3), i))
    return out


def test_ranks_match_brute_force(spark):
    data = _rows(1)
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, v int, id int")
    got = {r.id: r.rank for r in ranked_within(df, "k", "t", [F.col("t").asc_nulls_first(), F.col("v"), F.col("id")],
                                                "rank", TEN_MIN).collect()}
    want = {}
    for k in {r[0] for r in data}:
        group = sorted((r for r in data if r[0] == k), key=lambda r: (r[1] is not None, r[1] or BASE, r[2], r[3]))
        want.update({r[3]: i + 1 for i, r in enumerate(group)})
    assert got == want


def test_sessions_match_brute_force(spark):
    data = [r for r in _rows(2) if r[1] is not None]
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, v int, id int")
    got = {r.id: r.session_start for r in sessionize(df, "k", "t", 30 * 60_000_000, TEN_MIN).collect()}
    want = {}
    for k in {r[0] for r in data}:
        group = sorted((r for r in data if r[0] == k), key=lambda r: r[1])
        start, prev = None, None
        for r in group:
            if prev is None or (r[1] - prev) > dt.timedelta(minutes=30):
                start = r[1]
            want[r[3]] = start
            prev = r[1]
    assert got == want
