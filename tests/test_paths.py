"""Removal effects against chains solved by hand and by plain iteration."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from liftlens.plans import over_time, paths
from liftlens.sources.schemas import IMPRESSION_LOGS, LIFT_RESULTS

QUAL = "measurement_study_id long, mock_ip_address string, ad_campaign_id long, imp_dt timestamp_ntz, ad_completed boolean, ad_cost long"
START = dt.datetime(2025, 12, 1)


def tables(spark, respondents):
    """``respondents``: (study, positive answer, [(hour, campaign), ...]) each at an address of its own."""
    lift, ads = [], []
    for i, (study, positive, touches) in enumerate(respondents):
        first = START + dt.timedelta(hours=min(h for h, _ in touches)) if touches else None
        lift.append((study, f"ip{i}", START + dt.timedelta(hours=500), 4, "a", positive, "q", first, 1, 1, bool(touches), START))
        ads += [(study, f"ip{i}", c, START + dt.timedelta(hours=h), True, 1) for h, c in touches]
    return spark.createDataFrame(lift, LIFT_RESULTS), spark.createDataFrame(ads, QUAL)


def plainly(respondents, study, campaigns):
    steps = {}
    for s, positive, touches in respondents:
        if s == study and positive is not None and touches:
            path = ["start", *[c for _, c in sorted(set(touches))], positive]
            for a, b in zip(path, path[1:]):
                steps.setdefault(a, []).append(b)

    def ends_well(without=None):
        chance = dict.fromkeys(steps, 0.0) | {True: 1.0, False: 0.0}
        for _ in range(3000):
            chance |= {a: sum(0.0 if b == without and b is not True else chance[b] for b in to) / len(to) for a, to in steps.items()}
        return chance["start"]

    whole = ends_well()
    effect = {c: 1 - ends_well(c) / whole if whole and c in steps else 0.0 for c in campaigns}
    positives = sum(1 for s, p, t in respondents if s == study and p and t)
    return {(study, c): (e, positives * e / (sum(effect.values()) or 1)) for c, e in effect.items()}


def effects(spark, respondents, bridge):
    lift, qual = tables(spark, respondents)
    found = paths.removal_effect_attribution(lift, qual, spark.createDataFrame(bridge, "study_id long, ad_campaign_id long"))
    return {(r[0], r[1]): (r[2], r[3]) for r in found.collect()}


def test_a_chain_solved_by_hand(spark):
    # from the start, 2 of 3 paths go to 11, which leads to 12 or a negative answer; 12 always ends well.  P = 2/3,
    # without 12 it is 0 and without 11 it is 1/3
    respondents = [(1, True, [(1, 11), (2, 12)]), (1, False, [(1, 11)]), (1, True, [(1, 12)]), (1, None, [(1, 13)])]
    found = effects(spark, respondents, [(1, 11), (1, 12), (1, 13)])
    assert found[1, 12] == pytest.approx((1.0, 4 / 3)) and found[1, 11] == pytest.approx((0.5, 2 / 3))
    assert found[1, 13] == (0.0, 0.0)


def test_random_paths_match_plain_iteration(spark):
    rng = random.Random(3)
    respondents = [(rng.choice([1, 2]), rng.choice([True, False, None]),
                    [(rng.randrange(90), rng.choice([11, 12, 13, 14])) for _ in range(rng.randrange(8))]) for _ in range(150)]
    respondents += [(3, False, [(5, 11), (5, 12), (5, 12)])]
    bridge = [(s, c) for s in (1, 2, 3) for c in (11, 12, 13, 14, 15)]
    found = effects(spark, respondents, bridge)
    expected = {k: v for s in (1, 2, 3) for k, v in plainly(respondents, s, [11, 12, 13, 14, 15]).items()}
    assert found.keys() == expected.keys()
    for k, v in expected.items():
        assert found[k] == pytest.approx(v, abs=1e-6)


def test_studies_without_an_effect_are_rarely_decided(spark):
    # 400 made-up studies of 600 answers over 30 days, independent of exposure
    day = F.expr("timestamp_ntz'2025-12-01 00:00:00' + make_interval(0, 0, 0, cast(id DIV 20 % 30 AS int))")
    lift = spark.range(400 * 600).select(
        F.floor(F.col("id") / 600).alias("measurement_study_id"), day.alias("response_dt"),
        (F.rand(1) < 0.4).alias("positive_response"), (F.rand(2) < 0.5).alias("exposed"))
    last = over_time.sequential_lift_monitor(lift).groupBy("measurement_study_id").agg(F.bool_or("decided").alias("decided"))
    assert last.count() == 400 and last.where("decided").count() <= 0.05 * 400
    shifted = lift.withColumn("positive_response", F.col("positive_response") | F.col("exposed"))
    assert over_time.sequential_lift_monitor(shifted).where("decided").select("measurement_study_id").distinct().count() == 400


def follows(timeline, sequence):
    """Whether the sequence can be taken at strictly increasing times."""
    at = -1
    for campaign in sequence:
        later = [t for t, c in timeline if c == campaign and t > at]
        if not later:
            return False
        at = min(later)
    return True


def test_frequent_sequences_match_plain_counts(spark):
    rng = random.Random(8)
    viewers = {f"v{i}": {(rng.randrange(12), rng.choice([1, 1, 2, 3])) for _ in range(rng.randrange(1, 7))} for i in range(40)}
    viewers["busy"] = {(t, c) for t in range(12) for c in (1, 2, 4)}
    rows = [(c, "n", f"12/01/2025 10:00:{t:02d}", ip, 1, True, True, True) for ip, ads in viewers.items() for t, c in ads]
    rows += [rows[0], (9, "n", "12/01/2025 10:00:00", "v1", 1, False, True, True), (None, "n", "junk", "other", 1, True, True, True)]
    expected, level = {}, [()]
    while level:
        level = [(*s, c) for s in level for c in (1, 2, 3, 4)]
        counts = {s: sum(follows(ads, s) for ads in viewers.values()) for s in level}
        level = [s for s in level if counts[s] >= 0.1 * len(viewers)]
        expected |= {s: counts[s] for s in level}
    log = spark.createDataFrame(rows, IMPRESSION_LOGS)
    found = {tuple(r["campaigns"]): r["viewers"] for r in paths.frequent_campaign_sequences(log, 0.1).collect()}
    assert found == expected and any(len(s) > 2 for s in expected)
    assert paths.frequent_campaign_sequences(log.limit(0)).count() == 0


def test_only_frequent_sequences_are_kept(spark, monkeypatch):
    kept = []
    store = paths.stored
    monkeypatch.setattr(paths, "stored", lambda df, label: kept.append((label, store(df, label))) or kept[-1][1])
    rows = [(c, "n", f"12/01/2025 10:00:{t:02d}", f"v{i}", 1, True, True, True) for i in range(9) for t, c in enumerate([1, 2, 10 + i, 3])]
    found = paths.frequent_campaign_sequences(spark.createDataFrame(rows, IMPRESSION_LOGS), 0.5).collect()
    frequent = {tuple(r["campaigns"]) for r in found}
    assert frequent == {(1,), (2,), (3,), (1, 2), (1, 3), (2, 3), (1, 2, 3)}
    assert all(tuple(r["campaigns"]) in frequent for label, df in kept if label in ("steps", "followed") for r in df.collect())


def test_longer_sequences_are_made_once_to_find_where_they_end(spark, monkeypatch):
    read, store = [], paths.stored
    monkeypatch.setattr(paths, "stored", lambda df, label: read.append((label, df.inputFiles())) or store(df, label))
    rows = [(c, "n", f"12/01/2025 10:00:{t:02d}", f"v{i}", 1, True, True, True) for i in range(9) for t, c in enumerate([1, 2, 1, 3])]
    found = {tuple(r["campaigns"]) for r in paths.frequent_campaign_sequences(spark.createDataFrame(rows, IMPRESSION_LOGS), 0.5).collect()}
    assert (1, 2, 1, 3) in found and (2, 2) not in found
    ends = [files for label, files in read if label == "followed"]
    assert ends and not any("/viewers-" in f for files in ends for f in files)
