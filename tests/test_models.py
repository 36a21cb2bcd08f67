"""Model-based queries: checked by their properties, not fixed outputs."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from liftlens import jobs
from liftlens.plans.lift_reports import BRAND_LIFT_SQL
from liftlens.plans.sqltext import log_time
from sqlcheck import rows_of_sql


def test_positive_response_model_is_calibrated_and_ranks(spark, sf01):
    scores = jobs.positive_response_model(spark, sf01)
    lift = jobs.lift_results_all(spark, sf01).where(F.col("positive_response").isNotNull())
    s = scores.withColumnRenamed("measurement_study_id", "sid").withColumnRenamed("mock_ip_address", "sip")
    joined = lift.join(s, (lift.measurement_study_id == s.sid) & lift.mock_ip_address.eqNullSafe(s.sip))
    assert joined.count() == lift.count() == scores.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    groups = joined.groupBy("measurement_study_id", "exposed").agg(
        F.count("*").alias("n"), F.avg("score").alias("s"), F.avg(F.col("positive_response").cast("double")).alias("r"))
    for g in groups.where("n >= 200").collect():
        assert abs(g["s"] - g["r"]) <= 0.02
    labelled = joined.withColumn("label", F.col("positive_response").cast("double"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", metricName="areaUnderROC")
    auc_model = ev.evaluate(labelled.withColumn("raw", F.col("score")))
    auc_exposed = ev.evaluate(labelled.withColumn("raw", F.col("exposed").cast("double")))
    assert auc_model >= auc_exposed - 0.01


def test_propensity_lift_keeps_raw_lift(spark, sf01):
    got = {r["measurement_study_id"]: r for r in jobs.exposure_propensity_lift(spark, sf01).collect()}
    want = {r[0]: r for r in rows_of_sql(sf01, BRAND_LIFT_SQL)}
    assert set(got) == set(want)
    for sid, r in got.items():
        if want[sid][3] is not None:
            assert r["absolute_lift"] == pytest.approx(want[sid][3], abs=1e-6)
        for c in ["weighted_exposed_rate", "weighted_control_rate"]:
            assert r[c] is None or 0.0 <= r[c] <= 1.0


def test_viewer_segments_cover_reached_viewers(spark, sf01):
    seg = jobs.viewer_segments(spark, sf01)
    rows = seg.collect()
    assert len({r["mock_ip_address"] for r in rows}) == len(rows)
    assert {r["segment"] for r in rows} <= set(range(5))
    reached = rows_of_sql(sf01, f"""SELECT count(DISTINCT mock_ip_address) FROM impression_logs
        WHERE is_imp AND mock_ip_address IS NOT NULL AND {log_time('date_time')} IS NOT NULL""")
    assert len(rows) == reached[0][0]


def test_bootstrap_interval_brackets_the_lift(spark, sf01):
    rows = jobs.bootstrap_lift_interval(spark, sf01).collect()
    assert rows
    for r in rows:
        if r["absolute_lift"] is not None and r["replicates"] > 100:
            assert r["ci_low"] <= r["absolute_lift"] <= r["ci_high"]


def test_bayesian_probability_against_simulation(spark, sf01):
    import numpy as np
    from liftlens.plans.inference import lift_counts
    counts = {r[0]: r for r in lift_counts(jobs.lift_results_all(spark, sf01)).collect()}
    got = {r[0]: r[1] for r in jobs.bayesian_lift_probability(spark, sf01).collect()}
    rng = np.random.default_rng(5)
    for sid, (_, ne, xe, nc, xc) in list(counts.items())[:6]:
        a = rng.beta(1 + xe, 1 + ne - xe, 400_000)
        b = rng.beta(1 + xc, 1 + nc - xc, 400_000)
        assert got[sid] == pytest.approx(float((a > b).mean()), abs=0.005)
