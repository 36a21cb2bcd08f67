"""Statistical inference on brand lift: tests, intervals and resampling.

All of them need only four counts per study (rows and positives among
exposed and control respondents with a non-NULL answer flag), which Spark
computes in one aggregation over ``lift_results``; the formulas then run on
one row per study.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.rates import count_true, ratio
from liftlens.functions.stats import prob_beta_greater, two_sided_p_value
from liftlens.plans.sqltext import LIFT

STUDY = "measurement_study_id"
Z_95 = 1.959964


def lift_counts(lift: DataFrame) -> DataFrame:
    """Per study: ``n_e, x_e, n_c, x_c`` over rows with non-NULL ``positive_response``.

    Every study in ``lift`` gets a row, with zero counts when it has no
    usable answers.
    """
    pos = F.col("positive_response")
    exposed = F.col("exposed")
    return lift.groupBy(STUDY).agg(
        F.count(F.when(exposed, pos)).alias("n_e"),
        count_true(F.when(exposed, pos)).alias("x_e"),
        F.count(F.when(~exposed, pos)).alias("n_c"),
        count_true(F.when(~exposed, pos)).alias("x_c"),
    )


def lift_significance(lift: DataFrame) -> DataFrame:
    c = lift_counts(lift)
    p_e, p_c = ratio("x_e", "n_e"), ratio("x_c", "n_c")
    pooled = ratio(F.col("x_e") + F.col("x_c"), F.col("n_e") + F.col("n_c"))
    se = F.sqrt(pooled * (1 - pooled) * (1.0 / F.col("n_e") + 1.0 / F.col("n_c")))
    defined = (F.col("n_e") > 0) & (F.col("n_c") > 0) & (pooled > 0) & (pooled < 1)
    z = F.when(defined, (p_e - p_c) / se)
    return c.select(STUDY, F.col("n_e").alias("exposed_n"), F.col("n_c").alias("control_n"),
                    z.alias("z_score")).withColumn("p_value", two_sided_p_value("z_score"))


def lift_confidence_interval(lift: DataFrame) -> DataFrame:
    c = lift_counts(lift)
    p_e, p_c = ratio("x_e", "n_e"), ratio("x_c", "n_c")
    defined = (F.col("n_e") > 0) & (F.col("n_c") > 0)
    se = F.sqrt(p_e * (1 - p_e) / F.col("n_e") + p_c * (1 - p_c) / F.col("n_c"))
    d = F.when(defined, p_e - p_c)
    return c.select(STUDY, d.alias("absolute_lift"), F.when(defined, se).alias("se")).select(
        STUDY, "absolute_lift",
        (F.col("absolute_lift") - Z_95 * F.col("se")).alias("ci_low"),
        (F.col("absolute_lift") + Z_95 * F.col("se")).alias("ci_high"),
    )


def bayesian_lift_probability(lift: DataFrame) -> DataFrame:
    """P(exposed rate > control rate) under independent Beta(1, 1) priors."""
    c = lift_counts(lift)
    return c.select(
        STUDY,
        prob_beta_greater(
            (1 + F.col("x_e")).cast("double"), (1 + F.col("n_e") - F.col("x_e")).cast("double"),
            (1 + F.col("x_c")).cast("double"), (1 + F.col("n_c") - F.col("x_c")).cast("double"),
        ).alias("prob_exposed_better"),
    )


BOOTSTRAP_SCHEMA = (
    "measurement_study_id bigint, replicates bigint, absolute_lift double, "
    "ci_low double, ci_high double"
)


def bootstrap_lift_interval(lift: DataFrame, replicates: int = 2000, level: float = 0.95,
                            seed: int = 17) -> DataFrame:
    """Percentile bootstrap interval of each study's absolute lift.

    Resampling a study's respondents with replacement only changes how many
    fall in each (exposed, answer) cell, so each replicate draws those cell
    counts from the multinomial over the study's observed cells.  This is
    the same distribution as row resampling, with no data movement: Spark
    aggregates the cells and each study's replicates run in one small task.
    Replicates whose exposed or control group comes out empty are skipped.
    """
    pos, exposed = F.col("positive_response"), F.col("exposed")
    cells = lift.groupBy(STUDY).agg(
        F.count(F.lit(1)).alias("rows"),
        count_true(F.when(exposed, pos)).alias("ep"),
        F.count_if(exposed & ~pos).alias("en"),
        count_true(F.when(~exposed, pos)).alias("cp"),
        F.count_if(~exposed & ~pos).alias("cn"),
    )

    def resample(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        sid = int(r[STUDY])
        counts = np.array([r["ep"], r["en"], r["cp"], r["cn"]], dtype="float64")
        rows = int(r["rows"])
        other = rows - counts.sum()
        probs = np.append(counts, other) / max(rows, 1)
        rng = np.random.default_rng([seed, sid & 0xFFFFFFFF])
        draws = rng.multinomial(rows, probs, size=replicates) if rows else np.zeros((0, 5))
        ne, nc = draws[:, 0] + draws[:, 1], draws[:, 2] + draws[:, 3]
        ok = (ne > 0) & (nc > 0)
        lifts = draws[ok, 0] / ne[ok] - draws[ok, 2] / nc[ok]
        ne0, nc0 = counts[0] + counts[1], counts[2] + counts[3]
        point = counts[0] / ne0 - counts[2] / nc0 if ne0 and nc0 else None
        lo, hi = (np.quantile(lifts, [(1 - level) / 2, (1 + level) / 2]) if len(lifts) else (None, None))
        return pd.DataFrame([{STUDY: sid, "replicates": int(ok.sum()), "absolute_lift": point,
                              "ci_low": lo, "ci_high": hi}])

    return cells.groupBy(STUDY).applyInPandas(resample, BOOTSTRAP_SCHEMA)


_COUNTS_SQL = f"""{LIFT}, c AS (
  SELECT measurement_study_id,
         count(positive_response) FILTER (WHERE exposed) AS n_e,
         count(*) FILTER (WHERE exposed AND positive_response) AS x_e,
         count(positive_response) FILTER (WHERE NOT exposed) AS n_c,
         count(*) FILTER (WHERE NOT exposed AND positive_response) AS x_c
  FROM lift GROUP BY ALL),
p AS (SELECT *, x_e / NULLIF(n_e, 0) AS p_e, x_c / NULLIF(n_c, 0) AS p_c,
             (x_e + x_c) / NULLIF(n_e + n_c, 0) AS pp FROM c)"""

# z scores only: the p-value needs the normal distribution function, checked separately.
LIFT_SIGNIFICANCE_Z_SQL = f"""{_COUNTS_SQL}
  SELECT measurement_study_id, CAST(n_e AS BIGINT) AS exposed_n, CAST(n_c AS BIGINT) AS control_n,
         CASE WHEN n_e > 0 AND n_c > 0 AND pp > 0 AND pp < 1
              THEN (p_e - p_c) / sqrt(pp * (1 - pp) * (1.0 / n_e + 1.0 / n_c)) END AS z_score FROM p"""

LIFT_CONFIDENCE_INTERVAL_SQL = f"""{_COUNTS_SQL}, d AS (
  SELECT measurement_study_id, CASE WHEN n_e > 0 AND n_c > 0 THEN p_e - p_c END AS absolute_lift,
         CASE WHEN n_e > 0 AND n_c > 0 THEN sqrt(p_e * (1 - p_e) / n_e + p_c * (1 - p_c) / n_c) END AS se
  FROM p)
SELECT measurement_study_id, absolute_lift, absolute_lift - {Z_95} * se AS ci_low,
       absolute_lift + {Z_95} * se AS ci_high FROM d"""
