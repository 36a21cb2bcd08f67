"""Statistical column functions the SQL engine lacks.

Spark has no normal distribution function or log-gamma, so these run as
vectorised Pandas UDFs.  They are applied to per-study summary rows (a
handful of rows), never to the fact tables.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@F.pandas_udf(DoubleType())
def two_sided_p_value(z: pd.Series) -> pd.Series:
    """``2 * (1 - Phi(|z|))`` computed as ``erfc(|z| / sqrt(2))``; NULL stays NULL."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else None).astype("float64")


_GRID = 8193


def _posterior(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds over all the mass of Beta(a, b), and the density there up to a factor.

    On the log-odds scale the density has one smooth peak whose tails fall like exp(a * t) and exp(-b * t).
    """
    centre, spread = math.log(a / b), 12 * math.sqrt(1 / a + 1 / b)
    t = np.linspace(centre - spread - 40 / a, centre + spread + 40 / b, _GRID)
    log_density = -a * np.logaddexp(0, -t) - b * np.logaddexp(0, t)
    return t, np.exp(log_density - log_density.max())


def prob_beta_greater_scalar(a1: float, b1: float, a2: float, b2: float) -> float:
    """P(X > Y) for independent X ~ Beta(a1, b1), Y ~ Beta(a2, b2), integrated on a grid of fixed size."""
    x, density = _posterior(a1, b1)
    y, other = _posterior(a2, b2)
    below = np.concatenate([[0.0], np.cumsum(other[1:] + other[:-1])])
    share = np.interp(x, y, below / below[-1])
    return float((density * share).sum() / density.sum())


@F.pandas_udf(DoubleType())
def prob_beta_greater(a1: pd.Series, b1: pd.Series, a2: pd.Series, b2: pd.Series) -> pd.Series:
    return pd.Series([prob_beta_greater_scalar(*map(float, v)) for v in zip(a1, b1, a2, b2)], dtype="float64")
