"""The posterior comparison at small and very large counts."""

import math

import numpy as np

from liftlens.functions.stats import prob_beta_greater_scalar


def test_small_counts_match_simulation_and_known_values():
    rng = np.random.default_rng(4)
    assert abs(prob_beta_greater_scalar(1, 1, 1, 1) - 0.5) < 1e-9
    assert abs(prob_beta_greater_scalar(2, 1, 1, 1) - 2 / 3) < 1e-5
    for a1, b1, a2, b2 in [(1, 9, 1, 2), (3, 4, 5, 2), (40, 60, 30, 70), (1, 500, 2, 400)]:
        drawn = (rng.beta(a1, b1, 400_000) > rng.beta(a2, b2, 400_000)).mean()
        assert abs(prob_beta_greater_scalar(a1, b1, a2, b2) - drawn) < 0.004


def test_very_large_counts_match_the_normal_limit():
    for n in (1e7, 1e9, 1e11):
        a1, a2 = n * 0.3 + math.sqrt(n) * 0.4, n * 0.3
        z = (a1 - a2) / n / math.sqrt(2 * 0.3 * 0.7 / n)
        assert abs(prob_beta_greater_scalar(a1, n - a1, a2, n - a2) - 0.5 * math.erfc(-z / math.sqrt(2))) < 0.002
