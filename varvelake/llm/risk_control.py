"""Select a setting whose error rate is bounded at a given confidence level.

This follows "Learn then Test" (Angelopoulos et al., 2021). Settings form chains ordered from
lenient to strict. Each chain uses fixed-sequence testing, which stops at the first failure and
needs no multiple-testing correction; a Bonferroni correction splits the significance level
``alpha`` across chains. All passing settings are then valid simultaneously, so the same data can
be used to select among them.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


def binomial_cdf(errors: int, trials: int, rate: float) -> float:
    """Return the exact probability of at most ``errors`` in ``trials``, for ``0 < rate < 1``."""
    counts = np.arange(errors + 1)
    log_coefficients = np.append(
        0, np.cumsum(np.log((trials - counts[1:] + 1) / counts[1:]))
    )
    log_pmf = (
        log_coefficients
        + counts * math.log(rate)
        + (trials - counts) * math.log1p(-rate)
    )
    return float(np.exp(log_pmf).sum())


def clopper_pearson_upper_bound(errors: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true error rate."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        if binomial_cdf(errors, trials, mid) > alpha:
            low = mid
        else:
            high = mid
    return high


def min_sample_size(max_rate: float, alpha: float) -> int:
    """Return the minimum number of trials needed to certify ``max_rate`` given zero errors."""
    return math.ceil(math.log(alpha) / math.log1p(-max_rate))


class SelectedSetting(NamedTuple):
    chain: int
    level: int
    bound: float


def choose_setting(
    good_rejected: np.ndarray,
    bad_rejected: np.ndarray,
    good_total: int,
    max_rate: float,
    alpha: float,
) -> SelectedSetting | None:
    """Return the certified setting that misclassifies the fewest examples.

    Returns None if no setting improves on accepting everything. The arrays count rejected
    examples by chain and level. Ties are broken by taking the first chain and its middle tied
    level, which leaves a margin from both good and bad examples.
    """
    chain_alpha = alpha / len(good_rejected)
    best, best_gain = None, 0
    for chain, errors in enumerate(good_rejected.tolist()):
        passed_count = 0
        for error_count in errors:
            if binomial_cdf(error_count, good_total, max_rate) > chain_alpha:
                break
            passed_count += 1
        gains = (bad_rejected[chain] - good_rejected[chain])[:passed_count]
        if passed_count and gains.max() > best_gain:
            tied_levels = np.flatnonzero(gains == gains.max())
            best = (chain, int(tied_levels[(len(tied_levels) - 1) // 2]))
            best_gain = gains.max()
    if best is None:
        return None
    return SelectedSetting(
        *best,
        clopper_pearson_upper_bound(int(good_rejected[best]), good_total, chain_alpha),
    )
