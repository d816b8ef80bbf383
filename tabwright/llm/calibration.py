"""Binomial distribution helpers for tuning a randomized search to a target recall."""

from __future__ import annotations

import math

import numpy as np


def binomial_pmf(n_trials: int, p: float) -> np.ndarray:
    """Return the probability of each number of successes from 0 to ``n_trials``."""
    return np.array(
        [
            math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
            for k in range(n_trials + 1)
        ]
    )


def binomial_lower_bound(n_trials: int, p: float, alpha: float) -> int:
    """Return the largest ``k`` such that ``k`` or more successes occur with probability at least ``1 - alpha``."""
    return int(np.searchsorted(np.cumsum(binomial_pmf(n_trials, p)), alpha, "right"))


def validate_threshold_and_recall(threshold: float, recall: float) -> None:
    """Raise ``ValueError`` if the similarity threshold or target recall is out of range for a randomized search."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
