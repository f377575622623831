"""Binomial tail bound used to set thresholds for the randomised searches."""

from itertools import accumulate
from math import exp, lgamma, log, log1p


def binomial_lower_bound(trials: int, success_prob: float, tolerance: float) -> int:
    """Return the largest count c such that P(X < c) < `tolerance`, where X ~ Binomial(trials, success_prob)."""
    if success_prob >= 1:
        return trials
    cdf = accumulate(
        _binomial_pmf(successes, trials, success_prob) for successes in range(trials)
    )
    return sum(probability < tolerance for probability in cdf)


def _binomial_pmf(successes: int, trials: int, success_prob: float) -> float:
    log_coefficient = (
        lgamma(trials + 1) - lgamma(successes + 1) - lgamma(trials - successes + 1)
    )
    return exp(
        log_coefficient
        + successes * log(success_prob)
        + (trials - successes) * log1p(-success_prob)
    )
