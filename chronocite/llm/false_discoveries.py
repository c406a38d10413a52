"""Calibrate the randomness score threshold for tokens by controlling the false discovery rate.

The tokens in a stratum are modeled as a mixture of random keys, whose distance from randomness has
a known distribution, and ordinary text, which is the null hypothesis and varies by corpus. The
proportion, mean and variance of this empirical null are fitted to the stratum's histogram (Efron,
2004) and then used in the Benjamini-Hochberg procedure.
"""

import math
from collections import Counter
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

# Prior on the null score distribution for strata with little text, and its weight as a pseudocount.
PRIOR, PRIOR_TOKENS = NormalDist(0, 1), 20
_FIT_ITERATIONS = 40


class ScoreBin(NamedTuple):
    """A histogram bin of tokens with similar ``evidence`` of, and ``distance`` from, randomness."""

    evidence: float
    distance: float
    tokens: int


def fit_null_distribution(bins: Sequence[ScoreBin]) -> tuple[float, NormalDist]:
    """Estimate the number of null (ordinary text) tokens and their score distribution using EM.

    The fit initially assumes that nearly all tokens are text. The standard deviation is floored at
    the prior's, so that many duplicates of one word do not make every other word an outlier.
    """
    total = sum(score_bin.tokens for score_bin in bins)
    null_fraction, null_dist = 0.99, PRIOR
    for _ in range(_FIT_ITERATIONS):
        weighted = [
            (
                score_bin.evidence,
                _expected_null_count(score_bin, null_fraction, null_dist),
            )
            for score_bin in bins
        ]
        null_count = sum(weight for _, weight in weighted)
        weighted.append((PRIOR.mean, PRIOR_TOKENS))
        mean = sum(score * weight for score, weight in weighted) / (
            null_count + PRIOR_TOKENS
        )
        sum_squares = sum((score - mean) ** 2 * weight for score, weight in weighted)
        variance = (sum_squares + PRIOR_TOKENS * PRIOR.variance) / (
            null_count + PRIOR_TOKENS
        )
        null_fraction = (null_count + 1) / (total + 1)
        null_dist = NormalDist(mean, max(math.sqrt(variance), PRIOR.stdev))
    return null_fraction * total, null_dist


def find_fdr_threshold(
    bins: Sequence[ScoreBin], false_discovery_rate: float
) -> float | None:
    """Return the lowest positive score threshold that meets ``false_discovery_rate``, or None."""
    (null_count, null_dist), counts = fit_null_distribution(bins), Counter()
    for score_bin in bins:
        counts[score_bin.evidence] += score_bin.tokens
    threshold, discoveries = None, 0
    for score in sorted(counts, reverse=True):
        discoveries += counts[score]
        if (
            score > 0
            and null_count * (1 - null_dist.cdf(score))
            <= false_discovery_rate * discoveries
        ):
            threshold = score
    return threshold


def _expected_null_count(
    score_bin: ScoreBin, null_fraction: float, null_dist: NormalDist
) -> float:
    # One of the three tests is one-tailed, so a key's distance has 2 or 3 degrees of freedom.
    distance = score_bin.distance
    key_density = (
        (1 + math.sqrt(2 / math.pi) * distance)
        * distance
        * math.exp(-(distance**2) / 2)
        / 2
    )
    # Clamp the score so that tokens far below the null mean do not become more likely to be keys.
    null_weight = null_fraction * null_dist.pdf(
        max(score_bin.evidence, null_dist.mean - 3 * null_dist.stdev)
    )
    return (
        score_bin.tokens
        * null_weight
        / (null_weight + (1 - null_fraction) * key_density)
    )
