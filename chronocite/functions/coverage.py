"""Pair coverage thresholds and stopping criteria for breadth-first search.

Thresholds are compared as exact fractions. With 18-digit counts, floating-point rounding would
misclassify some counts near the 90% threshold.
"""

from dataclasses import dataclass
from fractions import Fraction

# The fraction of connected pairs that defines the effective diameter, and the maximum search
# depth of a bounded hop plot.
EFFECTIVE_DIAMETER_QUANTILE = 0.9
MAX_HOPS = 19


def meets_coverage_sql(pairs: str, total: str, quantile: float) -> str:
    """Return SQL for ``pairs >= quantile * total``, which is false unless the total is positive."""
    return f"coalesce({total} > 0 AND {_scaled_shortfall_sql(pairs, total, quantile)} <= 0, false)"


def shortfall_sql(pairs: str, total: str, quantile: float) -> str:
    """Return SQL for the number of additional pairs needed to reach ``quantile * total``."""
    return f"(double({_scaled_shortfall_sql(pairs, total, quantile)}) / {_to_fraction(quantile).denominator})"


@dataclass(frozen=True)
class StopRule:
    """Stop once coverage reaches ``share`` after at least ``min_hops``, or at ``max_hops``."""

    share: float = EFFECTIVE_DIAMETER_QUANTILE
    min_hops: int = 1
    max_hops: int | None = MAX_HOPS

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1:
            raise ValueError(
                f"the share must be above 0 and at most 1, not {self.share}"
            )
        if self.max_hops is not None and self.max_hops < 1:
            raise ValueError(f"the hop limit must be at least 1, not {self.max_hops}")

    def stops(self, hops: int, cum_pairs: int, total_pairs: int | None) -> bool:
        """Return whether to stop after finding ``cum_pairs`` of ``total_pairs`` within ``hops``."""
        if self.max_hops is not None and hops >= self.max_hops:
            return True
        if hops < self.min_hops or total_pairs is None or total_pairs <= 0:
            return False
        return cum_pairs >= _to_fraction(self.share) * int(total_pairs)


# Yearly hop plots start from staged two-hop paths, so coverage is first checked at hop 3.
YEARLY_STOP_RULE = StopRule(min_hops=3)


def _to_fraction(quantile: float) -> Fraction:
    return Fraction(quantile).limit_denominator(10**6)


def _scaled_shortfall_sql(pairs: str, total: str, quantile: float) -> str:
    fraction = _to_fraction(quantile)
    return (
        f"(cast({total} AS decimal(30, 0)) * {fraction.numerator}"
        f" - cast({pairs} AS decimal(30, 0)) * {fraction.denominator})"
    )
