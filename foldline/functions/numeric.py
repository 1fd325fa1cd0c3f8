"""Numeric helpers that give deterministic results regardless of partitioning."""

import sys
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at this precision, so the order of a distributed sum never breaks a tie.
COMPARISON_DECIMALS = 9
# Relative tolerance below which a difference between means is attributed to summation order.
_SUMMATION_TOLERANCE = 1e-14


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinity, and true otherwise."""
    return F.coalesce(F.abs(value) <= sys.float_info.max, F.lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null. Spark would otherwise rank NaN highest and propagate it through means."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def round_for_comparison(score: Column | str) -> Column:
    return F.round(score, COMPARISON_DECIMALS)


def best_score_key(score: Column | str, *tie_breakers: Column | str) -> Column:
    """Build a ``min_by`` key that picks the highest score, then the lowest tie-breakers. Null scores are ignored."""
    rounded = round_for_comparison(score)
    return F.when(rounded.isNotNull(), F.struct(-rounded, *tie_breakers))


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale ``value`` so ``low`` maps to 0 and ``high`` to 1. Return null if the bounds are equal."""
    return F.when(
        high - low > F.abs(high) * _SUMMATION_TOLERANCE, (value - low) / (high - low)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division of non-negative integers."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.lit(divisor).cast("bigint")
    )


def to_exact_fraction(share: float) -> Fraction:
    """Convert a share to its intended fraction: 0.29 becomes 29/100, not the double just below it."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}.")
    return Fraction(share).limit_denominator(1_000_000)


def floor_share(count: Column, share: float) -> Column:
    """Compute ``floor(count * share)`` without floating-point error."""
    fraction = to_exact_fraction(share)
    return integer_divide(count * fraction.numerator, fraction.denominator)
