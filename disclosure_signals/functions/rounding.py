"""Exact half-up rounding of percentages and means.

Confidences carry four decimals, so they are handled as whole numbers of
ten-thousandths; sums and means are then rounded with integer arithmetic.
The results do not depend on summation order (which varies with
partitioning) and never suffer a binary-fraction near-tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ten_thousandths(confidence: Column) -> Column:
    """A four-decimal confidence as an exact whole number of ten-thousandths."""
    return F.round(confidence * 10000).cast("long")


def _half_up(numerator: Column, denominator: Column) -> Column:
    """floor(numerator / denominator + 1/2) for positive whole numbers."""
    return F.floor((numerator * 2 + denominator) / (denominator * 2))


def percent_1dp(confidence: Column) -> Column:
    """100 x confidence rounded half-up to one decimal."""
    return (_half_up(ten_thousandths(confidence), F.lit(10)) / 10).cast("double")


def mean_percent_1dp(confidence: Column) -> Column:
    """Aggregate: mean of 100 x confidence, rounded half-up to one decimal."""
    total, n = F.sum(ten_thousandths(confidence)), F.count(confidence)
    return (_half_up(total, n * 10) / 10).cast("double")


def mean_4dp(confidence: Column) -> Column:
    """Aggregate: mean confidence rounded half-up to four decimals."""
    total, n = F.sum(ten_thousandths(confidence)), F.count(confidence)
    return (_half_up(total, n) / 10000).cast("double")


def mean_int(values: Column, decimals: int) -> Column:
    """Aggregate: mean of whole numbers rounded half-up to ``decimals`` decimals."""
    scale = 10 ** decimals
    total, n = F.sum(values.cast("long")), F.count(values)
    return (_half_up(total * scale, n) / scale).cast("double")
