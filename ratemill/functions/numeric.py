"""Rounding, means and comparisons of doubles whose results do not depend on partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-12

_BILLION = 10**9
_REMAINDER_SCALE = 10**13


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_valid_rate(value: Column) -> Column:
    """Check that a value is finite and positive. Written as a range to allow Parquet predicate pushdown."""
    return (value > 0.0) & (value < math.inf)


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero in binary floating point: scale, round to an integer, and scale back.

    Spark's `round` uses a double's decimal representation instead, which gives different results near ties and
    allocates a BigDecimal per value. Values that are non-finite or too large to scale are returned unchanged.
    """
    scale = float(10**digits)
    scaled = value * scale
    nearest = F.rint(scaled)
    distance = F.abs(scaled - nearest)
    return (
        F.when(distance < 0.5, (nearest + 0.0) / scale)
        .when(distance == 0.5, (scaled + F.signum(scaled) * 0.5) / scale)
        .otherwise(value)
    )


def exact_rounded_mean(value: Column, digits: int) -> Column:
    """Aggregate to the exact decimal mean, rounded half away from zero to `digits` places (at most 6).

    Quoted rates have few digits, so their mean is often exactly a rounding tie. A sum of doubles could fall on either
    side of it depending on row order, and a sum of decimals is several times slower. Each value is therefore split into
    billions, units, billionths and the next 13 decimal places. These integers are summed separately and recombined as
    decimals once per group. Falls back to the floating-point mean if the total does not fit in a decimal, i.e. it is
    non-finite or has more than 27 integer digits.
    """
    scaled = F.rint(value * _BILLION)
    use_fast_path = (F.abs(value) < 1e6) & (scaled / _BILLION == value)
    decimal_value = value.try_cast("decimal(38,22)")
    integer_part = F.coalesce(
        decimal_value.cast("bigint"), value.try_cast("decimal(27,0)")
    )
    scaled_fraction = F.zeroifnull(decimal_value % 1).cast("decimal(23,22)") * _BILLION
    billions = F.when(use_fast_path, 0).otherwise(
        F.call_function("div", integer_part, F.lit(_BILLION))
    )
    units = F.when(use_fast_path, value.cast("bigint")).otherwise(
        (integer_part % _BILLION).cast("bigint")
    )
    billionths = F.when(use_fast_path, scaled.cast("bigint") % _BILLION).otherwise(
        scaled_fraction.cast("bigint")
    )
    remainder_sum = F.try_sum(
        F.when(use_fast_path, 0).otherwise(
            (scaled_fraction % 1 * _REMAINDER_SCALE).cast("bigint")
        )
    )

    total = (
        F.try_sum(billions).cast("decimal(38,0)") * _BILLION + F.sum(units)
    ) * _BILLION + F.sum(billionths)
    total += F.call_function("div", remainder_sum, F.lit(_REMAINDER_SCALE))
    # Truncating less than a billionth never moves the mean across a tie, since ties are whole numbers of billionths.
    magnitude = F.abs(total) - (
        F.signum(total) * F.signum(remainder_sum % _REMAINDER_SCALE) < 0
    ).cast("int")
    count = F.nullifzero(F.count(value))
    offset_magnitude = magnitude + count * (10 ** (9 - digits) // 2)
    rounded = (offset_magnitude - offset_magnitude % (count * 10 ** (9 - digits))) / (
        count * _BILLION
    )
    exact_mean = F.when(
        F.max(F.abs(value)) < 1e27, F.signum(total) * rounded.cast("double") + 0.0
    )
    return F.coalesce(exact_mean, F.avg(value))


def nearly_equal(
    left: Column, right: Column, rel_tol: float = RELATIVE_TOLERANCE
) -> Column:
    """Check equality within a relative tolerance, to allow for floating-point summation error."""
    abs_diff = F.abs(left - right)
    return (left == right) | (
        (abs_diff < math.inf)
        & (abs_diff <= F.greatest(F.abs(left), F.abs(right)) * rel_tol)
    )


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or zero."""
    return F.try_divide(value - previous, previous) * 100.0


def log_ratio(value: Column, previous: Column) -> Column:
    """Return ln(value / previous) for positive inputs, even if the quotient overflows or underflows a double."""
    ratio = value / previous
    return F.when(is_valid_rate(ratio), F.log(ratio)).otherwise(
        F.log(value) - F.log(previous)
    )


def clip(value: Column, limit: float) -> Column:
    """Clamp a value to [-limit, limit], preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
