"""Decimal-exact sums and rounding using fixed-point arithmetic.

Floating-point sums depend on the order of their terms, so a mean on a rounding boundary could
change between runs. Scaling values to millionths keeps sums exact using 64-bit integers, which are
several times faster than Spark's decimal type. To support larger values, integer multiples of
2**20 are summed separately as doubles, which represent them exactly up to 10**22.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    nanvl,
    nullif,
    raise_error,
    rint,
    try_divide,
    when,
)

MICRO = 10**6
NANO = 10**9
_HIGH_PART_UNIT = 2.0**20


def in_units(number: Column, per_one: int = MICRO) -> Column:
    """Scale a bounded `number` by `per_one` to a fixed-point long. Overflow fails the job."""
    units = rint(number * per_one)
    overflow_error = raise_error(
        concat(number.cast("string"), lit(" is too large; give it bounds"))
    )
    return when(F.abs(units) >= 2.0**63, overflow_error).otherwise(units).cast("long")


def split_for_exact_sum(number: Column) -> tuple[Column, Column]:
    """Split any number into a high part and a remainder in millionths, to be summed separately."""
    high_part = rint(number / _HIGH_PART_UNIT) * _HIGH_PART_UNIT
    return high_part, rint(nanvl(number - high_part, lit(0.0)) * MICRO).cast("long")


def rounded_mean_from_parts(
    high_sum: Column, micro_sum: Column, count: Column, digits: int
) -> Column:
    """Compute the mean from summed `split_for_exact_sum` parts, rounded half away from zero.

    Returns null if `count` is 0.
    """
    total = high_sum.try_cast("decimal(16,0)") * MICRO + micro_sum
    # Beyond sixteen digits, a double has no fractional digits left to round incorrectly.
    fallback_mean = when(
        count > 0, F.round((high_sum + micro_sum / MICRO) / count, digits)
    )
    return coalesce(rounded_ratio(total, count * MICRO, digits), fallback_mean)


def truncating_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, truncated towards zero."""
    return call_function("div", dividend, divisor)


def rounded_ratio(dividend: Column, divisor: Column, digits: int) -> Column:
    """Divide two integers or decimals and round half away from zero, producing a double.

    Returns null unless the divisor is positive.
    """
    scale = 10**digits
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return when(
        divisor > 0,
        truncating_divide(dividend * (2 * scale) + rounding_offset, divisor * 2)
        / scale,
    )


def exact_sum(col_name: str) -> Column:
    """Return a sum aggregate whose result is independent of row order."""
    high_sum, micro_sum = map(F.sum, split_for_exact_sum(col(col_name)))
    return high_sum + micro_sum / MICRO


def exact_mean(col_name: str) -> Column:
    """Return a mean aggregate whose result is independent of row order."""
    high_sum, micro_sum = map(F.sum, split_for_exact_sum(col(col_name)))
    count = nullif(F.count(col_name), lit(0))
    return high_sum / count + micro_sum / (count * MICRO)


def rounded_weighted_mean(value_col: str, weight_col: str, digits: int) -> Column:
    """Return a weighted mean aggregate, rounded half away from zero.

    Values must be bounded and weights positive. Weights are rounded to six decimal places. If they
    all round to zero, or one is too large for a decimal product, the mean falls back to floating
    point so that no row is dropped.
    """
    value = col(value_col)
    weight = col(weight_col)
    scaled_weight = rint(weight * MICRO).try_cast("decimal(21,0)")
    exact = rounded_ratio(
        F.sum(in_units(value) * scaled_weight), F.sum(scaled_weight) * MICRO, digits
    )
    approximate = F.round(F.sum(value * weight) / F.sum(weight), digits)
    return coalesce(when(F.count(scaled_weight) == F.count(weight), exact), approximate)


def percentage(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is zero."""
    return try_divide(part * 100, whole)


def rounded_percentage(part: Column, whole: Column) -> Column:
    """Return one count as a percentage of another, rounded half to even to two decimal places."""
    percent = try_divide(part.cast("decimal(16,0)") * 100, whole.cast("decimal(16,0)"))
    return bround(percent, 2).cast("double")


def exceeds_percentage(part: Column, whole: Column, threshold: float) -> Column:
    """Check whether one count exceeds `threshold` percent of another, without dividing."""
    return part * 100 > whole * lit(Decimal(str(min(100, threshold))))
