"""Numeric expressions that treat NaN as missing and handle division by zero safely."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Inclusive tolerance for treating two monetary amounts as equal.
HALF_CENT = 0.005

# Above this magnitude, a double cannot represent an amount in cents exactly.
_LARGEST_EXACT_AMOUNT = 1e13


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. It means missing in trip files, but Spark sorts it above any number."""
    return F.nanvl(value, F.lit(None))


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is positive and not NaN. A plain comparison allows predicate pushdown."""
    return (as_column(value) > 0) & ~F.isnan(value)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or null if the divisor is zero or the result is not finite."""
    quotient = F.try_divide(numerator, divisor)
    return F.when(is_finite(quotient), quotient)


def ceil_div(count: Column, divisor: int) -> Column:
    """Return ``ceil(count / divisor)``, using integer arithmetic to avoid precision loss."""
    return F.call_function("div", count + (divisor - 1), F.lit(divisor))


def relative_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the fractional change from ``previous`` to ``value``; null if ``previous`` is zero."""
    return F.try_divide(as_column(value) - as_column(previous), previous)


def stable_sum(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum values, ignoring NaN. For whole cents, the result is independent of row order.

    The rounding error in a plain sum of doubles depends on partitioning, so reruns would
    differ and a refund would not cancel its charge. Whole cents are summed exactly as integer
    values, and sub-cent remainders are summed separately so they are not lost. This needs
    one extra accumulator, which is much cheaper than casting each value to a decimal.
    """
    value = nan_to_null(value)
    cents = F.when(F.abs(value) < _LARGEST_EXACT_AMOUNT, F.rint(value * 100)).otherwise(
        0.0
    )
    cents_sum = F.sum(cents)
    remainder_sum = F.sum(value - cents / 100)
    if window is not None:
        cents_sum = cents_sum.over(window)
        remainder_sum = remainder_sum.over(window)
    return cents_sum / 100 + remainder_sum


def stable_mean(value: ColumnOrName) -> Column:
    """Return the mean based on :func:`stable_sum`, or null if there are no values."""
    return F.try_divide(stable_sum(value), F.count(nan_to_null(value)))


def amount_total(value: ColumnOrName) -> Column:
    """Return :func:`stable_sum`, or 0 if there are no values."""
    return F.coalesce(stable_sum(value), F.lit(0.0))


def count_total(value: ColumnOrName) -> Column:
    """Return the sum of an integer column, or 0 if there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))
