"""Column expressions for the trip schema."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.dates import minutes_between
from tripflow.functions.numeric import is_positive
from tripflow.schemas import DATE, DROPOFF, PICKUP, TRIP


def pickup_date() -> Column:
    """Return the wall-clock pickup date."""
    return F.col(PICKUP).cast("date").alias(DATE)


def trip_minutes() -> Column:
    """Return the trip duration in fractional minutes, which may be zero or negative."""
    return minutes_between(PICKUP, DROPOFF)


def is_valid_trip() -> Column:
    """Check that distance and fare are both positive. Missing values fail the check."""
    return is_positive("trip_distance") & is_positive("fare_amount")


def missing_columns_mask(columns: Iterable[str] = TRIP) -> Column:
    """Return a bitmask of the null or NaN trip columns; bit 0 is the first of ``columns``."""
    bits = (
        f"if({_is_missing_sql(name)}, {1 << bit}, 0)"
        for bit, name in enumerate(columns)
    )
    return F.expr(" + ".join(bits))


def is_complete(columns: Iterable[str] = TRIP) -> Column:
    """Check that none of ``columns`` is null or NaN. Empty strings do not count as missing."""
    return F.expr(" AND ".join(f"NOT ({_is_missing_sql(name)})" for name in columns))


def trip_fingerprint() -> Column:
    """Return a deterministic 64-bit hash of the trip columns, treating NaN as null.

    Spark's hash skips nulls, so null flags are added to distinguish ``(null, 1)`` from ``(1, null)``.
    """
    values = (
        f"nanvl({name}, NULL)" if dtype == "double" else name
        for name, dtype in TRIP.items()
    )
    return F.expr(
        f"xxhash64({', '.join(f'{value}, {value} IS NULL' for value in values)})"
    )


def _is_missing_sql(name: str) -> str:
    return f"{name} IS NULL" + (f" OR isnan({name})" if TRIP[name] == "double" else "")
