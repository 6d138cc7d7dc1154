"""Date and time arithmetic on wall-clock values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.numeric import ColumnOrName, as_column


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional minutes from ``start`` to ``end``, negative if ``end`` is earlier.

    Avoids ``timestamp_diff``, which uses the session time zone and is off by an hour for
    times in a daylight saving gap.
    """
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 60


def day_of_week(date: ColumnOrName) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(date).cast("bigint")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the date's ISO week, usable as a sortable week key."""
    return F.trunc(date, "week")


def iso_year(date: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, e.g. 2020 for 2021-01-03."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("bigint")


def iso_week(date: ColumnOrName) -> Column:
    """Return the ISO week number, from 1 to 53."""
    return F.weekofyear(date).cast("bigint")


def month_index(date: ColumnOrName) -> Column:
    """Return an index that increments by one each calendar month."""
    return (F.year(date) * 12 + F.month(date)).cast("bigint")


def month_label(date: ColumnOrName) -> Column:
    """Format the date as ``YYYY-MM``."""
    return F.substring_index(as_column(date).cast("string"), "-", 2)


def month_start(year_month: ColumnOrName) -> Column:
    """Return the first date of a ``YYYY-MM`` month, or null if the month is invalid."""
    return F.concat(year_month, F.lit("-01")).try_cast("date")
