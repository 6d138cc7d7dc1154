"""Helpers for listing and filtering source months, formatted as ``YYYY-MM``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.errors import SchemaError
from tripflow.schemas import MONTH

# Matches a month in a file name. Trailing letters are excluded to avoid matching part file UUIDs.
FILENAME_MONTH_PATTERN = r"(?<![0-9])([0-9]{4}-(?:0[1-9]|1[0-2]))(?![0-9A-Za-z])"


def get_source_months(df: DataFrame) -> list[str]:
    """Return the distinct source months in ascending order. There are few enough to collect."""
    return sorted(count_rows_by_month(df))


def count_rows_by_month(df: DataFrame) -> dict[str, int]:
    """Count rows per source month. Raise ``SchemaError`` on null months to prevent data loss."""
    row_counts = dict(df.groupBy(MONTH).count().collect())
    if None in row_counts:
        raise SchemaError(f"{row_counts[None]} rows have no {MONTH}")
    return row_counts


def filter_by_months(df: DataFrame, months: Iterable[str]) -> DataFrame:
    """Filter to the given months. Partition pruning applies if the source is partitioned by month."""
    return df.filter(F.col(MONTH).isin(list(months)))


def normalize_months(months: str | Iterable[str]) -> list[str]:
    """Convert one or more months to a sorted, deduplicated list."""
    return [months] if isinstance(months, str) else sorted(set(months))


def generate_month_range(start_month: str, num_months: int) -> list[str]:
    """Return ``num_months`` consecutive months as ``YYYY-MM``, beginning with ``start_month``."""
    year, month = map(int, start_month.split("-"))
    start_index = year * 12 + month - 1
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}"
        for index in range(start_index, start_index + num_months)
    ]
