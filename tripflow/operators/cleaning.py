"""Cleaning rules that transform raw trips into the silver layer."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import count_total, is_positive
from tripflow.functions.trips import is_valid_trip, trip_fingerprint, trip_minutes
from tripflow.operators.casting import without_nan
from tripflow.operators.copies import merge_duplicates
from tripflow.operators.joins import lookup_join
from tripflow.schemas import MONTH, PICKUP, TRIP
from tripflow.scratch import checkpoint, materialize

# Trips have no primary key, so all columns form the deduplication key. Pickup time comes first
# because it is nearly unique: when an aggregation spills and sorts, it resolves most comparisons.
TRIP_IDENTITY = (PICKUP, *(name for name in TRIP if name != PICKUP))

# Maps each column that must be positive to its rejection reason.
VALIDITY_RULES = {"trip_distance": "distance", "fare_amount": "fare"}


def filter_positive(
    df: DataFrame, columns: Iterable[str] = VALIDITY_RULES
) -> DataFrame:
    """Keep rows where all the given columns are positive. Null and NaN fail the check."""
    return df.filter(reduce(operator.and_, map(is_positive, columns)))


def drop_incomplete(df: DataFrame, columns: Iterable[str] = TRIP) -> DataFrame:
    """Drop rows with null or NaN in any of the given columns."""
    return df.dropna(subset=list(columns))


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_min``. Zero and negative durations are kept so audits can detect them."""
    return trips.withColumn("trip_duration_min", trip_minutes())


def deduplicate_with_counts(
    trips: DataFrame, group_keys: Sequence[str] = (MONTH,)
) -> DataFrame:
    """Deduplicate trips within each ``group_keys`` group, counting occurrences in ``copies``.

    Nulls compare equal and NaN is treated as null. If ``row_seq`` is present, the lowest is kept.
    Rows per task are bounded, and heavily duplicated trips are aggregated before the shuffle.
    """
    seq_aggregate = {"row_seq": F.min} if "row_seq" in trips.columns else {}
    normalized_df = without_nan(trips).withColumn("copies", F.lit(1))
    return merge_duplicates(
        normalized_df,
        [*TRIP_IDENTITY, *group_keys],
        {"copies": count_total, **seq_aggregate},
    )


def deduplicate_trips(
    trips: DataFrame, group_keys: Sequence[str] = (MONTH,)
) -> DataFrame:
    """Keep the first occurrence of each trip within each ``group_keys`` group."""
    deduped_df = deduplicate_with_counts(trips, group_keys)
    return deduped_df.select(
        *(name for name in trips.columns if name in deduped_df.columns)
    )


def clean_trips(trips: DataFrame, group_keys: Sequence[str] = (MONTH,)) -> DataFrame:
    """Build silver trips: drop invalid rows, deduplicate per ``group_keys`` and add duration."""
    return with_duration(deduplicate_trips(filter_positive(trips), group_keys))


def find_rejects(trips: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows :func:`clean_trips` drops, each with a ``reason``, and the accepted count.

    A valid row with a unique hash is always accepted, so for most rows only the hash is shuffled.
    The remaining rows are compared on all columns, so hash collisions do not affect the result.
    """
    row_hash = F.xxhash64(trip_fingerprint(), MONTH).alias("row_hash")
    is_valid = is_valid_trip().eqNullSafe(True)
    is_duplicate_hash = F.col("rows") > 1
    # One row per duplicate hash, plus a null-hash row that aggregates all the unique hashes.
    hash_counts = checkpoint(
        trips.groupBy(row_hash)
        .agg(F.count("*").alias("rows"), F.count_if(is_valid).alias("valid_rows"))
        .groupBy(F.when(is_duplicate_hash, F.col("row_hash")).alias("row_hash"))
        .agg(F.sum("valid_rows").alias("valid_rows"))
    )
    unique_valid_count = (
        hash_counts.filter(F.col("row_hash").isNull())
        .agg(count_total("valid_rows"))
        .first()[0]
    )
    joined_df = lookup_join(
        trips.select("*", row_hash), hash_counts, ["row_hash"], "left", stored=True
    )
    candidates = materialize(
        joined_df.filter(F.col("valid_rows").isNotNull() | ~is_valid).select(
            *trips.columns
        )
    )

    first_occurrences = deduplicate_with_counts(candidates).select(
        "row_seq", F.lit(True).alias("is_first")
    )
    reason = F.when(F.col("is_first").isNull(), "duplicate")
    for column, rule in VALIDITY_RULES.items():
        reason = reason.when(~is_positive(column).eqNullSafe(True), rule)
    flagged_df = without_nan(candidates).join(first_occurrences, "row_seq", "left")
    rejects = flagged_df.filter(reason.isNotNull()).select(
        *trips.columns, reason.alias("reason")
    )
    return rejects, unique_valid_count + clean_trips(candidates).count()
