"""Tests for deduplicating tables that need more partitions than an unbuffered shuffle allows."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import trip, create_trips_df
from tests.compare import assert_rows, get_physical_plan
from tripflow.operators import audits
from tripflow.operators.cleaning import deduplicate_with_counts
from tripflow.operators.joins import (
    BROADCAST_SETTING,
    TASK_ROWS_SETTING,
    get_shuffle_partitions,
)

UNIQUE_TRIPS = [trip(pulocationid=1000 + zone) for zone in range(2001)]


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(TASK_ROWS_SETTING, "10")


def get_max_shuffle_partitions(df) -> int:
    """Return the largest partition count of any hash shuffle in the physical plan."""
    return max(
        map(
            int,
            re.findall(
                r"Arguments: hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)
            ),
        )
    )


def test_cross_month_audit_shuffles_only_duplicate_candidates(spark):
    duplicate_trips = [
        trip(),
        trip(),
        trip(source_month="2021-03"),
        trip(extra=1.0),
        trip(extra=1.0),
    ]
    result = audits.find_cross_month_duplicates(
        create_trips_df(spark, duplicate_trips + UNIQUE_TRIPS)
    )
    assert get_max_shuffle_partitions(result) == spark.sparkContext.defaultParallelism
    assert_rows(result.select(*result.columns[:5]), [(1, "2021-01", "2021-03", 2, 3)])


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000"])
def test_hash_collisions_are_resolved_by_comparing_full_trips(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    # Spark's hash skips nulls, so these two distinct trips collide.
    colliding_trips = [trip(extra=None, mta_tax=3.0), trip(extra=3.0, mta_tax=None)]
    duplicate_trips = [trip(extra=x) for x in [0.0, -0.0] + [float("nan"), None] * 100]
    deduplicated = deduplicate_with_counts(
        create_trips_df(spark, colliding_trips + duplicate_trips + UNIQUE_TRIPS)
    )
    expected_unique = [
        (row_seq, 1) for row_seq in [1, 2, *range(205, 205 + len(UNIQUE_TRIPS))]
    ]
    assert dict(deduplicated.dtypes)["copies"] == "bigint"
    assert_rows(
        deduplicated.select("row_seq", "copies"), [(3, 2), (5, 200), *expected_unique]
    )


def test_table_without_duplicates_keeps_every_trip(spark):
    deduplicated = deduplicate_with_counts(create_trips_df(spark, UNIQUE_TRIPS))
    assert_rows(
        deduplicated.agg(F.count("*"), F.max("copies")), [(len(UNIQUE_TRIPS), 1)]
    )


def test_cleaning_rule_comparison_shuffles_only_duplicate_candidates(spark):
    dirty_trips = [
        trip(),
        trip(),
        trip(vendorid=None),
        trip(extra=None),
        trip(fare_amount=0.0),
        trip(None),
    ]
    variants = audits.compare_cleaning_rules(
        create_trips_df(spark, dirty_trips + UNIQUE_TRIPS)
    )
    assert get_max_shuffle_partitions(variants) <= max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(variants)
    )
    expected_counts = {"raw": 2006, "lean": 2005, "complete": 2004, "clean": 2004}
    expected = [(name, count, 12.0 * count) for name, count in expected_counts.items()]
    assert_rows(variants.select("variant_name", "row_count", "total_revenue"), expected)


def test_duplicates_above_broadcast_threshold_do_not_force_full_shuffle(
    spark, configure
):
    configure(BROADCAST_SETTING, "1000")
    variants = audits.compare_cleaning_rules(
        create_trips_df(spark, UNIQUE_TRIPS + UNIQUE_TRIPS[:100])
    )
    assert get_max_shuffle_partitions(variants) <= max(
        spark.sparkContext.defaultParallelism, 40
    )
    expected_counts = {"raw": 2101, "lean": 2101, "complete": 2101, "clean": 2001}
    expected = [(name, count, 12.0 * count) for name, count in expected_counts.items()]
    assert_rows(variants.select("variant_name", "row_count", "total_revenue"), expected)


@pytest.mark.parametrize("broadcast_bytes", ["40", "1000"])
def test_saturated_filter_does_not_merge_or_drop_distinct_trips(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    deduplicated = deduplicate_with_counts(
        create_trips_df(spark, UNIQUE_TRIPS + UNIQUE_TRIPS[:1000])
    )
    expected = [(row_seq, 2 if row_seq <= 1000 else 1) for row_seq in range(1, 2002)]
    assert_rows(deduplicated.select("row_seq", "copies"), expected)
