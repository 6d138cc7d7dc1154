"""Tests that joins and ordering match standard Spark results while spreading hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_rows, get_physical_plan
from tripflow.operators import ordering
from tripflow.operators.joins import BROADCAST_SETTING, lookup_join


@pytest.fixture
def scattered(spark):
    """Return rows for three keys (one hot, one null) with large gaps in the sort column."""
    rng = random.Random(2)
    sort_values = rng.sample(range(-(2**62), 2**62 - 1), 900) + list(
        range(2**62, 2**62 + 100)
    )
    rows = [(rng.choice(["hot"] * 6 + ["cold", None]), value) for value in sort_values]
    return create_df(spark, rows, {"key": "string", "place": "bigint"})


def reference_row_number(df, *keys):
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("place"))
    return df.withColumn("position", row_number)


@pytest.mark.parametrize("bound", ["0", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, configure, how, bound):
    configure(BROADCAST_SETTING, bound)
    df = spark.range(5000).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(40).selectExpr("nullif(id, 7) AS key", "id * 2 AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert_rows(joined_df, df.join(lookup_df, "key", how).select(joined_df.columns))


@pytest.mark.usefixtures("without_broadcasts")
def test_duplicate_hot_key_rows_are_spread_across_tasks(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 1, id) AS key"
    )
    joined_df = lookup_join(
        df, spark.range(60_000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    by_task = joined_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    assert (
        max(
            hot_key_count
            for _, hot_key_count in by_task.agg(F.count_if(F.col("key") == 1)).collect()
        )
        < 10_000
    )


def test_broadcast_threshold_accounts_for_strings_in_structs(spark, configure):
    configure(BROADCAST_SETTING, "5000")
    for string_expr, should_broadcast in (
        ("'short'", True),
        ("repeat('x', 999)", False),
    ):
        lookup_df = spark.range(10).selectExpr(
            "id", f"struct(id, {string_expr}) AS value"
        )
        assert (
            "salt"
            not in get_physical_plan(lookup_join(spark.range(9), lookup_df, ["id"]))
        ) == should_broadcast


def test_with_row_number_matches_window_function(scattered):
    numbered_df = ordering.with_row_number(scattered, ["key"], "place")
    assert_rows(numbered_df, reference_row_number(scattered, "key"))


def test_range_buckets_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "if(id % 10 = 0, id * 1000000000, id) AS place"
    )
    bucket_sizes_df = (
        ordering.bucket_by_range(skewed_df, "place").groupBy(ordering.BUCKET).count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[
        0
    ] < 2 * 100_000 / ordering.get_bucket_count(skewed_df)


@pytest.mark.parametrize(
    ("count", "per"), [(5, ["key"]), (500_000, ["key"]), (150, []), (0, [])]
)
def test_first_n_per_group_matches_window_function(scattered, count, per):
    expected_df = reference_row_number(scattered, *per).filter(
        F.col("position") <= count
    )
    assert_rows(
        ordering.take_first_n_per_group(scattered.repartition(5), count, "place", per),
        expected_df,
    )


def test_first_n_per_group_handles_too_many_groups_for_literal_filter(spark):
    df = spark.range(3000).selectExpr("id % 400 AS key", "-id AS place")
    expected_df = reference_row_number(df, "key").filter("position <= 2")
    assert_rows(ordering.take_first_n_per_group(df, 2, "place", ["key"]), expected_df)


def test_order_statistics_account_for_weights(spark):
    rows = [(None, 1.0, 98), (None, 5.0, 1), (None, 9.0, 1), ("one", 4.0, 1)]
    counts_df = create_df(
        spark, rows, {"key": "string", "value": "double", "rows": "bigint"}
    )
    ranks = {"least": lambda size: F.lit(1), "runner_up": lambda size: size - 1}
    bucketed_df = ordering.bucket_by_range(counts_df, "value")
    stats_df = ordering.compute_order_statistics(
        bucketed_df, ["key"], "value", ranks, "rows"
    )
    assert_rows(stats_df, [(None, 100, 1.0, 5.0), ("one", 1, 4.0, 4.0)])
