"""Tests that per-task memory use stays bounded as the trips table grows."""

import pytest
from pyspark.sql import functions as F

from tests.builders import in_month, create_trips_df
from tests.compare import assert_matches_sql, get_physical_plan
from tests.faults import has_sort_in_write_plan
from tripflow.operators.cleaning import deduplicate_with_counts
from tripflow.queries.catalog import get_all_queries, get_reference_sql

ROWS_PER_TASK_SETTING = "spark.tripflow.rowsPerTask"


def get_shuffle_and_agg_steps(df) -> list[str]:
    """Return the plan's shuffle and aggregation nodes, starting closest to the first scan."""
    nodes = (
        line.split()[1]
        for line in get_physical_plan(df).splitlines()
        if line.startswith("(")
    )
    return [node for node in nodes if node in ("Exchange", "HashAggregate")]


@pytest.mark.parametrize(
    "name",
    [
        "cross_month_duplicates",
        "drop_duplicate_rows",
        "gold_variants_comparison",
        "refund_adjusted_revenue",
    ],
)
def test_large_input_is_repartitioned_before_aggregation(
    spark, odd_dir, configure, name
):
    configure(ROWS_PER_TASK_SETTING, "100")
    query = get_all_queries()[name]
    result_df = query(spark, odd_dir)
    assert "REPARTITION_BY_NUM" in get_physical_plan(result_df)
    assert_matches_sql(result_df, odd_dir, get_reference_sql(query))


@pytest.mark.parametrize("distinct", [2000, 8000])
def test_rows_per_task_stay_bounded_as_table_grows(spark, configure, distinct):
    configure(ROWS_PER_TASK_SETTING, "200")
    rows = (in_month("2021-01", pulocationid=zone) for zone in range(distinct))
    deduplicated_df = deduplicate_with_counts(create_trips_df(spark, rows))
    assert get_shuffle_and_agg_steps(deduplicated_df)[0] == "Exchange"
    task_counts_df = (
        deduplicated_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
    )
    assert max(row_count for _, row_count in task_counts_df.collect()) < 300


def test_heavily_duplicated_trip_is_aggregated_before_shuffle(spark, configure):
    configure(ROWS_PER_TASK_SETTING, "200")
    extras = [float("nan"), None] * 500 + [0.0, -0.0, 1.0]
    deduplicated_df = deduplicate_with_counts(
        create_trips_df(spark, (in_month("2021-01", extra=x) for x in extras))
    )
    assert get_shuffle_and_agg_steps(deduplicated_df)[0] == "HashAggregate"
    actual = sorted(deduplicated_df.select("row_seq", "copies").collect())
    assert actual == [(1, 1000), (1001, 2), (1003, 1)]


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("gold_monthly_lean", "/bronze/trips,"),
        ("backfill_layers", "/(bronze/trips|silver/complete_trips),"),
    ],
)
def test_month_partitioned_write_avoids_sort(spark, odd_dir, name, folder):
    assert not has_sort_in_write_plan(
        spark, lambda: get_all_queries()[name](spark, odd_dir), folder
    )


def test_refund_matching_avoids_sort_merge_join(spark, odd_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    query = get_all_queries()["refund_adjusted_revenue"]
    result_df = query(spark, odd_dir)
    assert "SortMergeJoin" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, odd_dir, get_reference_sql(query))
