"""Tests for writing trips that span more monthly partitions than a task's open file limit."""

import pytest
from pyspark.sql import functions as F

from tests.builders import in_month, create_trips_df
from tripflow.operators.months import generate_month_range
from tripflow.plans.backfill import BRONZE, SILVER, Backfill
from tripflow.plans.gold import build_lean_gold
from tripflow.sources.deliveries import TableTripSource
from tripflow.sources.lake import MAX_OPEN_FILES

MONTHS = list(generate_month_range("2019-01", MAX_OPEN_FILES + 2))
FILES = 4


@pytest.fixture
def history(spark, tmp_path, configure):
    """Return trips from Parquet files that each hold one trip per month and cost 16 MB to open."""
    configure("spark.sql.files.openCostInBytes", "16m")
    configure("spark.sql.files.minPartitionNum", "1")
    path = str(tmp_path / "history")
    trips_df = create_trips_df(
        spark, (in_month(month) for month in MONTHS for _ in range(FILES))
    )
    trips_df.repartitionById(FILES, F.col("row_seq").cast("int")).write.parquet(path)
    return spark.read.parquet(path)


def get_max_rows_per_task(dataset) -> int:
    """Return the maximum row count written by one task, using the task ID in each file name."""
    task_id = F.substring_index("_metadata.file_name", "-", 2)
    task_counts_df = dataset.spark.read.parquet(dataset.path).groupBy(task_id).count()
    return max(row_count for _, row_count in task_counts_df.collect())


def test_lean_gold_bounds_task_size_for_long_history(lake, history):
    daily_df = build_lean_gold(lake, TableTripSource(history), MONTHS).rows
    actual = daily_df.select("source_month", "total_trips", "total_revenue").collect()
    assert sorted(actual) == [(month, FILES, 12.0 * FILES) for month in MONTHS]
    assert get_max_rows_per_task(lake["bronze/trips"]) == 2 * len(MONTHS)


def test_publish_writes_all_rows_in_bounded_tasks_and_restores_conf(
    spark, lake, history
):
    bronze = lake["bronze/trips"]
    original_conf = spark.conf.getAll
    bronze.publish(history)
    assert spark.conf.getAll == original_conf
    assert sorted(bronze.read().collect()) == sorted(history.collect())
    assert get_max_rows_per_task(bronze) == 2 * len(MONTHS)


def test_long_backfill_step_bounds_task_size(lake, history):
    report = Backfill(TableTripSource(history), lake, months_per_step=len(MONTHS)).run()
    assert [attempt.silver_rows for attempt in report.attempts] == [FILES] * len(MONTHS)
    assert get_max_rows_per_task(lake[BRONZE]) == 2 * len(MONTHS)
    assert get_max_rows_per_task(lake[SILVER]) == 4
