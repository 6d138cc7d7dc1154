"""Tests for compacting a trip table by pickup time."""

import re
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import trip, create_trips_df
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.faults import capture_write_plans
from tripflow.errors import VerificationError
from tripflow.plans import compaction
from tripflow.schemas import MONTH, PICKUP


@pytest.fixture
def table(spark, warehouse):
    daily_trips = [
        trip(f"2021-01-{day:02} 09:00", source_month=f"2021-0{day % 3 + 1}")
        for day in range(1, 21)
    ]
    tied_pickups = [trip("2021-01-10 12:00")] * 25
    null_pickups = [trip(at=None)] * 11
    rows = [
        *daily_trips,
        *tied_pickups,
        *null_pickups,
        trip("2030-06-01 00:00", total_amount=float("nan")),
    ]
    table = warehouse.table("trips")
    table.replace(create_trips_df(spark, rows).repartition(3), partition_by=[MONTH])
    return table


def test_repeated_compaction_writes_full_files_ordered_by_pickup_time(table):
    original_rows = collect_rows(table.read())
    for _ in range(2):
        compacted = compaction.compact(table, rows_per_file=10)
    assert_rows(table.read().drop("pickup_month"), original_rows)
    report = compaction.build_file_report(compacted).drop("first_pickup", "last_pickup")
    expected = [
        ("2021-01", 45, 3, 540.0, 5, 10),
        (None, 11, 1, 132.0, 2, 10),
        ("2030-06", 1, 1, 0.0, 1, 1),
    ]
    assert_rows(report, expected)
    pickup_ranges = (
        compacted.groupBy("_metadata.file_path")
        .agg(F.min(PICKUP), F.max(PICKUP))
        .dropna()
    )
    sorted_ranges = sorted(row[1:] for row in collect_rows(pickup_ranges))
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(sorted_ranges))


def test_date_filter_prunes_month_partitions(table):
    filtered = compaction.read_trips_between(
        compaction.compact(table), date(2021, 1, 2), date(2021, 1, 4)
    )
    assert filtered.count() == 3
    assert (
        "<= 2021-01"
        in get_physical_plan(filtered).partition("PartitionFilters")[2].splitlines()[0]
    )


def test_original_table_is_preserved_if_compaction_loses_a_row(table, monkeypatch):
    original_positions = compaction._positions
    original_folders = table.folders()
    monkeypatch.setattr(
        compaction,
        "_positions",
        lambda trips: original_positions(trips).filter("row_seq > 1"),
    )
    with pytest.raises(VerificationError):
        compaction.compact(table)
    assert table.folders() == original_folders


def test_full_rows_are_shuffled_once(spark, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    (plan,) = capture_write_plans(
        spark, lambda: compaction.compact(table, 10), "/trips/"
    )
    assert len(re.findall(r"\) Exchange\b", plan)) == 1


def test_sorted_keys_are_numbered_without_another_shuffle(table, configure):
    configure("spark.tripflow.rowsPerTask", "3")
    numbered = compaction._positions(table.read())
    assert not re.search(r"\) (Exchange|Sort)\b", get_physical_plan(numbered))
    month_window = Window.partitionBy("pickup_month").orderBy(PICKUP, MONTH, "row_seq")
    assert numbered.count() == 57
    assert_rows(
        numbered, numbered.withColumn("position", F.row_number().over(month_window))
    )
