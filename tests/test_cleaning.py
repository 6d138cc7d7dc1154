"""Tests for cleaning and daily rollups, using nine trips with hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.builders import day, create_df, trip, create_trips_df
from tests.compare import assert_rows
from tripflow.operators import cleaning, rollups
from tripflow.operators.casting import parse_timestamps
from tripflow.schemas import DAILY, DATE


@pytest.fixture
def dirty(spark):
    columns = (
        "vendorid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
    )
    rows = [
        ("2021-01-01 08:00", 10.5, 1, 2, 2.0, 10.0, 12.0),
        ("2021-01-01 08:00", 10.5, 1, 2, 2.0, 10.0, 12.0),
        ("2021-01-01 09:00", -5, None, 1, 4.0, 20.0, 24.0),
        ("2021-01-01 10:00", 5, 2, 1, 0.0, 5.0, 6.0),
        ("2021-01-02 10:00", 5, 2, 1, 1.0, -5.0, -6.0),
        ("2021-01-02 23:50", 20, 1, None, 3.0, 15.0, 18.0),
        (None, None, 1, 1, 1.0, 5.0, 6.0),
        ("2020-12-31 23:59", 5, 2, 1, 1.0, 5.0, 7.0),
        ("2021-01-02 11:00", 5, 2, 1, float("nan"), 5.0, 6.0),
    ]
    return create_trips_df(
        spark, (trip(*row[:2], **dict(zip(columns, row[2:]))) for row in rows)
    )


def test_silver_keeps_first_occurrence_of_valid_trips(dirty):
    silver = cleaning.clean_trips(dirty).select("row_seq", "trip_duration_min")
    assert_rows(silver, [(1, 10.5), (3, -5.0), (6, 20.0), (7, None), (8, 5.0)])


def test_cleaning_is_idempotent(dirty):
    silver = cleaning.clean_trips(dirty)
    assert_rows(cleaning.clean_trips(silver), silver)


def test_does_not_deduplicate_across_months(spark):
    duplicates = create_trips_df(spark, [trip(), trip(source_month="2021-02")])
    assert cleaning.clean_trips(duplicates).count() == 2


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_rejects_contain_all_rows_excluded_from_silver(
    dirty, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(cleaning, "trip_fingerprint", lambda: "ratecodeid")
    rejects, valid_count = cleaning.find_rejects(dirty)
    expected = [(2, "duplicate"), (4, "distance"), (5, "fare"), (9, "distance")]
    assert_rows(rejects.select("row_seq", "reason"), expected)
    assert valid_count == 5


def test_null_vendor_is_excluded_from_trip_count_but_not_other_metrics(dirty):
    expected = [
        (day(0), 1, 1, 1.0, 5.0, 7.0),
        (day(1), 1, 3, 3.0, 15.0, 36.0),
        (day(2), 1, 0, 3.0, 15.0, 18.0),
    ]
    assert_rows(rollups.compute_daily_metrics(cleaning.clean_trips(dirty)), expected)


def test_lean_revenue_checks_nulls_only_in_its_three_columns(dirty):
    expected = [(day(0), 1, 7.0), (day(1), 3, 30.0), (day(2), 3, 18.0)]
    assert_rows(rollups.compute_lean_revenue(dirty), expected)


def test_consolidated_averages_are_weighted_by_trip_count(spark):
    late_trip = trip(source_month="2021-02", trip_distance=8.0)
    summaries = rollups.compute_daily_summaries(
        create_trips_df(spark, [trip(), trip(), late_trip])
    )
    assert_rows(
        rollups.consolidate_months(summaries),
        [(day(1), 3, 3, 4.0, 10.0, 36.0, 2, 12.0)],
    )


def test_deduplicate_by_key_keeps_selected_row_intact(spark):
    conflicting_rows = [
        (None, 1, None, 9.0, 9.0, 9.0),
        (None, 1, 0, None, 1.0, 1.0),
        (None, None, 9, 9.0, 9.0, 9.0),
    ]
    deduplicated = rollups.deduplicate_by_key(
        create_df(spark, conflicting_rows, DAILY), [DATE]
    )
    assert_rows(deduplicated, [(*conflicting_rows[1], 3)])


def test_invalid_timestamps_raise_if_strict_and_become_null_otherwise(spark):
    raw_timestamps = create_df(
        spark, [("2021-03-14 02:30:00",), ("2021-02-30",), (None,)], {"at": "string"}
    )
    lenient_result = parse_timestamps(raw_timestamps, ["at"], strict=False)
    assert_rows(lenient_result, [(datetime(2021, 3, 14, 2, 30),), (None,), (None,)])
    with pytest.raises(PySparkException, match="at is not a time: 2021-02-30"):
        parse_timestamps(raw_timestamps, ["at"]).collect()
