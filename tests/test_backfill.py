"""Tests for backfill month selection, writes and restarts."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import in_month, create_trips_df
from tests.compare import assert_rows
from tests.faults import SimulatedJobFailure, stop_at, get_parquet_mtimes
from tripflow.errors import IncompleteBackfillError, VerificationError
from tripflow.plans import backfill
from tripflow.plans.backfill import BRONZE, GOLD, SILVER, Backfill, backfill_from
from tripflow.sources.deliveries import TableTripSource
from tripflow.sources.lake import MonthlyDataset


@pytest.fixture(scope="module")
def data_folder(spark, tmp_path_factory):
    """Write monthly source files: December is valid, January missing, February empty, March
    corrupt, April has no complete rows, and May to July are valid."""
    source_dir = tmp_path_factory.mktemp("deliveries")
    trips_by_month = {
        month: [in_month(month)]
        for month in ("2020-12", "2021-05", "2021-06", "2021-07")
    }
    trips_by_month |= {"2021-02": [], "2021-04": [in_month("2021-04", extra=None)]}
    for month, rows in trips_by_month.items():
        create_trips_df(spark, rows).write.parquet(
            str(source_dir / f"trips_{month}.parquet")
        )
    # Simulate a corrupt download with synthetic bytes.
    (source_dir / "trips_2021-03.parquet").write_bytes(b"this is not Parquet")
    return str(source_dir)


@pytest.fixture
def three_months(spark):
    trips = [
        in_month(month) for month in backfill.generate_month_range("2021-01", 3)
    ] * 2
    return TableTripSource(create_trips_df(spark, trips))


def test_unusable_months_count_as_attempts_and_backfill_stops_at_target(
    lake, data_folder
):
    report = backfill_from(lake, data_folder, "2020-12")
    statuses = ["ok", "no_rows", "no_rows", "unreadable", "empty_silver", "ok", "ok"]
    assert [attempt.status for attempt in report.attempts] == statuses
    report.raise_if_short()
    expected_counts = {"2020-12": 1, "2021-05": 1, "2021-06": 1}
    assert lake[SILVER].row_counts() == lake[GOLD].row_counts() == expected_counts
    assert lake[BRONZE].row_counts() == expected_counts | {"2021-04": 1}


def test_incomplete_backfill_raises_but_keeps_completed_months(lake, data_folder):
    report = backfill_from(lake, data_folder, "2021-04", max_attempts=3)
    with pytest.raises(IncompleteBackfillError, match="only 2 of 3"):
        report.raise_if_short()
    assert set(lake[GOLD].row_counts()) == {"2021-05", "2021-06"}


@pytest.mark.parametrize("stopped_at_write", [5, 6])
def test_restart_reprocesses_only_partially_written_month(
    lake, three_months, stopped_at_write
):
    with stop_at(MonthlyDataset, "write", stopped_at_write), pytest.raises(
        SimulatedJobFailure
    ):
        Backfill(three_months, lake, months_per_step=1).run()
    january_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(lake.folder).items()
        if "2021-01" in str(path)
    }

    restarted_job = Backfill(three_months, lake)
    assert restarted_job.run().succeeded
    assert january_mtimes.items() <= get_parquet_mtimes(lake.folder).items()
    assert_rows(
        restarted_job.stored_totals().drop("source_month"), [(2, 1, 2, 24.0)] * 3
    )
    expected_runs = [("2021-01", 1), ("2021-02", 2), ("2021-03", 2)]
    assert_rows(
        restarted_job.ledger().select("source_month", "finished_in_run"), expected_runs
    )


def test_month_is_not_marked_complete_when_gold_is_missing_a_trip(
    lake, three_months, monkeypatch
):
    original_daily_revenue = backfill.daily_revenue
    monkeypatch.setattr(
        backfill,
        "daily_revenue",
        lambda trips, by: original_daily_revenue(trips.filter("row_seq > 1"), by),
    )
    job = Backfill(three_months, lake)
    with pytest.raises(VerificationError, match="2021-01"):
        job.run()
    assert job.ledger().isEmpty()


def test_error_unrelated_to_source_files_aborts_backfill(spark, lake):
    trips = create_trips_df(spark, [in_month("2021-01")]).repartition(2)
    failing_trips = trips.withColumn(
        "extra", F.raise_error("made-up loss of an executor").cast("double")
    )
    with pytest.raises(PySparkException, match="loss of an executor"):
        Backfill(TableTripSource(failing_trips), lake).run()


def test_month_with_type_mismatch_is_marked_unreadable(spark, lake):
    trips = create_trips_df(spark, [in_month("2021-01")]).withColumn(
        "passenger_count", F.lit(1.9)
    )
    assert (
        Backfill(TableTripSource(trips), lake).run().attempts[0].status == "unreadable"
    )
