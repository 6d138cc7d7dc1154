"""Tests for streaming jobs, including checkpoint recovery after a mid-batch failure."""

import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    day,
    make_daily_metrics,
    create_df,
    in_month,
    create_series_df,
    trip,
    create_trips_df,
)
from tests.compare import assert_rows, get_physical_plan
from tests.faults import stop_at
from tripflow.schemas import DAILY, DATE, FLEET_LOAD, ZONE
from tripflow.sources.tables import Table
from tripflow.streaming import landing
from tripflow.streaming.closing import DailyClose
from tripflow.streaming.fleets import LoadUpsert, RevenueAlerts
from tripflow.streaming.ingest import CsvIngest, SilverIngest
from tripflow.streaming.sinks import BatchTable
from tripflow.streaming.totals import (
    ROLLING_WEEK,
    keep_daily_gold,
    keep_rolling_weeks,
    create_streaming_session,
)


def test_csv_files_are_ingested_exactly_once_after_crash(spark, lake, tmp_path):
    # The malformed line is synthetic test data.
    csv_contents = {
        "a": "total_amount\n1\n1\n",
        "b": "total_amount\n5\nfive\n",
        "c": "total_amount\n",
    }
    (tmp_path / "landing").mkdir()
    for name, content in csv_contents.items():
        (tmp_path / "landing" / f"{name}_2021-01.csv").write_text(content)
    job = CsvIngest(lake)

    def run_ingest():
        lines_df = landing.read_csv_stream(
            spark, str(tmp_path / "landing"), files_per_batch=2
        )
        landing.run_available_now(job(lines_df), str(tmp_path / "checkpoint"))

    with stop_at(BatchTable, "append", call=3), pytest.raises(StreamingQueryException):
        run_ingest()
    run_ingest()
    expected = [(2, 0, 2.0), (1, 1, 5.0), (0, 0, 0.0)]
    assert_rows(job.ledger().drop("file_name", "source_month"), expected)
    assert_rows(job.bronze.read().select("total_amount"), [(1.0,), (1.0,), (5.0,)])
    assert_rows(job.quarantine.read().select("line_no", "line_text"), [(3, "five")])


def test_daily_gold_counts_retried_batch_once_and_includes_late_trips(
    spark, warehouse, tmp_path
):
    table = warehouse.table("days", DAILY)
    job = partial(keep_daily_gold, table=table)
    first_batch_df = create_trips_df(spark, [trip(), trip("2030-06-15 10:00")])
    with stop_at(Table, "_publish"), pytest.raises(StreamingQueryException):
        landing.replay_table([first_batch_df], job, str(tmp_path))
    landing.replay_table([create_trips_df(spark, [trip()])], job, str(tmp_path))
    assert_rows(
        table.read().selectExpr(f"year({DATE})", "total_trips"), [(2021, 2), (2030, 1)]
    )


def test_state_partition_count_is_independent_of_parent_session(
    spark, warehouse, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "2000")
    job = partial(keep_daily_gold, table=warehouse.table("days", DAILY))
    session = create_streaming_session(spark, partitions=2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    landing.replay_table(
        [create_trips_df(spark, [trip()])], job, str(tmp_path), session
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2


def test_rolling_weeks_count_retried_batch_once(spark, warehouse, tmp_path):
    table = warehouse.table("weeks", ROLLING_WEEK)
    job = partial(
        keep_rolling_weeks,
        zones=create_df(spark, [(7, "North", "A", "B")], ZONE),
        table=table,
    )
    first_batch_df = create_trips_df(
        spark, [trip(total_amount=7.0), trip(pulocationid=9, total_amount=None)]
    )
    with stop_at(Table, "_publish"), pytest.raises(StreamingQueryException):
        landing.replay_table([first_batch_df], job, str(tmp_path))
    second_batch = [
        trip("2021-01-07 23:59", vendorid=None, total_amount=14.0),
        trip(at=None),
    ]
    landing.replay_table([create_trips_df(spark, second_batch)], job, str(tmp_path))
    expected = [("North", day(end_day), 1, 7.0, 1.0) for end_day in range(1, 7)]
    expected += [("North", day(7), 1, 21.0, 3.0)]
    expected += [("North", day(end_day), 0, 14.0, 2.0) for end_day in range(8, 14)]
    assert_rows(
        table.read(),
        expected + [(None, day(end_day), 1, 0.0, 0.0) for end_day in range(1, 8)],
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_silver_fingerprint_lookup_prunes_partitions_and_columns(spark, lake):
    job = SilverIngest(lake)
    job.process(create_trips_df(spark, [trip(), in_month("2021-03")]), 0)
    batch_df = create_df(
        spark, [(18_628, 0)], {"pickup_day_no": "int", "trip_hash": "bigint"}
    )
    fingerprints_df = job.known_fingerprints(batch_df, 1)
    assert len(fingerprints_df.inputFiles()) == 1
    assert re.search(
        r"PartitionFilters: .*pickup_week_no#\d+L = 2661",
        get_physical_plan(fingerprints_df),
    )
    assert (
        "ReadSchema: struct<trip_hash:bigint,pickup_day_no:int>"
        in get_physical_plan(fingerprints_df)
    )


def test_alert_deduplication_reads_only_alerts_near_batch_dates(spark, warehouse):
    job = RevenueAlerts(warehouse, create_series_df(spark, {1: [9.0, 10.0, 11.0]}))
    load_rows = [
        (1, 1, day(day_num), *make_daily_metrics(99.0)) for day_num in (9, 400, 401)
    ]
    job.process(create_df(spark, load_rows, FLEET_LOAD), 0)
    job.process(create_df(spark, [], FLEET_LOAD), 1)
    prior_alerts_df = job.raised_near(create_df(spark, load_rows[2:], FLEET_LOAD), 2)
    assert len(prior_alerts_df.inputFiles()) == prior_alerts_df.count() == 1


def test_silver_deduplicates_trips_when_batch_is_replayed(spark, lake):
    job = SilverIngest(lake)
    first_batch = [trip(extra=None), trip(at=None)]
    second_batch = [
        trip(extra=float("nan"), source_month="2021-05"),
        trip(at=None),
        trip(extra=1.0),
    ]
    for batch_id, rows in [
        (0, first_batch),
        (1, second_batch),
        (1, second_batch),
        (2, []),
    ]:
        job.process(create_trips_df(spark, rows), batch_id)
    assert_rows(job.silver().select("extra"), [(None,), (0.0,), (1.0,)])


def test_daily_close_publishes_once_and_records_late_trips_as_corrections(spark, lake):
    job = DailyClose(lake, allowance_days=7)
    wrong_year = "2030-06-15 10:00"
    last_closed = "2021-01-24 23:59"
    first_open = "2021-01-25 00:00"
    january_trips = [
        trip(wrong_year),
        trip(last_closed),
        trip(first_open),
        trip(at=None),
    ]
    february_trips = [
        trip(pickup_time, source_month="2021-02")
        for pickup_time in (last_closed, first_open)
    ]
    job.process(create_trips_df(spark, january_trips), 0)
    assert job.final.read().isEmpty()
    for _ in range(2):
        job.process(create_trips_df(spark, february_trips), 1)
        assert_rows(job.final.read(), [(day(24), 1, 12.0)])
    job.process(create_trips_df(spark, [in_month("2021-03")]), 2)
    job.process(create_trips_df(spark, [trip(first_open)]), 3)

    assert_rows(job.final.read(), [(day(24), 1, 12.0), (day(25), 2, 24.0)])
    assert job.corrections.read().count() == 3
    status_df = job.books().select("status", "on_time_trips", "correction_trips")
    assert_rows(
        status_df, [("closed", 1, 1), ("closed", 2, 1), ("open", 1, 0), ("open", 1, 0)]
    )


def test_stale_or_split_load_does_not_overwrite_higher_precedence_row(spark, warehouse):
    history_df = create_series_df(spark, {1: [1.0, 2.0]})
    batches = [
        [
            (1, 2, day(1), *make_daily_metrics(20.0, trips=5)),
            (1, 2, None, *make_daily_metrics(0.0)),
        ],
        [
            (1, 1, day(1), *make_daily_metrics(10.0, trips=9)),
            (1, 2, day(1), *make_daily_metrics(21.0, trips=4)),
        ],
    ]
    for batch_id in (0, 0, 1):
        job = LoadUpsert(warehouse, history_df)
        job.process(create_df(spark, batches[batch_id], FLEET_LOAD), batch_id)
    assert_rows(
        job.table.read().select("total_revenue", "load_no"), [(20.0, 2), (2.0, None)]
    )
    assert job.undated.read().count() == 1


def test_revenue_alert_fires_once_against_fixed_baseline(spark, warehouse):
    history_df = create_series_df(spark, {1: [9.0, 10.0, 11.0], 2: [0.1] * 3})
    load_rows = [
        (fleet, 1, day(9), *make_daily_metrics(revenue))
        for fleet in (1, 2)
        for revenue in (12.0, 13.0)
    ]
    for batch_id, stored_df in [
        (0, history_df),
        (0, history_df),
        (1, history_df.limit(0)),
    ]:
        job = RevenueAlerts(warehouse, stored_df)
        job.process(create_df(spark, load_rows * 2, FLEET_LOAD), batch_id)
    assert_rows(job.alerts(), [(1, 1, day(9), 13.0, 3.0)])
