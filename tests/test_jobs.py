"""Tests for batch job idempotency, failure recovery and handling of invalid input."""

import pytest

from tests.builders import (
    day,
    make_daily_metrics,
    create_df,
    in_month,
    trip,
    create_trips_df,
)
from tests.compare import assert_rows, collect_rows
from tests.faults import (
    SimulatedJobFailure,
    count_spark_jobs,
    stop_at,
    get_parquet_mtimes,
)
from tripflow import files
from tripflow.errors import EmptyStageError, SchemaError
from tripflow.plans import gold, models, reissues
from tripflow.plans.medallion import (
    process_delivery,
    compute_layer_totals,
    run_medallion,
)
from tripflow.plans.warehouse import (
    change_column_types,
    get_daily_table,
    sync_daily,
    upsert_daily,
)
from tripflow.queries.layers import medallion_end_to_end
from tripflow.queries.warehouse import warehouse_sync
from tripflow.schemas import DAILY, DATE
from tripflow.sources.deliveries import TableTripSource

STALE_ROWS = [
    (day(1), *make_daily_metrics(1.0)),
    (day(2), *make_daily_metrics(2.0)),
    (None, *make_daily_metrics(3.0)),
]


@pytest.fixture
def stale(spark, warehouse):
    get_daily_table(warehouse).replace(create_df(spark, STALE_ROWS, DAILY))
    return warehouse


def test_failed_month_keeps_existing_gold_without_blocking_others(spark, lake):
    gold.build_gold(
        lake, TableTripSource(create_trips_df(spark, [in_month("2021-01")])), "2021-01"
    )
    source = TableTripSource(
        create_trips_df(spark, [trip(at=None), in_month("2021-03")])
    )
    result = gold.build_gold(lake, source, ["2021-01", "2021-02", "2021-03"])
    assert result.failed == {"2021-01": "empty_gold", "2021-02": "no_rows"}
    assert lake["gold/daily_metrics"].row_counts() == {"2021-01": 1, "2021-03": 1}
    with pytest.raises(EmptyStageError):
        gold.read_gold(lake, "2021-02")


def test_storing_summaries_is_order_independent_and_idempotent(spark, lake):
    late_trip = trip(source_month="2021-02")
    on_time_trip = trip()
    for row in (late_trip, on_time_trip, late_trip):
        gold.store_summaries(lake, create_trips_df(spark, [row]))
    assert_rows(
        gold.consolidate_summaries(lake), [(day(1), 2, 2, 2.0, 10.0, 24.0, 2, 12.0)]
    )


def test_reissue_with_only_null_pickups_deletes_existing_dates_once(spark, lake):
    gold.store_summaries(lake, create_trips_df(spark, [trip()]))
    reissue = create_trips_df(spark, [trip(at=None)])
    assert_rows(
        reissues.refresh_gold(lake, reissue), [(day(1), "delete", 1, 12.0, None, None)]
    )
    assert reissues.refresh_gold(lake, reissue).isEmpty()


@pytest.mark.parametrize(
    ("load", "survivors"),
    [(sync_daily, STALE_ROWS[2:]), (upsert_daily, STALE_ROWS[1:])],
)
def test_daily_load_is_atomic_and_idempotent(spark, stale, load, survivors):
    incoming_rows = [
        (day(1), *make_daily_metrics(None)),
        (day(9), *make_daily_metrics(9.0)),
    ]
    with stop_at(files, "touch", call=2), pytest.raises(SimulatedJobFailure):
        load(stale, create_df(spark, incoming_rows, DAILY))
    assert_rows(get_daily_table(stale).read(), STALE_ROWS)
    for _ in range(2):
        load(stale, create_df(spark, incoming_rows, DAILY))
        assert_rows(get_daily_table(stale).read(), incoming_rows + survivors)


def test_warehouse_rejects_gold_file_with_missing_measures(spark, lake, stale):
    incomplete_df = create_df(spark, STALE_ROWS, DAILY).select(
        DATE, "total_trips", "total_revenue"
    )
    incomplete_df.write.parquet(lake["gold/daily_metrics"].month_folder("2021-01"))
    with pytest.raises(SchemaError, match="total_passengers"):
        sync_daily(stale, gold.read_gold(lake, "2021-01"))


def test_staging_view_reflects_table_updates(spark, stale):
    models.publish_staging_view(stale)
    get_daily_table(stale).replace(create_df(spark, [STALE_ROWS[0]] * 2, DAILY))
    assert_rows(
        spark.table(stale.sql_name("daily_trips_unique")), [(*STALE_ROWS[0], 2)]
    )


def test_all_model_tests_run_even_if_some_fail(stale):
    report = models.check_models(models.build_models(stale))
    assert not report.passed
    assert_rows(report.results.groupBy("passed").count(), [(False, 4), (True, 7)])


def test_type_change_is_idempotent_and_preserves_nulls_and_column_order(
    spark, warehouse
):
    table = warehouse.table("codes")
    table.replace(
        create_df(spark, [(1, 2), (None, 3)], {"code": "bigint", "other": "bigint"})
    )
    change_column_types(table, {"code": "string"})
    folders = table.folders()
    change_column_types(table, {"code": "string"})
    assert table.folders() == folders
    assert_rows(spark.table(warehouse.sql_name("codes")), [("1", 2), (None, 3)])


def test_incremental_runs_with_a_retry_match_full_run(spark, lake, stale):
    january = create_trips_df(spark, [trip(), trip()])
    february = create_trips_df(
        spark, [trip(source_month="2021-02"), in_month("2021-02")]
    )
    run_medallion(lake, stale, january)
    with stop_at(files, "touch", call=4), pytest.raises(SimulatedJobFailure):
        run_medallion(lake, stale, february)
    incremental = run_medallion(lake, stale, february)
    assert_rows(
        incremental.kpis.select(DATE, "total_revenue"),
        [(day(1), 24.0), (day(46), 12.0)],
    )
    assert_rows(stale.table("daily_trips_undated").read(), STALE_ROWS[2:])
    metrics = collect_rows(incremental.metrics)
    assert_rows(run_medallion(lake, stale, january.union(february)).metrics, metrics)


def test_empty_layer_aborts_run_before_warehouse_load(spark, lake, stale):
    with pytest.raises(EmptyStageError, match="silver"):
        run_medallion(lake, stale, create_trips_df(spark, [trip(fare_amount=0.0)]))
    assert_rows(get_daily_table(stale).read(), STALE_ROWS)


def test_invalid_redelivery_updates_only_bronze_without_blocking_other_months(
    spark, lake, warehouse
):
    process_delivery(
        lake,
        warehouse,
        create_trips_df(
            spark, map(in_month, ["2021-01", "2021-02", "2021-03", "2021-04"])
        ),
    )
    april_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(lake.folder).items()
        if "2021-04" in str(path)
    }
    redelivered_trips = [
        trip(fare_amount=0.0),
        trip(at=None, source_month="2021-02"),
        trip(source_month="2021-03"),
    ]
    dates_by_layer = {"bronze": [day(1), day(1), None, day(105)]}
    dates_by_layer |= dict.fromkeys(
        ["silver", "gold", "warehouse"], [day(1), day(15), day(46), day(105)]
    )
    expected = {
        (layer, date, dates.count(date))
        for layer, dates in dates_by_layer.items()
        for date in dates
    }
    for _ in range(2):
        delivery = process_delivery(
            lake, warehouse, create_trips_df(spark, redelivered_trips)
        )
        assert delivery.refused == {"2021-01": "silver", "2021-02": "gold"}
        assert_rows(
            compute_layer_totals(lake, warehouse).select(
                "layer_name", DATE, "row_count"
            ),
            expected,
        )
    assert april_mtimes.items() <= get_parquet_mtimes(lake.folder).items()


def test_stale_lean_gold_is_removed_when_bronze_is_replaced(spark, lake):
    for row in (trip(), trip(vendorid=None)):
        result = gold.build_lean_gold(
            lake, TableTripSource(create_trips_df(spark, [row])), "2021-01"
        )
    assert result.failed == {"2021-01": "empty_gold"}
    assert_rows(lake["bronze/trips"].read().select("vendorid"), [(None,)])
    assert lake["gold/lean_revenue"].row_counts() == {}


def test_freshness_check_uses_the_stored_table(stale):
    reports = [
        models.check_freshness(stale, day(2 + age_days))
        for age_days in (3650, 5000, 5001)
    ]
    outcomes = [(report.results.first().status, report.passed) for report in reports]
    assert outcomes == [("pass", True), ("warn", True), ("error", False)]


@pytest.mark.parametrize(
    ("query", "most"), [(warehouse_sync, 15), (medallion_end_to_end, 30)]
)
def test_pipeline_stays_within_spark_job_limit(spark, data_dir, query, most):
    assert count_spark_jobs(spark, lambda: query(spark, data_dir)) <= most
