"""Tests for warehouse tables, monthly datasets and the scratch directory."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest

from tests.builders import (
    day,
    make_daily_metrics,
    create_df,
    in_month,
    create_series_df,
    create_trips_df,
)
from tests.compare import assert_rows
from tests.faults import SimulatedJobFailure, stop_at, get_parquet_mtimes
from tripflow import files, scratch
from tripflow.errors import EmptyStageError, PipelineError, VerificationError
from tripflow.schemas import DAILY, DATE, FLEET_DAILY, FLEET_DAY
from tripflow.sources import tables
from tripflow.sources.tables import Warehouse


def create_daily_df(spark, **revenues):
    """Create a daily metrics DataFrame, where ``d2=5.0`` means a revenue of 5 on day 2."""
    rows = [
        (day(int(day_key[1:])), *make_daily_metrics(revenue))
        for day_key, revenue in revenues.items()
    ]
    return create_df(spark, rows, DAILY)


def test_failure_before_commit_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("days", DAILY)
    snapshot_df = table.replace(create_daily_df(spark, d1=1.0))
    with stop_at(files, "touch"), pytest.raises(SimulatedJobFailure):
        table.replace(create_daily_df(spark, d1=2.0))
    assert_rows(table.read(), create_daily_df(spark, d1=1.0))

    table.replace(create_daily_df(spark, d1=3.0))
    assert_rows(table.read(), create_daily_df(spark, d1=3.0))
    assert_rows(snapshot_df, create_daily_df(spark, d1=1.0))


def test_failed_check_preserves_existing_rows(spark, warehouse):
    def fail_check(written_df):
        raise VerificationError(f"{written_df.count()} rows")

    table = warehouse.table("days")
    table.replace(create_daily_df(spark, d1=1.0))
    with pytest.raises(VerificationError, match="2 rows"):
        table.replace(create_daily_df(spark, d1=2.0, d2=2.0), check=fail_check)
    assert_rows(table.read(), create_daily_df(spark, d1=1.0))


def test_unwritten_table_reads_as_empty_only_with_declared_schema(warehouse):
    assert warehouse.table("days", DAILY).read().isEmpty()
    with pytest.raises(EmptyStageError):
        warehouse.table("days").read()


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("days", DAILY, in_cells=True)
    table.replace(create_daily_df(spark, d0=1.0, d1=1.0, d2=1.0))
    partition_dir_2020 = table.folders()[0]
    table.upsert(create_daily_df(spark, d2=5.0, d400=6.0), [DATE])
    assert_rows(table.read(), create_daily_df(spark, d0=1.0, d1=1.0, d2=5.0, d400=6.0))
    assert partition_dir_2020 in table.folders()
    assert_rows(warehouse.table("days").read(), table.read())

    table.replace(create_daily_df(spark, d1=7.0))
    assert_rows(table.read(), create_daily_df(spark, d1=7.0))


def test_single_row_upsert_rewrites_one_partition_after_bucket_config_change(
    spark, warehouse, configure
):
    table = warehouse.table("fleets", FLEET_DAILY, in_cells=True)
    table.replace(create_series_df(spark, dict.fromkeys(range(50), [1.0] * 200)))
    original_dirs = set(table.folders())
    configure("spark.tripflow.cell.fleetBuckets", "3")
    table.upsert(create_series_df(spark, {7: [2.0]}), FLEET_DAY)
    assert (len(original_dirs), len(original_dirs - set(table.folders()))) == (16, 1)
    assert_rows(table.read().groupBy("total_revenue").count(), [(1.0, 9999), (2.0, 1)])


def test_table_and_log_read_cost_does_not_grow_with_version_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOG_FOLDERS", 2)
    table = warehouse.table("days", DAILY, in_cells=True)
    call_counts = set()
    for i in range(5):
        table.update(
            create_daily_df(spark, d1=1.0),
            lambda _, new_df: new_df,
            log=spark.range(i, i + 1),
        )
        with patch.object(files, "locate", wraps=files.locate) as locate_spy:
            table.read()
        call_counts.add(locate_spy.call_count)
    log_df = table.read_log({"id": "bigint"})
    assert (
        len(call_counts) == 1
        and len({path.rpartition("/")[0] for path in log_df.inputFiles()}) <= 2
    )
    assert_rows(log_df, spark.range(5))


@pytest.mark.parametrize("hint", [b"", b"1"])
def test_reads_latest_version_with_empty_or_stale_version_hint(spark, warehouse, hint):
    table = warehouse.table("days")
    for revenue in (1.0, 2.0):
        table.replace(create_daily_df(spark, d1=revenue))
    files.write_bytes(spark, f"{table.path}/_latest", hint)
    assert_rows(table.read(), create_daily_df(spark, d1=2.0))


def test_migration_to_partitioned_layout_preserves_rows(spark, warehouse):
    warehouse.table("days").replace(create_daily_df(spark, d0=1.0, d1=1.0))
    table = warehouse.table("days", DAILY, in_cells=True)
    table.upsert(create_daily_df(spark, d2=5.0), [DATE])
    assert_rows(table.read(), create_daily_df(spark, d0=1.0, d1=1.0, d2=5.0))


def test_published_table_is_visible_to_other_sessions_via_catalog(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), "published").table(
        "days", DAILY, in_cells=True
    )
    assert spark.newSession().table(table.publish()).isEmpty()
    table.replace(create_daily_df(spark, d0=1.0))
    table.upsert(create_daily_df(spark, d1=2.0), [DATE])
    assert_rows(
        spark.newSession().table("published.days"),
        create_daily_df(spark, d0=1.0, d1=2.0),
    )


def test_republishing_month_overwrites_only_its_partition(spark, lake):
    bronze = lake["bronze/trips"]
    bronze.publish(
        create_trips_df(spark, [in_month("2021-01"), in_month("2021-02")] * 2)
    )
    january_mtimes = get_parquet_mtimes(f"{bronze.path}/source_month=2021-01")
    bronze.publish(create_trips_df(spark, [in_month("2021-02")]))
    assert bronze.row_counts() == {"2021-01": 2, "2021-02": 1}
    assert get_parquet_mtimes(f"{bronze.path}/source_month=2021-01") == january_mtimes


def test_publish_clears_covered_month_with_no_input_rows(spark, lake):
    bronze = lake["bronze/trips"]
    bronze.publish(create_trips_df(spark, [in_month("2021-01"), in_month("2021-02")]))
    bronze.publish(create_trips_df(spark, []), covering=["2021-02", "2021-03"])
    assert bronze.row_counts() == {"2021-01": 1}


def test_verify_detects_missing_row(spark, lake):
    bronze = lake["bronze/trips"]
    bronze.write(create_trips_df(spark, [in_month("2021-01")]))
    with pytest.raises(VerificationError, match="2021-01"):
        bronze.verify({"2021-01": 2})


def test_scratch_dirs_are_under_configured_root(spark):
    assert scratch.new_folder(spark, "work").startswith(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    )


def test_job_cleans_up_only_its_own_materialized_data(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_stashes():
        inner_paths = scratch.materialize(spark.range(3)).inputFiles()
    assert inner_paths and not any(files.exists(spark, path) for path in inner_paths)
    assert outer_df.count() == 3


def test_cluster_requires_configured_scratch_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PipelineError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
