"""End-to-end CLI tests, from source files to validated tables."""

import pyarrow.parquet as pq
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
from tripflow.cli import main
from tripflow.plans.warehouse import get_daily_table
from tripflow.queries.catalog import get_all_queries
from tripflow.schemas import DATE, FLEET_LOAD
from tripflow.sources import jdbc


@pytest.fixture
def run(spark, lake, warehouse, tmp_path):
    trips = create_trips_df(spark, [in_month("2021-01"), in_month("2021-03")])
    trips.write.parquet(str(tmp_path / "trips"))
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "trips_2021-01.csv").write_text(
        "trip_distance,fare_amount\n1,5\n"
    )
    (tmp_path / "zones.csv").write_text(
        'LocationID,Borough,Zone,service_zone\r\n1,"A, B",C,D'
    )
    paths = {"lake": lake.folder, "warehouse": warehouse.folder, "here": tmp_path}
    return lambda command: main(command.format(**paths).split())


def test_pipeline_runs_end_to_end(run, lake, warehouse):
    assert run("land --lake {lake} --trips {here}/trips") == 0
    assert run("land --lake {lake} --csv {here}/csv --zones {here}/zones.csv") == 0
    assert run("silver --lake {lake} --trips {lake}/bronze/trips") == 0
    assert run("silver-csv --lake {lake} --csv {lake}/bronze/trips_csv") == 0
    assert run("gold --lake {lake} --trips {lake}/silver/trips") == 0
    assert run("sync --lake {lake} --warehouse {warehouse} --month 2021-01") == 0
    assert (
        run("sync --lake {lake} --warehouse {warehouse} --month 2021-03 --keep-history")
        == 0
    )
    assert run("models --warehouse {warehouse}") == 0
    assert_rows(
        warehouse.table("daily_kpis").read().select(DATE), [(day(15),), (day(74),)]
    )
    assert lake["silver/csv_trips"].row_counts() == {"2021-01": 1}


def test_missing_month_fails_without_truncating_warehouse(run, warehouse):
    assert run("run --lake {lake} --warehouse {warehouse} --trips {here}/trips") == 0
    assert run("gold --lake {lake} --trips {here}/trips --months 2021-02") == 1
    assert run("gold --lake {lake} --trips {here}/nowhere") == 1
    assert run("sync --lake {lake} --warehouse {warehouse} --month 2021-02") == 1
    assert get_daily_table(warehouse).read().count() == 2


def test_commands_accept_single_monthly_file(spark, run, lake, tmp_path):
    trips = create_trips_df(spark, [in_month("2021-05")]).drop(
        "row_seq", "source_month"
    )
    for name in ("trips_2021-05", "nameless"):
        pq.write_table(
            trips.selectExpr("*", "1.25D AS fee").toArrow(),
            tmp_path / f"{name}.parquet",
        )
    for command in ("land", "silver", "gold", "run --warehouse {warehouse}"):
        assert run(command + " --lake {lake} --trips {here}/trips_2021-05.parquet") == 0
        assert run(command + " --lake {lake} --trips {here}/nameless.parquet") == 1
    assert run("intake --lake {lake} --files {here}/trips_2021-05.parquet") == 0
    for layer in (
        "bronze/trips",
        "silver/trips",
        "gold/daily_metrics",
        "gold/lean_revenue",
    ):
        assert lake[layer].row_counts() == {"2021-05": 1}
    assert_rows(lake["bronze/trips"].as_delivered()[0].select("fee"), [(1.25,)])
    assert run("models --warehouse {warehouse} --as-of 2021-06-01") == 0
    assert run("models --warehouse {warehouse} --as-of 2040-01-01") == 1


def test_ingests_csv_and_compacts_table(run, warehouse):
    assert run("ingest-csv --lake {lake} --csv {here}/csv --quoting") == 0
    assert (
        run("compact --warehouse {warehouse} --table trips --trips {here}/trips") == 0
    )
    assert_rows(
        warehouse.table("trips").read().select("pickup_month"),
        [("2021-01",), ("2021-03",)],
    )


def test_incomplete_backfill_exits_nonzero(run):
    assert (
        run("backfill --lake {lake} --trips {here}/trips --start 2021-01 --count 2")
        == 0
    )
    assert (
        run(
            "backfill --lake {lake} --trips {here}/trips --start 2021-01 --max-attempts 4"
        )
        == 1
    )


def test_stream_processes_each_file_exactly_once(run, warehouse):
    command = "stream-gold --landing {here}/trips --checkpoint {here}/progress --warehouse {warehouse}"
    assert run(command) == run(command) == 0
    assert_rows(
        warehouse.table("live_daily_trips").read().select("total_trips"), [(1,), (1,)]
    )


def test_reissue_adds_months_to_silver(run, lake):
    assert run("reissue --lake {lake} --trips {here}/trips --months 2021-03") == 0
    assert lake["silver/trips"].row_counts() == {"2021-03": 1}


@pytest.mark.parametrize(
    ("command", "table", "days"),
    [
        ("fleet-sync", "fleet_trips", [2]),
        ("fleet-replay", "fleet_trips_replayed", [1, 2]),
        ("fleet-publish --as-of 2021-02-01", "fleet_trips_published", [1, 2]),
    ],
)
def test_fleet_commands_write_loads_to_warehouse(
    spark, run, warehouse, tmp_path, command, table, days
):
    create_series_df(spark, {1: [5.0]}).write.parquet(str(tmp_path / "old"))
    create_df(
        spark, [(1, 1, day(2), *make_daily_metrics(6.0))], FLEET_LOAD
    ).write.parquet(str(tmp_path / "new"))
    assert (
        run(
            command + " --warehouse {warehouse} --loads {here}/new --initial {here}/old"
        )
        == 0
    )
    assert_rows(
        warehouse.table(table).read().select(DATE),
        [(day(day_number),) for day_number in days],
    )


def test_load_database_writes_jdbc_table(spark, run):
    target = jdbc.get_session_database(spark)
    assert (
        run(f"load-database --csv {{here}}/csv --url {target.url} --table trips") == 0
    )
    assert jdbc.count_rows(spark, target, "trips") == 1


def test_query_writes_result_to_output_path(spark, run, odd_dir, tmp_path):
    assert (
        run(f"query --name kpi_scorecard --data {odd_dir} --output {{here}}/cards") == 0
    )
    assert spark.read.parquet(str(tmp_path / "cards")).count() == 4


def test_list_queries_prints_one_line_per_query(run, capsys):
    with pytest.raises(SystemExit):
        run("--list-queries")
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())


def test_rejects_malformed_month(run):
    with pytest.raises(SystemExit):
        run("gold --lake {lake} --trips {here}/trips --months 2021-13")
