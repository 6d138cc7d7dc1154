"""Tests for reading monthly Parquet files written by external tools."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows, collect_rows
from tripflow.errors import EmptyStageError, SchemaError
from tripflow.plans import intake
from tripflow.schemas import MONTH, PICKUP, RAW_TRIP
from tripflow.sources.deliveries import open_trip_source, read_months

DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)


@pytest.fixture
def source(spark, tmp_path):
    pickup_time = DST_GAP_TIMESTAMP
    columns_by_file = {
        "trips_2021-01_a": {"VendorID": [3, 2], PICKUP: [pickup_time, None]},
        "trips_2021-01_b": {"fee": [1.0, 1.0], "VENDORID": [1.0, float("nan")]},
        "trips_2021-03": {
            PICKUP: [pickup_time.replace(tzinfo=UTC)],
            "vendorid": pa.array([6], pa.int32()),
        },
    }
    for name, columns in columns_by_file.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return open_trip_source(spark, str(tmp_path))


def test_schema_drift_is_normalized_and_file_order_is_preserved(source):
    trips = source.read(source.months())
    pickup_time = DST_GAP_TIMESTAMP
    assert dict(trips.dtypes) == RAW_TRIP
    assert collect_rows(trips.orderBy("row_seq").select(MONTH, "vendorid", PICKUP)) == [
        ("2021-01", 3, pickup_time),
        ("2021-01", 2, None),
        ("2021-01", 1, None),
        ("2021-01", None, None),
        ("2021-03", 6, pickup_time),
    ]


def test_digits_in_part_file_name_are_not_parsed_as_a_month(spark, tmp_path):
    name = "part-00000-0a1b2c3d-2021-01ab-8c9d-0123456789ab-c000.snappy.parquet"
    pq.write_table(pa.table({"row_seq": [1], MONTH: ["2022-05"]}), tmp_path / name)
    assert open_trip_source(spark, str(tmp_path)).months() == ["2022-05"]


def test_reads_single_month_and_raises_on_missing_month(source):
    assert_rows(read_months(source, "2021-03", ["vendorid"]), [(6,)])
    with pytest.raises(EmptyStageError, match="2021-02"):
        read_months(source, ["2021-01", "2021-02"])


def test_single_file_requires_a_valid_month_in_its_name(spark, tmp_path):
    for name in ("trips_2021-01", "trips", "trips_2021-13"):
        pq.write_table(pa.table({"vendorid": [5, 6]}), tmp_path / f"{name}.parquet")
    source = open_trip_source(spark, f"{tmp_path}/trips_2021-01.parquet")
    assert_rows(
        source.read(source.months()).select(MONTH, "vendorid"),
        [("2021-01", 5), ("2021-01", 6)],
    )
    for name, error in (
        ("trips", SchemaError),
        ("trips_2021-13", SchemaError),
        ("x", EmptyStageError),
    ):
        with pytest.raises(error, match=name):
            open_trip_source(spark, f"{tmp_path}/{name}.parquet")


def test_ingestion_keeps_raw_values_and_drops_only_invalid_timestamps_from_gold(
    lake, tmp_path
):
    # The invalid timestamp (February 30) is synthetic.
    columns = {
        "VendorID": [1, 1],
        PICKUP: ["2021-02-03 08:00:00", "2021-02-30 08:15:00"],
    }
    columns |= {
        "passenger_count": [1.9, None],
        "total_amount": [5.0, 7.0],
        "airport_fee": [1.25, 0.0],
    }
    pq.write_table(pa.table(columns), tmp_path / "trips_2021-02.parquet")
    for _ in range(2):
        report = intake.ingest_files(lake, f"{tmp_path}/trips_2021-02.parquet")
        assert_rows(report, [("2021-02", 2, "string", 1, 1.9, 1.25, 1, 1, 5.0)])
    with pytest.raises(
        PySparkException, match="passenger_count is not a whole number: 1.9"
    ):
        lake["bronze/trips"].read().select("passenger_count").collect()
