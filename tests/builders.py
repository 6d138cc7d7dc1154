"""Builders for small test rows and DataFrames."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.schemas import DROPOFF, PICKUP, Types
from tripflow.sources.frames import create_arrow_dataframe

DEFAULT_TRIP = {
    "source_month": "2021-01",
    "vendorid": 1,
    "passenger_count": 1,
    "trip_distance": 2.0,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 7,
    "dolocationid": 8,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 1.2,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 12.0,
    "congestion_surcharge": 0.0,
}


def day(number: int) -> date:
    """Return day ``number`` of January 2021; larger values roll over into later months."""
    return date(2020, 12, 31) + timedelta(days=number)


def trip(
    at: str | None = "2021-01-01 08:00", minutes: float | None = 10, **changes
) -> dict:
    """Build a default trip with pickup time ``at``, duration ``minutes`` and column overrides."""
    pickup = datetime.fromisoformat(at) if at else None
    dropoff = (
        pickup + timedelta(minutes=minutes) if pickup and minutes is not None else None
    )
    return {**DEFAULT_TRIP, PICKUP: pickup, DROPOFF: dropoff, **changes}


def in_month(month: str, **changes) -> dict:
    """Build a default trip on the 15th of ``month``, with a matching ``source_month``."""
    return trip(f"{month}-15 08:00", source_month=month, **changes)


def create_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    """Create a raw trips DataFrame, defaulting ``row_seq`` to each row's 1-based position."""
    rows = ({"row_seq": row_seq, **row} for row_seq, row in enumerate(trips, start=1))
    return create_arrow_dataframe(spark, rows, schemas.RAW_TRIP)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: Types) -> DataFrame:
    """Create a DataFrame from tuples with the given schema."""
    return create_arrow_dataframe(
        spark, (dict(zip(schema, row, strict=True)) for row in rows), schema
    )


def create_csv_lines_df(
    spark: SparkSession, files: dict[str, list[str]], month="2021-01"
) -> DataFrame:
    """Create a DataFrame of numbered lines from the given CSV files for a single month."""
    rows = (
        (file_name, line_number, month, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    )
    return create_df(spark, rows, schemas.CSV_LINE)


def make_daily_metrics(revenue: float | None, trips: int | None = 1) -> tuple:
    """Return the five daily metrics, with fixed values for all but trips and revenue."""
    return trips, 2, 3.0, 4.0, revenue


def create_series_df(
    spark: SparkSession, revenues_by_fleet: dict[int, list[float | None]]
) -> DataFrame:
    """Create one row per fleet and day, assigning the given revenues to consecutive days."""
    rows = (
        (fleet, day(day_number), *make_daily_metrics(revenue))
        for fleet, revenues in revenues_by_fleet.items()
        for day_number, revenue in enumerate(revenues, start=1)
    )
    return create_df(spark, rows, schemas.FLEET_DAILY)
