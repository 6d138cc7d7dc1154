"""Input readers and scratch storage helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.rollups import compute_daily_metrics, deduplicate_fleet_days
from tripflow.plans.bronze import CSV_FOLDER
from tripflow.plans.warehouse import get_daily_table
from tripflow.scratch import new_folder
from tripflow.sources.csv_files import write_files
from tripflow.sources.inputs import read_input
from tripflow.sources.lake import Lake
from tripflow.sources.tables import Warehouse


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trip records."""
    return read_input(spark, data_dir, "trip_records")


def compute_daily_trip_metrics(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Aggregate revenue and any additional ``measures`` by pickup date over all raw trips."""
    return compute_daily_metrics(
        read_raw_trips(spark, data_dir), names=(*measures, "total_revenue")
    )


def read_fleet_rows_and_loads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the fleet warehouse rows and the pending loads to merge into them."""
    fleet_rows = read_input(spark, data_dir, "fleet_warehouse")
    return fleet_rows, read_input(spark, data_dir, "fleet_loads")


def read_fleet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fleet warehouse rows, deduplicated by fleet and date."""
    return deduplicate_fleet_days(read_input(spark, data_dir, "fleet_warehouse"))


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch folder."""
    return Lake(spark, new_folder(spark, "lake"))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, new_folder(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and seed its daily table with previously loaded rows."""
    warehouse = create_scratch_warehouse(spark)
    get_daily_table(warehouse).create(read_input(spark, data_dir, "daily_warehouse"))
    return warehouse


def land_csv_files(lake: Lake, data_dir: str, compression: str = "none") -> str:
    """Land all source CSV files in the lake and return their folder path."""
    folder = lake.path(CSV_FOLDER)
    write_files(read_input(lake.spark, data_dir, "trip_csv_lines"), folder, compression)
    return folder
