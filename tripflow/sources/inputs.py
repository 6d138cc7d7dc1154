"""Read input tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas

INPUT_TABLES = {
    "trip_records": schemas.RAW_TRIP,
    "trip_reissues": schemas.RAW_TRIP,
    "trip_csv_lines": schemas.CSV_LINE,
    "zone_lookup": schemas.ZONE,
    "daily_warehouse": schemas.DAILY,
    "fleet_warehouse": schemas.FLEET_DAILY,
    "fleet_loads": schemas.FLEET_LOAD,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[table_name])).parquet(
        input_path(data_dir, table_name)
    )
