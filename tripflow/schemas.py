"""Schema definitions, as ordered ``{column name: Spark SQL type}`` mappings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Types = Mapping[str, str]

MONTH = "source_month"
DATE = "pickup_date"
FLEET = "fleet_id"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The fields of a taxi trip record, in file order.
TRIP = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# A raw trip, with its unique row sequence number and the month of its source file.
RAW_TRIP = {"row_seq": "bigint", MONTH: "string", **TRIP}
CSV_TRIP = {"file_name": "string", MONTH: "string", **TRIP}
DURATION = {"trip_duration_min": "double"}

CSV_LINE = {
    "file_name": "string",
    "line_no": "bigint",
    MONTH: "string",
    "line_text": "string",
}
MALFORMED_LINE = {**CSV_LINE, "reason": "string", "bad_column": "string"}

ZONE = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

# The daily measures. Their order is also the sort precedence when deduplicating rows by date.
MEASURES = {
    "total_trips": "bigint",
    "total_passengers": "bigint",
    "avg_trip_distance": "double",
    "avg_fare_amount": "double",
    "total_revenue": "double",
}
DAILY = {DATE: "date", **MEASURES}
LEAN_DAILY = {DATE: "date", "total_trips": "bigint", "total_revenue": "double"}

# Daily sums and counts. Unlike averages, they are additive across monthly files.
DAILY_SUMMARY = {
    DATE: "date",
    "total_trips": "bigint",
    "total_passengers": "bigint",
    "total_revenue": "double",
    "distance_sum": "double",
    "distance_count": "bigint",
    "fare_sum": "double",
    "fare_count": "bigint",
}

FLEET_DAILY = {FLEET: "bigint", **DAILY}
FLEET_LOAD = {FLEET: "bigint", "load_no": "bigint", **DAILY}

# Composite keys for a fleet's daily row and for a load.
FLEET_DAY = (FLEET, DATE)
LOAD = (FLEET, "load_no")


def to_ddl(types: Types) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())


def quoted(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name not already in ``df``, compared case-insensitively."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
