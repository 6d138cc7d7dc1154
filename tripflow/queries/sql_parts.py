"""Shared DuckDB CTEs and SQL fragments used to build each query's SQL."""

from tripflow.schemas import MEASURES, TRIP, Types


def _nan_to_null_sql(types: Types) -> str:
    """Build a select list that replaces NaN with null in double columns.

    NaN is matched as text because DuckDB optimizes ``isnan`` away when the Parquet statistics
    show only numbers.
    """
    return ", ".join(
        (
            f"if({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in types.items()
    )


TRIP_COLUMNS = ", ".join(TRIP)
MEASURE_COLUMNS = ", ".join(MEASURES)
MEASURES_WITHOUT_NAN = _nan_to_null_sql(MEASURES)
MEASURES_DESC_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name in MEASURES)

IS_VALID = "(trip_distance > 0 AND fare_amount > 0)"
IS_COMPLETE = "(" + " AND ".join(f"{name} IS NOT NULL" for name in TRIP) + ")"
MINUTES = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7"

TRIP_COUNT = "count(vendorid) AS total_trips"
PASSENGERS = "coalesce(sum(passenger_count), 0)::BIGINT AS total_passengers"
REVENUE = "coalesce(fsum(total_amount), 0) AS total_revenue"
MEASURE_AGGREGATES = f"""{TRIP_COUNT}, {PASSENGERS}, avg(trip_distance) AS avg_trip_distance,
    avg(fare_amount) AS avg_fare_amount, {REVENUE}"""


def _trips_cte(name: str, table: str) -> str:
    return f"""{name} AS (
    SELECT row_seq, source_month, {_nan_to_null_sql(TRIP)},
        tpep_pickup_datetime::DATE AS pickup_date, {MINUTES} AS trip_duration_min
    FROM {table})"""


def silver_cte(name: str, trips_table: str) -> str:
    """Build CTE ``name``: the valid trips in ``trips_table``, deduplicated per source month."""
    return f"""{name} AS (
    SELECT * FROM {trips_table} WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY source_month, {TRIP_COLUMNS} ORDER BY row_seq) = 1)"""


TRIPS = f"""{_trips_cte("trips", "trip_records")},
dated AS (SELECT * FROM trips WHERE pickup_date IS NOT NULL)"""
REISSUES = _trips_cte("reissues", "trip_reissues")
SILVER = f"{TRIPS}, {silver_cte('silver', 'trips')}"
DAYS = (
    f"{TRIPS}, days AS (SELECT pickup_date, {MEASURE_AGGREGATES} FROM dated GROUP BY 1)"
)

STAGING = f"""staging AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_date) AS source_rows
    FROM (SELECT pickup_date, {MEASURES_WITHOUT_NAN} FROM daily_warehouse)
    QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY {MEASURES_DESC_ORDER}) = 1)"""

FLEET_STATES = f"""fleet_states AS (
    SELECT * FROM (
        SELECT fleet_id, pickup_date, {MEASURES_WITHOUT_NAN}, NULL::BIGINT AS load_no
        FROM fleet_warehouse
        UNION ALL
        SELECT fleet_id, pickup_date, {MEASURES_WITHOUT_NAN}, load_no FROM fleet_loads)
    WHERE pickup_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fleet_id, pickup_date, load_no ORDER BY {MEASURES_DESC_ORDER}) = 1),
fleet_latest AS (
    SELECT * FROM fleet_states
    QUALIFY row_number() OVER (
        PARTITION BY fleet_id, pickup_date ORDER BY load_no IS NULL, load_no DESC) = 1)"""

FLEET_DAYS = f"""fleet_days AS (
    SELECT * FROM (SELECT fleet_id, pickup_date, {MEASURES_WITHOUT_NAN} FROM fleet_warehouse)
    WHERE pickup_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fleet_id, pickup_date ORDER BY {MEASURES_DESC_ORDER}) = 1)"""

RATIOS = """total_revenue / nullif(total_trips, 0) AS revenue_per_trip,
    total_passengers / nullif(total_trips, 0) AS passengers_per_trip,
    total_revenue / nullif(total_passengers, 0) AS revenue_per_passenger"""


def metrics_cte(daily_table: str, partition_column: str = "") -> str:
    """Build the ``metrics`` CTE from ``daily_table``, per ``partition_column`` if given."""
    key_prefix = f"{partition_column}, " if partition_column else ""
    partition_by = f"PARTITION BY {partition_column}" if partition_column else ""
    return f"""metrics AS (
    SELECT *, (weekly_revenue - lag(weekly_revenue) OVER by_date)
        / nullif(lag(weekly_revenue) OVER by_date, 0) AS weekly_revenue_growth
    FROM (
        SELECT {key_prefix}pickup_date, total_trips, total_passengers, total_revenue, avg_trip_distance,
            avg_fare_amount, {RATIOS},
            total_revenue - lag(total_revenue) OVER in_order AS revenue_diff_day,
            (total_revenue - lag(total_revenue) OVER in_order)
                / nullif(lag(total_revenue) OVER in_order, 0) AS revenue_pct_change,
            avg(total_revenue) OVER (in_order ROWS 6 PRECEDING) AS rolling_avg_7d_revenue,
            dayofweek(pickup_date) + 1 AS day_of_week,
            CASE WHEN min(total_revenue) OVER whole < max(total_revenue) OVER whole THEN
                (total_revenue - avg(total_revenue) OVER whole)
                / stddev_samp(total_revenue) OVER whole END AS revenue_z_score,
            fsum(total_revenue) OVER (PARTITION BY {key_prefix}yearweek(pickup_date)) AS weekly_revenue
        FROM {daily_table}
        WINDOW whole AS ({partition_by}), in_order AS ({partition_by} ORDER BY pickup_date NULLS FIRST))
    WINDOW by_date AS ({partition_by} ORDER BY pickup_date NULLS FIRST))"""


def try_cast_sql(field: str, dtype: str) -> str:
    """Build SQL that casts a CSV field to ``dtype``, yielding null for invalid values."""
    is_decimal = rf"regexp_full_match({field}, '-?[0-9]*\.?[0-9]+')"
    is_integer = rf"{is_decimal} AND NOT regexp_matches({field}, '\.[0-9]*[1-9]')"
    integer_part = rf"regexp_replace(split_part({field}, '.', 1), '^-?$', '0')"
    is_timestamp = rf"regexp_full_match({field}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
    return {
        "string": field,
        "double": f"CASE WHEN {is_decimal} THEN TRY_CAST({field} AS DOUBLE) END",
        "bigint": f"CASE WHEN {is_integer} THEN TRY_CAST({integer_part} AS BIGINT) END",
        "timestamp_ntz": f"if({is_timestamp} AND {field} > '0001', TRY_CAST({field} AS TIMESTAMP), NULL)",
    }[dtype]


CSV_FIELDS = """headers AS (
    SELECT file_name, source_month, string_split(line_text, ',') AS names,
        string_split(lower(line_text), ',') AS lower_names
    FROM trip_csv_lines WHERE line_no = 1),
fields AS (
    SELECT l.*, lower_names, string_split(line_text, ',') AS cells
    FROM trip_csv_lines l JOIN headers USING (file_name) WHERE line_no > 1 AND line_text <> '')"""

_TEXT_COLUMNS = ", ".join(
    f"nullif(nullif(cells[list_position(lower_names, '{name}')], ''), 'NaN') AS text_{name}"
    for name in TRIP
)
_TYPED_COLUMNS = ", ".join(
    f"{try_cast_sql('text_' + name, dtype)} AS {name}" for name, dtype in TRIP.items()
)
_BAD_COLUMN_CASES = " ".join(
    f"WHEN text_{c} IS NOT NULL AND {c} IS NULL THEN '{c}'" for c in TRIP
)

CSV_PARSED = f"""{CSV_FIELDS},
texts AS (SELECT *, len(cells) = len(lower_names) AS whole, {_TEXT_COLUMNS} FROM fields),
typed AS (SELECT *, {_TYPED_COLUMNS} FROM texts),
marked AS (SELECT *, CASE WHEN NOT whole THEN NULL {_BAD_COLUMN_CASES} END AS bad_column FROM typed),
parsed AS (
    SELECT *, CASE WHEN NOT whole THEN 'field_count'
        WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
    FROM marked),
sound AS (SELECT * FROM parsed QUALIFY count(reason) OVER (PARTITION BY file_name) = 0)"""
