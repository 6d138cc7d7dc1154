"""Queries that run individual cleaning and metric steps to show their effect on the input data."""

from pyspark.sql import Column, DataFrame, SparkSession

from tripflow.functions import dates, numeric
from tripflow.functions.trips import pickup_date
from tripflow.operators import cleaning, quality, rollups
from tripflow.operators.series import SeriesWindow, with_ratios, with_weekly_revenue
from tripflow.queries import sql_parts as sql
from tripflow.queries.common import read_raw_trips, compute_daily_trip_metrics
from tripflow.schemas import DATE, FLEET, FLEET_DAILY, PICKUP
from tripflow.sources.inputs import read_input


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips within each monthly file, keeping the first occurrence."""
    return cleaning.deduplicate_trips(read_raw_trips(spark, data_dir))


DROP_DUPLICATE_ROWS_SQL = f"""
WITH {sql.TRIPS}
SELECT min(row_seq) AS row_seq, source_month, {sql.TRIP_COLUMNS} FROM trips GROUP BY ALL
"""


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive distance and a positive fare."""
    return cleaning.filter_positive(read_raw_trips(spark, data_dir))


FILTER_VALID_TRIPS_SQL = f"""
WITH {sql.TRIPS}
SELECT * FROM trip_records WHERE row_seq IN (SELECT row_seq FROM trips WHERE {sql.IS_VALID})
"""


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips with a missing value in any column."""
    return cleaning.drop_incomplete(read_raw_trips(spark, data_dir))


DROP_NULL_ROWS_SQL = f"""
WITH {sql.TRIPS} SELECT row_seq, source_month, {sql.TRIP_COLUMNS} FROM trips WHERE {sql.IS_COMPLETE}
"""


def pickup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's local pickup date."""
    return read_raw_trips(spark, data_dir).select("row_seq", PICKUP, pickup_date())


PICKUP_DATES_SQL = (
    f"WITH {sql.TRIPS} SELECT row_seq, tpep_pickup_datetime, pickup_date FROM trips"
)


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's duration in fractional minutes."""
    return cleaning.with_duration(read_raw_trips(spark, data_dir)).select(
        "row_seq", "trip_duration_min"
    )


TRIP_DURATIONS_SQL = f"WITH {sql.TRIPS} SELECT row_seq, trip_duration_min FROM trips"


def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's fare per mile, or null if the result is not finite."""
    quotient = numeric.safe_divide("fare_amount", "trip_distance").alias(
        "fare_per_mile"
    )
    return read_raw_trips(spark, data_dir).select("row_seq", quotient)


FARE_PER_MILE_SQL = f"""
WITH {sql.TRIPS}
SELECT row_seq, if(isfinite(quotient), quotient, NULL) AS fare_per_mile
FROM (SELECT row_seq, fare_amount / nullif(trip_distance, 0) AS quotient FROM trips)
"""


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trips into the five daily measures by pickup date."""
    return rollups.compute_daily_metrics(read_raw_trips(spark, data_dir))


DAILY_METRICS_SQL = f"WITH {sql.DAYS} SELECT * FROM days"


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trips into trip count and revenue by pickup date."""
    return rollups.daily_revenue(read_raw_trips(spark, data_dir))


DAILY_REVENUE_SQL = (
    f"WITH {sql.DAYS} SELECT pickup_date, total_trips, total_revenue FROM days"
)


def unit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with revenue per trip, revenue per passenger and passengers per trip."""
    return with_ratios(
        compute_daily_trip_metrics(spark, data_dir, "total_trips", "total_passengers")
    )


UNIT_RATIOS_SQL = f"""
WITH {sql.DAYS}
SELECT pickup_date, total_trips, total_passengers, total_revenue, {sql.RATIOS} FROM days
"""


def _daily_metrics_with_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return compute_daily_trip_metrics(spark, data_dir).withColumns(columns)


def _daily_metrics_sql(columns: str) -> str:
    with_clause = f"WITH {sql.DAYS}, {sql.metrics_cte('days')}"
    return f"{with_clause} SELECT pickup_date, total_revenue, {columns} FROM metrics"


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with the day of week (1 = Sunday, 7 = Saturday)."""
    return _daily_metrics_with_columns(
        spark, data_dir, day_of_week=dates.day_of_week(DATE)
    )


DAY_OF_WEEK_SQL = _daily_metrics_sql("day_of_week")


def iso_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with the ISO year and week."""
    return _daily_metrics_with_columns(
        spark, data_dir, iso_year=dates.iso_year(DATE), iso_week=dates.iso_week(DATE)
    )


ISO_YEAR_WEEK_SQL = _daily_metrics_sql(
    "isoyear(pickup_date) iso_year, week(pickup_date) iso_week"
)


def revenue_diff_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its difference from the previous available date."""
    return _daily_metrics_with_columns(
        spark, data_dir, revenue_diff_day=SeriesWindow().change()
    )


REVENUE_DIFF_DAY_SQL = _daily_metrics_sql("revenue_diff_day")


def revenue_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its fractional change from the previous available date."""
    return _daily_metrics_with_columns(
        spark, data_dir, revenue_pct_change=SeriesWindow().growth()
    )


REVENUE_PCT_CHANGE_SQL = _daily_metrics_sql("revenue_pct_change")


def rolling_avg_7d_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its rolling average over the last seven dates that have trips."""
    return _daily_metrics_with_columns(
        spark, data_dir, rolling_avg_7d_revenue=SeriesWindow().rolling_mean()
    )


ROLLING_AVG_7D_REVENUE_SQL = _daily_metrics_sql("rolling_avg_7d_revenue")


def revenue_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its z-score."""
    return _daily_metrics_with_columns(
        spark, data_dir, revenue_z_score=SeriesWindow().z_score()
    )


REVENUE_Z_SCORE_SQL = _daily_metrics_sql("revenue_z_score")


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with the total for its ISO week."""
    return _daily_metrics_with_columns(
        spark, data_dir, weekly_revenue=SeriesWindow().weekly_total()
    )


WEEKLY_REVENUE_SQL = _daily_metrics_sql("weekly_revenue")


def weekly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and weekly revenue, with week-over-week growth on each week's first row."""
    return with_weekly_revenue(compute_daily_trip_metrics(spark, data_dir))


WEEKLY_REVENUE_GROWTH_SQL = _daily_metrics_sql("weekly_revenue, weekly_revenue_growth")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the fleet warehouse."""
    return quality.check_not_null(
        read_input(spark, data_dir, "fleet_warehouse"), [*FLEET_DAILY]
    )


CHECK_NOT_NULL_SQL = """
SELECT *, failures = 0 AS passed FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fleet_warehouse)
    ON COLUMNS(*) INTO NAME column_name VALUE failures)
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated (fleet, date) keys in the fleet warehouse."""
    return quality.check_unique(
        read_input(spark, data_dir, "fleet_warehouse"), DATE, [FLEET]
    )


CHECK_UNIQUE_SQL = """
SELECT 'pickup_date' AS column_name, count(pickup_date) AS failures, failures = 0 AS passed
FROM (SELECT fleet_id, pickup_date FROM fleet_warehouse GROUP BY 1, 2 HAVING count(*) > 1)
"""


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts for raw, null-free silver and lean gold before a backfill."""
    raw_df = read_raw_trips(spark, data_dir)
    silver_df = cleaning.drop_incomplete(raw_df)
    stages = {
        "raw": raw_df,
        "silver": silver_df,
        "gold": rollups.daily_revenue(silver_df),
    }
    return quality.check_non_empty(stages)


CHECK_NON_EMPTY_SQL = f"""
WITH {sql.TRIPS},
sizes(stage, row_count, column_count) AS (
    SELECT 'raw', count(*), 20::BIGINT FROM trips
    UNION ALL SELECT 'silver', count(*), 20 FROM trips WHERE {sql.IS_COMPLETE}
    UNION ALL SELECT 'gold', count(DISTINCT pickup_date), 3 FROM trips WHERE {sql.IS_COMPLETE})
SELECT *, row_count > 0 AS passed FROM sizes
"""
