"""Revenue dashboard queries, computed from all raw trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import dashboard
from tripflow.operators.anomalies import (
    explain_anomalies_by_zone,
    detect_zscore_anomalies,
)
from tripflow.operators.dashboard import DateRange
from tripflow.operators.series import compute_weekly_growth
from tripflow.queries import sql_parts as sql
from tripflow.queries.common import (
    create_scratch_warehouse,
    read_raw_trips,
    compute_daily_trip_metrics,
)
from tripflow.sources.inputs import read_input

DATE_FILTERS = {
    "all": DateRange(),
    "year": DateRange(date(2021, 1, 1), date(2021, 12, 31)),
    "quarter": DateRange(date(2021, 1, 1), date(2021, 3, 31)),
    "month": DateRange(date(2021, 1, 1), date(2021, 1, 31)),
}


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, trips, passengers and their ratios for each dashboard date filter."""
    daily_metrics = compute_daily_trip_metrics(
        spark, data_dir, "total_trips", "total_passengers"
    )
    return dashboard.build_scorecard(daily_metrics, DATE_FILTERS)


KPI_SCORECARD_SQL = f"""
WITH {sql.TRIPS},
filters(range_name, first_date, last_date) AS (VALUES
    ('all', DATE '-infinity', DATE 'infinity'), ('year', DATE '2021-01-01', DATE '2021-12-31'),
    ('quarter', DATE '2021-01-01', DATE '2021-03-31'),
    ('month', DATE '2021-01-01', DATE '2021-01-31'))
SELECT range_name, count(DISTINCT pickup_date) AS day_count, {sql.TRIP_COUNT}, {sql.PASSENGERS},
    {sql.REVENUE}, {sql.RATIOS}
FROM filters LEFT JOIN dated ON pickup_date BETWEEN first_date AND last_date GROUP BY 1
"""


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue for 2021, with its day-over-day change and moving average."""
    return dashboard.compute_revenue_trend(
        compute_daily_trip_metrics(spark, data_dir), DATE_FILTERS["year"]
    )


REVENUE_TREND_SQL = f"""
WITH {sql.DAYS}, {sql.metrics_cte("days")}
SELECT pickup_date, total_revenue, revenue_diff_day, rolling_avg_7d_revenue
FROM metrics WHERE year(pickup_date) = 2021
"""


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily revenue and trips for each day of the week."""
    return dashboard.compute_weekday_seasonality(
        compute_daily_trip_metrics(spark, data_dir, "total_trips")
    )


WEEKDAY_SEASONALITY_SQL = f"""
WITH {sql.DAYS}
SELECT dayofweek(pickup_date) + 1 AS day_of_week, count(*) AS day_count,
    avg(total_revenue) AS avg_daily_revenue, avg(total_trips) AS avg_daily_trips,
    avg(total_revenue) / (SELECT nullif(avg(total_revenue), 0) FROM days) AS revenue_index
FROM days GROUP BY 1
"""


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trips and revenue by day of week and pickup hour."""
    return dashboard.build_hourly_profile(read_raw_trips(spark, data_dir))


HOURLY_WEEKDAY_PROFILE_SQL = f"""
WITH {sql.TRIPS},
timed AS (
    SELECT *, dayofweek(pickup_date) + 1 AS day_of_week, hour(tpep_pickup_datetime) AS pickup_hour
    FROM dated),
week_hours AS (
    SELECT day_of_week, unnest(range(24)) AS pickup_hour, count(DISTINCT pickup_date) AS day_count
    FROM range(1, 8) weekdays(day_of_week) LEFT JOIN timed USING (day_of_week) GROUP BY 1)
SELECT day_of_week, pickup_hour, day_count, {sql.TRIP_COUNT}, {sql.REVENUE},
    total_trips / nullif(day_count, 0) AS avg_trips,
    total_revenue / nullif(day_count, 0) AS avg_revenue
FROM week_hours LEFT JOIN timed USING (day_of_week, pickup_hour) GROUP BY 1, 2, 3
"""


def week_over_week_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per ISO week and its growth over the previous week with data."""
    return compute_weekly_growth(compute_daily_trip_metrics(spark, data_dir))


WEEK_OVER_WEEK_GROWTH_SQL = f"""
WITH {sql.DAYS},
weeks AS (
    SELECT isoyear(pickup_date) AS iso_year, week(pickup_date) AS iso_week, count(*) AS day_count,
        fsum(total_revenue) AS weekly_revenue
    FROM days GROUP BY 1, 2)
SELECT *, weekly_revenue / nullif(lag(weekly_revenue) OVER (ORDER BY iso_year, iso_week), 0) - 1
    AS weekly_revenue_growth
FROM weeks
"""


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose revenue is more than two standard deviations from the mean."""
    return detect_zscore_anomalies(compute_daily_trip_metrics(spark, data_dir))


REVENUE_ANOMALIES_SQL = f"""
WITH {sql.DAYS}, {sql.metrics_cte("days")}
SELECT pickup_date, total_revenue, revenue_z_score,
    if(revenue_z_score > 0, 'high', 'low') AS direction
FROM metrics WHERE abs(revenue_z_score) > 2
"""


def zones_behind_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pickup zones that contributed most to each daily revenue anomaly."""
    return explain_anomalies_by_zone(read_raw_trips(spark, data_dir))


ZONES_BEHIND_ANOMALIES_SQL = f"""
WITH {sql.DAYS}, {sql.metrics_cte("days")},
cells AS (
    SELECT pickup_date, pulocationid, coalesce(sum(total_amount::DECIMAL(38, 9)), 0) AS revenue
    FROM dated WHERE pulocationid IS NOT NULL GROUP BY 1, 2),
usual AS (
    SELECT pulocationid, sum(revenue)::DOUBLE / (SELECT count(*) FROM days) AS usual_revenue
    FROM cells GROUP BY 1),
compared AS (
    SELECT pickup_date, revenue_z_score, pulocationid, coalesce(revenue, 0)::DOUBLE AS zone_revenue,
        usual_revenue, zone_revenue - usual_revenue AS excess_revenue
    FROM metrics JOIN usual ON abs(revenue_z_score) > 2
    LEFT JOIN cells USING (pickup_date, pulocationid))
SELECT pickup_date, row_number() OVER (
        PARTITION BY pickup_date ORDER BY sign(revenue_z_score) * excess_revenue DESC, pulocationid
    ) AS driver_rank, * EXCLUDE (pickup_date)
FROM compared QUALIFY driver_rank <= 5
"""


def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the KPI cube over pickup date, pickup borough and payment type."""
    zones = read_input(spark, data_dir, "zone_lookup")
    cube = dashboard.build_kpi_cube(read_raw_trips(spark, data_dir), zones)
    return create_scratch_warehouse(spark).table("kpi_cube").replace(cube)


DASHBOARD_KPI_CUBE_SQL = f"""
WITH {sql.TRIPS}
SELECT grouping(pickup_date, borough, payment_type) AS rolled_up, pickup_date, borough,
    payment_type, {sql.TRIP_COUNT}, {sql.PASSENGERS}, {sql.REVENUE},
    total_revenue / nullif(total_trips, 0) AS revenue_per_trip,
    total_revenue / nullif(total_passengers, 0) AS revenue_per_passenger
FROM dated LEFT JOIN zone_lookup ON pulocationid = locationid
GROUP BY CUBE (pickup_date, borough, payment_type) HAVING count(*) > 0
"""
