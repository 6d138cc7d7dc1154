"""Revenue and trip duration queries by zone and route."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import zones
from tripflow.operators.cleaning import clean_trips
from tripflow.plans.gold import build_zone_gold
from tripflow.queries import sql_parts as sql
from tripflow.queries.common import create_scratch_lake, read_raw_trips
from tripflow.sources.inputs import read_input


def zone_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily metrics per pickup zone, enriched with names from the zone lookup."""
    zone_lookup_df = read_input(spark, data_dir, "zone_lookup")
    return build_zone_gold(
        create_scratch_lake(spark), read_raw_trips(spark, data_dir), zone_lookup_df
    )


ZONE_DAILY_METRICS_SQL = f"""
WITH {sql.TRIPS}
SELECT pulocationid, pickup_date, borough, zone_name, {sql.MEASURE_AGGREGATES}
FROM dated LEFT JOIN zone_lookup ON pulocationid = locationid GROUP BY 1, 2, 3, 4
"""


def zone_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue trends per zone over calendar days, so date gaps do not widen the window."""
    return zones.compute_calendar_trend(read_raw_trips(spark, data_dir))


ZONE_CALENDAR_TREND_SQL = f"""
WITH {sql.TRIPS},
cells AS (SELECT pulocationid, pickup_date, {sql.REVENUE} FROM dated GROUP BY 1, 2),
pairs AS (
    SELECT today.*, past.total_revenue AS past_revenue,
        today.pickup_date - past.pickup_date AS days_ago
    FROM cells today JOIN cells past USING (pulocationid) WHERE days_ago BETWEEN 0 AND 6)
SELECT pulocationid, pickup_date, total_revenue,
    coalesce(max(past_revenue) FILTER (days_ago = 1), 0) AS previous_day_revenue,
    coalesce((SELECT max(c.total_revenue) FROM cells c
        WHERE c.pulocationid = pairs.pulocationid AND c.pickup_date = pairs.pickup_date - 7), 0)
        AS previous_week_revenue,
    fsum(past_revenue) / 7 AS calendar_avg_7d_revenue, count(*) AS active_days
FROM pairs GROUP BY 1, 2, 3
"""


def zone_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth and YTD revenue per zone."""
    return zones.compute_monthly_growth(read_raw_trips(spark, data_dir))


ZONE_MONTH_GROWTH_SQL = f"""
WITH {sql.TRIPS},
cells AS (
    SELECT pulocationid, date_trunc('month', pickup_date)::DATE AS month_start, {sql.TRIP_COUNT},
        {sql.REVENUE}
    FROM dated WHERE pulocationid IS NOT NULL GROUP BY 1, 2),
earning AS (SELECT * FROM cells WHERE abs(total_revenue) > 0.005)
SELECT c.*, c.total_revenue / m.total_revenue - 1 AS month_growth,
    c.total_revenue / y.total_revenue - 1 AS year_growth,
    fsum(c.total_revenue) OVER (
        PARTITION BY c.pulocationid, year(c.month_start) ORDER BY c.month_start
    ) AS year_to_date_revenue
FROM cells c
LEFT JOIN earning m
    ON m.pulocationid = c.pulocationid AND m.month_start = c.month_start - INTERVAL 1 MONTH
LEFT JOIN earning y
    ON y.pulocationid = c.pulocationid AND y.month_start = c.month_start - INTERVAL 1 YEAR
"""


def top_routes_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue per ISO week, with their share of weekly revenue."""
    return zones.find_top_routes(
        read_raw_trips(spark, data_dir), read_input(spark, data_dir, "zone_lookup")
    )


TOP_ROUTES_BY_WEEK_SQL = f"""
WITH {sql.TRIPS},
routes AS (
    SELECT isoyear(pickup_date) AS iso_year, week(pickup_date) AS iso_week, pulocationid,
        dolocationid, {sql.TRIP_COUNT}, {sql.REVENUE}
    FROM dated GROUP BY 1, 2, 3, 4),
weighed AS (
    SELECT *, fsum(total_revenue) OVER (PARTITION BY iso_year, iso_week) AS week_revenue
    FROM routes)
SELECT iso_year, iso_week, row_number() OVER (
        PARTITION BY iso_year, iso_week
        ORDER BY round(total_revenue, 2) DESC, pulocationid, dolocationid) AS route_rank,
    pulocationid, dolocationid, origin.zone_name AS pickup_zone,
    destination.zone_name AS dropoff_zone, total_trips, total_revenue,
    CASE WHEN abs(week_revenue) > 0.005 THEN total_revenue / week_revenue END AS revenue_share
FROM weighed LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup destination ON destination.locationid = dolocationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL QUALIFY route_rank <= 10
"""


def zone_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles of cleaned trips per pickup zone."""
    return zones.duration_percentiles(clean_trips(read_raw_trips(spark, data_dir)))


ZONE_DURATION_PERCENTILES_SQL = f"""
WITH {sql.SILVER},
listed AS (
    SELECT pulocationid, count(*) AS trips, count(*) FILTER (trip_duration_min > 0) AS n,
        list(trip_duration_min ORDER BY trip_duration_min) FILTER (trip_duration_min > 0) AS sorted
    FROM silver GROUP BY 1)
SELECT pulocationid, n AS timed_trips, trips - n AS untimed_trips, list_avg(sorted) AS mean_minutes,
    sorted[(50 * n + 99) // 100] AS p50_minutes, sorted[(90 * n + 99) // 100] AS p90_minutes,
    sorted[(99 * n + 99) // 100] AS p99_minutes
FROM listed
"""
