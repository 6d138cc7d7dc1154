"""Approximate, sample-based and robust statistics for the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import estimates, robust
from tripflow.plans import gold
from tripflow.queries.common import create_scratch_lake, read_raw_trips


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall fare, distance and duration quantiles to set cleaning limits."""
    return estimates.estimate_trip_quantiles(read_raw_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct trip counts."""
    return gold.estimate_distinct_trips(
        create_scratch_lake(spark), read_raw_trips(spark, data_dir)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of trips with a known route."""
    return estimates.find_frequent_routes(read_raw_trips(spark, data_dir))


APPROX_HEAVY_ROUTES_SQL = """
SELECT pulocationid, dolocationid, count(*) AS estimated_rows,
    (sum(count(*)) OVER ())::BIGINT AS routed_rows
FROM trip_records WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2 QUALIFY estimated_rows * 1000 >= routed_rows
"""


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 10% sample of trips, stratified by day, and estimate daily revenue from it."""
    sample = gold.store_sample(
        create_scratch_lake(spark), read_raw_trips(spark, data_dir)
    )
    return estimates.estimate_revenue(sample)


def robust_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's mean trip distance alongside a mean that is robust to meter outliers."""
    return robust.robust_daily_distance(read_raw_trips(spark, data_dir))
