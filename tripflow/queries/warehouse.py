"""Queries that load, model and test the daily warehouse table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import merge, quality
from tripflow.operators.rollups import compute_daily_metrics
from tripflow.plans import models
from tripflow.plans.gold import build_gold, read_gold
from tripflow.plans.warehouse import (
    change_column_types,
    load_staging,
    sync_daily,
    upsert_daily,
)
from tripflow.queries import sql_parts as sql
from tripflow.queries.common import (
    create_seeded_warehouse,
    create_scratch_lake,
    create_scratch_warehouse,
    read_raw_trips,
    compute_daily_trip_metrics,
)
from tripflow.schemas import DATE, MONTH
from tripflow.sources.deliveries import TableTripSource
from tripflow.sources.inputs import read_input


def staging_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with the daily metrics of all trips and return its rows."""
    return load_staging(
        create_scratch_warehouse(spark),
        compute_daily_metrics(read_raw_trips(spark, data_dir)),
    )


STAGING_TRUNCATE_LOAD_SQL = f"WITH {sql.DAYS} SELECT * FROM days"


def warehouse_sync(
    spark: SparkSession, data_dir: str, month: str = "2021-01"
) -> DataFrame:
    """Sync the warehouse table with one month of gold data; return rows and their merge actions."""
    lake = create_scratch_lake(spark)
    build_result = build_gold(
        lake, TableTripSource(read_raw_trips(spark, data_dir)), month
    )
    gold_df = build_result.rows if build_result.failed else read_gold(lake, month)
    return sync_daily(create_seeded_warehouse(spark, data_dir), gold_df)


_MERGED = """
SELECT gold.*, 'updated' AS action FROM daily_warehouse JOIN gold USING (pickup_date)
UNION ALL
SELECT *, 'inserted' FROM gold ANTI JOIN daily_warehouse USING (pickup_date)
UNION ALL
SELECT *, 'kept' FROM daily_warehouse ANTI JOIN gold USING (pickup_date)
"""

WAREHOUSE_SYNC_SQL = f"""
WITH {sql.TRIPS},
gold AS (
    SELECT pickup_date, {sql.MEASURE_AGGREGATES} FROM dated WHERE source_month = '2021-01' GROUP BY 1)
SELECT * FROM ({_MERGED}) WHERE (pickup_date NOT IN (SELECT pickup_date FROM gold)) IS NOT TRUE
"""


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily metrics of all trips into the warehouse table without deleting rows."""
    gold_df = compute_daily_metrics(read_raw_trips(spark, data_dir))
    return upsert_daily(create_seeded_warehouse(spark, data_dir), gold_df)


WAREHOUSE_UPSERT_SQL = f"WITH {sql.DAYS}, gold AS (SELECT * FROM days) {_MERGED}"


def delete_not_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse rows that remain after deleting dates absent from the source trips."""
    warehouse_df = read_input(spark, data_dir, "daily_warehouse")
    return merge.prune(warehouse_df, compute_daily_trip_metrics(spark, data_dir), DATE)


DELETE_NOT_IN_SOURCE_SQL = f"""
WITH {sql.DAYS}
SELECT * FROM daily_warehouse WHERE (pickup_date NOT IN (SELECT pickup_date FROM days)) IS NOT TRUE
"""


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse table by date against totals recomputed from the trips."""
    warehouse_df = read_input(spark, data_dir, "daily_warehouse")
    return quality.reconcile(
        compute_daily_trip_metrics(spark, data_dir, "total_trips"), warehouse_df
    )


WAREHOUSE_RECONCILIATION_SQL = f"""
WITH {sql.DAYS}, {sql.STAGING}
SELECT pickup_date, days.total_trips AS lake_trips, days.total_revenue AS lake_revenue,
    coalesce(source_rows, 0) AS warehouse_rows, staging.total_trips AS warehouse_trips,
    staging.total_revenue AS warehouse_revenue,
    CASE WHEN source_rows IS NULL THEN 'lake_only' WHEN lake_trips IS NULL THEN 'warehouse_only'
        WHEN lake_trips = warehouse_trips AND abs(lake_revenue - warehouse_revenue) <= 0.005
            THEN 'equal'
        ELSE 'differs' END AS status
FROM days FULL JOIN staging USING (pickup_date) WHERE pickup_date IS NOT NULL
"""


def retype_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips to a table, then cast code columns to string and passenger count to double."""
    target_types = {
        "passenger_count": "double",
        "ratecodeid": "string",
        "store_and_fwd_flag": "string",
        "payment_type": "string",
    }
    table = create_scratch_warehouse(spark).table("trips")
    table.replace(read_raw_trips(spark, data_dir))
    return change_column_types(table, target_types).select(
        "row_seq", MONTH, *target_types
    )


RETYPE_STORED_COLUMNS_SQL = """
SELECT row_seq, source_month, passenger_count::DOUBLE AS passenger_count,
    ratecodeid::VARCHAR AS ratecodeid, store_and_fwd_flag, payment_type::VARCHAR AS payment_type
FROM trip_records
"""


def staging_daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view, which deduplicates the warehouse table by date."""
    return models.publish_staging_view(create_seeded_warehouse(spark, data_dir))


STAGING_DAILY_MODEL_SQL = f"""
SELECT unnest(stored), count(*) OVER (PARTITION BY pickup_date) AS source_rows
FROM (
    SELECT daily_warehouse AS stored, pickup_date, {sql.MEASURES_WITHOUT_NAN} FROM daily_warehouse)
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY {sql.MEASURES_DESC_ORDER}) = 1
"""


def fact_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics table: unit ratios, daily and weekly revenue trends, and z-scores."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    return models.build_metrics(warehouse, models.publish_staging_view(warehouse))


FACT_DAILY_METRICS_SQL = (
    f"WITH {sql.STAGING}, {sql.metrics_cte('staging')} SELECT * FROM metrics"
)


def fact_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all models, and return the KPI table that the dashboard reads."""
    return models.build_models(create_seeded_warehouse(spark, data_dir))["kpis"]


FACT_DAILY_KPIS_SQL = f"""
WITH {sql.STAGING}
SELECT pickup_date, total_trips, total_passengers, total_revenue, avg_fare_amount,
    avg_trip_distance, {sql.RATIOS}
FROM staging
"""


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all models, and run the declared not-null and unique tests on them."""
    return models.check_models(
        models.build_models(create_seeded_warehouse(spark, data_dir))
    ).results


MODEL_TESTS_SQL = f"""
WITH {sql.STAGING},
tests(models, test_name, column_name, failures) AS (
    SELECT ['source'], 'not_null', 'pickup_date', count(*) - count(pickup_date) FROM daily_warehouse
    UNION ALL SELECT ['staging', 'metrics', 'kpis'], 'not_null', 'pickup_date',
        count(*) - count(pickup_date) FROM staging
    UNION ALL SELECT ['staging', 'metrics'], 'not_null', 'total_trips',
        count(*) - count(total_trips) FROM staging
    UNION ALL SELECT ['staging', 'metrics'], 'not_null', 'total_passengers',
        count(*) - count(total_passengers) FROM staging
    UNION ALL SELECT ['staging', 'metrics', 'kpis'], 'unique', 'pickup_date', count(pickup_date)
        FROM (SELECT pickup_date FROM staging GROUP BY 1 HAVING count(*) > 1))
SELECT unnest(models) AS model_name, test_name, column_name, failures, failures = 0 AS passed
FROM tests
"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse table's freshness as of January 1 of 2026, 2032 and 2036."""
    as_of_dates = [date(year, 1, 1) for year in (2026, 2032, 2036)]
    return quality.compute_freshness(
        read_input(spark, data_dir, "daily_warehouse"), as_of_dates
    )


SOURCE_FRESHNESS_SQL = """
SELECT *, as_of - newest_date AS age_days,
    CASE WHEN age_days IS NULL OR age_days > 5000 THEN 'error'
        WHEN age_days > 3650 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT unnest(['2026-01-01', '2032-01-01', '2036-01-01']::DATE[]) AS as_of,
        max(pickup_date) AS newest_date
    FROM daily_warehouse)
"""
