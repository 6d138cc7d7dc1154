"""Queries for the silver and gold layers, backfills and reissued months."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.trips import is_complete
from tripflow.operators.months import get_source_months
from tripflow.operators.ordering import take_first_n_per_group
from tripflow.plans import backfill, gold, reissues, silver
from tripflow.plans.medallion import (
    process_delivery,
    compute_layer_totals,
    run_medallion,
)
from tripflow.queries import sql_parts as sql
from tripflow.queries.common import (
    create_seeded_warehouse,
    create_scratch_lake,
    create_scratch_warehouse,
    read_raw_trips,
)
from tripflow.schemas import DAILY, MONTH, PICKUP
from tripflow.sources.deliveries import TableTripSource, open_trip_source
from tripflow.sources.inputs import input_path, read_input


def silver_from_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all monthly trips, write them to silver, and read back the result."""
    return silver.build_silver(
        create_scratch_lake(spark), read_raw_trips(spark, data_dir)
    )


SILVER_FROM_PARQUET_SQL = (
    f"WITH {sql.SILVER} SELECT * EXCLUDE (pickup_date) FROM silver"
)


def trip_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trips rejected from silver and return each with its rejection reason."""
    rejects = silver.quarantine_rejects(
        create_scratch_lake(spark), read_raw_trips(spark, data_dir)
    )
    return rejects.select(
        "row_seq", MONTH, "reason", "trip_distance", "fare_amount", "total_amount"
    )


TRIP_REJECTS_QUARANTINE_SQL = f"""
WITH {sql.TRIPS}
SELECT row_seq, source_month,
    CASE WHEN row_seq > min(row_seq) OVER (PARTITION BY source_month, {sql.TRIP_COLUMNS})
            THEN 'duplicate'
        WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance'
        WHEN (fare_amount > 0) IS NOT TRUE THEN 'fare' END AS reason,
    trip_distance, fare_amount, total_amount
FROM trips QUALIFY reason IS NOT NULL
"""


def month_head_rows(spark: SparkSession, data_dir: str, rows: int = 1000) -> DataFrame:
    """Return each monthly file's first ``rows`` rows as a deterministic extract for test runs."""
    head = take_first_n_per_group(
        read_raw_trips(spark, data_dir), rows, "row_seq", per=[MONTH]
    )
    return head.withColumnRenamed("position", "file_position").select(
        "row_seq",
        MONTH,
        "file_position",
        "vendorid",
        PICKUP,
        is_complete().alias("is_complete"),
    )


MONTH_HEAD_ROWS_SQL = f"""
WITH {sql.TRIPS}
SELECT row_seq, source_month,
    row_number() OVER (PARTITION BY source_month ORDER BY row_seq) AS file_position,
    vendorid, tpep_pickup_datetime, {sql.IS_COMPLETE} AS is_complete
FROM trips QUALIFY file_position <= 1000
"""


def gold_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and verify each month's daily metrics from its raw trips."""
    source = open_trip_source(spark, input_path(data_dir, "trip_records"))
    return gold.build_gold(create_scratch_lake(spark), source, source.months()).rows


GOLD_MONTHLY_METRICS_SQL = f"""
WITH {sql.TRIPS} SELECT source_month, pickup_date, {sql.MEASURE_AGGREGATES} FROM dated GROUP BY 1, 2
"""


def gold_monthly_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each month and compute its daily trips and revenue from three columns."""
    source = TableTripSource(read_raw_trips(spark, data_dir))
    return gold.build_lean_gold(
        create_scratch_lake(spark), source, source.months()
    ).rows


GOLD_MONTHLY_LEAN_SQL = f"""
WITH {sql.TRIPS}
SELECT source_month, pickup_date, {sql.TRIP_COUNT}, {sql.REVENUE}
FROM dated WHERE vendorid IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1, 2
"""


def gold_months_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each month's daily summary, then combine them into one row per date."""
    lake = create_scratch_lake(spark)
    gold.store_summaries(lake, read_raw_trips(spark, data_dir))
    return gold.consolidate_summaries(lake)


GOLD_MONTHS_CONSOLIDATION_SQL = f"""
WITH {sql.TRIPS}
SELECT pickup_date, {sql.MEASURE_AGGREGATES}, count(DISTINCT source_month) AS month_count,
    coalesce(fsum(total_amount) FILTER (source_month <> strftime(pickup_date, '%Y-%m')), 0)
        AS outside_revenue
FROM dated GROUP BY 1
"""


def backfill_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all months through bronze, null-free silver and lean gold; return the gold rows."""
    lake = create_scratch_lake(spark)
    backfill.Backfill(TableTripSource(read_raw_trips(spark, data_dir)), lake).run()
    return lake[backfill.GOLD].read()


BACKFILL_LAYERS_SQL = f"""
WITH {sql.TRIPS}
SELECT source_month, pickup_date, {sql.TRIP_COUNT}, {sql.REVENUE}
FROM trips WHERE {sql.IS_COMPLETE} GROUP BY 1, 2
"""


def backfill_month_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first three usable months starting in January 2021 and report every attempt."""
    trips_path = input_path(data_dir, "trip_records")
    return backfill.backfill_from(
        create_scratch_lake(spark), trips_path, start="2021-01"
    ).to_frame(spark)


_COMPLETE_MONTHS = f"""{sql.TRIPS},
complete AS (
    SELECT source_month, count(*) AS silver_rows, count(DISTINCT pickup_date) AS gold_rows,
        {sql.TRIP_COUNT}, {sql.REVENUE}
    FROM trips WHERE {sql.IS_COMPLETE} GROUP BY 1)"""

BACKFILL_MONTH_SELECTION_SQL = f"""
WITH {_COMPLETE_MONTHS},
calendar AS (
    SELECT range AS attempt, printf('2021-%02d', range) AS source_month FROM range(1, 13)),
delivered AS (SELECT source_month, count(*) AS delivered_rows FROM trips GROUP BY 1)
SELECT attempt, source_month,
    CASE WHEN delivered_rows IS NULL THEN 'no_rows'
        WHEN total_trips IS NULL THEN 'empty_silver' ELSE 'ok' END AS status,
    coalesce(delivered_rows, 0) AS raw_rows, coalesce(silver_rows, 0) AS silver_rows,
    coalesce(gold_rows, 0) AS gold_rows, coalesce(total_revenue, 0) AS total_revenue,
    count(total_trips) OVER (ORDER BY attempt) AS successes
FROM calendar LEFT JOIN delivered USING (source_month) LEFT JOIN complete USING (source_month)
QUALIFY successes - (total_trips IS NOT NULL)::INT < 3
"""


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop between the third month's silver and gold writes, then resume.

    The second run recovers its progress solely from the state persisted in the lake.
    """
    source = TableTripSource(read_raw_trips(spark, data_dir))
    lake = create_scratch_lake(spark)
    silver_months: set[str] = set()

    def has_three_silver_months(layer: str, months: list[str]) -> bool:
        if layer == backfill.SILVER:
            silver_months.update(months)
        return len(silver_months) == 3

    initial_job = backfill.Backfill(
        source, lake, months_per_step=2, stop_after=has_three_silver_months
    )
    initial_job.run(wanted=3)
    resumed_job = backfill.Backfill(source, lake)
    resumed_job.run()
    return resumed_job.stored_totals().join(
        resumed_job.ledger().select(MONTH, "finished_in_run"), MONTH
    )


BACKFILL_RESTART_SQL = f"""
WITH {_COMPLETE_MONTHS}
SELECT *, if(row_number() OVER (ORDER BY source_month) <= 2, 1, 2)::BIGINT AS finished_in_run
FROM complete
"""


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw trips through all layers and models; return daily revenue and trend metrics."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    metrics = run_medallion(
        create_scratch_lake(spark), warehouse, read_raw_trips(spark, data_dir)
    ).metrics
    return metrics.select(
        *DAILY,
        "revenue_per_trip",
        "rolling_avg_7d_revenue",
        "revenue_z_score",
        "weekly_revenue",
    )


MEDALLION_END_TO_END_SQL = f"""
WITH {sql.SILVER},
gold AS (
    SELECT pickup_date, {sql.MEASURE_AGGREGATES} FROM silver WHERE pickup_date IS NOT NULL GROUP BY 1),
{sql.metrics_cte("gold")}
SELECT pickup_date, {sql.MEASURE_COLUMNS}, revenue_per_trip, rolling_avg_7d_revenue,
    revenue_z_score, weekly_revenue
FROM metrics
"""


def medallion_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all raw trips, then the reissued months; return each layer's totals by date."""
    lake = create_scratch_lake(spark)
    warehouse = create_scratch_warehouse(spark)
    process_delivery(lake, warehouse, read_raw_trips(spark, data_dir))
    process_delivery(lake, warehouse, read_input(spark, data_dir, "trip_reissues"))
    return compute_layer_totals(lake, warehouse)


MEDALLION_REDELIVERY_SQL = f"""
WITH {sql.SILVER}, {sql.REISSUES}, {sql.silver_cte("new_silver", "reissues")},
bronze AS (FROM trips ANTI JOIN reissues USING (source_month) UNION ALL FROM reissues),
clean AS (
    FROM (SELECT *, 1 AS delivery FROM silver UNION ALL SELECT *, 2 FROM new_silver)
    QUALIFY delivery
        = max(if(pickup_date IS NULL, 0, delivery)) OVER (PARTITION BY source_month)),
days AS (
    SELECT pickup_date, count(*) AS trips, count(DISTINCT source_month) AS months,
        {sql.TRIP_COUNT}, {sql.REVENUE}
    FROM clean GROUP BY 1)
SELECT 'bronze' AS layer_name, pickup_date, count(*) AS row_count, {sql.TRIP_COUNT}, {sql.REVENUE}
FROM bronze GROUP BY 2
UNION ALL
SELECT 'silver', pickup_date, trips, total_trips, total_revenue FROM days
UNION ALL
SELECT unnest(['gold', 'warehouse']), pickup_date, unnest([months, 1]), total_trips, total_revenue
FROM days WHERE pickup_date IS NOT NULL
"""


def reissue_replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, overwrite the reissued months, and report the outcome for every month."""
    lake = create_scratch_lake(spark)
    raw_trips = read_raw_trips(spark, data_dir)
    silver.build_silver(lake, raw_trips)
    reissued_trips = read_input(spark, data_dir, "trip_reissues")
    return reissues.replace_silver(lake, reissued_trips, get_source_months(raw_trips))


REISSUE_REPLACE_MONTHS_SQL = f"""
WITH {sql.SILVER}, {sql.REISSUES}, {sql.silver_cte("new_silver", "reissues")},
months AS (SELECT source_month FROM trips UNION SELECT source_month FROM reissues),
was AS (SELECT source_month, count(*) AS n, {sql.REVENUE} FROM silver GROUP BY 1),
sent AS (SELECT source_month, count(*) AS n, {sql.REVENUE} FROM new_silver GROUP BY 1)
SELECT source_month,
    CASE WHEN source_month NOT IN (SELECT source_month FROM reissues) THEN 'untouched'
        WHEN sent.n IS NULL THEN 'refused'
        WHEN source_month IN (SELECT source_month FROM trips) THEN 'replaced'
        ELSE 'added' END AS outcome,
    coalesce(was.n, 0) AS rows_before, coalesce(sent.n, was.n, 0) AS rows_after,
    coalesce(sent.total_revenue, was.total_revenue, 0) AS revenue_after
FROM months LEFT JOIN was USING (source_month) LEFT JOIN sent USING (source_month)
"""


def reissue_gold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store gold by month, refresh the reissued months, and return the dates that changed."""
    lake = create_scratch_lake(spark)
    gold.store_summaries(lake, read_raw_trips(spark, data_dir))
    return reissues.refresh_gold(lake, read_input(spark, data_dir, "trip_reissues"))


REISSUE_GOLD_CHANGES_SQL = f"""
WITH {sql.DAYS}, {sql.REISSUES},
replaced AS (
    SELECT * FROM trips WHERE source_month NOT IN (SELECT source_month FROM reissues)
    UNION ALL SELECT * FROM reissues),
fresh AS (
    SELECT pickup_date, {sql.TRIP_COUNT}, {sql.REVENUE}
    FROM replaced WHERE pickup_date IS NOT NULL GROUP BY 1)
SELECT pickup_date,
    CASE WHEN days.total_trips IS NULL THEN 'insert'
        WHEN fresh.total_trips IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    days.total_trips AS old_trips, days.total_revenue AS old_revenue,
    fresh.total_trips AS new_trips, fresh.total_revenue AS new_revenue
FROM days FULL JOIN fresh USING (pickup_date)
WHERE old_trips IS DISTINCT FROM new_trips OR abs(old_revenue - new_revenue) > 0.005
"""


def reissue_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added or removed in each reissued month."""
    reissued_trips = read_input(spark, data_dir, "trip_reissues")
    return reissues.diff_reissued_trips(read_raw_trips(spark, data_dir), reissued_trips)


REISSUE_ROW_DIFF_SQL = f"""
WITH {sql.TRIPS}, {sql.REISSUES},
sides AS (
    SELECT *, false AS is_new FROM trips WHERE source_month IN (SELECT source_month FROM reissues)
    UNION ALL SELECT *, true FROM reissues)
SELECT source_month, min(row_seq) FILTER (NOT is_new) AS old_seq,
    min(row_seq) FILTER (is_new) AS new_seq, count(*) FILTER (NOT is_new) AS old_copies,
    count(*) FILTER (is_new) AS new_copies, tpep_pickup_datetime, total_amount
FROM sides GROUP BY source_month, {sql.TRIP_COLUMNS} HAVING old_copies <> new_copies
"""
