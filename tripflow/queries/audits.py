"""Data quality audits of the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import audits, drift, refunds
from tripflow.queries import sql_parts as sql
from tripflow.queries.common import read_raw_trips
from tripflow.schemas import TRIP
from tripflow.sources.inputs import read_input


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage, per source month."""
    return audits.count_rows_by_stage(read_raw_trips(spark, data_dir))


STAGE_ROW_COUNTS_SQL = f"""
WITH {sql.TRIPS},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY source_month, {sql.TRIP_COLUMNS}) = 1 AS is_first
    FROM trips)
SELECT source_month, count(*) AS raw_rows, count(*) FILTER (is_first) AS distinct_rows,
    count(*) FILTER (is_first AND trip_distance > 0) AS distance_rows,
    count(*) FILTER (is_first AND {sql.IS_VALID}) AS silver_rows,
    count(DISTINCT pickup_date) FILTER ({sql.IS_VALID}) AS gold_rows,
    count(*) FILTER ({sql.IS_COMPLETE}) AS complete_rows,
    gold_rows = 0 OR complete_rows = 0 AS has_empty_stage
FROM marked GROUP BY 1
"""


def trip_not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each trip column, per source month."""
    return audits.count_missing_values(read_raw_trips(spark, data_dir))


TRIP_NOT_NULL_CHECKS_SQL = f"""
WITH {sql.TRIPS},
flagged AS (
    SELECT source_month, [{", ".join(f"({name} IS NULL)::INT" for name in TRIP)}] AS gaps
    FROM trips),
cells AS (
    SELECT source_month, unnest({list(TRIP)}) AS column_name, unnest(gaps) = 1 AS is_missing,
        list_sum(gaps) AS row_gaps
    FROM flagged)
SELECT source_month, column_name, count(*) AS row_count,
    count(*) FILTER (is_missing) AS missing_count, missing_count / row_count AS missing_share,
    count(*) FILTER (is_missing AND row_gaps = 1) AS sole_cause_count, missing_count = 0 AS passed
FROM cells GROUP BY 1, 2
"""


def cross_month_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that appear in more than one monthly file."""
    return audits.find_cross_month_duplicates(read_raw_trips(spark, data_dir))


CROSS_MONTH_DUPLICATES_SQL = f"""
WITH {sql.TRIPS}
SELECT min(row_seq) AS first_seq, min(source_month) AS first_month, max(source_month) AS last_month,
    count(DISTINCT source_month) AS month_count, count(*) AS copies, tpep_pickup_datetime,
    total_amount
FROM trips GROUP BY {sql.TRIP_COLUMNS} HAVING month_count > 1
"""


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each monthly file's trips and revenue by how many months late they arrived."""
    return audits.summarize_late_arrivals(read_raw_trips(spark, data_dir))


LATE_ROWS_REPORT_SQL = f"""
WITH {sql.TRIPS}
SELECT source_month,
    date_diff('month', date_trunc('month', pickup_date), TRY_CAST(source_month || '-01' AS DATE))
        AS months_late,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS row_share,
    {sql.REVENUE}, min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM trips GROUP BY 1, 2
"""


def gold_variants_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily trips and revenue under the four cleaning rules to reconcile gold tables."""
    return audits.compare_cleaning_rules(read_raw_trips(spark, data_dir))


GOLD_VARIANTS_COMPARISON_SQL = f"""
WITH {sql.SILVER},
marked AS (
    SELECT pickup_date, vendorid, total_amount,
        unnest(['raw', 'lean', 'complete', 'clean']) AS variant_name,
        unnest([true, vendorid IS NOT NULL AND total_amount IS NOT NULL, {sql.IS_COMPLETE},
            row_seq IN (SELECT row_seq FROM silver)]) AS kept
    FROM dated)
SELECT pickup_date, variant_name, count(*) FILTER (kept) AS row_count,
    count(vendorid) FILTER (kept) AS total_trips,
    coalesce(fsum(total_amount) FILTER (kept), 0) AS total_revenue,
    row_count / count(*) AS kept_share
FROM marked GROUP BY 1, 2
"""


def amount_components_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize totals that differ from the sum of their components, per month and vendor."""
    return audits.summarize_amount_mismatches(read_raw_trips(spark, data_dir))


AMOUNT_COMPONENTS_AUDIT_SQL = f"""
WITH {sql.TRIPS},
checked AS (
    SELECT source_month, vendorid,
        total_amount - coalesce(list_sum([{", ".join(audits.AMOUNT_COMPONENTS)}]), 0) AS gap
    FROM trips WHERE total_amount IS NOT NULL)
SELECT source_month, vendorid, count(*) AS checked_rows, count(*) FILTER (gap > 0.005) AS over_rows,
    count(*) FILTER (gap < -0.005) AS under_rows,
    coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS gap_amount
FROM checked GROUP BY 1, 2
"""


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original charge, which silver would otherwise keep."""
    return refunds.match_refunds(read_raw_trips(spark, data_dir))


REFUND_MATCHING_SQL = f"""
WITH {sql.TRIPS},
numbered AS (
    SELECT row_seq, total_amount, fare_amount,
        dense_rank() OVER (ORDER BY {", ".join(refunds.REFUND_KEY)}) AS ride,
        row_number() OVER (
            PARTITION BY {", ".join(refunds.REFUND_KEY)}, fare_amount ORDER BY row_seq) AS turn
    FROM trips)
SELECT refund.row_seq AS refund_seq, refund.total_amount AS refund_amount,
    charge.row_seq AS charge_seq, charge.total_amount AS charge_amount
FROM numbered refund LEFT JOIN numbered charge ON refund.ride = charge.ride
    AND refund.turn = charge.turn AND refund.fare_amount = -charge.fare_amount
WHERE refund.fare_amount < 0
"""


def refund_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily silver revenue, the refunded charges it includes, and net revenue."""
    return refunds.compute_net_daily_revenue(read_raw_trips(spark, data_dir))


REFUND_ADJUSTED_REVENUE_SQL = f"""
WITH {sql.SILVER}, pairs AS ({REFUND_MATCHING_SQL})
SELECT pickup_date, coalesce(fsum(total_amount), 0) AS silver_revenue,
    count(charge_seq) AS refunded_trips, coalesce(fsum(charge_amount), 0) AS refunded_revenue,
    silver_revenue - refunded_revenue AS net_revenue
FROM silver LEFT JOIN pairs ON row_seq = charge_seq WHERE pickup_date IS NOT NULL GROUP BY 1
"""


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in numeric columns between consecutive monthly files."""
    return drift.monthly_drift(read_raw_trips(spark, data_dir))


MONTHLY_VALUE_DRIFT_SQL = f"""
WITH {sql.TRIPS},
cells AS (
    SELECT source_month, unnest({drift.NUMERIC_COLUMNS}) AS column_name,
        unnest([{", ".join(drift.NUMERIC_COLUMNS)}]) AS value
    FROM trips),
pairs AS (
    SELECT source_month AS later, lag(source_month) OVER (ORDER BY source_month) AS earlier
    FROM (SELECT DISTINCT source_month FROM trips)),
curves AS (
    SELECT later, earlier, column_name,
        count_if(source_month = earlier) OVER so_far AS old_rows,
        count_if(source_month = later) OVER so_far AS new_rows,
        count_if(source_month = earlier) OVER whole AS old_size,
        count_if(source_month = later) OVER whole AS new_size
    FROM cells JOIN pairs ON source_month IN (earlier, later) AND earlier IS NOT NULL
    WINDOW whole AS (PARTITION BY later, column_name),
        so_far AS (PARTITION BY later, column_name ORDER BY value NULLS FIRST))
SELECT later AS source_month, earlier AS previous_month, column_name,
    max(abs(old_rows / old_size - new_rows / new_size)) AS shift,
    shift > 1.95 * sqrt(1 / max(old_size) + 1 / max(new_size)) + 0.05 AS drifted
FROM curves GROUP BY 1, 2, 3
"""


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip zones missing from the zone lookup. An empty result means the check passed."""
    zones = read_input(spark, data_dir, "zone_lookup")
    return audits.find_unmatched_zones(read_raw_trips(spark, data_dir), zones)


ZONE_REFERENCE_CHECK_SQL = f"""
WITH {sql.TRIPS},
ends AS (
    SELECT unnest(['pulocationid', 'dolocationid']) AS column_name,
        unnest([pulocationid, dolocationid]) AS locationid, source_month, total_amount
    FROM trips)
SELECT column_name, locationid, count(*) AS row_count, min(source_month) AS first_month,
    max(source_month) AS last_month, {sql.REVENUE}
FROM ends ANTI JOIN zone_lookup USING (locationid) WHERE locationid IS NOT NULL GROUP BY 1, 2
"""
