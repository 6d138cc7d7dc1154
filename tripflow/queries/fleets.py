"""Fleet warehouse queries: load merges, data quality checks and derived metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import quality
from tripflow.operators.loads import preview_sync
from tripflow.plans import fleets
from tripflow.plans.publishing import merge_and_publish
from tripflow.queries import sql_parts as sql
from tripflow.queries.common import read_fleet_rows_and_loads, create_scratch_warehouse
from tripflow.schemas import FLEET
from tripflow.sources.inputs import read_input


def fleet_warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each fleet with its latest load and return the table's rows with their merge action."""
    warehouse = create_scratch_warehouse(spark)
    fleet_rows, loads = read_fleet_rows_and_loads(spark, data_dir)
    fleets.get_fleet_table(warehouse).create(fleet_rows)
    return fleets.sync_newest_loads(warehouse, loads).rows


FLEET_WAREHOUSE_SYNC_SQL = """
WITH newest AS (
    SELECT * EXCLUDE (load_no) FROM fleet_loads
    QUALIFY load_no = max(load_no) OVER (PARTITION BY fleet_id)),
refused AS (
    SELECT fleet_id FROM newest SEMI JOIN fleet_warehouse USING (fleet_id, pickup_date)
    GROUP BY fleet_id, pickup_date HAVING count(*) > 1),
staging AS (SELECT * FROM newest ANTI JOIN refused USING (fleet_id)),
pruned AS (SELECT fleet_id FROM staging GROUP BY 1 HAVING count(*) = count(pickup_date))
SELECT staging.*, 'updated' AS action
FROM fleet_warehouse JOIN staging USING (fleet_id, pickup_date)
UNION ALL
SELECT *, 'inserted' FROM staging ANTI JOIN fleet_warehouse USING (fleet_id, pickup_date)
UNION ALL
SELECT *, 'kept' FROM fleet_warehouse ANTI JOIN staging USING (fleet_id, pickup_date)
WHERE pickup_date IS NULL OR fleet_id NOT IN (SELECT fleet_id FROM pruned)
"""


def fleet_sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that syncing each pending load would insert, update and delete."""
    return preview_sync(*read_fleet_rows_and_loads(spark, data_dir))


FLEET_SYNC_PREVIEW_SQL = f"""
WITH sent AS (
    SELECT fleet_id, load_no, pickup_date, struct_pack({sql.MEASURE_COLUMNS}) AS figures
    FROM (SELECT fleet_id, load_no, pickup_date, {sql.MEASURES_WITHOUT_NAN} FROM fleet_loads)),
held AS (
    SELECT row_number() OVER () AS id, fleet_id, pickup_date,
        struct_pack({sql.MEASURE_COLUMNS}) AS figures
    FROM (SELECT fleet_id, pickup_date, {sql.MEASURES_WITHOUT_NAN} FROM fleet_warehouse)),
sizes AS (SELECT fleet_id, count(pickup_date) AS dated_rows FROM held GROUP BY 1)
SELECT fleet_id, load_no, count(*) - count(id) AS insert_rows, count(DISTINCT id) AS update_rows,
    count(DISTINCT id) FILTER (sent.figures IS NOT DISTINCT FROM held.figures) AS unchanged_rows,
    if(count(pickup_date) < count(*), 0, coalesce(max(dated_rows), 0) - count(DISTINCT id))
        AS delete_rows,
    count(id) > count(DISTINCT id) AS refused
FROM sent LEFT JOIN held USING (fleet_id, pickup_date) LEFT JOIN sizes USING (fleet_id)
GROUP BY 1, 2
"""


def fleet_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the load backlog in two runs: stop after the oldest loads, then resume."""
    warehouse = create_scratch_warehouse(spark)
    fleet_rows, loads = read_fleet_rows_and_loads(spark, data_dir)
    fleets.get_replayed_table(warehouse).create(fleet_rows)
    fleets.replay_loads(
        warehouse, loads, through=loads.agg(F.min("load_no")).first()[0]
    )
    return fleets.replay_loads(warehouse, loads)


def fleet_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the SCD Type 2 history of each fleet's daily metrics, which merges would overwrite."""
    return fleets.build_history(
        create_scratch_warehouse(spark), *read_fleet_rows_and_loads(spark, data_dir)
    )


FLEET_METRICS_HISTORY_SQL = f"""
WITH {sql.FLEET_STATES},
versions AS (
    SELECT * FROM fleet_states
    QUALIFY struct_pack({sql.MEASURE_COLUMNS}) IS DISTINCT FROM
        lag(struct_pack({sql.MEASURE_COLUMNS}))
        OVER (PARTITION BY fleet_id, pickup_date ORDER BY load_no NULLS FIRST))
SELECT fleet_id, pickup_date, row_number() OVER by_load AS version_no, {sql.MEASURE_COLUMNS},
    load_no AS from_load_no, lead(load_no) OVER by_load AS to_load_no
FROM versions WINDOW by_load AS (PARTITION BY fleet_id, pickup_date ORDER BY load_no NULLS FIRST)
"""


def fleet_incremental_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fleet revenue metrics, then upsert and return only the rows affected by loads."""
    warehouse = create_scratch_warehouse(spark)
    fleet_rows, loads = read_fleet_rows_and_loads(spark, data_dir)
    fleets.build_revenue_metrics(warehouse, fleet_rows)
    return fleets.update_revenue_metrics(warehouse, loads)


FLEET_INCREMENTAL_FACT_SQL = f"""
WITH {sql.FLEET_STATES}, {sql.FLEET_DAYS},
series AS (
    SELECT fleet_id, pickup_date,
        was.fleet_id IS NULL OR was.total_revenue IS DISTINCT FROM latest.total_revenue
            AS is_changed,
        latest.total_revenue
    FROM fleet_latest latest LEFT JOIN fleet_days was USING (fleet_id, pickup_date))
SELECT *, total_revenue - lag(total_revenue) OVER by_date AS revenue_diff_day,
    avg(total_revenue) OVER recent AS rolling_avg_7d_revenue,
    fsum(total_revenue) OVER same_week AS weekly_revenue
FROM series
WINDOW by_date AS (PARTITION BY fleet_id ORDER BY pickup_date),
    recent AS (PARTITION BY fleet_id ORDER BY pickup_date ROWS 6 PRECEDING),
    same_week AS (PARTITION BY fleet_id, yearweek(pickup_date))
QUALIFY bool_or(is_changed) OVER recent OR bool_or(is_changed) OVER same_week
"""


def fleet_fact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full metrics table for all fleets at once."""
    fleet_rows = read_input(spark, data_dir, "fleet_warehouse")
    return fleets.build_fleet_metrics(create_scratch_warehouse(spark), fleet_rows)


FLEET_FACT_METRICS_SQL = f"""
WITH {sql.FLEET_DAYS}, {sql.metrics_cte("fleet_days", "fleet_id")} SELECT * FROM metrics
"""


def fleet_duplicate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dates per fleet, whether their measures are identical or conflicting."""
    return quality.find_duplicate_dates(
        read_input(spark, data_dir, "fleet_warehouse"), [FLEET]
    )


FLEET_DUPLICATE_DATES_SQL = f"""
SELECT fleet_id, pickup_date, count(*) AS row_count,
    count(DISTINCT struct_pack({sql.MEASURE_COLUMNS})) AS version_count,
    min(total_revenue) AS min_revenue, max(total_revenue) AS max_revenue
FROM (SELECT fleet_id, pickup_date, {sql.MEASURES_WITHOUT_NAN} FROM fleet_warehouse)
WHERE pickup_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""


def fleet_freshness_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fleet's date gaps and its data freshness as of 2026-01-01."""
    fleet_rows = read_input(spark, data_dir, "fleet_warehouse")
    return quality.compute_freshness_and_gaps(
        fleet_rows, [FLEET], as_of=date(2026, 1, 1)
    )


FLEET_FRESHNESS_AND_GAPS_SQL = """
WITH steps AS (
    SELECT fleet_id, pickup_date,
        lead(pickup_date) OVER (PARTITION BY fleet_id ORDER BY pickup_date) - pickup_date - 1 AS gap
    FROM (SELECT DISTINCT fleet_id, pickup_date FROM fleet_warehouse))
SELECT fleet_id, count(pickup_date) AS day_count, max(pickup_date) AS newest_date,
    DATE '2026-01-01' - newest_date AS age_days,
    CASE WHEN age_days IS NULL OR age_days > 5000 THEN 'error'
        WHEN age_days > 3650 THEN 'warn' ELSE 'pass' END AS status,
    count(*) FILTER (gap > 0) AS gap_count, coalesce(sum(gap), 0)::BIGINT AS missing_days,
    coalesce(max(gap), 0) AS longest_gap_days,
    first(pickup_date + 1 ORDER BY gap DESC, pickup_date) FILTER (gap > 0) AS longest_gap_start
FROM steps GROUP BY 1
"""


def fleet_audited_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loads, audit each fleet as of 2026-01-01, and publish the fleets that pass."""
    warehouse = create_scratch_warehouse(spark)
    fleet_rows, loads = read_fleet_rows_and_loads(spark, data_dir)
    fleets.get_fleet_table(warehouse).create(fleet_rows)
    return merge_and_publish(warehouse, loads, as_of=date(2026, 1, 1)).audit


FLEET_AUDITED_PUBLISH_SQL = f"""
WITH offered AS (
    SELECT fleet_id, pickup_date, {sql.MEASURES_WITHOUT_NAN}, false AS loaded, 0 AS load_no
    FROM fleet_warehouse
    UNION ALL
    SELECT fleet_id, pickup_date, {sql.MEASURES_WITHOUT_NAN}, true, load_no FROM fleet_loads),
merged AS (
    SELECT * FROM offered QUALIFY row_number() OVER (
        PARTITION BY fleet_id, pickup_date
        ORDER BY loaded DESC, load_no DESC, {sql.MEASURES_DESC_ORDER}) = 1)
SELECT fleet_id, max(pickup_date) AS newest_date, DATE '2026-01-01' - newest_date AS age_days,
    CASE WHEN age_days IS NULL OR age_days > 5000 THEN 'error'
        WHEN age_days > 3650 THEN 'warn' ELSE 'pass' END AS freshness,
    count(*) AS stored_rows,
    count(*) FILTER (pickup_date IS NULL OR total_trips IS NULL OR total_passengers IS NULL)
        AS failed_rows,
    if(freshness <> 'error' AND failed_rows = 0, stored_rows, 0) AS published_rows,
    if(published_rows > 0, coalesce(fsum(total_revenue), 0), 0) AS published_revenue
FROM merged GROUP BY 1
"""
