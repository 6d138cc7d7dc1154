"""Queries that replay historical data through the streaming jobs, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripflow.queries import sql_parts as sql
from tripflow.queries.common import (
    read_fleet_rows_and_loads,
    create_scratch_lake,
    create_scratch_warehouse,
    read_raw_trips,
)
from tripflow.schemas import DAILY
from tripflow.scratch import new_folder
from tripflow.sources.inputs import read_input
from tripflow.streaming.closing import DailyClose
from tripflow.streaming.fleets import LoadUpsert, RevenueAlerts
from tripflow.streaming.ingest import CsvIngest, SilverIngest
from tripflow.streaming.landing import (
    Job,
    split_by_load,
    split_by_month,
    replay_csv,
    replay_table,
)
from tripflow.streaming.totals import (
    ROLLING_WEEK,
    keep_daily_gold,
    keep_rolling_weeks,
    create_streaming_session,
)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive and return the ingestion ledger, one row per file."""
    job = CsvIngest(create_scratch_lake(spark))
    lines_df = read_input(spark, data_dir, "trip_csv_lines")
    replay_csv(split_by_month(lines_df), job, new_folder(spark, "stream"))
    return job.ledger()


STREAM_CSV_INGEST_SQL = f"""
WITH {sql.CSV_PARSED}
SELECT file_name, headers.source_month, count(line_no) - count(reason) AS loaded_rows,
    count(reason) AS rejected_rows,
    coalesce(fsum(total_amount) FILTER (reason IS NULL), 0) AS total_revenue
FROM headers LEFT JOIN parsed USING (file_name) GROUP BY 1, 2
"""


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming trips and write them to silver, deduplicating across files."""
    job = SilverIngest(create_scratch_lake(spark))
    _replay_trips(spark, data_dir, job)
    return job.silver()


STREAM_SILVER_TRIPS_SQL = f"""
WITH {sql.TRIPS}
SELECT DISTINCT {sql.TRIP_COLUMNS}, trip_duration_min FROM trips WHERE {sql.IS_VALID}
"""


def stream_daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily metrics table, including late-arriving trips."""
    table = create_scratch_warehouse(spark).table("live_daily_trips", DAILY)
    _replay_trips(
        spark,
        data_dir,
        partial(keep_daily_gold, table=table),
        create_streaming_session(spark),
    )
    return table.read()


STREAM_DAILY_GOLD_SQL = f"WITH {sql.DAYS} SELECT * FROM days"


def stream_rolling_week_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each borough's revenue over a seven-day sliding window."""
    zone_lookup_df = read_input(spark, data_dir, "zone_lookup")
    table = create_scratch_warehouse(spark).table("live_borough_weeks", ROLLING_WEEK)
    job = partial(keep_rolling_weeks, zones=zone_lookup_df, table=table)
    _replay_trips(spark, data_dir, job, create_streaming_session(spark))
    return table.read()


STREAM_ROLLING_WEEK_REVENUE_SQL = f"""
WITH {sql.TRIPS},
spread AS (SELECT *, pickup_date + unnest(range(7))::INT AS last_date FROM dated)
SELECT borough, last_date, {sql.TRIP_COUNT}, {sql.REVENUE}, total_revenue / 7 AS avg_daily_revenue
FROM spread LEFT JOIN zone_lookup ON pulocationid = locationid GROUP BY 1, 2
"""


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each day after seven days of allowed lateness; return on-time and late totals."""
    job = DailyClose(create_scratch_lake(spark), allowance_days=7)
    _replay_trips(spark, data_dir, job)
    return job.books()


STREAM_DAILY_CLOSE_SQL = f"""
WITH {sql.TRIPS},
clocked AS (
    SELECT *, pickup_date + 7 < (source_month || '-01')::DATE AS late,
        pickup_date + 7 < ((SELECT max(source_month) FROM trips) || '-01')::DATE AS closed
    FROM dated)
SELECT pickup_date, if(closed, 'closed', 'open') AS status,
    count(vendorid) FILTER (NOT late) AS on_time_trips,
    coalesce(fsum(total_amount) FILTER (NOT late), 0) AS on_time_revenue,
    count(vendorid) FILTER (late) AS correction_trips,
    coalesce(fsum(total_amount) FILTER (late), 0) AS correction_revenue
FROM clocked GROUP BY 1, 2
"""


def stream_warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert loads newest first and return the table. Older loads do not overwrite newer rows."""
    warehouse_df, loads_df = read_fleet_rows_and_loads(spark, data_dir)
    job = LoadUpsert(create_scratch_warehouse(spark), warehouse_df)
    replay_table(reversed(split_by_load(loads_df)), job, new_folder(spark, "stream"))
    return job.table.read()


STREAM_WAREHOUSE_UPSERT_SQL = f"WITH {sql.FLEET_STATES} SELECT * FROM fleet_latest"


def stream_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming revenue outlier, relative to its fleet's historical baseline."""
    warehouse_df, loads_df = read_fleet_rows_and_loads(spark, data_dir)
    job = RevenueAlerts(create_scratch_warehouse(spark), warehouse_df)
    replay_table(split_by_load(loads_df), job, new_folder(spark, "stream"))
    return job.alerts()


STREAM_REVENUE_ALERTS_SQL = f"""
WITH {sql.FLEET_DAYS},
baselines AS (
    SELECT fleet_id, avg(total_revenue) AS mean, stddev_samp(total_revenue) AS deviation
    FROM fleet_days GROUP BY 1 HAVING count(DISTINCT total_revenue) > 1)
SELECT DISTINCT fleet_id, load_no, pickup_date, total_revenue,
    (total_revenue - mean) / deviation AS revenue_z_score
FROM (SELECT fleet_id, load_no, pickup_date, {sql.MEASURES_WITHOUT_NAN} FROM fleet_loads)
JOIN baselines USING (fleet_id)
WHERE pickup_date IS NOT NULL AND abs(revenue_z_score) > 2
"""


def _replay_trips(
    spark: SparkSession, data_dir: str, job: Job, session: SparkSession | None = None
) -> None:
    replay_table(
        split_by_month(read_raw_trips(spark, data_dir)),
        job,
        new_folder(spark, "stream"),
        session,
    )
