"""Streaming aggregations of daily and weekly trip totals.

No watermark is used: a late-arriving trip must update its day regardless of age, and a single
trip with the wrong year would advance a watermark past every valid date. State is one row per
day, or per day and borough, so it is already bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripflow.operators.rollups import (
    LEAN_MEASURES,
    build_rollup_aggregates,
    compute_daily_metrics,
    daily_revenue,
)
from tripflow.operators.zones import with_borough
from tripflow.schemas import DATE
from tripflow.scratch import checkpoint
from tripflow.session import clone_session
from tripflow.sources.tables import Table

ROLLING_WEEK = {
    "borough": "string",
    "last_date": "date",
    "total_trips": "bigint",
    "total_revenue": "double",
    "avg_daily_revenue": "double",
}


def create_streaming_session(spark: SparkSession, partitions: int = 8) -> SparkSession:
    """Clone the session with a capped shuffle partition count for this module's streams.

    A stream commits one state store per shuffle partition in every batch, and that count is fixed
    for its lifetime. A session sized for trip data has thousands; this state has a row per day.
    """
    conf_key = "spark.sql.shuffle.partitions"
    return clone_session(
        spark, {conf_key: min(int(spark.conf.get(conf_key)), partitions)}
    )


def keep_daily_gold(trips: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert the five daily metrics for each batch's updated dates into ``table``.

    Updated dates carry full totals rather than increments, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(checkpoint(batch_df), [DATE])

    return (
        compute_daily_metrics(trips)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )


def keep_rolling_weeks(
    trips: DataFrame, zones: DataFrame, table: Table
) -> DataStreamWriter:
    """Overwrite ``table`` with rolling seven-day revenue per borough after each batch.

    The stream maintains daily totals, and the windows are summed from those. A sliding window on
    the stream itself would process every trip seven times.
    """

    def overwrite_totals(daily_totals: DataFrame, _: int) -> None:
        table.replace(rolling_week_totals(daily_totals))

    daily_stream = daily_revenue(with_borough(trips, zones), ["borough"])
    return daily_stream.writeStream.outputMode("complete").foreachBatch(
        overwrite_totals
    )


def rolling_week_totals(daily_totals: DataFrame) -> DataFrame:
    """Return totals per borough for each window of seven calendar days ending on ``last_date``."""
    end_dates = F.transform(
        F.sequence(F.lit(0), F.lit(6)), lambda offset: F.date_add(DATE, offset)
    )
    return (
        daily_totals.withColumn("last_date", F.explode(end_dates))
        .groupBy("borough", "last_date")
        .agg(*build_rollup_aggregates(LEAN_MEASURES))
        .withColumn("avg_daily_revenue", F.col("total_revenue") / 7)
    )
