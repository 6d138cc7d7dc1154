"""Daily close: publish each day's revenue once and record late-arriving trips as corrections.

The watermark follows the latest source file month rather than the latest pickup time, so a meter
set to the wrong year cannot close every day at once. Each file advances time to the first day of
its month and closes the days whose allowed lateness has expired by then. As long as files arrive
in month order, the result is independent of batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripflow.functions.dates import month_start
from tripflow.functions.numeric import amount_total, count_total
from tripflow.functions.trips import pickup_date
from tripflow.operators.rollups import (
    LEAN_MEASURES,
    build_rollup_aggregates,
    daily_revenue,
)
from tripflow.schemas import DATE, LEAN_DAILY, MONTH, PICKUP, RAW_TRIP
from tripflow.sources.lake import Lake
from tripflow.streaming.sinks import BatchTable

_MIN_DAY_NUMBER = -(2**31)


class DailyClose:
    """The daily close streaming job and its output tables.

    ``final`` receives one row per day when that day closes. ``corrections`` receives the full
    records of late-arriving trips and of trips with a null pickup time, which belong to no day.
    """

    def __init__(self, lake: Lake, allowance_days: int = 7):
        spark = lake.spark
        self.allowance_days = allowance_days
        self.final = BatchTable(spark, lake.path("gold/closed_days"), LEAN_DAILY)
        self.corrections = BatchTable(spark, lake.path("gold/corrections"), RAW_TRIP)
        self._on_time = BatchTable(
            spark, lake.path("ledger/on_time_totals"), LEAN_DAILY
        )
        self._clock = BatchTable(
            spark, lake.path("ledger/closing_clock"), {"open_from": "int"}
        )

    def __call__(self, trips: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of raw trips."""
        return trips.writeStream.foreachBatch(self.process)

    def process(self, trips: DataFrame, batch_id: int) -> None:
        """Record a batch and publish the days it closes, starting from the previous watermark."""
        prev_watermark = _get_max_day_number(
            self._clock.before(batch_id), F.col("open_from")
        )
        file_watermark = F.unix_date(month_start(MONTH)) - self.allowance_days
        watermark = max(
            prev_watermark,
            _get_max_day_number(trips.select(MONTH).distinct(), file_watermark),
        )

        is_on_time = F.unix_date(pickup_date()) >= F.greatest(
            file_watermark, F.lit(prev_watermark)
        )
        self._on_time.append(daily_revenue(trips.filter(is_on_time)), batch_id)
        self.corrections.append(
            trips.filter(F.col(PICKUP).isNull() | ~is_on_time), batch_id
        )

        day = F.unix_date(DATE)
        newly_closed = self._on_time.read().filter(
            (day >= prev_watermark) & (day < watermark)
        )
        self.final.append(
            newly_closed.groupBy(DATE).agg(*build_rollup_aggregates(LEAN_MEASURES)),
            batch_id,
        )
        self._clock.append(
            trips.sparkSession.sql(f"SELECT {watermark} AS open_from"), batch_id
        )

    def books(self) -> DataFrame:
        """Return each day's open or closed status with its on-time and correction totals."""
        is_closed = F.unix_date(DATE) < _get_max_day_number(
            self._clock.read(), F.col("open_from")
        )
        on_time = self.final.read().union(self._on_time.read().filter(~is_closed))
        entries = on_time.withColumn("late", F.lit(False)).union(
            daily_revenue(self.corrections.read()).withColumn("late", F.lit(True))
        )
        conditions = {"on_time": ~F.col("late"), "correction": F.col("late")}
        totals = (
            agg_fn(F.when(condition, F.col(f"total_{metric}"))).alias(
                f"{category}_{metric}"
            )
            for category, condition in conditions.items()
            for metric, agg_fn in (("trips", count_total), ("revenue", amount_total))
        )
        status = F.when(is_closed, "closed").otherwise("open").alias("status")
        return entries.groupBy(DATE, status).agg(*totals)


def _get_max_day_number(df: DataFrame, day_number: Column) -> int:
    return df.agg(F.coalesce(F.max(day_number), F.lit(_MIN_DAY_NUMBER))).first()[0]
