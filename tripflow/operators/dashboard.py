"""Aggregations for the revenue dashboard.

A ``daily_df`` argument has one row per date and comes from gold or from the metrics table.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.dates import day_of_week
from tripflow.functions.numeric import amount_total, count_total, stable_sum
from tripflow.operators.rollups import (
    LEAN_MEASURES,
    TOTALS,
    build_rollup_aggregates,
    group_by_day,
    build_measure_aggregates,
)
from tripflow.operators.series import SeriesWindow, with_ratios
from tripflow.operators.zones import with_borough
from tripflow.schemas import DATE, PICKUP


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. An omitted bound leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def contains(self) -> Column:
        """Return a predicate that is true when the pickup date is within the range."""
        start_condition = F.col(DATE) >= self.first if self.first else F.lit(True)
        return (
            start_condition & (F.col(DATE) <= self.last)
            if self.last
            else start_condition
        )


def build_scorecard(
    daily_df: DataFrame, date_ranges: Mapping[str, DateRange]
) -> DataFrame:
    """Return one row of totals per named range. Ratios are computed from totals, not averaged by day."""

    def build_range_totals(name: str, in_range: Column) -> Column:
        return F.struct(
            F.lit(name).alias("range_name"),
            F.count_if(in_range).alias("day_count"),
            count_total(F.when(in_range, F.col("total_trips"))).alias("total_trips"),
            count_total(F.when(in_range, F.col("total_passengers"))).alias(
                "total_passengers"
            ),
            amount_total(F.when(in_range, F.col("total_revenue"))).alias(
                "total_revenue"
            ),
        )

    range_totals = F.array(
        *(
            build_range_totals(name, date_range.contains())
            for name, date_range in date_ranges.items()
        )
    )
    return with_ratios(
        daily_df.agg(range_totals.alias("cards")).select(F.inline("cards"))
    )


def compute_revenue_trend(daily_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Return daily revenue with its change and moving average, both computed before date filtering."""
    revenue_window = SeriesWindow()
    return daily_df.select(
        DATE,
        "total_revenue",
        revenue_window.change().alias("revenue_diff_day"),
        revenue_window.rolling_mean().alias("rolling_avg_7d_revenue"),
    ).filter(date_range.contains())


def compute_weekday_seasonality(daily_df: DataFrame) -> DataFrame:
    """Compute mean revenue and trips per weekday, and index revenue against the overall daily mean."""
    global_window = Window.partitionBy()
    day_count = F.count("*")
    revenue = stable_sum("total_revenue")
    overall_mean = stable_sum(revenue, global_window) / F.sum(day_count).over(
        global_window
    )
    return daily_df.groupBy(day_of_week(DATE).alias("day_of_week")).agg(
        day_count.alias("day_count"),
        (revenue / day_count).alias("avg_daily_revenue"),
        F.avg("total_trips").alias("avg_daily_trips"),
        F.try_divide(revenue / day_count, overall_mean).alias("revenue_index"),
    )


def build_hourly_profile(trips: DataFrame) -> DataFrame:
    """Compute total and average trips and revenue for each of the 168 hours of the week."""
    grouped_by_hour = group_by_day(
        trips, F.hour(PICKUP).cast("bigint").alias("pickup_hour")
    )
    # Flag the first hour of each date so dates can be counted without a second scan of the trips.
    is_first_hour = (
        F.row_number().over(Window.partitionBy(DATE).orderBy("pickup_hour")) == 1
    )
    hourly_df = grouped_by_hour.agg(*build_measure_aggregates(LEAN_MEASURES)).select(
        day_of_week(DATE).alias("day_of_week"),
        "pickup_hour",
        is_first_hour.alias("opens_day"),
        *LEAN_MEASURES,
    )
    hour_spine_df = trips.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "id DIV 24 + 1 AS day_of_week", "id % 24 AS pickup_hour"
    )
    day_count = F.sum(F.count_if("opens_day")).over(Window.partitionBy("day_of_week"))
    return (
        hourly_df.unionByName(hour_spine_df, allowMissingColumns=True)
        .groupBy("day_of_week", "pickup_hour")
        .agg(day_count.alias("day_count"), *build_rollup_aggregates(LEAN_MEASURES))
        .withColumn("avg_trips", F.try_divide("total_trips", "day_count"))
        .withColumn("avg_revenue", F.try_divide("total_revenue", "day_count"))
    )


def build_kpi_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute scorecard KPIs for every combination of date, borough and payment type, with subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. The cube is
    built from the finest-grain aggregate to avoid expanding every trip into eight grouping sets.
    """
    dimensions = (DATE, "borough", "payment_type")
    base_agg_df = group_by_day(with_borough(trips, zones), *dimensions[1:]).agg(
        *build_measure_aggregates(TOTALS)
    )
    cube_df = base_agg_df.cube(*dimensions).agg(
        F.grouping_id().cast("bigint").alias("rolled_up"), *build_rollup_aggregates()
    )
    return with_ratios(cube_df.select("rolled_up", *dimensions, *TOTALS)).drop(
        "passengers_per_trip"
    )
