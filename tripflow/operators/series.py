"""Daily time series metrics.

Inputs must have one row per series and date, not individual trips. Each series is bounded by
its date range, so it can be sorted in one task while separate series run in parallel.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.functions.dates import day_of_week, iso_week, iso_year, week_start
from tripflow.functions.numeric import relative_change, safe_divide, stable_sum
from tripflow.operators.casting import without_nan
from tripflow.operators.rollups import TOTALS
from tripflow.schemas import DATE

RATIOS = {
    "revenue_per_trip": ("total_revenue", "total_trips"),
    "passengers_per_trip": ("total_passengers", "total_trips"),
    "revenue_per_passenger": ("total_revenue", "total_passengers"),
}


@dataclass(frozen=True)
class SeriesWindow:
    """Window expressions over ``value``, partitioned by ``by`` and ordered by ``date``.

    Offsets count rows, not calendar days, and date gaps are not filled. Null dates sort first.
    """

    value: str = "total_revenue"
    by: Sequence[str] = ()
    date: str = DATE

    def previous(self) -> Column:
        """Return the previous row's value."""
        return F.lag(self.value).over(self._in_order())

    def change(self) -> Column:
        """Return the current value minus the previous row's value."""
        return F.col(self.value) - self.previous()

    def growth(self) -> Column:
        """Return the relative change from the previous row, or null if its value is zero."""
        return relative_change(self.value, self.previous())

    def rolling_mean(self, num_rows: int = 7) -> Column:
        """Return the mean of the last ``num_rows`` rows, or fewer at the start of a series."""
        return F.avg(self.value).over(
            self._in_order().rowsBetween(1 - num_rows, Window.currentRow)
        )

    def z_score(self) -> Column:
        """Return the z-score within the series, using the sample standard deviation.

        A constant series yields null. It is detected by comparing min and max, because its
        computed standard deviation may not be exactly zero.
        """
        window = self._in_order().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        min_value, max_value, mean, stddev = (
            statistic(self.value).over(window)
            for statistic in (F.min, F.max, F.avg, F.stddev_samp)
        )
        return F.when(
            min_value < max_value, F.try_divide(F.col(self.value) - mean, stddev)
        )

    def weekly_total(self) -> Column:
        """Return the total for the row's ISO week. A range frame avoids an extra shuffle."""
        window = Window.partitionBy(*self.by).orderBy(week_start(self.date))
        return stable_sum(
            self.value, window.rangeBetween(Window.currentRow, Window.currentRow)
        )

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(self.date)


def with_ratios(
    df: DataFrame, divide: Callable[[str, str], Column] = F.try_divide
) -> DataFrame:
    """Add the three per-unit ratios in ``RATIOS``. Division by zero yields null."""
    return df.withColumns(
        {name: divide(*operands) for name, operands in RATIOS.items()}
    )


def with_weekly_revenue(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each day's ISO week revenue and its growth relative to the previous row.

    Growth therefore appears on a week's first row and is 0 on the rest. For one row per week, see
    :func:`compute_weekly_growth`.
    """
    weekly = daily_df.withColumn("weekly_revenue", SeriesWindow(by=by).weekly_total())
    return weekly.withColumn(
        "weekly_revenue_growth", SeriesWindow("weekly_revenue", by).growth()
    )


def build_fact_metrics(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the metrics fact table: the five measures, their ratios and revenue trends."""
    revenue = SeriesWindow(by=by)
    base = without_nan(
        daily_df.select(*by, DATE, *TOTALS, "avg_trip_distance", "avg_fare_amount")
    )
    metrics = with_ratios(base).withColumns(
        {
            "revenue_diff_day": revenue.change(),
            "revenue_pct_change": revenue.growth(),
            "rolling_avg_7d_revenue": revenue.rolling_mean(),
            "day_of_week": day_of_week(DATE),
            "revenue_z_score": revenue.z_score(),
        }
    )
    return with_weekly_revenue(metrics, by)


def build_fact_kpis(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the dashboard KPI table: the five measures and their ratios (null if not finite)."""
    base = metrics.select(*by, DATE, *TOTALS, "avg_fare_amount", "avg_trip_distance")
    return with_ratios(base, safe_divide)


def compute_weekly_growth(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per ISO week with its revenue and growth over the previous available week."""
    weekly_totals = daily_df.groupBy(*by, week_start(DATE).alias("week")).agg(
        F.count("*").alias("day_count"),
        stable_sum("total_revenue").alias("weekly_revenue"),
    )
    return weekly_totals.select(
        *by,
        iso_year("week").alias("iso_year"),
        iso_week("week").alias("iso_week"),
        "day_count",
        "weekly_revenue",
        SeriesWindow("weekly_revenue", by, "week")
        .growth()
        .alias("weekly_revenue_growth"),
    )
