"""Seven-day revenue forecasts, backtested on the last week of each time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.dates import day_of_week
from tripflow.functions.numeric import is_finite
from tripflow.schemas import DATE

HORIZON_DAYS = 7
MIN_DAYS = 35

# Lookback for estimating the series level, long enough to be robust to an outlier day.
LEVEL_DAYS = 21


def backtest(daily_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Hold out the last seven days of each series and predict them from the preceding days.

    The forecast is the recent level times a day-of-week seasonal factor. Both are medians, so
    they are robust to outliers. ``baseline_revenue`` is a naive benchmark: the mean of the last
    seven training days. Series shorter than five weeks are excluded.
    """
    series_window = Window.partitionBy(*group_cols)
    age, train_revenue = F.col("age"), F.col("known")
    # Forecasts use only ``known``, which is null on holdout days, to prevent data leakage.
    masked_df = (
        daily_df.filter(F.col("total_revenue").isNotNull())
        .select(*group_cols, DATE, "total_revenue")
        .withColumn(
            "age",
            F.row_number().over(series_window.orderBy(F.desc(DATE))) - HORIZON_DAYS,
        )
        .withColumn("length", F.count("*").over(series_window))
        .filter(F.col("length") >= MIN_DAYS)
        .withColumn("known", F.when(age > 0, F.col("total_revenue")))
    )
    week_mean = F.avg(train_revenue).over(
        Window.partitionBy(*group_cols, F.ceil(age / 7))
    )
    seasonal_factor = F.median("share").over(
        Window.partitionBy(*group_cols, day_of_week(DATE))
    )
    deseasonalized = F.when(age <= LEVEL_DAYS, F.try_divide(train_revenue, "factor"))
    return (
        masked_df.withColumn("share", F.try_divide(train_revenue, week_mean))
        .withColumn("factor", F.coalesce(seasonal_factor, F.lit(1.0)))
        .withColumn(
            "baseline_revenue",
            F.avg(F.when(age <= 7, train_revenue)).over(series_window),
        )
        .withColumn(
            "forecast", F.median(deseasonalized).over(series_window) * F.col("factor")
        )
        .filter(age <= 0)
        .select(
            *group_cols, DATE, "total_revenue", "baseline_revenue", _finite_forecast()
        )
    )


def compute_median_errors(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the median absolute error of the ``model`` and the ``baseline`` in a backtest."""
    errors = (
        F.percentile_approx(F.abs(F.col(column) - F.col("total_revenue")), 0.5).alias(
            name
        )
        for name, column in (
            ("model", "predicted_revenue"),
            ("baseline", "baseline_revenue"),
        )
    )
    return predictions_df.agg(*errors).first().asDict()


def _finite_forecast() -> Column:
    candidates = (
        F.when(is_finite(name), F.col(name))
        for name in ("forecast", "baseline_revenue")
    )
    return F.coalesce(*candidates, F.lit(0.0)).alias("predicted_revenue")
