"""Trend and seasonality of daily revenue. Inputs must have one row per series and date."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.dates import day_of_week, week_start
from tripflow.schemas import DATE, Types, to_ddl


def decompose_revenue(
    daily_df: DataFrame, by: Sequence[str], iterations: int = 4
) -> DataFrame:
    """Decompose revenue into a weekly level and a day-of-week effect using median polish.

    Each iteration subtracts the median per ISO week and then per weekday. Repartitioning by
    series once lets all these windows run without another shuffle.
    """
    week_window = Window.partitionBy(*by, "week")
    weekday_window = Window.partitionBy(*by, "weekday")
    residual = F.col("rest")
    adjustment = F.col("step")
    decomposed = (
        daily_df.where(F.col("total_revenue").isNotNull())
        .select(*by, DATE, "total_revenue")
        .repartition(*by)
        .withColumns({"week": week_start(DATE), "weekday": day_of_week(DATE)})
        .withColumns(
            {"rest": F.col("total_revenue"), "level": F.lit(0.0), "pattern": F.lit(0.0)}
        )
    )
    for window, effect in [
        (week_window, "level"),
        (weekday_window, "pattern"),
    ] * iterations:
        decomposed = decomposed.withColumn(
            "step", F.median(residual).over(window)
        ).withColumns(
            {"rest": residual - adjustment, effect: F.col(effect) + adjustment}
        )
    return decomposed.select(
        *by,
        DATE,
        "total_revenue",
        F.col("level").alias("week_level"),
        (F.col("level") + F.col("pattern")).alias("expected_revenue"),
    )


def smooth_revenue(
    daily_df: DataFrame, by: Sequence[str], alpha: float = 0.25
) -> DataFrame:
    """Add ``smoothed_revenue``, an exponential moving average with smoothing factor ``alpha``.

    Days with null revenue carry the previous smoothed value forward.
    """

    def compute_ewma(series_id: pd.Series, revenue: pd.Series) -> pd.DataFrame:
        ewm = revenue.groupby(series_id).ewm(alpha=alpha, adjust=False, ignore_na=True)
        return pd.DataFrame({"smoothed_revenue": ewm.mean().to_numpy()})

    return map_series(daily_df, by, compute_ewma, {"smoothed_revenue": "double"})


def map_series(
    daily_df: DataFrame,
    by: Sequence[str],
    func: Callable[[pd.Series, pd.Series], pd.DataFrame],
    result_schema: Types,
) -> DataFrame:
    """Apply ``func`` to whole revenue series, for recurrences that window functions cannot express.

    ``func`` receives a series ID and a revenue value per day for many concatenated series, each
    sorted by date. It returns the ``result_schema`` columns for the rows to keep, preserving their
    index. Calling it once per batch rather than per series keeps overhead low for millions of
    short series.

    Pass a nested function: it is serialized by value, so executors need not import this package.
    """
    keys = list(by)
    result_columns = list(result_schema)
    base = daily_df.select(*keys, DATE, "total_revenue")
    series_arrays = (
        base.repartition(*keys)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(DATE, "total_revenue"))).alias("days")
        )
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series_ids = np.repeat(np.arange(len(batch)), batch["days"].value_lengths())
            dates, revenue = batch["days"].flatten().flatten()
            result = func(pd.Series(series_ids), revenue.to_pandas())
            row_indices = result.index.to_numpy()
            yield pa.record_batch(
                {
                    **{key: batch[key].take(series_ids[row_indices]) for key in keys},
                    DATE: dates.take(row_indices),
                    "total_revenue": revenue.take(row_indices),
                    **{name: pa.array(result[name]) for name in result_columns},
                }
            )

    return series_arrays.mapInArrow(
        process_batches, to_ddl({**dict(base.dtypes), **result_schema})
    )
