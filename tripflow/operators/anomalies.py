"""Detect and explain anomalies in daily revenue."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.dates import day_of_week
from tripflow.functions.numeric import amount_total
from tripflow.operators.ordering import with_running_totals, bucket_by_range
from tripflow.operators.rollups import build_rollup_aggregates, compute_daily_metrics
from tripflow.operators.series import SeriesWindow
from tripflow.operators.smoothing import map_series
from tripflow.operators.zones import ZONE
from tripflow.schemas import DATE
from tripflow.scratch import checkpoint

# Ratio of the median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 0.6745


def detect_zscore_anomalies(daily_df: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Return days whose revenue is more than ``threshold`` standard deviations from the mean."""
    z_score = F.col("revenue_z_score")
    return (
        daily_df.select(
            DATE, "total_revenue", SeriesWindow().z_score().alias("revenue_z_score")
        )
        .where(F.abs(z_score) > threshold)
        .withColumn("direction", F.when(z_score > 0, "high").otherwise("low"))
    )


def explain_anomalies_by_zone(
    trips: DataFrame, count: int = 5, threshold: float = 2.0
) -> DataFrame:
    """For each anomalous day, return the pickup zones that deviate most from their mean revenue.

    Zones with no trips that day are also eligible. Finding them needs no cross join of days and
    zones: if n zones have trips, the top ``count`` inactive zones are among the first
    n + ``count`` zones ranked by mean revenue.
    """
    zone_metrics = checkpoint(compute_daily_metrics(trips, [ZONE], ["total_revenue"]))
    daily_df = zone_metrics.groupBy(DATE).agg(
        *build_rollup_aggregates(["total_revenue"]), F.count(ZONE).alias("active")
    )
    anomalies = checkpoint(
        detect_zscore_anomalies(daily_df, threshold).join(
            daily_df.select(DATE, "active"), DATE
        )
    )
    zone_days = zone_metrics.where(F.col(ZONE).isNotNull())

    mean_revenue = (amount_total("total_revenue") / max(daily_df.count(), 1)).alias(
        "usual_revenue"
    )
    baselines = checkpoint(zone_days.groupBy(ZONE).agg(mean_revenue))
    sign = F.when(F.col("direction") == "high", 1).otherwise(-1)
    baselines_by_direction = baselines.withColumn(
        "direction", F.explode(F.lit(["high", "low"]))
    )
    ranked_zones = with_running_totals(
        bucket_by_range(
            baselines_by_direction.withColumn(
                "handicap", sign * F.col("usual_revenue")
            ),
            "handicap",
        ),
        ["direction"],
        ["handicap", ZONE],
        {"place": F.lit(1)},
    )
    day_columns = (DATE, "revenue_z_score", "direction")
    candidate_ranks = F.explode(F.sequence(F.lit(1), F.col("active") + count)).alias(
        "place"
    )
    inactive_candidates = anomalies.select(*day_columns, candidate_ranks).join(
        ranked_zones, ["direction", "place"]
    )
    active_zones = zone_days.join(anomalies.select(*day_columns), DATE).join(
        baselines, ZONE
    )

    excess = F.col("zone_revenue") - F.col("usual_revenue")
    rank = F.row_number().over(
        Window.partitionBy(DATE).orderBy((sign * excess).desc(), ZONE)
    )
    return (
        active_zones.unionByName(inactive_candidates, allowMissingColumns=True)
        .groupBy(*day_columns, ZONE, "usual_revenue")
        .agg(amount_total("total_revenue").alias("zone_revenue"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= count)
        .select(
            DATE,
            F.col("rank").cast("bigint").alias("driver_rank"),
            "revenue_z_score",
            ZONE,
            "zone_revenue",
            "usual_revenue",
            excess.alias("excess_revenue"),
        )
    )


def detect_weekday_anomalies(
    daily_df: DataFrame, by: Sequence[str], threshold: float = 3.5, min_days: int = 5
) -> DataFrame:
    """Return outlier days by modified (MAD-based) z-score within each series and weekday."""
    weekday_window = Window.partitionBy(*by, "day_of_week")
    deviation = F.col("total_revenue") - F.col("median_revenue")
    score = F.try_divide(
        MAD_SCALE_FACTOR * deviation, F.median(F.abs(deviation)).over(weekday_window)
    )
    return (
        daily_df.where(F.col("total_revenue").isNotNull())
        .select(*by, DATE, day_of_week(DATE).alias("day_of_week"), "total_revenue")
        .withColumn("median_revenue", F.median("total_revenue").over(weekday_window))
        .withColumn(
            "robust_score", F.when(F.count("*").over(weekday_window) >= min_days, score)
        )
        .where(F.abs("robust_score") > threshold)
    )


def detect_sigma_clipped_anomalies(
    daily_df: DataFrame, by: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Return the days removed by sigma clipping, which repeats the z-score test to convergence.

    A large outlier inflates the standard deviation and masks smaller ones until it is removed.
    The number of iterations varies by series, so the loop runs inside the tasks.
    """

    def sigma_clip(series_ids: pd.Series, revenue: pd.Series) -> pd.DataFrame:
        outliers = []
        while True:
            group_transform = revenue.groupby(series_ids).transform
            z_score = (revenue - group_transform("mean")) / group_transform("std")
            is_outlier = (z_score.abs() > threshold) & (
                group_transform("min") < group_transform("max")
            )
            outliers.append(
                pd.DataFrame(
                    {
                        "round_no": len(outliers) + 1,
                        "revenue_z_score": z_score[is_outlier],
                    }
                )
            )
            if not is_outlier.any():
                return pd.concat(outliers)
            needs_retest = series_ids.isin(series_ids[is_outlier]) & ~is_outlier
            series_ids = series_ids[needs_retest]
            revenue = revenue[needs_retest]

    non_null_df = daily_df.where(F.col("total_revenue").isNotNull())
    return map_series(
        non_null_df, by, sigma_clip, {"round_no": "bigint", "revenue_z_score": "double"}
    )
