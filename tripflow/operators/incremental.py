"""Rolling and weekly revenue metrics per fleet, with incremental recomputation for new loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.dates import week_start
from tripflow.operators.joins import lookup_join
from tripflow.operators.loads import get_latest_metrics
from tripflow.operators.series import SeriesWindow
from tripflow.schemas import DATE, FLEET, FLEET_DAY
from tripflow.scratch import materialize


def compute_revenue_metrics(daily_df: DataFrame) -> DataFrame:
    """Add daily revenue change, rolling mean and weekly total. Expects one row per fleet and date."""
    revenue_window = SeriesWindow(by=[FLEET])
    return daily_df.withColumns(
        {
            "revenue_diff_day": revenue_window.change(),
            "rolling_avg_7d_revenue": revenue_window.rolling_mean(),
            "weekly_revenue": revenue_window.weekly_total(),
        }
    )


def recompute_affected_metrics(stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the rows of stored :func:`compute_revenue_metrics` output affected by new loads, recomputed.

    A row is affected if revenue is new or changed in that row, in one of the six preceding rows,
    or in a row of the same ISO week. Unchanged fleets are neither sorted nor rewritten.
    """
    existing_df = stored.select(*FLEET_DAY, "total_revenue")
    incoming_df = get_latest_metrics(loads).select(
        *FLEET_DAY, F.col("total_revenue").alias("new_revenue")
    )
    changes_df = materialize(
        incoming_df.join(
            existing_df.withColumn("known", F.lit(True)), [*FLEET_DAY], "left"
        )
        .filter(
            F.col("known").isNull()
            | ~F.col("new_revenue").eqNullSafe(F.col("total_revenue"))
        )
        .select(*FLEET_DAY, F.col("new_revenue").alias("total_revenue"))
    )
    merged_df = (
        lookup_join(
            existing_df, changes_df.select(FLEET).distinct(), [FLEET], "left_semi"
        )
        .withColumn("is_changed", F.lit(False))
        .unionByName(changes_df.withColumn("is_changed", F.lit(True)))
        .repartition(FLEET)
        .groupBy(*FLEET_DAY)
        .agg(
            F.max("is_changed").alias("is_changed"),
            F.max_by("total_revenue", "is_changed").alias("total_revenue"),
        )
    )
    rolling_window = (
        Window.partitionBy(FLEET).orderBy(DATE).rowsBetween(-6, Window.currentRow)
    )
    week_window = Window.partitionBy(FLEET).orderBy(week_start(DATE)).rangeBetween(0, 0)
    is_affected = F.max("is_changed").over(rolling_window) | F.max("is_changed").over(
        week_window
    )
    return (
        compute_revenue_metrics(merged_df)
        .withColumn("keep", is_affected)
        .filter("keep")
        .drop("keep")
    )
