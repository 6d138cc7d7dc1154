"""Fleet loads: numbered batches of daily metrics staged for merging into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import count_total
from tripflow.operators.casting import without_nan
from tripflow.operators.joins import lookup_join
from tripflow.operators.rollups import deduplicate_fleet_days
from tripflow.schemas import DATE, FLEET, FLEET_DAY, LOAD, MEASURES
from tripflow.scratch import leaves_only_its_result, materialize


def get_latest_loads(loads: DataFrame) -> DataFrame:
    """Return the rows with the highest load number for each fleet."""
    max_load_df = loads.groupBy(FLEET).agg(F.max("load_no").alias("load_no"))
    return lookup_join(loads, max_load_df, LOAD, "left_semi")


def get_latest_metrics(df: DataFrame) -> DataFrame:
    """Return the row from the latest load for each fleet and date.

    A null load number counts as the oldest, and ties are broken by the highest measures.
    Row order and duplicates do not affect the result, so this can be applied batch by batch.
    """
    return deduplicate_fleet_days(df, ("load_no", *MEASURES)).select(
        *FLEET_DAY, *MEASURES, "load_no"
    )


@leaves_only_its_result
def preview_sync(table: DataFrame, loads: DataFrame) -> DataFrame:
    """Count the rows a sync would insert, update and delete, evaluating each load independently.

    Both sides are pre-aggregated by fleet, date and measures, so duplicates cause no join fan-out.
    """
    comparison_cols = (*FLEET_DAY, *MEASURES)
    target_df = without_nan(table).filter(F.col(DATE).isNotNull())
    target_counts_df = materialize(
        target_df.groupBy(*comparison_cols).agg(F.count("*").alias("same"))
    )
    target_by_day_df = target_counts_df.groupBy(*FLEET_DAY).agg(
        F.sum("same").alias("held")
    )
    target_by_fleet_df = target_counts_df.groupBy(FLEET).agg(
        F.sum("same").alias("dated_rows")
    )

    source_counts_df = without_nan(loads).groupBy(*comparison_cols, "load_no").count()
    source_by_day_df = materialize(
        lookup_join(
            source_counts_df,
            target_counts_df,
            comparison_cols,
            "left",
            nulls_match=True,
            stored=True,
        )
        .groupBy(*LOAD, DATE)
        .agg(F.sum("count").alias("sent"), F.sum("same").alias("same"))
    )
    is_matched = F.col("held").isNotNull()
    load_stats_df = (
        lookup_join(source_by_day_df, target_by_day_df, FLEET_DAY, "left")
        .groupBy(*LOAD)
        .agg(
            count_total(F.when(~is_matched, F.col("sent"))).alias("insert_rows"),
            count_total("held").alias("update_rows"),
            count_total("same").alias("unchanged_rows"),
            F.some(F.col(DATE).isNull()).alias("has_undated"),
            F.some(is_matched & (F.col("sent") > 1)).alias("refused"),
        )
    )
    unmatched_count = F.coalesce("dated_rows", F.lit(0)) - F.col("update_rows")
    delete_count = (
        F.when(F.col("has_undated"), 0).otherwise(unmatched_count).alias("delete_rows")
    )
    return lookup_join(load_stats_df, target_by_fleet_df, [FLEET], "left").select(
        *LOAD, "insert_rows", "update_rows", "unchanged_rows", delete_count, "refused"
    )
