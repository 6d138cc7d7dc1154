"""Version history (SCD Type 2) of each fleet's daily metrics as they are restated by loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import lookup_join
from tripflow.operators.ordering import BUCKET, bucket_by_range
from tripflow.operators.rollups import deduplicate_by_key
from tripflow.schemas import DATE, FLEET_DAY, MEASURES
from tripflow.scratch import materialize


def build_metrics_history(table: DataFrame, loads: DataFrame) -> DataFrame:
    """Return every version of each day's metrics with the range of loads for which it was valid.

    Each day is sorted within load number buckets, so this scales to any number of restatements.
    """
    combined_df = table.unionByName(loads, allowMissingColumns=True).filter(
        F.col(DATE).isNotNull()
    )
    snapshots_df = deduplicate_by_key(combined_df, (*FLEET_DAY, "load_no")).select(
        *FLEET_DAY,
        F.col("load_no").alias("from_load_no"),
        F.struct(*MEASURES).alias("figures"),
    )
    versions_df = _build_versions_by_bucket(materialize(snapshots_df))
    version_no = F.col("version_no").cast("bigint")
    return versions_df.select(
        *FLEET_DAY, version_no, "figures.*", "from_load_no", "to_load_no"
    )


def _build_versions(snapshots_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Drop consecutive duplicate snapshots per ``keys`` and add ``version_no`` and ``to_load_no``."""
    load_window = Window.partitionBy(*keys).orderBy("from_load_no")
    is_changed = ~F.lag("figures").over(load_window).eqNullSafe(F.col("figures"))
    version_cols = {
        "version_no": F.row_number().over(load_window),
        "to_load_no": F.lead("from_load_no").over(load_window),
    }
    return (
        snapshots_df.withColumn("starts", is_changed)
        .filter("starts")
        .withColumns(version_cols)
    )


def _build_versions_by_bucket(snapshots_df: DataFrame) -> DataFrame:
    """Build versions within each load number bucket, then merge them across bucket boundaries."""
    keys = (*FLEET_DAY, BUCKET)
    sort_key = F.coalesce(F.col("from_load_no").cast("double"), F.lit(float("-inf")))
    bucket_versions_df = materialize(
        _build_versions(
            bucket_by_range(snapshots_df.withColumn("place", sort_key), "place"), keys
        )
    )

    local_version_no = F.col("version_no")
    bucket_window = Window.partitionBy(*FLEET_DAY).orderBy(BUCKET)
    bucket_summary_df = bucket_versions_df.groupBy(*keys).agg(
        F.count("*").alias("found"),
        F.min_by("figures", local_version_no).alias("opening"),
        F.max_by("figures", local_version_no).alias("closing"),
        F.max(F.when(local_version_no == 1, F.col("from_load_no"))).alias(
            "first_start"
        ),
        F.max(F.when(local_version_no == 2, F.col("from_load_no"))).alias(
            "second_start"
        ),
    )
    # A bucket's first row is not a new version if its metrics match the previous bucket's last row.
    is_continuation = (
        F.lag("closing").over(bucket_window).eqNullSafe(F.col("opening")).cast("int")
    )
    first_change_load_no = F.when(
        F.col("continued") == 1, F.col("second_start")
    ).otherwise(F.col("first_start"))
    reverse_window = Window.partitionBy(*FLEET_DAY).orderBy(F.desc(BUCKET))
    boundaries_df = bucket_summary_df.withColumn("continued", is_continuation).select(
        *keys,
        "continued",
        (
            F.sum(F.col("found") - F.col("continued")).over(bucket_window)
            - F.col("found")
        ).alias("shift"),
        F.min(first_change_load_no)
        .over(reverse_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_start"),
    )
    global_version_cols = {
        "version_no": local_version_no + F.col("shift"),
        "to_load_no": F.coalesce("to_load_no", "next_start"),
    }
    versions_df = lookup_join(bucket_versions_df, boundaries_df, keys).filter(
        local_version_no > F.col("continued")
    )
    return versions_df.withColumns(global_version_cols)
