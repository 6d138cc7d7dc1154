"""Low-cost approximate trip statistics based on bounded-size sketches and sampling."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tripflow.functions.numeric import amount_total, ceil_div
from tripflow.functions.trips import pickup_date, trip_fingerprint
from tripflow.operators.cleaning import filter_positive, with_duration
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordering import compute_order_statistics, bucket_by_hash
from tripflow.operators.zones import ROUTE
from tripflow.schemas import DATE, MONTH, PICKUP
from tripflow.scratch import checkpoint

QUANTILE_MEASURES = ("fare_amount", "trip_distance", "trip_duration_min")

# A KLL sketch of this size retains about 12,000 values, with 0.07% rank error at 99% confidence.
KLL_SIZE = 4096

# 2**18 HyperLogLog registers take 256 KB and give a standard error of 0.2%.
HLL_BITS = 18

# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 64


def estimate_trip_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate fare, distance and duration quantiles of valid trips, per month and overall (``all``).

    Each value is sketched once; the overall quantiles come from merging the monthly sketches.
    """
    sketch_aggs = (
        F.kll_sketch_agg_double(name, KLL_SIZE).alias(name)
        for name in QUANTILE_MEASURES
    )
    merged_sketch = F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch")
    quantiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    )
    value_count = F.kll_sketch_get_n_double("sketch")
    return (
        _group_for_sketch_merge(with_duration(filter_positive(trips)))
        .agg(*sketch_aggs)
        .unpivot(MONTH, [*QUANTILE_MEASURES], "measure_name", "sketch")
        .withColumn("scope_name", F.explode(F.array(F.col(MONTH), F.lit("all"))))
        .groupBy("scope_name", "measure_name")
        .agg(merged_sketch)
        .filter(value_count > 0)
        .select(
            "scope_name", "measure_name", value_count.alias("value_count"), *quantiles
        )
    )


def build_monthly_trip_sketches(trips: DataFrame) -> DataFrame:
    """Return each month's exact ``row_count`` and a mergeable HLL ``sketch`` of its distinct trips."""
    return (
        _group_for_sketch_merge(
            trips.select(MONTH, trip_fingerprint().alias("fingerprint"))
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("fingerprint", HLL_BITS).alias("part"),
        )
        .groupBy(MONTH)
        .agg(F.sum("rows").alias("row_count"), F.hll_union_agg("part").alias("sketch"))
    )


def estimate_cumulative_distinct(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct trips from :func:`build_monthly_trip_sketches` output."""
    cumulative_window = Window.partitionBy().orderBy(MONTH)
    cumulative_df = sketches_df.withColumns(
        {
            "rows_so_far": F.sum("row_count").over(cumulative_window),
            "sketch_so_far": F.hll_union_agg("sketch").over(cumulative_window),
        }
    )
    return cumulative_df.select(
        MONTH,
        "row_count",
        "rows_so_far",
        F.least(F.hll_sketch_estimate("sketch"), "row_count").alias("distinct_trips"),
        F.least(F.hll_sketch_estimate("sketch_so_far"), "rows_so_far").alias(
            "distinct_so_far"
        ),
    )


def find_frequent_routes(trips: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return routes that account for at least 1 / ``one_in_n`` of the trips with a non-null route.

    The counts are exact: per-task counters, one per zone pair, are no larger than a
    heavy-hitter sketch and are faster to update.
    """
    route_counts_df = checkpoint(trips.dropna(subset=[*ROUTE]).groupBy(*ROUTE).count())
    total_count = route_counts_df.agg(F.sum("count")).first()[0] or 0
    return route_counts_df.filter(F.col("count") * one_in_n >= total_count).select(
        *ROUTE,
        F.col("count").alias("estimated_rows"),
        F.lit(total_count).cast("bigint").alias("routed_rows"),
    )


def stratified_sample_by_day(
    trips: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly sample exactly ceil(N / ``one_in_n``) of each day's N trips and add a ``weight``.

    The trips with the lowest seeded hashes of ``row_seq`` are selected. Only each day's hash
    threshold is computed, so the trips themselves are filtered without being sorted.
    """
    sample_hash = F.xxhash64(F.lit(seed), "row_seq").alias("lot")
    population_df = trips.filter(F.col(PICKUP).isNotNull()).select(
        "*", pickup_date(), sample_hash
    )
    get_sample_size = partial(ceil_div, divisor=one_in_n)
    hashes_df = bucket_by_hash(population_df.select(DATE, "lot"), "lot")
    thresholds_df = compute_order_statistics(
        hashes_df, [DATE], "lot", {"last_lot": get_sample_size}
    )
    day_rows = F.col("day_rows")
    return (
        lookup_join(
            population_df,
            thresholds_df.withColumnRenamed("group_size", "day_rows"),
            [DATE],
        )
        .filter(F.col("lot") <= F.col("last_lot"))
        .select(
            *trips.columns,
            DATE,
            day_rows,
            (day_rows / get_sample_size(day_rows)).alias("weight"),
        )
    )


def estimate_revenue(sample_df: DataFrame) -> DataFrame:
    """Estimate daily revenue from :func:`stratified_sample_by_day` output. Missing totals count as 0."""
    population_size = F.max("day_rows")
    sample_size = F.count("*")
    return sample_df.groupBy(DATE).agg(
        population_size.alias("row_count"),
        sample_size.alias("sample_rows"),
        (population_size * amount_total("total_amount") / sample_size).alias(
            "estimated_revenue"
        ),
    )


def _group_for_sketch_merge(trips: DataFrame) -> GroupedData:
    merge_group = F.spark_partition_id() % MERGE_GROUPS
    return trips.withColumn("merge_group", merge_group).groupBy(MONTH, "merge_group")
