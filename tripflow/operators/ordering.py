"""Row numbers, running totals and order statistics within groups of any size.

A standard window sorts each group in one task, which fails on skewed data, such as a month or
zone holding a third of the table. These operators split the sort column into buckets of roughly
equal size. A pre-aggregated table provides each bucket's offset within its group, so rows are
sorted only within each group and bucket.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import lookup_join, get_shuffle_partitions
from tripflow.scratch import checkpoint

BUCKET = "_slice"
MIN_SLICES, MAX_SLICES = 2**7, 2**15
SAMPLE_ROWS_PER_BUCKET = 100

# Maximum number of groups for which cutoffs are pushed down to the scan as filters.
MAX_PUSHED_CUTOFFS = 256


def get_bucket_count(df: DataFrame) -> int:
    """Return the number of buckets, using a few per shuffle partition to balance tasks."""
    return min(max(4 * get_shuffle_partitions(df), MIN_SLICES), MAX_SLICES)


def bucket_by_range(df: DataFrame, column: str) -> DataFrame:
    """Add a bucket ID for a non-null numeric column, using sampled quantiles as boundaries."""
    num_buckets = get_bucket_count(df)
    fraction = min(1.0, SAMPLE_ROWS_PER_BUCKET * num_buckets / max(df.count(), 1))
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = (
        df.select(column)
        .sample(fraction, seed=0)
        .approxQuantile(column, probabilities, 0.1 / num_buckets)
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=BUCKET
    ).transform(df)
    return bucketed_df.withColumn(BUCKET, F.col(BUCKET).cast("int"))


def bucket_by_hash(df: DataFrame, column: str) -> DataFrame:
    """Add a bucket ID for a 64-bit hash column. Hashes are uniform, so no sampling is needed."""
    return df.withColumn(
        BUCKET, F.shiftright(column, 65 - get_bucket_count(df).bit_length())
    )


def with_running_totals(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
    bucket_filter: Column | None = None,
) -> DataFrame:
    """Add running totals of ``measures``, ordered by ``order_cols`` and grouped by ``keys`` (null-safe).

    ``bucketed_df`` must be bucketed by the first sort column. For each measure ``x``, the result
    has ``x``, the running total including the current row, and ``x_overall``, the group total.

    ``bucket_filter`` selects the buckets to keep, so the rest are not sorted. It may reference
    ``x_before`` and ``x_through``, the running totals at a bucket's start and end, and ``x_overall``.
    """
    offsets_df = _compute_bucket_offsets(bucketed_df, keys, measures)
    if bucket_filter is not None:
        offsets_df = offsets_df.filter(bucket_filter)
    offsets_df = offsets_df.drop(*(f"{name}_through" for name in measures))
    cumulative_window = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.col(f"{name}_before") + F.sum(measure).over(cumulative_window)
        for name, measure in measures.items()
    }
    return (
        lookup_join(bucketed_df, offsets_df, [*keys, BUCKET], nulls_match=True)
        .withColumns(running_totals)
        .drop(BUCKET, *(f"{name}_before" for name in measures))
    )


def with_row_number(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``position``, a 1-based row number per group, ordered by a unique numeric column."""
    ranked_df = with_running_totals(
        bucket_by_range(df, order_col), keys, [order_col], {"position": F.lit(1)}
    )
    return ranked_df.drop("position_overall")


def compute_order_statistics(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the exact values at the requested ranks.

    ``rank_fns`` maps each output column to a function that takes the group size and returns a
    1-based rank. Values must be distinct within a group; aggregate duplicates first and pass the
    count column as ``weight``. Only buckets that contain a requested rank are shuffled.
    """
    group_size = F.col("position_overall")
    target_ranks = {name: rank_fn(group_size) for name, rank_fn in rank_fns.items()}
    first_rank = F.col("position_before") + 1
    last_rank = F.col("position_through")
    has_target_rank = reduce(
        operator.or_,
        (rank.between(first_rank, last_rank) for rank in target_ranks.values()),
    )
    measures = {"position": F.col(weight) if weight else F.lit(1)}
    statistic_aggs = (
        F.min(F.when(F.col("position") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    )
    ranked_df = with_running_totals(
        bucketed_df, keys, [value_col], measures, has_target_rank
    )
    return ranked_df.groupBy(*keys).agg(
        F.max(group_size).alias("group_size"), *statistic_aggs
    )


def take_first_n_per_group(
    df: DataFrame, n: int, order_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return each group's first ``n`` rows by a unique numeric column, with their ``position``.

    An initial pass over the key columns finds the bucket in which each group reaches ``n`` rows.
    Later rows are filtered out at the scan, so a task sorts at most ``n`` rows plus one bucket.
    """
    offsets_df = _compute_bucket_offsets(
        bucket_by_range(df.select(*per, order_col), order_col),
        per,
        {"position": F.lit(1)},
        F.max(order_col).alias("_cutoff"),
    )
    leading_buckets_df = offsets_df.filter(F.col("position_before") < n)
    cutoffs_df = checkpoint(
        leading_buckets_df.groupBy(*per).agg(F.max("_cutoff").alias("_cutoff"))
    )
    cutoff_rows = cutoffs_df.take(MAX_PUSHED_CUTOFFS + 1)
    if len(cutoff_rows) <= MAX_PUSHED_CUTOFFS:
        predicates = (
            _is_within_cutoff(cutoff_row, per, order_col) for cutoff_row in cutoff_rows
        )
        candidates_df = df.filter(reduce(operator.or_, predicates, F.lit(False)))
    else:
        candidates_df = lookup_join(df, cutoffs_df, per, nulls_match=True, stored=True)
        candidates_df = candidates_df.filter(F.col(order_col) <= F.col("_cutoff")).drop(
            "_cutoff"
        )
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(order_col))
    ranked_df = candidates_df.withColumn("position", row_number).filter(
        F.col("position") <= n
    )
    return ranked_df.withColumn("position", F.col("position").cast("bigint"))


def _is_within_cutoff(cutoff_row: Row, keys: Sequence[str], order_col: str) -> Column:
    key_conditions = (F.col(key).eqNullSafe(cutoff_row[key]) for key in keys)
    return reduce(
        operator.and_, key_conditions, F.col(order_col) <= cutoff_row["_cutoff"]
    )


def _compute_bucket_offsets(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute offsets per group and bucket. Each window partition has at most ``MAX_SLICES`` rows."""
    bucket_totals_df = bucketed_df.groupBy(*keys, BUCKET).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items()), *extra_aggs
    )
    bucket_window = Window.partitionBy(*keys).orderBy(BUCKET)
    frames = {
        "before": bucket_window.rowsBetween(Window.unboundedPreceding, -1),
        "through": bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "overall": bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    offset_cols = {
        f"{name}_{suffix}": F.coalesce(F.sum(name).over(frame), F.lit(0))
        for name in measures
        for suffix, frame in frames.items()
    }
    return bucket_totals_df.withColumns(offset_cols).drop(*measures)
