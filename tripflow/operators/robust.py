"""Exact computation of the Huber mean, an average that is robust to outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import is_finite
from tripflow.operators.ordering import with_running_totals, bucket_by_range
from tripflow.operators.rollups import group_by_day
from tripflow.schemas import DATE
from tripflow.scratch import leaves_only_its_result, materialize


@leaves_only_its_result
def robust_daily_distance(trips: DataFrame, reach_miles: float = 2.0) -> DataFrame:
    """Return the arithmetic and Huber means of finite, positive distances per pickup date."""
    miles = F.col("trip_distance")
    row_count = F.sum("count")
    counts = materialize(
        group_by_day(trips.filter((miles > 0) & is_finite(miles)), miles).count()
    )
    means = counts.groupBy(DATE).agg(
        row_count.alias("row_count"),
        (F.sum(miles * F.col("count")) / row_count).alias("avg_trip_distance"),
    )
    huber_means = huber_mean(counts, [DATE], "trip_distance", "count", reach_miles)
    return means.join(
        huber_means.withColumnRenamed("huber_mean", "robust_distance"), DATE
    )


def huber_mean(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str, delta: float
) -> DataFrame:
    """Find, per group, the m where the residuals ``value - m``, clipped to +/-``delta``, sum to 0.

    ``counts`` holds each group's distinct values, with their row counts in ``weight``.

    This is a sweep-line algorithm: as m increases, each value enters and later exits the inlier
    range ``[m - delta, m + delta]``. Between consecutive events the sum is linear in m, so running
    totals give its root. The result is the root of the last segment that starts at or before its
    own root, so no iteration is needed. If half of the rows are clipped on each side, any m
    between them is a solution, and the midpoint is returned.
    """
    x = F.col(value)
    row_count = F.col(weight)
    is_exit = F.col("leaving")
    events = counts.withColumn("leaving", F.explode(F.lit([False, True])))
    events = events.withColumn("at", F.when(is_exit, x + delta).otherwise(x - delta))
    increments = {
        "entered": F.when(is_exit, 0).otherwise(row_count),
        "departed": F.when(is_exit, row_count).otherwise(0),
        "sum_in_reach": F.when(is_exit, -x).otherwise(x) * row_count,
    }
    # The root is within delta of the median, so only the buckets around it are sorted.
    size = F.col("entered_overall")
    near_median = (2 * F.col("entered_through") >= size) & (
        2 * F.col("departed_before") <= size
    )
    running_totals = with_running_totals(
        bucket_by_range(events, "at"),
        keys,
        ["at", "leaving", value],
        increments,
        near_median,
    )

    entered = F.col("entered")
    departed = F.col("departed")
    clipped_sum = delta * (size - entered - departed)
    root = F.try_divide(F.col("sum_in_reach") + clipped_sum, entered - departed)
    is_candidate = (2 * entered >= size) & (2 * departed <= size) & (entered > departed)
    event_order = entered + departed
    lower_median = F.max(F.when((2 * entered == size) & (entered == departed), x))
    upper_median = F.min(F.when(~is_exit & (2 * entered > size), x))
    return running_totals.groupBy(*keys).agg(
        F.coalesce(
            lower_median / 2 + upper_median / 2,
            F.max_by(root, F.when(is_candidate & (root >= F.col("at")), event_order)),
            F.min_by(root, F.when(is_candidate, event_order)),
        ).alias("huber_mean")
    )
