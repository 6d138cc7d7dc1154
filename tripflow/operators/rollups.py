"""Daily trip aggregates. Each uses one partial and one final aggregation, so a high-volume day
does not cause task skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tripflow.functions.dates import month_label
from tripflow.functions.numeric import (
    amount_total,
    count_total,
    nan_to_null,
    stable_mean,
)
from tripflow.functions.trips import is_complete, pickup_date
from tripflow.operators.casting import without_nan
from tripflow.schemas import DATE, FLEET_DAY, MEASURES, MONTH, PICKUP

TOTALS = ("total_trips", "total_passengers", "total_revenue")
LEAN_MEASURES = ("total_trips", "total_revenue")
LEAN_INPUTS = ("vendorid", PICKUP, "total_amount")

# Trips with a null vendor are excluded from total_trips but included in the other measures.
_TRIP_AGGREGATES = {
    "total_trips": (F.count, "vendorid"),
    "total_passengers": (count_total, "passenger_count"),
    "avg_trip_distance": (stable_mean, "trip_distance"),
    "avg_fare_amount": (stable_mean, "fare_amount"),
    "total_revenue": (amount_total, "total_amount"),
}
_ROLLUP_AGGREGATES = {
    "total_trips": count_total,
    "total_passengers": count_total,
    "total_revenue": amount_total,
}


def build_measure_aggregates(names: Iterable[str] = MEASURES) -> list[Column]:
    """Build the aggregate expressions that compute the named measures from trips."""
    return [
        _TRIP_AGGREGATES[name][0](_TRIP_AGGREGATES[name][1]).alias(name)
        for name in names
    ]


def build_rollup_aggregates(names: Iterable[str] = TOTALS) -> list[Column]:
    """Build the aggregate expressions that roll the named totals up to a coarser grain."""
    return [_ROLLUP_AGGREGATES[name](name).alias(name) for name in names]


def group_by_day(trips: DataFrame, *keys: str | Column) -> GroupedData:
    """Group trips by ``keys`` and pickup date, excluding trips with a null pickup time."""
    return trips.filter(F.col(PICKUP).isNotNull()).groupBy(*keys, pickup_date())


def compute_daily_metrics(
    trips: DataFrame, by: Sequence[str] = (), names: Iterable[str] = MEASURES
) -> DataFrame:
    """Compute the named gold measures (all five by default) per ``by`` group and pickup date."""
    return group_by_day(trips, *by).agg(*build_measure_aggregates(names))


def daily_revenue(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute trip count and revenue per ``by`` group and pickup date."""
    return compute_daily_metrics(trips, by, LEAN_MEASURES)


def compute_lean_revenue(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily trip count and revenue for rows with a vendor, pickup time and total amount."""
    return daily_revenue(trips.filter(is_complete(LEAN_INPUTS)), by)


def compute_daily_summaries(trips: DataFrame) -> DataFrame:
    """Compute sums and counts per source month and date that can be combined into exact metrics.

    Trips without a pickup time are kept under a null date, so every source month has a row.
    """
    return trips.groupBy(MONTH, pickup_date()).agg(
        *build_measure_aggregates(TOTALS),
        amount_total("trip_distance").alias("distance_sum"),
        F.count(nan_to_null("trip_distance")).alias("distance_count"),
        amount_total("fare_amount").alias("fare_sum"),
        F.count(nan_to_null("fare_amount")).alias("fare_count"),
    )


def combine_summaries(
    summaries: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute the five measures per ``by`` group and date. Means weight all trips equally."""
    trips, passengers, revenue = build_rollup_aggregates()
    avg_distance = F.try_divide(amount_total("distance_sum"), F.sum("distance_count"))
    avg_fare = F.try_divide(amount_total("fare_sum"), F.sum("fare_count"))
    grouped = summaries.filter(F.col(DATE).isNotNull()).groupBy(*by, DATE)
    means = avg_distance.alias("avg_trip_distance"), avg_fare.alias("avg_fare_amount")
    return grouped.agg(trips, passengers, *means, revenue, *extra_aggs)


def consolidate_months(summaries: DataFrame) -> DataFrame:
    """Aggregate all files to one row per date, reporting the revenue from other months' files."""
    outside_revenue = F.when(F.col(MONTH) != month_label(DATE), F.col("total_revenue"))
    return combine_summaries(
        summaries,
        (),
        F.count("*").alias("month_count"),
        amount_total(outside_revenue).alias("outside_revenue"),
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[str] = MEASURES
) -> DataFrame:
    """Keep each key's greatest row by ``order_by``, with its input row count in ``source_rows``.

    NaN is treated as null, and nulls rank lowest. The result is deterministic and never mixes
    values from different rows.
    """
    max_row = F.max(F.struct(*order_by)).alias("best")
    deduplicated = (
        without_nan(df).groupBy(*keys).agg(max_row, F.count("*").alias("source_rows"))
    )
    return deduplicated.select(*keys, "best.*", "source_rows")


def deduplicate_fleet_days(
    df: DataFrame, order_by: Iterable[str] = MEASURES
) -> DataFrame:
    """Deduplicate to one row per fleet and non-null date.

    Each fleet's output is bounded by its date range regardless of input size, so the result is
    safe to window or group by fleet.
    """
    dated_df = df.filter(F.col(DATE).isNotNull())
    return deduplicate_by_key(dated_df, FLEET_DAY, order_by).drop("source_rows")
