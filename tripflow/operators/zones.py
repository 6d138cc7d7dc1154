"""Revenue and trip durations by zone and route.

Trips are aggregated before joins and windows to avoid skew: even the busiest zone is reduced to
one row per day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.dates import iso_week, iso_year, month_index, week_start
from tripflow.functions.numeric import (
    HALF_CENT,
    ceil_div,
    count_total,
    relative_change,
    stable_sum,
)
from tripflow.functions.trips import pickup_date
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordering import compute_order_statistics, bucket_by_range
from tripflow.operators.rollups import (
    LEAN_MEASURES,
    compute_daily_metrics,
    build_measure_aggregates,
)
from tripflow.schemas import DATE, PICKUP
from tripflow.scratch import checkpoint, leaves_only_its_result, materialize

ZONE = "pulocationid"
ROUTE = ("pulocationid", "dolocationid")


def with_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup ``borough``, or null for an unmatched zone. ``trips`` may be streaming."""
    boroughs = zones.select(F.col("locationid").alias(ZONE), "borough")
    return lookup_join(trips, boroughs, [ZONE], "left", stored=True)


def compute_daily_zone_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the five measures per pickup zone and date.

    Null and unmatched zones are kept, with a null borough and zone name.
    """
    zone_lookup = zones.select(F.col("locationid").alias(ZONE), "borough", "zone_name")
    daily_df = compute_daily_metrics(trips, [ZONE])
    enriched = daily_df.join(zone_lookup, ZONE, "left")
    return enriched.select(ZONE, DATE, "borough", "zone_name", *daily_df.columns[2:])


def compute_calendar_trend(trips: DataFrame) -> DataFrame:
    """Compare each zone's revenue with earlier calendar days, treating days without trips as 0."""
    date_window = Window.partitionBy(ZONE).orderBy(F.unix_date(DATE))
    trailing_7d = date_window.rangeBetween(-6, Window.currentRow)

    def lag_revenue(days: int) -> Column:
        revenue = F.max("total_revenue").over(date_window.rangeBetween(-days, -days))
        return F.coalesce(revenue, F.lit(0.0))

    return compute_daily_metrics(
        trips.filter(F.col(ZONE).isNotNull()), [ZONE], ["total_revenue"]
    ).select(
        "*",
        lag_revenue(1).alias("previous_day_revenue"),
        lag_revenue(7).alias("previous_week_revenue"),
        (stable_sum("total_revenue", trailing_7d) / 7).alias("calendar_avg_7d_revenue"),
        F.count("*").over(trailing_7d).alias("active_days"),
    )


def compute_monthly_growth(trips: DataFrame) -> DataFrame:
    """Compute each zone's monthly revenue, MoM and YoY growth, and year-to-date revenue."""
    month_window = Window.partitionBy(ZONE).orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy(ZONE, F.year("month_start")).orderBy("month_start")

    def compute_growth(months: int) -> Column:
        previous = F.max("total_revenue").over(
            month_window.rangeBetween(-months, -months)
        )
        return F.when(
            F.abs(previous) > HALF_CENT, relative_change("total_revenue", previous)
        )

    return (
        trips.filter(F.col(ZONE).isNotNull() & F.col(PICKUP).isNotNull())
        .groupBy(ZONE, F.trunc(pickup_date(), "month").alias("month_start"))
        .agg(*build_measure_aggregates(LEAN_MEASURES))
        .withColumns(
            {"month_growth": compute_growth(1), "year_growth": compute_growth(12)}
        )
        .withColumn("year_to_date_revenue", stable_sum("total_revenue", ytd_window))
    )


def find_top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by revenue per ISO week, with their share of the weekly total."""
    route_totals = checkpoint(
        trips.filter(F.col(PICKUP).isNotNull())
        .groupBy(week_start(pickup_date()).alias("week"), *ROUTE)
        .agg(*build_measure_aggregates(LEAN_MEASURES))
    )
    weekly_totals = route_totals.groupBy("week").agg(
        stable_sum("total_revenue").alias("week_revenue")
    )
    rank_window = Window.partitionBy("week").orderBy(
        F.round("total_revenue", 2).desc(), *ROUTE
    )
    # Spark limits each task to its top routes per week before shuffling for this window.
    top_routes = (
        route_totals.dropna(subset=[*ROUTE])
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .join(weekly_totals, "week")
    )
    for join_key, name_column in zip(ROUTE, ("pickup_zone", "dropoff_zone")):
        zone_lookup = zones.select(
            F.col("locationid").alias(join_key), F.col("zone_name").alias(name_column)
        )
        top_routes = top_routes.join(zone_lookup, join_key, "left")
    share = F.when(
        F.abs("week_revenue") > HALF_CENT, F.try_divide("total_revenue", "week_revenue")
    )
    return top_routes.select(
        iso_year("week").alias("iso_year"),
        iso_week("week").alias("iso_week"),
        F.col("route_rank").cast("bigint"),
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        *LEAN_MEASURES,
        share.alias("revenue_share"),
    )


@leaves_only_its_result
def duration_percentiles(
    silver: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of positive trip durations per zone.

    Trips with a null or non-positive duration are counted in ``untimed_trips``.
    """
    minutes = F.col("minutes")
    trip_count = F.col("count")
    duration = F.col("trip_duration_min")
    counts = materialize(
        silver.groupBy(ZONE, F.when(duration > 0, duration).alias("minutes")).count()
    )
    timed_count = count_total(F.when(minutes.isNotNull(), trip_count))
    summary = counts.groupBy(ZONE).agg(
        timed_count.alias("timed_trips"),
        (F.sum(trip_count) - timed_count).alias("untimed_trips"),
        F.try_divide(F.sum(minutes * trip_count), timed_count).alias("mean_minutes"),
    )

    def make_rank_fn(percent: int) -> Callable[[Column], Column]:
        return lambda group_size: ceil_div(group_size * percent, 100)

    percentiles = compute_order_statistics(
        bucket_by_range(counts.filter(minutes.isNotNull()), "minutes"),
        [ZONE],
        "minutes",
        {f"p{percent}_minutes": make_rank_fn(percent) for percent in percents},
        weight="count",
    ).withColumnRenamed(ZONE, "timed_zone")
    join_condition = F.col(ZONE).eqNullSafe(F.col("timed_zone"))
    return summary.join(percentiles, join_condition, "left").drop(
        "timed_zone", "group_size"
    )
