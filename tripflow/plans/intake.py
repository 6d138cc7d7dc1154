"""Ingest monthly Parquet files by path and report audit statistics on their contents."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import stable_sum
from tripflow.operators.casting import conform_to_schema, parse_timestamps
from tripflow.operators.rollups import LEAN_MEASURES, build_rollup_aggregates
from tripflow.plans.gold import build_lean_gold
from tripflow.schemas import MONTH, PICKUP
from tripflow.sources.deliveries import open_trip_source
from tripflow.sources.frames import create_arrow_dataframe
from tripflow.sources.lake import Lake

_BRONZE_STATS_SCHEMA = {
    MONTH: "string",
    "bronze_rows": "bigint",
    "pickup_type": "string",
    "unreadable_times": "bigint",
    "passenger_sum": "double",
    "airport_fee_sum": "double",
}


def ingest_files(lake: Lake, *paths: str) -> DataFrame:
    """Ingest the files unchanged, build their lean gold, and return audit statistics per month.

    The statistics are computed from the stored data. They show what casting at ingestion would
    have lost: string timestamps, fractional passenger counts and an undeclared fee column.
    """
    source = open_trip_source(lake.spark, *paths)
    daily_df = build_lean_gold(lake, source, source.months()).rows
    gold_stats_df = daily_df.groupBy(MONTH).agg(
        F.count("*").alias("gold_rows"), *build_rollup_aggregates(LEAN_MEASURES)
    )
    stats_dfs = map(
        _compute_bronze_stats, lake["bronze/trips"].as_delivered(source.months())
    )
    bronze_stats_df = reduce(
        DataFrame.unionByName,
        stats_dfs,
        create_arrow_dataframe(lake.spark, [], _BRONZE_STATS_SCHEMA),
    )
    return bronze_stats_df.join(gold_stats_df, MONTH, "left").fillna(
        0, ["gold_rows", *LEAN_MEASURES]
    )


def _compute_bronze_stats(trips: DataFrame) -> DataFrame:
    pickup_type = {name.lower(): dtype for name, dtype in trips.dtypes}.get(PICKUP)
    schema = {
        MONTH: "string",
        PICKUP: "string",
        "passenger_count": "double",
        "airport_fee": "double",
    }
    conformed_df = conform_to_schema(trips, schema).withColumn("time", F.col(PICKUP))
    return (
        parse_timestamps(conformed_df, ["time"], strict=False)
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("bronze_rows"),
            F.lit(pickup_type).cast("string").alias("pickup_type"),
            (F.count(PICKUP) - F.count("time")).alias("unreadable_times"),
            stable_sum("passenger_count").alias("passenger_sum"),
            stable_sum("airport_fee").alias("airport_fee_sum"),
        )
    )
