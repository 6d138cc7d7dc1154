"""Gold layer: daily metrics per source month, and the tables aggregated from them."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import files
from tripflow.errors import EmptyStageError
from tripflow.functions.dates import month_label
from tripflow.operators import estimates, rollups
from tripflow.operators.months import normalize_months, get_source_months
from tripflow.operators.quality import require_non_empty
from tripflow.operators.zones import compute_daily_zone_metrics
from tripflow.schemas import DATE, MONTH, TRIP
from tripflow.sources import csv_files
from tripflow.sources.deliveries import TripSource
from tripflow.sources.frames import conform_and_union
from tripflow.sources.lake import Lake, overwrite_folder

log = logging.getLogger(__name__)

_LEAN_SCHEMA = {name: TRIP[name] for name in rollups.LEAN_INPUTS}


@dataclass(frozen=True)
class MonthlyGoldResult:
    """Gold rows for the successful months, and the failure reason for each remaining month."""

    rows: DataFrame
    failed: dict[str, str]


def build_gold(
    lake: Lake, source: TripSource, months: str | Iterable[str]
) -> MonthlyGoldResult:
    """Build, write and verify the daily metrics for ``months``, scanning the source once.

    A month with no input or no non-null pickup date fails before it is written, so its existing
    gold data is preserved.
    """
    months = normalize_months(months)
    gold = lake["gold/daily_metrics"]
    succeeded = gold.publish(
        rollups.compute_daily_metrics(source.read(months), [MONTH])
    ).months
    failed = sorted(set(months) - set(succeeded))
    undated_months = get_source_months(source.read(failed)) if failed else []
    return MonthlyGoldResult(
        gold.read(succeeded), _get_failure_reasons(months, undated_months, succeeded)
    )


def read_gold(lake: Lake, month: str) -> DataFrame:
    """Read one month of gold with its stored schema, so a loader can validate the columns.

    A missing or empty month is an error, because syncing it would empty the warehouse.
    """
    partition_path = lake["gold/daily_metrics"].month_folder(month)
    if not files.exists(lake.spark, partition_path):
        raise EmptyStageError(f"gold of {month} is missing")
    return require_non_empty(
        lake.spark.read.parquet(partition_path), f"gold of {month}"
    )


def build_lean_gold(
    lake: Lake, source: TripSource, months: str | Iterable[str]
) -> MonthlyGoldResult:
    """Ingest ``months`` into bronze, and derive daily trips and revenue from three of its columns.

    Rows with unparseable timestamps are dropped. Lean gold always mirrors bronze, so re-ingesting
    a month with no valid rows deletes its gold data.
    """
    months = normalize_months(months)
    bronze = lake["bronze/trips"]
    gold = lake["gold/lean_revenue"]
    ingested_months = [
        month
        for df in source.as_delivered(months)
        for month in bronze.publish(df).months
    ]
    schema = {MONTH: "string", **_LEAN_SCHEMA}
    lean_df = conform_and_union(
        lake.spark, bronze.as_delivered(ingested_months), schema, strict_times=False
    )
    succeeded = gold.publish(
        rollups.compute_lean_revenue(lean_df, [MONTH]), covering=ingested_months
    ).months
    return MonthlyGoldResult(
        gold.read(succeeded), _get_failure_reasons(months, ingested_months, succeeded)
    )


def compute_lenient_csv_revenue(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Compute daily trips and revenue from dirty CSV files, treating unparseable values as null."""
    parsed_df = csv_files.parse_unnumbered(
        csv_files.open_folder(spark, csv_dir), _LEAN_SCHEMA
    )
    return rollups.compute_lean_revenue(
        parsed_df.filter(~F.col("reason").eqNullSafe("field_count"))
    )


def store_summaries(lake: Lake, raw_df: DataFrame) -> None:
    """Write the daily summaries for each month in ``raw_df``, overwriting any existing ones."""
    lake["gold/daily_summaries"].publish(rollups.compute_daily_summaries(raw_df))


def consolidate_summaries(lake: Lake) -> DataFrame:
    """Aggregate all stored summaries into one row per date, without scanning trip data."""
    daily_df = rollups.consolidate_months(lake["gold/daily_summaries"].read())
    return overwrite_folder(daily_df, lake.path("gold/consolidated_days"))


def build_zone_gold(lake: Lake, raw_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Rebuild the daily metrics per pickup zone, partitioned by pickup month."""
    daily_df = compute_daily_zone_metrics(raw_df, zones).withColumn(
        "pickup_month", month_label(DATE)
    )
    return overwrite_folder(daily_df, lake.path("gold/zone_days"), "pickup_month").drop(
        "pickup_month"
    )


def estimate_distinct_trips(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Write a sketch per month in ``raw_df``, then estimate distinct trips from all sketches."""
    sketches = lake["gold/trip_sketches"]
    sketches.write(estimates.build_monthly_trip_sketches(raw_df))
    return estimates.estimate_cumulative_distinct(sketches.read())


def store_sample(
    lake: Lake, raw_df: DataFrame, sampling_interval: int = 10
) -> DataFrame:
    """Write a weighted sample of trips, stratified by day, and return the stored rows."""
    return overwrite_folder(
        estimates.stratified_sample_by_day(raw_df, sampling_interval),
        lake.path("gold/trip_sample"),
    )


def _get_failure_reasons(
    months: list[str], non_empty_months: Iterable[str], succeeded: Iterable[str]
) -> dict:
    reasons = {
        month: "empty_gold" if month in non_empty_months else "no_rows"
        for month in months
        if month not in succeeded
    }
    for month, reason in reasons.items():
        log.warning("no gold for %s: %s", month, reason)
    return reasons
