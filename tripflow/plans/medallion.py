"""End-to-end medallion pipeline, from raw trips to the dashboard tables."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.errors import EmptyStageError, VerificationError
from tripflow.functions.trips import is_valid_trip, pickup_date
from tripflow.operators import rollups
from tripflow.operators.months import filter_by_months
from tripflow.plans.models import CheckReport, build_models, check_models
from tripflow.plans.silver import build_silver
from tripflow.plans.warehouse import get_daily_table, sync_daily
from tripflow.schemas import DAILY, DATE, MONTH, PICKUP
from tripflow.sources.lake import Lake, overwrite_folder
from tripflow.sources.tables import Warehouse

log = logging.getLogger(__name__)

BRONZE = "bronze/trips"
SILVER = "silver/trips"
GOLD = "gold/clean_summaries"


@dataclass(frozen=True)
class DeliveryResult:
    """The raw row count per accepted month, and the first empty layer per rejected month."""

    accepted: dict[str, int]
    refused: dict[str, str]


@dataclass(frozen=True)
class MedallionRunResult:
    """The rebuilt metrics and KPI tables, their data quality results, and the rejected months."""

    metrics: DataFrame
    kpis: DataFrame
    checks: CheckReport
    refused: dict[str, str]


def run_medallion(
    lake: Lake, warehouse: Warehouse, *raw_dfs: DataFrame
) -> MedallionRunResult:
    """Run :func:`process_delivery`, then rebuild and validate the models.

    Raises ``EmptyStageError`` if no month is accepted.
    """
    delivery = process_delivery(lake, warehouse, *raw_dfs)
    if not delivery.accepted:
        raise EmptyStageError(
            f"{min(delivery.refused.values(), default='bronze')} is empty"
        )
    null_date_df = get_daily_table(warehouse).read().filter(F.col(DATE).isNull())
    warehouse.table("daily_trips_undated", DAILY).replace(null_date_df)
    models = build_models(warehouse, dated_only=True)
    return MedallionRunResult(
        models["metrics"], models["kpis"], check_models(models), delivery.refused
    )


def process_delivery(
    lake: Lake, warehouse: Warehouse, *raw_dfs: DataFrame
) -> DeliveryResult:
    """Load new or republished months through bronze, silver and gold into the warehouse table.

    ``raw_dfs`` holds one trips DataFrame per input schema. Every month is written to bronze. A
    month whose silver or gold would be empty is rejected before either is written, so a bad file
    cannot erase them. Earlier months are loaded from their stored daily summaries, so a monthly
    run processes only one month of trips regardless of how much history exists.
    """
    write_results = [lake[BRONZE].write(df) for df in raw_dfs]
    bronze_df = lake[BRONZE].read(
        month for result in write_results for month in result.months
    )
    delivery = _validate_bronze(bronze_df, sum(result.rows for result in write_results))
    if months := delivery.accepted:
        silver_df = build_silver(
            lake, filter_by_months(bronze_df, months), month_sizes=months
        )
        lake[GOLD].write(
            rollups.compute_daily_summaries(silver_df.filter(F.col(PICKUP).isNotNull()))
        )
        daily_df = rollups.combine_summaries(lake[GOLD].read())
        sync_daily(warehouse, overwrite_folder(daily_df, lake.path("gold/clean_days")))
    return delivery


def compute_layer_totals(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Return row, trip and revenue totals per stored layer and date, including null dates."""
    trip_aggs = rollups.build_measure_aggregates(rollups.LEAN_MEASURES)
    rollup_aggs = rollups.build_rollup_aggregates(rollups.LEAN_MEASURES)
    layers = {
        "bronze": (lake[BRONZE].read(), pickup_date(), trip_aggs),
        "silver": (lake[SILVER].read(), pickup_date(), trip_aggs),
        "gold": (lake[GOLD].read(), DATE, rollup_aggs),
        "warehouse": (get_daily_table(warehouse).read(), DATE, rollup_aggs),
    }
    totals_dfs = (
        df.groupBy(F.lit(name).alias("layer_name"), date_col).agg(
            F.count("*").alias("row_count"), *aggs
        )
        for name, (df, date_col, aggs) in layers.items()
    )
    return reduce(DataFrame.union, totals_dfs)


def _validate_bronze(bronze_df: DataFrame, rows_written: int) -> DeliveryResult:
    """Verify the bronze row count and accept or reject each month in a single scan."""
    is_valid = is_valid_trip()
    has_pickup = F.col(PICKUP).isNotNull()
    empty_layer = F.when(F.count_if(is_valid) == 0, "silver").when(
        F.count_if(is_valid & has_pickup) == 0, "gold"
    )
    month_stats = sorted(
        bronze_df.groupBy(MONTH).agg(F.count("*"), empty_layer).collect()
    )
    if sum(count for _, count, _ in month_stats) != rows_written:
        raise VerificationError("bronze does not hold the rows that were written to it")
    rejected = {month: layer for month, _, layer in month_stats if layer}
    for month, layer in rejected.items():
        log.warning("refused %s: its %s would be empty", month, layer)
    return DeliveryResult(
        {month: count for month, count, layer in month_stats if not layer}, rejected
    )
