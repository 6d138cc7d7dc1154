"""Jobs for the fleet warehouse, which stores one daily time series per fleet."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators import merge
from tripflow.operators.history import build_metrics_history
from tripflow.operators.incremental import (
    recompute_affected_metrics,
    compute_revenue_metrics,
)
from tripflow.operators.joins import lookup_join
from tripflow.operators.loads import get_latest_loads
from tripflow.operators.replay import apply_loads, resolve_load_statuses
from tripflow.operators.rollups import deduplicate_fleet_days
from tripflow.operators.series import build_fact_metrics
from tripflow.schemas import DATE, FLEET, FLEET_DAILY, FLEET_DAY, LOAD
from tripflow.scratch import temporary_stashes
from tripflow.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

LOAD_STATUS_SCHEMA = {FLEET: "bigint", "load_no": "bigint", "status": "string"}
_REVENUE_METRICS_SCHEMA = {
    FLEET: "bigint",
    DATE: "date",
    "total_revenue": "double",
    "revenue_diff_day": "double",
    "rolling_avg_7d_revenue": "double",
    "weekly_revenue": "double",
}


@dataclass(frozen=True)
class FleetSyncResult:
    """The target table with each row's merge ``action``, and the rejected fleets."""

    rows: DataFrame
    refused_fleets: DataFrame


def get_fleet_table(warehouse: Warehouse) -> Table:
    """Return the target table, which holds the five measures by fleet and pickup date."""
    return warehouse.table("fleet_trips", FLEET_DAILY)


def get_replayed_table(warehouse: Warehouse) -> Table:
    """Return the fleet table built by replaying every load, with each row's ``last_load_no``."""
    schema = {**FLEET_DAILY, "last_load_no": "bigint"}
    return warehouse.table("fleet_trips_replayed", schema, in_cells=True)


def get_revenue_table(warehouse: Warehouse) -> Table:
    """Return the incrementally maintained table of revenue metrics by fleet and pickup date."""
    return warehouse.table("fleet_revenue", _REVENUE_METRICS_SCHEMA, in_cells=True)


@temporary_stashes()
def sync_newest_loads(warehouse: Warehouse, loads: DataFrame) -> FleetSyncResult:
    """Sync every fleet's rows to its latest load in a single commit.

    A fleet with ambiguous merge keys is rejected and left unchanged, without blocking the others.
    """
    table = get_fleet_table(warehouse)
    target_df = table.read()
    staging_df = warehouse.table("fleet_trips_staging", FLEET_DAILY).replace(
        get_latest_loads(loads)
    )
    conflicts_by_fleet = merge.find_ambiguous_keys(
        target_df, staging_df, FLEET_DAY
    ).groupBy(FLEET)
    rejected_df = warehouse.table("fleet_refusals").replace(
        conflicts_by_fleet.agg(
            F.count("*").alias("ambiguous_dates"), F.min(DATE).alias("first_date")
        )
    )
    log.info("fleets refused for sending a stored date twice: %d", rejected_df.count())

    accepted_df = lookup_join(
        staging_df, rejected_df.select(FLEET), [FLEET], "left_anti", stored=True
    )
    synced_df = merge.sync(target_df, accepted_df, DATE, scope=[FLEET])
    return FleetSyncResult(table.replace(synced_df, notes=["action"]), rejected_df)


@temporary_stashes()
def replay_loads(
    warehouse: Warehouse, loads: DataFrame, through: int | None = None
) -> DataFrame:
    """Merge each fleet's pending loads in order, up to load number ``through``; return the table.

    Each load's status is logged in the same commit as its rows. Logged loads are never
    reprocessed, so the job can be interrupted and rerun with the same backlog at any time.
    """
    table = get_replayed_table(warehouse)
    eligible_df = (
        loads if through is None else loads.filter(F.col("load_no") <= through)
    )
    processed_df = table.read_log(LOAD_STATUS_SCHEMA).select(*LOAD)
    pending_df = lookup_join(eligible_df, processed_df, LOAD, "left_anti", stored=True)

    statuses_df = resolve_load_statuses(table.read_cells_of(pending_df), pending_df)
    if statuses_df.isEmpty():
        return table.read()
    applied_keys_df = statuses_df.filter(F.col("status") == "applied").select(*LOAD)
    accepted_df = lookup_join(
        eligible_df, applied_keys_df, LOAD, "left_semi", stored=True
    )
    return table.update(accepted_df, apply_loads, log=statuses_df)


@temporary_stashes()
def build_history(
    warehouse: Warehouse, fleet_rows: DataFrame, loads: DataFrame
) -> DataFrame:
    """Rebuild the history table, which holds every version of each day's metrics."""
    history_df = build_metrics_history(fleet_rows, loads)
    return warehouse.table("fleet_history").replace(history_df)


def build_fleet_metrics(warehouse: Warehouse, fleet_rows: DataFrame) -> DataFrame:
    """Rebuild the full metrics table for all fleets."""
    return warehouse.table("fleet_metrics").replace(
        build_fact_metrics(deduplicate_fleet_days(fleet_rows), [FLEET])
    )


def build_revenue_metrics(warehouse: Warehouse, fleet_rows: DataFrame) -> DataFrame:
    """Run a full refresh of the table returned by :func:`get_revenue_table`."""
    daily_df = deduplicate_fleet_days(fleet_rows).select(*FLEET_DAY, "total_revenue")
    return get_revenue_table(warehouse).replace(compute_revenue_metrics(daily_df))


@temporary_stashes()
def update_revenue_metrics(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """Upsert and return the rows of :func:`get_revenue_table` affected by ``loads``."""
    table = get_revenue_table(warehouse)
    affected_df = warehouse.table("fleet_revenue_changes").replace(
        recompute_affected_metrics(table.read_cells_of(loads, all_dates=True), loads)
    )
    table.upsert(affected_df.drop("is_changed"), FLEET_DAY)
    return affected_df
