"""Publish only the fleets whose stored data passes freshness and completeness checks."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import amount_total
from tripflow.operators.joins import lookup_join
from tripflow.operators.quality import FreshnessThresholds
from tripflow.operators.rollups import deduplicate_by_key
from tripflow.plans.fleets import get_fleet_table
from tripflow.schemas import DATE, FLEET, FLEET_DAILY, FLEET_DAY, MEASURES
from tripflow.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

NOT_NULL_COLUMNS = (DATE, "total_trips", "total_passengers")


@dataclass(frozen=True)
class PublishResult:
    """Audit results and published totals per fleet, and the withheld fleets with their reasons."""

    audit: DataFrame
    withheld: DataFrame


def get_published_table(warehouse: Warehouse) -> Table:
    """Return the table holding the rows of fleets that passed their latest audit."""
    return warehouse.table("fleet_trips_published", FLEET_DAILY)


def merge_and_publish(
    warehouse: Warehouse,
    loads: DataFrame,
    as_of: date,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> PublishResult:
    """Merge loads into the fleet table, audit the stored data, and publish the fleets that pass.

    Rows are deduplicated by fleet and date. The highest load number wins, existing rows rank last,
    and ties go to the greatest measures. A fleet that is stale on ``as_of`` or has an incomplete
    row is withheld entirely, since a partial time series is misleading. The job is idempotent.
    """
    table = get_fleet_table(warehouse)
    combined_df = table.read().unionByName(loads, allowMissingColumns=True)
    merged_df = table.replace(
        deduplicate_by_key(combined_df, FLEET_DAY, ("load_no", *MEASURES))
    )
    audit_df = warehouse.table("fleet_audit").replace(
        audit_fleets(merged_df, as_of, thresholds)
    )

    failure_conditions = {
        "stale": F.col("freshness") == "error",
        "incomplete": F.col("failed_rows") > 0,
    }
    reason_col = F.concat_ws(
        " and ",
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    withheld_df = audit_df.select(FLEET, reason_col.alias("reason")).filter(
        F.col("reason") != ""
    )
    withheld_df = warehouse.table("fleet_withheld").replace(withheld_df)
    for reason, count in withheld_df.groupBy("reason").count().collect():
        log.warning("withheld %d fleets as %s", count, reason)

    valid_df = lookup_join(
        merged_df, withheld_df.select(FLEET), [FLEET], "left_anti", stored=True
    )
    published_df = get_published_table(warehouse).replace(valid_df)
    totals_df = published_df.groupBy(FLEET).agg(
        F.count("*").alias("published_rows"),
        amount_total("total_revenue").alias("published_revenue"),
    )
    return PublishResult(
        audit_df.join(totals_df, FLEET, "left").fillna(0, totals_df.columns[1:]),
        withheld_df,
    )


def audit_fleets(
    df: DataFrame, as_of: date, thresholds: FreshnessThresholds
) -> DataFrame:
    """Return each fleet's latest date, age, freshness, and total and incomplete row counts."""
    age_days = F.datediff(F.lit(as_of), F.max(DATE)).cast("bigint")
    is_incomplete = F.greatest(*map(F.isnull, NOT_NULL_COLUMNS))
    return df.groupBy(FLEET).agg(
        F.max(DATE).alias("newest_date"),
        age_days.alias("age_days"),
        thresholds.status(age_days).alias("freshness"),
        F.count("*").alias("stored_rows"),
        F.count_if(is_incomplete).alias("failed_rows"),
    )
