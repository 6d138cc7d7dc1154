"""Ingest reissued monthly files. Each reissue overwrites its entire month partition."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import amount_total
from tripflow.functions.trips import is_valid_trip
from tripflow.operators import rollups
from tripflow.operators.audits import diff_rows
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.months import filter_by_months, get_source_months
from tripflow.operators.quality import diff_daily_totals
from tripflow.schemas import MONTH
from tripflow.scratch import checkpoint
from tripflow.sources.frames import create_arrow_dataframe
from tripflow.sources.lake import Lake, overwrite_folder

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = {MONTH: "string", "outcome": "string", "rows_before": "bigint"}


def replace_silver(
    lake: Lake, reissues_df: DataFrame, existing_months: list[str]
) -> DataFrame:
    """Overwrite the silver partition of each reissued month, and report every month's outcome.

    A reissue with no valid trips is rejected, since it would erase good data. ``existing_months``
    lists the previously delivered months and distinguishes replaced months from added ones.
    """
    silver = lake["silver/trips"]
    counts_before = silver.row_counts()
    outcomes = dict.fromkeys(existing_months, "untouched")
    for month, has_valid_trip in (
        reissues_df.groupBy(MONTH).agg(F.some(is_valid_trip())).collect()
    ):
        if has_valid_trip:
            outcomes[month] = "replaced" if month in existing_months else "added"
        else:
            outcomes[month] = "refused"
            log.warning("refused the reissue of %s: it has no clean trip", month)

    accepted = [
        month for month, outcome in outcomes.items() if outcome in ("replaced", "added")
    ]
    silver.publish(clean_trips(filter_by_months(reissues_df, accepted)))

    rows = (
        {MONTH: month, "outcome": outcome, "rows_before": counts_before.get(month, 0)}
        for month, outcome in outcomes.items()
    )
    aggs = F.count("*").alias("rows_after"), amount_total("total_amount").alias(
        "revenue_after"
    )
    after_df = checkpoint(silver.read().groupBy(MONTH).agg(*aggs))
    return (
        create_arrow_dataframe(lake.spark, rows, _OUTCOME_SCHEMA)
        .join(after_df, MONTH, "left")
        .fillna(0)
    )


def refresh_gold(lake: Lake, reissues_df: DataFrame) -> DataFrame:
    """Rebuild the stored summaries for the reissued months, and return the changed dates.

    Late-arriving trips let a reissue affect dates in other months. Those months' contributions
    come from the stored summaries, so only the reissued trips are scanned. The diff is written
    before its source summaries are overwritten, so an interruption in between loses no changes.
    """
    summaries = lake["gold/daily_summaries"]
    before_df = summaries.read()
    updates_df = checkpoint(rollups.compute_daily_summaries(reissues_df))
    after_df = before_df.filter(
        ~F.col(MONTH).isin(get_source_months(updates_df))
    ).unionByName(updates_df)
    diff_df = diff_daily_totals(
        rollups.combine_summaries(before_df), rollups.combine_summaries(after_df)
    )
    stored_diff_df = overwrite_folder(diff_df, lake.path("gold/changed_dates"))
    summaries.publish(updates_df)
    return stored_diff_df


def diff_reissued_trips(raw_df: DataFrame, reissues_df: DataFrame) -> DataFrame:
    """Return the trips added or removed by each reissue, reading only the reissued months."""
    return diff_rows(
        filter_by_months(raw_df, get_source_months(reissues_df)), reissues_df
    )
