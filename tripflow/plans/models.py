"""Models built on the daily warehouse table: staging view, metrics table and KPI table."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row

from tripflow.operators.quality import (
    Expectations,
    FreshnessThresholds,
    check_tables,
    compute_freshness,
)
from tripflow.operators.series import build_fact_kpis, build_fact_metrics
from tripflow.plans.warehouse import get_daily_table
from tripflow.schemas import DATE, MEASURES
from tripflow.sources.frames import create_arrow_dataframe
from tripflow.sources.tables import Warehouse

log = logging.getLogger(__name__)

_DAILY_COUNT_EXPECTATIONS = Expectations(
    not_null=(DATE, "total_trips", "total_passengers"), unique=(DATE,)
)
EXPECTATIONS = {
    "source": Expectations(not_null=(DATE,)),
    "staging": _DAILY_COUNT_EXPECTATIONS,
    "metrics": _DAILY_COUNT_EXPECTATIONS,
    "kpis": Expectations(not_null=(DATE,), unique=(DATE,)),
}

_DEDUPLICATE_BY_DATE_SQL = """
SELECT pickup_date, best.*, source_rows
FROM (
    SELECT pickup_date, max_by(struct({values}), struct({ranking})) AS best, count(*) AS source_rows
    FROM {table}
    WHERE {condition}
    GROUP BY pickup_date
)
"""


@dataclass(frozen=True)
class CheckReport:
    """Data quality results with one row per check, and whether all checks passed."""

    results: DataFrame
    passed: bool


def publish_staging_view(warehouse: Warehouse, dated_only: bool = False) -> DataFrame:
    """Publish a view that deduplicates the daily table by date.

    For each date, the view keeps the row that ranks highest by the measures.
    """
    ranking_exprs = (
        f"nanvl({c}, NULL) AS {c}" if t == "double" else c for c, t in MEASURES.items()
    )
    query = _DEDUPLICATE_BY_DATE_SQL.format(
        values=", ".join(MEASURES),
        ranking=", ".join(ranking_exprs),
        table=get_daily_table(warehouse).publish(),
        condition=f"{DATE} IS NOT NULL" if dated_only else "true",
    )
    return warehouse.create_view("daily_trips_unique", query)


def build_metrics(warehouse: Warehouse, staging_df: DataFrame) -> DataFrame:
    """Rebuild the metrics table from the staging view."""
    return warehouse.table("daily_metrics").replace(build_fact_metrics(staging_df))


def build_models(
    warehouse: Warehouse, dated_only: bool = False
) -> dict[str, DataFrame]:
    """Rebuild the models in dependency order, and return them and their source keyed by name."""
    staging_df = publish_staging_view(warehouse, dated_only)
    metrics_df = build_metrics(warehouse, staging_df)
    kpis_df = warehouse.table("daily_kpis").replace(build_fact_kpis(metrics_df))
    source_df = get_daily_table(warehouse).read()
    return {
        "source": source_df,
        "staging": staging_df,
        "metrics": metrics_df,
        "kpis": kpis_df,
    }


def check_models(models: dict[str, DataFrame]) -> CheckReport:
    """Run all data quality checks on the result of :func:`build_models`, and log any failures."""
    checks_df = check_tables(models, EXPECTATIONS)
    check_rows = checks_df.collect()
    results_df = create_arrow_dataframe(
        checks_df.sparkSession, map(Row.asDict, check_rows), dict(checks_df.dtypes)
    )
    failed_checks = [row for row in check_rows if not row["passed"]]
    for model, check, column, failure_count, _ in failed_checks:
        log.warning("%s of %s.%s failed %d times", check, model, column, failure_count)
    log.info(
        "model tests %s", f"failed: {len(failed_checks)}" if failed_checks else "passed"
    )
    return CheckReport(results_df, not failed_checks)


def check_freshness(
    warehouse: Warehouse,
    as_of: date,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> CheckReport:
    """Check the age of the daily table's latest date on ``as_of``. A warning counts as a pass."""
    freshness_df = compute_freshness(
        get_daily_table(warehouse).read(), [as_of], thresholds
    )
    _, latest_date, _, status = freshness_df.first()
    level = logging.INFO if status == "pass" else logging.WARNING
    log.log(
        level, "freshness on %s: %s, the newest day is %s", as_of, status, latest_date
    )
    return CheckReport(freshness_df, status != "error")
