"""Data quality checks for warehouse tables: nulls, duplicates, freshness, gaps, reconciliation."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.errors import EmptyStageError
from tripflow.functions.numeric import HALF_CENT, count_total
from tripflow.operators.casting import without_nan
from tripflow.operators.rollups import deduplicate_by_key
from tripflow.schemas import DATE, MEASURES
from tripflow.sources.frames import create_arrow_dataframe

_FAILURE_CANDIDATE_SCHEMA = (
    "struct<model_name: string, test_name: string, column_name: string, value: string>"
)


@dataclass(frozen=True)
class Expectations:
    """The columns of a table that must be non-null and those that must be unique."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds, in days, for the age of a table's latest date."""

    warn_days: int = 3650
    error_days: int = 5000

    def status(self, age_days: Column) -> Column:
        """Classify an age as ``pass``, ``warn`` or ``error``. A null age (no dates) is an error."""
        when_fresh = F.when(age_days <= self.warn_days, "pass")
        return when_fresh.when(age_days <= self.error_days, "warn").otherwise("error")


def require_non_empty(df: DataFrame, stage: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``EmptyStageError`` if it has no rows."""
    if df.isEmpty():
        raise EmptyStageError(f"{stage} is empty")
    return df


def check_non_empty(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per stage with its row count, column count and whether it is non-empty."""
    stage_counts = (
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(stage).alias("stage"),
            "row_count",
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
        )
        for stage, df in stages.items()
    )
    return reduce(DataFrame.union, stage_counts).withColumn(
        "passed", F.col("row_count") > 0
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count in ``failures``, using a single scan."""
    null_counts = df.agg(
        *(F.count_if(F.col(name).isNull()).alias(name) for name in columns)
    )
    return _with_passed_flag(
        null_counts.unpivot([], [*columns], "column_name", "failures")
    )


def check_unique(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Check that ``column`` is unique within each ``by`` group and return a single row.

    ``failures`` counts the duplicated non-null values, not the rows that contain them.
    """
    duplicates = (
        df.dropna(subset=column).groupBy(*by, column).count().filter(F.col("count") > 1)
    )
    failures = duplicates.agg(F.count("*").alias("failures"))
    return _with_passed_flag(
        failures.select(F.lit(column).alias("column_name"), "failures")
    )


def check_tables(
    tables: Mapping[str, DataFrame], expectations: Mapping[str, Expectations]
) -> DataFrame:
    """Return one result row per declared test. A failing test does not stop the others.

    All tests share one scan of each table and one aggregation. Each test only aggregates values
    that could fail it: nulls for ``not_null`` and non-null values for ``unique``.
    """
    test_key = ("model_name", "test_name", "column_name")
    declared_tests, candidates = [], []
    for model, model_expectations in expectations.items():
        model_tests = [
            (model, test_name, column)
            for test_name, columns in asdict(model_expectations).items()
            for column in columns
        ]
        structs = (
            F.struct(*map(F.lit, test), F.col(test[-1]).cast("string"))
            for test in model_tests
        )
        candidates.append(
            tables[model].select(
                F.inline(F.array(*(c.cast(_FAILURE_CANDIDATE_SCHEMA) for c in structs)))
            )
        )
        declared_tests += [dict(zip(test_key, test)) for test in model_tests]

    is_null = F.col("value").isNull()
    row_count = F.col("count")
    counts = (
        reduce(DataFrame.union, candidates)
        .filter(is_null == (F.col("test_name") == "not_null"))
        .groupBy(*test_key, "value")
        .count()
    )
    placeholders = create_arrow_dataframe(
        counts.sparkSession, declared_tests, dict.fromkeys(test_key, "string")
    )
    failures = count_total(F.when(is_null, row_count).when(row_count > 1, 1)).alias(
        "failures"
    )
    all_tests = counts.unionByName(placeholders, allowMissingColumns=True)
    return _with_passed_flag(all_tests.groupBy(*test_key).agg(failures))


def compute_freshness(
    table: DataFrame,
    as_of: Iterable[date],
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Return the age and freshness status of the table's latest date for each ``as_of`` date."""
    age = F.datediff("as_of", "newest_date").cast("bigint")
    return (
        table.agg(F.max(DATE).alias("newest_date"))
        .select(F.explode(F.lit(list(as_of))).alias("as_of"), "newest_date")
        .withColumns({"age_days": age, "status": thresholds.status(age)})
    )


def compute_freshness_and_gaps(
    table: DataFrame,
    by: Sequence[str],
    as_of: date,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Return freshness and date gap statistics per series. Gaps distort row-based windows."""
    previous_date = F.lag(DATE).over(Window.partitionBy(*by).orderBy(DATE))
    gap = F.col("gap")
    age = F.datediff(F.lit(as_of), F.max(DATE)).cast("bigint")
    gap_sort_key = F.struct((-gap).alias("shortness"), F.col("gap_start"))
    return (
        table.select(*by, DATE)
        .distinct()
        .withColumns(
            {
                "gap": F.datediff(DATE, previous_date) - 1,
                "gap_start": F.date_add(previous_date, 1),
            }
        )
        .groupBy(*by)
        .agg(
            F.count(DATE).alias("day_count"),
            F.max(DATE).alias("newest_date"),
            age.alias("age_days"),
            thresholds.status(age).alias("status"),
            F.count_if(gap > 0).alias("gap_count"),
            count_total(gap).alias("missing_days"),
            F.coalesce(F.max(gap), F.lit(0)).cast("bigint").alias("longest_gap_days"),
            F.min(F.when(gap > 0, gap_sort_key))["gap_start"].alias(
                "longest_gap_start"
            ),
        )
    )


def find_duplicate_dates(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return dates that fail the unique test. A ``version_count`` of 1 means identical measures."""
    return (
        without_nan(table)
        .filter(F.col(DATE).isNotNull())
        .groupBy(*by, DATE, *MEASURES)
        .count()
        .groupBy(*by, DATE)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("total_revenue").alias("min_revenue"),
            F.max("total_revenue").alias("max_revenue"),
        )
        .filter(F.col("row_count") > 1)
    )


def reconcile(lake_totals: DataFrame, table: DataFrame) -> DataFrame:
    """Compare daily trips and revenue between the lake and warehouse, with a status per date."""
    warehouse_totals = deduplicate_by_key(table.filter(F.col(DATE).isNotNull()), [DATE])
    joined = _select_prefixed_totals(lake_totals, "lake").join(
        _select_prefixed_totals(warehouse_totals, "warehouse", "source_rows"),
        DATE,
        "full",
    )
    status = (
        F.when(F.col("source_rows").isNull(), "lake_only")
        .when(F.col("lake_trips").isNull(), "warehouse_only")
        .when(_totals_match("lake", "warehouse"), "equal")
        .otherwise("differs")
    )
    return joined.select(
        DATE,
        "lake_trips",
        "lake_revenue",
        F.coalesce("source_rows", F.lit(0)).alias("warehouse_rows"),
        "warehouse_trips",
        "warehouse_revenue",
        status.alias("status"),
    )


def diff_daily_totals(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_totals`` into ``new_totals``."""
    change_type = (
        F.when(F.col("old_trips").isNull(), "insert")
        .when(F.col("new_trips").isNull(), "delete")
        .when(~_totals_match("old", "new"), "update")
    )
    joined = _select_prefixed_totals(old_totals, "old").join(
        _select_prefixed_totals(new_totals, "new"), DATE, "full"
    )
    return joined.filter(change_type.isNotNull()).select(
        DATE,
        change_type.alias("change_type"),
        "old_trips",
        "old_revenue",
        "new_trips",
        "new_revenue",
    )


def _with_passed_flag(results: DataFrame) -> DataFrame:
    return results.withColumn("passed", F.col("failures") == 0)


def _select_prefixed_totals(
    daily_df: DataFrame, prefix: str, *extra_columns: str
) -> DataFrame:
    renames = {"total_trips": f"{prefix}_trips", "total_revenue": f"{prefix}_revenue"}
    return daily_df.select(DATE, *renames, *extra_columns).withColumnsRenamed(renames)


def _totals_match(left: str, right: str) -> Column:
    revenue_diff = F.abs(F.col(f"{left}_revenue") - F.col(f"{right}_revenue"))
    return (F.col(f"{left}_trips") == F.col(f"{right}_trips")) & (
        revenue_diff <= HALF_CENT
    )
