"""Detect distribution drift between consecutive monthly files.

Catches problems that pass row-level validation: unit changes, swapped columns and all-null columns.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import count_total
from tripflow.operators.casting import without_nan
from tripflow.operators.months import get_source_months
from tripflow.operators.ordering import with_running_totals, bucket_by_range
from tripflow.schemas import MONTH, TRIP
from tripflow.scratch import leaves_only_its_result, materialize

NUMERIC_COLUMNS = [
    name for name, dtype in TRIP.items() if dtype in ("bigint", "double")
]

# Kolmogorov-Smirnov critical value coefficient at a significance level of 0.001.
KS_CRITICAL_COEFFICIENT = 1.95


@leaves_only_its_result
def monthly_drift(trips: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Compare each month's numeric columns with those of the previous available month.

    ``shift`` is the two-sample Kolmogorov-Smirnov statistic, computed exactly over all distinct
    values with nulls ordered first. A column is flagged as ``drifted`` if the statistic exceeds
    the critical value by more than ``tolerance``.
    """
    group_keys = (MONTH, "previous_month", "column_name")
    sort_key = F.coalesce("value", F.lit(float("-inf")))
    value_counts_df = materialize(
        _count_values_with_previous_month(trips).withColumn("place", sort_key)
    )
    count_cols = {period: F.col(f"{period}_count") for period in ("old", "new")}
    cumulative_df = with_running_totals(
        bucket_by_range(value_counts_df, "place"),
        group_keys,
        ["place", "value"],
        count_cols,
    )
    ks_statistic = F.max(
        F.abs(F.col("old") / F.col("old_overall") - F.col("new") / F.col("new_overall"))
    )
    critical_value = KS_CRITICAL_COEFFICIENT * F.sqrt(
        1 / F.max("old_overall") + 1 / F.max("new_overall")
    )
    return cumulative_df.groupBy(*group_keys).agg(
        ks_statistic.alias("shift"),
        (ks_statistic > critical_value + tolerance).alias("drifted"),
    )


def _count_values_with_previous_month(trips: DataFrame) -> DataFrame:
    """Count occurrences of each numeric column's values in each month and in the previous one."""
    month_pairs = F.lit(
        [list(pair) for pair in pairwise(get_source_months(trips))]
    ).cast("array<array<string>>")
    matching_pairs = F.filter(
        month_pairs, lambda pair: F.array_contains(pair, F.col("month"))
    )
    previous_month = F.col("pair")[0]
    current_month = F.col("pair")[1]
    return (
        without_nan(trips)
        .unpivot(MONTH, NUMERIC_COLUMNS, "column_name", "value")
        .groupBy(F.col(MONTH).alias("month"), "column_name", "value")
        .count()
        .withColumn("pair", F.explode(matching_pairs))
        .groupBy(
            current_month.alias(MONTH),
            previous_month.alias("previous_month"),
            "column_name",
            "value",
        )
        .agg(
            count_total(F.when(F.col("month") == previous_month, F.col("count"))).alias(
                "old_count"
            ),
            count_total(F.when(F.col("month") == current_month, F.col("count"))).alias(
                "new_count"
            ),
        )
    )
