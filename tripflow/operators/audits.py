"""Data quality audits of raw trips: dropped rows, issues cleaning misses, and reconciliation."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.dates import month_start, month_index
from tripflow.functions.numeric import (
    HALF_CENT,
    amount_total,
    count_total,
    is_positive,
    nan_to_null,
)
from tripflow.functions.trips import (
    is_complete,
    is_valid_trip,
    missing_columns_mask,
    pickup_date,
)
from tripflow.operators.casting import without_nan
from tripflow.operators.cleaning import TRIP_IDENTITY, deduplicate_with_counts
from tripflow.operators.copies import merge_duplicates
from tripflow.operators.months import get_source_months
from tripflow.operators.rollups import LEAN_INPUTS, group_by_day
from tripflow.schemas import DATE, MONTH, PICKUP, TRIP

# The amounts that add up to a trip's total.
AMOUNT_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)


def count_rows_by_stage(trips: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning stage, per month, in a single scan."""
    copies = F.col("copies")
    stage_counts = {
        "raw_rows": F.sum(copies),
        "distinct_rows": F.count("*"),
        "distance_rows": F.count_if(is_positive("trip_distance")),
        "silver_rows": F.count_if(is_valid_trip()),
        "gold_rows": (F.count(F.when(is_valid_trip(), F.col(PICKUP))) > 0).cast("int"),
        "complete_rows": count_total(F.when(is_complete(), copies)),
    }
    return (
        deduplicate_with_counts(trips)
        .groupBy(MONTH, pickup_date())
        .agg(*(count.alias(name) for name, count in stage_counts.items()))
        .groupBy(MONTH)
        .agg(*(F.sum(name).alias(name) for name in stage_counts))
        .withColumn("has_empty_stage", F.least(*stage_counts) == 0)
    )


def count_missing_values(trips: DataFrame) -> DataFrame:
    """Count missing values per month and column, and the rows missing only that column.

    Rows are first aggregated by their missing-column bitmask, so only the masks are unpivoted.
    """
    row_count = F.col("count")
    missing_mask = F.col("pattern")
    column_bit = F.expr("shiftleft(1, place)")
    missing_count = count_total(
        F.when(missing_mask.bitwiseAND(column_bit) > 0, row_count)
    )
    return (
        trips.groupBy(MONTH, missing_columns_mask().alias("pattern"))
        .count()
        .select("*", F.posexplode(F.lit(list(TRIP))).alias("place", "column_name"))
        .groupBy(MONTH, "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            missing_count.alias("missing_count"),
            (missing_count / F.sum(row_count)).alias("missing_share"),
            count_total(F.when(missing_mask == column_bit, row_count)).alias(
                "sole_cause_count"
            ),
            (missing_count == 0).alias("passed"),
        )
    )


def find_cross_month_duplicates(trips: DataFrame) -> DataFrame:
    """Return trips that appear in more than one monthly file, which monthly cleaning double-counts.

    Each trip's months are aggregated as a bitmask. A distinct count would shuffle every trip
    twice, and collecting a set would force a sort-based aggregation.
    """
    months = get_source_months(trips)
    month_labels = F.lit(months).cast("array<string>")
    month_pos = F.col("place")
    month_masks = {
        f"months_{word}": F.expr(
            f"if(place DIV 64 = {word}, shiftleft(1L, place % 64), 0L)"
        )
        for word in range(len(months) // 64 + 1)
    }
    tagged_trips = (
        without_nan(trips)
        .withColumn(
            "place", (F.array_position(month_labels, F.col(MONTH)) - 1).cast("int")
        )
        .withColumns({"last_place": month_pos, "copies": F.lit(1), **month_masks})
    )
    aggregates = {
        "row_seq": F.min,
        "place": F.min,
        "last_place": F.max,
        "copies": count_total,
    }
    return (
        merge_duplicates(
            tagged_trips,
            TRIP_IDENTITY,
            aggregates | dict.fromkeys(month_masks, F.bit_or),
        )
        .filter(month_pos < F.col("last_place"))
        .select(
            F.col("row_seq").alias("first_seq"),
            F.get(month_labels, month_pos).alias("first_month"),
            F.get(month_labels, "last_place").alias("last_month"),
            reduce(operator.add, map(F.bit_count, month_masks))
            .cast("bigint")
            .alias("month_count"),
            "copies",
            PICKUP,
            "total_amount",
        )
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return trips whose row counts differ between two deliveries of the same months."""
    combined_df = old_df.withColumnRenamed("row_seq", "old_seq").unionByName(
        new_df.withColumnRenamed("row_seq", "new_seq"), allowMissingColumns=True
    )
    return (
        without_nan(combined_df)
        .groupBy(*TRIP_IDENTITY, MONTH)
        .agg(
            F.min("old_seq").alias("old_seq"),
            F.min("new_seq").alias("new_seq"),
            F.count("old_seq").alias("old_copies"),
            F.count("new_seq").alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
        .select(
            MONTH,
            "old_seq",
            "new_seq",
            "old_copies",
            "new_copies",
            PICKUP,
            "total_amount",
        )
    )


def summarize_late_arrivals(trips: DataFrame) -> DataFrame:
    """Summarize each file's rows and revenue by the lag in months between pickup and delivery."""
    months_late = month_index(month_start(MONTH)) - month_index(DATE)
    row_count = F.sum("row_count")
    return (
        trips.groupBy(MONTH, pickup_date())
        .agg(
            F.count("*").alias("row_count"),
            amount_total("total_amount").alias("revenue"),
        )
        .groupBy(MONTH, months_late.alias("months_late"))
        .agg(
            row_count.alias("row_count"),
            (row_count / F.sum(row_count).over(Window.partitionBy(MONTH))).alias(
                "row_share"
            ),
            amount_total("revenue").alias("total_revenue"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
        )
    )


def compare_cleaning_rules(trips: DataFrame) -> DataFrame:
    """Compute daily rows, trips and revenue under each cleaning rule in use, in a single scan."""
    copies = F.col("copies")
    retained_by_rule = {
        "raw": copies,
        "lean": F.when(is_complete(LEAN_INPUTS), copies),
        "complete": F.when(is_complete(), copies),
        "clean": F.when(is_valid_trip(), 1),
    }
    variants = (
        F.struct(
            F.lit(name).alias("variant_name"),
            count_total(retained_count).alias("row_count"),
            count_total(F.when(F.col("vendorid").isNotNull(), retained_count)).alias(
                "total_trips"
            ),
            amount_total(retained_count * F.col("total_amount")).alias("total_revenue"),
            (count_total(retained_count) / F.sum(copies)).alias("kept_share"),
        )
        for name, retained_count in retained_by_rule.items()
    )
    daily_df = group_by_day(deduplicate_with_counts(trips)).agg(
        F.array(*variants).alias("variants")
    )
    return daily_df.select(DATE, F.inline("variants"))


def summarize_amount_mismatches(trips: DataFrame) -> DataFrame:
    """Count and sum the mismatches between totals and their components, per month and vendor."""
    components = (
        F.coalesce(nan_to_null(name), F.lit(0.0)) for name in AMOUNT_COMPONENTS
    )
    diff = F.col("gap")
    return (
        trips.filter(is_complete(["total_amount"]))
        .withColumn("gap", F.col("total_amount") - reduce(operator.add, components))
        .groupBy(MONTH, "vendorid")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(diff > HALF_CENT).alias("over_rows"),
            F.count_if(diff < -HALF_CENT).alias("under_rows"),
            amount_total(F.when(F.abs(diff) > HALF_CENT, F.abs(diff))).alias(
                "gap_amount"
            ),
        )
    )


def find_unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the pickup and drop-off zones referenced by trips but missing from the lookup."""
    zone_columns = ["pulocationid", "dolocationid"]
    return (
        trips.unpivot(
            [MONTH, "total_amount"], zone_columns, "column_name", "locationid"
        )
        .filter(F.col("locationid").isNotNull())
        .groupBy("column_name", "locationid", MONTH)
        .agg(
            F.count("*").alias("row_count"),
            amount_total("total_amount").alias("revenue"),
        )
        .groupBy("column_name", "locationid")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            amount_total("revenue").alias("total_revenue"),
        )
        # Spark would push an anti join below the aggregation, where a busy zone is a hot key.
        .join(
            zones.select("locationid", F.lit(True).alias("listed")),
            "locationid",
            "left",
        )
        .filter(F.col("listed").isNull())
        .select(
            "column_name",
            "locationid",
            "row_count",
            "first_month",
            "last_month",
            "total_revenue",
        )
    )
