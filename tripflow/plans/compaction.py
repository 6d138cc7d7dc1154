"""Compact a trip table by pickup time so date filters read few files, even for late-arriving trips.

Trips arrive partitioned by source month, and any source file may contain any pickup date.
"""

from datetime import date

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tripflow.errors import VerificationError
from tripflow.functions.dates import month_label
from tripflow.functions.numeric import amount_total, count_total
from tripflow.functions.trips import pickup_date
from tripflow.operators.casting import require_columns
from tripflow.operators.joins import (
    lookup_join,
    get_rows_per_task,
    get_shuffle_partitions,
)
from tripflow.operators.ordering import BUCKET
from tripflow.schemas import MONTH, PICKUP, quoted
from tripflow.scratch import checkpoint, materialize, temporary_stashes
from tripflow.sources.tables import Table

FILE_ROWS = 1_000_000
PICKUP_MONTH = "pickup_month"

_ORDER = [PICKUP, MONTH, "row_seq"]


@temporary_stashes()
def compact(table: Table, rows_per_file: int = FILE_ROWS) -> DataFrame:
    """Rewrite the table into the fewest files per ``pickup_month``, clustered by pickup time.

    Source month and ``row_seq`` uniquely identify a row. Readers see the old table until the new
    one is verified to contain the same rows. Returns the new table.
    """
    source_df = table.read().drop(PICKUP_MONTH)
    require_columns(source_df, _ORDER, "the table to compact")
    boundaries_df = _positions(source_df).filter(
        (F.col("position") - 1) % rows_per_file == 0
    )
    sorted_df = _repartition_by_output_file(
        source_df, boundaries_df
    ).sortWithinPartitions(PICKUP_MONTH, *_ORDER)

    def verify(stored_df: DataFrame) -> None:
        if _compute_count_and_checksum(
            stored_df.drop(PICKUP_MONTH)
        ) != _compute_count_and_checksum(source_df):
            raise VerificationError(
                f"the compacted {table.name} does not hold the same rows"
            )

    return table.replace(
        sorted_df, verify, partition_by=[PICKUP_MONTH], rows_per_file=rows_per_file
    )


def read_trips_between(compacted_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return trips picked up from ``start`` to ``end`` inclusive, pruning partitions by month."""
    partition_filter = F.col(PICKUP_MONTH).between(
        start.isoformat()[:7], end.isoformat()[:7]
    )
    return compacted_df.filter(partition_filter & pickup_date().between(start, end))


def build_file_report(compacted_df: DataFrame) -> DataFrame:
    """Return trip and file statistics for each pickup month."""
    row_count = F.sum("rows")
    min_pickup = F.min("first_pickup")
    max_pickup = F.max("last_pickup")
    file_stats_df = compacted_df.groupBy(PICKUP_MONTH, "_metadata.file_path").agg(
        F.count("*").alias("rows"),
        F.collect_set(MONTH).alias("months"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        amount_total("total_amount").alias("revenue"),
    )
    source_months = F.array_distinct(F.flatten(F.collect_set(F.sort_array("months"))))
    return file_stats_df.groupBy(PICKUP_MONTH).agg(
        row_count.alias("row_count"),
        F.size(source_months).cast("bigint").alias("month_count"),
        min_pickup.alias("first_pickup"),
        max_pickup.alias("last_pickup"),
        amount_total("revenue").alias("total_revenue"),
        F.count("*").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
    )


def _positions(trips: DataFrame) -> DataFrame:
    """Assign row numbers within each pickup month.

    The sort keys are shuffled once, into range partitions small enough to sort in memory. Rows
    with the same timestamp can span partitions. Each row number is derived from the row's index in
    its partition and the row counts of the preceding partitions.
    """
    keys_df = trips.select(*_ORDER)
    row_id = F.col("_serial")
    num_partitions = max(
        get_shuffle_partitions(keys_df), keys_df.count() // get_rows_per_task(keys_df)
    )
    sorted_df = keys_df.repartitionByRange(
        num_partitions, *_ORDER
    ).sortWithinPartitions(*_ORDER)
    id_cols = {
        BUCKET: F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        sorted_df.withColumns({PICKUP_MONTH: month_label(pickup_date()), **id_cols})
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(PICKUP_MONTH).orderBy(BUCKET)
    )
    offsets_df = indexed_df.groupBy(PICKUP_MONTH, BUCKET).agg(
        (running_count - F.max(row_id)).alias("_offset")
    )
    joined_df = lookup_join(
        indexed_df, offsets_df, [PICKUP_MONTH, BUCKET], nulls_match=True
    )
    return joined_df.select(
        *_ORDER, PICKUP_MONTH, (row_id + F.col("_offset")).alias("position")
    )


def _repartition_by_output_file(
    trips: DataFrame, boundaries_df: DataFrame
) -> DataFrame:
    """Repartition trips into one partition per output file.

    ``boundaries_df`` holds the first row of each file. A binary search assigns each trip to the
    last file in its pickup month that starts at or before it, so full rows are shuffled only once.
    """
    sort_key = F.struct(*_ORDER)
    lower_bounds = F.col("_starts")
    file_index = F.col("_place")
    running_file_count = F.sum(F.size(lower_bounds)).over(Window.orderBy(PICKUP_MONTH))
    month_bounds_df = checkpoint(
        boundaries_df.groupBy(PICKUP_MONTH)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_starts"))
        .withColumn("_files_before", running_file_count - F.size(lower_bounds))
    )
    file_count = month_bounds_df.agg(count_total(F.size(lower_bounds))).first()[0]
    with_month_df = trips.withColumn(PICKUP_MONTH, month_label(pickup_date()))
    indexed_df = lookup_join(
        with_month_df, month_bounds_df, [PICKUP_MONTH], nulls_match=True, stored=True
    )
    indexed_df = indexed_df.filter(lower_bounds[0] <= sort_key).withColumn(
        "_place", F.lit(0)
    )
    for bit in reversed(range(file_count.bit_length())):
        candidate = file_index + 2**bit
        next_index = F.when(
            F.get(lower_bounds, candidate) <= sort_key, candidate
        ).otherwise(file_index)
        indexed_df = indexed_df.withColumn("_place", next_index)
    file_no = (F.col("_files_before") + file_index).cast("int").alias("_file_no")
    assigned_df = indexed_df.select(*map(quoted, with_month_df.columns), file_no)
    return assigned_df.repartitionById(max(file_count, 1), F.col("_file_no")).drop(
        "_file_no"
    )


def _compute_count_and_checksum(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of the rows."""
    return rows.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*map(quoted, rows.columns)))
    ).first()
