"""Merge a backlog of loads in one batch, with the same result as merging them sequentially."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import lookup_join
from tripflow.schemas import DATE, FLEET, FLEET_DAY, LOAD, MEASURES
from tripflow.scratch import checkpoint, materialize


def resolve_load_statuses(table: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each load's ``status``, ``applied`` or ``refused``, when merged in order per fleet.

    A load is rejected if it has duplicate rows for a date that already exists for its fleet,
    which depends on which earlier loads were applied. Only dates duplicated within some load can
    conflict, so each load is filtered to those dates, and most loads have none.
    """
    load_dates = materialize(
        loads.groupBy(*LOAD, DATE).agg((F.count(DATE) > 1).alias("repeated"))
    )
    # Dates already in the table get a null load number, which sorts first.
    all_dates = load_dates.unionByName(
        table.select(*FLEET_DAY), allowMissingColumns=True
    )
    duplicate_dates = load_dates.filter("repeated").select(*FLEET_DAY).distinct()
    epoch_day = F.unix_date(DATE)
    conflict_candidates = (
        lookup_join(all_dates, duplicate_dates, FLEET_DAY, "left_semi")
        .groupBy(*LOAD)
        .agg(
            F.collect_set(epoch_day),
            F.collect_set(F.when(F.col("repeated"), epoch_day)),
        )
        .toDF(*LOAD, "days", "repeated_days")
    )
    rejected = _find_rejected_loads(conflict_candidates).withColumn(
        "status", F.lit("refused")
    )
    statuses = load_dates.select(*LOAD).distinct().join(rejected, [*LOAD], "left")
    return checkpoint(statuses.fillna({"status": "applied"}))


def apply_loads(table: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the table after upserting loads that :func:`resolve_load_statuses` marked applied.

    All loads are merged at once, respecting load order. Rows for a new date are inserted from the
    first load containing it. Each row takes its measures from the last load containing its date,
    which is recorded in ``last_load_no``.
    """
    load_no = F.col("last_load_no")
    update_columns = ("last_load_no", *MEASURES)
    incoming = loads.withColumnRenamed("load_no", "last_load_no").withColumn(
        "offered", F.lit(True)
    )
    existing_dates = (
        table.select(*FLEET_DAY).distinct().withColumn("in_table", F.lit(True))
    )
    updates_by_date = materialize(
        incoming.filter(F.col(DATE).isNotNull())
        .groupBy(*FLEET_DAY)
        .agg(
            F.min(load_no).alias("first_load_no"),
            F.max(F.struct(*update_columns)).alias("last"),
        )
        .join(existing_dates, [*FLEET_DAY], "left")
    )
    is_existing = F.col("offered").isNull()
    is_insert = F.col("in_table").isNull() & (load_no == F.col("first_load_no"))
    needs_update = F.col("last").isNotNull() & (
        is_existing | (F.col("last.last_load_no") > load_no)
    )
    combined = table.unionByName(incoming, allowMissingColumns=True)
    return (
        lookup_join(combined, updates_by_date, FLEET_DAY, "left", stored=True)
        .filter(is_existing | is_insert | F.col(DATE).isNull())
        .withColumns(
            {
                c: F.when(needs_update, F.col(f"last.{c}")).otherwise(F.col(c))
                for c in update_columns
            }
        )
        .select(*table.columns)
    )


def _find_rejected_loads(candidates: DataFrame) -> DataFrame:
    """Scan each fleet's loads in order and return those with duplicate rows for an existing date.

    Only the current fleet's dates are kept as state, so its size is bounded by the date range.
    """

    def filter_rejected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_fleet, existing_dates = None, set()
        for batch in batches:
            rejected_mask = []
            for fleet, _, dates, duplicate_dates in zip(
                *(c.to_pylist() for c in batch.columns)
            ):
                if fleet != current_fleet:
                    current_fleet, existing_dates = fleet, set()
                rejected_mask.append(not existing_dates.isdisjoint(duplicate_dates))
                if not rejected_mask[-1]:
                    existing_dates.update(dates)
            yield batch.select(LOAD).filter(pa.array(rejected_mask, pa.bool_()))

    sorted_candidates = candidates.repartition(FLEET).sortWithinPartitions(*LOAD)
    return sorted_candidates.mapInArrow(
        filter_rejected, "fleet_id bigint, load_no bigint"
    )
