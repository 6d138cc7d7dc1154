"""Streaming ingestion of CSV files into typed bronze, and of raw trips into silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripflow.functions.numeric import amount_total
from tripflow.functions.trips import pickup_date, trip_fingerprint
from tripflow.operators import csv_lines
from tripflow.operators.casting import without_nan
from tripflow.operators.cleaning import TRIP_IDENTITY, filter_positive, with_duration
from tripflow.operators.joins import lookup_join
from tripflow.schemas import CSV_TRIP, DURATION, MALFORMED_LINE, MONTH, TRIP
from tripflow.scratch import materialize, temporary_stashes
from tripflow.sources.csv_files import open_batch, parse_files
from tripflow.sources.lake import Lake
from tripflow.streaming.sinks import BatchTable

_HASH = "trip_hash"
_DAY = "pickup_day_no"
_WEEK = "pickup_week_no"
_INDEX_SCHEMA = {_HASH: "bigint", _DAY: "int", _WEEK: "bigint"}
_LEDGER_SCHEMA = {
    "file_name": "string",
    MONTH: "string",
    "loaded_rows": "bigint",
    "rejected_rows": "bigint",
    "total_revenue": "double",
}


class CsvIngest:
    """Parses CSV files into bronze, quarantines malformed lines and logs each file in a ledger."""

    def __init__(self, lake: Lake):
        spark = lake.spark
        self.bronze = BatchTable(
            spark, lake.path("bronze/streamed_trips"), CSV_TRIP, (MONTH,)
        )
        self.quarantine = BatchTable(
            spark, lake.path("quarantine/streamed_lines"), MALFORMED_LINE
        )
        self._entries = BatchTable(
            spark, lake.path("ledger/streamed_files"), _LEDGER_SCHEMA
        )

    def __call__(self, lines: DataFrame) -> DataStreamWriter:
        """Build the writer for lines from :func:`~tripflow.streaming.landing.read_csv_stream`."""
        return lines.writeStream.foreachBatch(self.process)

    @temporary_stashes()
    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Ingest one batch. The ledger is written last, so any file it lists is fully stored."""
        parsed = parse_files(open_batch(lines))
        self.bronze.append(csv_lines.well_formed(parsed.lines), batch_id)
        self.quarantine.append(csv_lines.malformed(parsed.lines), batch_id)
        is_valid = F.col("reason").isNull()
        totals = parsed.lines.groupBy("file_name", MONTH).agg(
            F.count_if(is_valid).alias("loaded_rows"),
            F.count("reason").alias("rejected_rows"),
            amount_total(F.when(is_valid, F.col("total_amount"))).alias(
                "total_revenue"
            ),
        )
        entries = parsed.files.join(totals, ["file_name", MONTH], "left").fillna(0)
        self._entries.append(entries, batch_id)

    def ledger(self) -> DataFrame:
        """Return one row per ingested file, even if its parts arrived in several batches."""
        by_file = self._entries.read().groupBy("file_name", MONTH)
        return by_file.agg(
            F.sum("loaded_rows").alias("loaded_rows"),
            F.sum("rejected_rows").alias("rejected_rows"),
            amount_total("total_revenue").alias("total_revenue"),
        )


class SilverIngest:
    """Appends clean trips to silver, deduplicating within and across batches.

    Duplicates can arrive arbitrarily late, so no watermark could evict deduplication state, which
    would grow as large as silver. Batches are deduplicated against silver itself instead. It is
    partitioned by pickup week and sorted by day, with a fingerprint per trip. A batch reads only
    the fingerprints for its own days, and full records only for days with a matching fingerprint.
    """

    def __init__(self, lake: Lake):
        types = {**TRIP, **DURATION, **_INDEX_SCHEMA}
        self._table = BatchTable(
            lake.spark, lake.path("silver/streamed_trips"), types, (_WEEK,)
        )

    def __call__(self, trips: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of raw trips."""
        return trips.writeStream.foreachBatch(self.process)

    @temporary_stashes()
    def process(self, trips: DataFrame, batch_id: int) -> None:
        """Append a batch's clean trips, skipping those already written by earlier batches."""
        valid = materialize(
            _with_index_columns(without_nan(filter_positive(trips).select(*TRIP)))
        )
        matches = materialize(self.known_fingerprints(valid, batch_id))
        candidates = self._on_days_of(matches, batch_id)
        candidates = lookup_join(
            candidates, matches.select(_HASH), [_HASH], "left_semi", stored=True
        )
        new_trips = (
            valid.select(*TRIP, F.lit(False).alias("known"))
            .union(candidates.select(*TRIP, F.lit(True)))
            .groupBy(*TRIP_IDENTITY)
            .agg(F.max("known").alias("known"))
            .filter(~F.col("known"))
        )
        by_week = _with_index_columns(with_duration(new_trips)).hint("rebalance", _WEEK)
        self._table.append(by_week, batch_id, sorted_by=[_DAY])

    def known_fingerprints(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the day and fingerprint of stored trips that may have duplicates in the batch."""
        existing = self._on_days_of(batch_df, batch_id).select(_DAY, _HASH)
        return lookup_join(
            existing, batch_df.select(_HASH).distinct(), [_HASH], "left_semi"
        )

    def silver(self) -> DataFrame:
        """Return all clean trips ingested so far."""
        return self._table.read().drop(*_INDEX_SCHEMA)

    def _on_days_of(self, df: DataFrame, batch_id: int) -> DataFrame:
        days = [day for (day,) in df.select(_DAY).distinct().collect()]
        existing = self._table.partitions_before(batch_id, (day // 7 for day in days))
        return existing.filter(F.col(_DAY).isin(days))


def _with_index_columns(trips: DataFrame) -> DataFrame:
    """Add the fingerprint, day and week columns. Null pickup times map to day 0."""
    day = F.coalesce(F.unix_date(pickup_date()), F.lit(0))
    return trips.withColumns(
        {_HASH: trip_fingerprint(), _DAY: day, _WEEK: F.floor(day / 7)}
    )
