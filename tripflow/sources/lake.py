"""Bronze, silver and gold data lake datasets, partitioned by source month."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow import files, schemas
from tripflow.errors import VerificationError
from tripflow.operators.months import filter_by_months, count_rows_by_month
from tripflow.schemas import DATE, MONTH, Types, to_ddl, quoted
from tripflow.session import default_setting, lasting_defaults
from tripflow.sources.frames import conform_and_union, create_arrow_dataframe

# Full and lean gold datasets use separate paths, so a lean file is never merged as a full one.
DATASET_SCHEMAS = {
    "bronze/trips": schemas.RAW_TRIP,
    "bronze/typed_csv_trips": schemas.CSV_TRIP,
    "silver/trips": {**schemas.RAW_TRIP, **schemas.DURATION},
    "silver/csv_trips": {**schemas.CSV_TRIP, **schemas.DURATION},
    "silver/complete_trips": schemas.RAW_TRIP,
    "gold/daily_metrics": {MONTH: "string", **schemas.DAILY},
    "gold/daily_summaries": {MONTH: "string", **schemas.DAILY_SUMMARY},
    "gold/clean_summaries": {MONTH: "string", **schemas.DAILY_SUMMARY},
    "gold/lean_revenue": {MONTH: "string", **schemas.LEAN_DAILY},
    "gold/complete_revenue": {MONTH: "string", **schemas.LEAN_DAILY},
    "gold/trip_sketches": {MONTH: "string", "row_count": "bigint", "sketch": "binary"},
    "quarantine/trips": {**schemas.RAW_TRIP, "reason": "string"},
    "quarantine/csv_lines": schemas.MALFORMED_LINE,
    "quarantine/export_lines": schemas.MALFORMED_LINE,
}

# A write task buffers at most one encoded row group per open file.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 32 * 2**20

# Maximum on-disk bytes scanned per write task, which bounds how much it may have to sort.
TASK_INPUT_BYTES = 32 * 2**20


def read_or_empty(spark: SparkSession, path: str, schema: Types) -> DataFrame:
    """Read Parquet in schema column order, or return an empty DataFrame if the path is missing."""
    if not files.exists(spark, path):
        return create_arrow_dataframe(spark, [], schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Concurrent writers keep one file open per partition. By default, Spark would first sort all of
    a task's rows, which takes about ten times their on-disk size in memory. Only tasks that reach
    ``MAX_OPEN_FILES`` partitions fall back to sorting their remaining rows. To keep that sort
    small, input splits are capped at ``TASK_INPUT_BYTES`` unless the session sets its own size.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer = writer.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        *partition_cols
    )
    spark = df.sparkSession
    with (
        default_setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
        ),
        default_setting(spark, "spark.sql.files.maxPartitionBytes", TASK_INPUT_BYTES),
    ):
        writer.parquet(path)


def overwrite_folder(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite an entire Parquet folder with ``df`` and return the data read back from it."""
    output_df = df.hint("rebalance", *partition_cols) if partition_cols else df
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    with lasting_defaults(df.sparkSession):
        writer.partitionBy(*partition_cols).parquet(path)
    return read_or_empty(df.sparkSession, path, dict(df.dtypes))


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the months they belong to."""

    rows: int
    months: list[str]


@dataclass(frozen=True)
class MonthlyDataset:
    """A Parquet dataset whose month partitions are overwritten in full, making reruns idempotent."""

    spark: SparkSession
    path: str
    types: Types

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the dataset, optionally filtered to the given months."""
        df = read_or_empty(self.spark, self.path, self.types)
        return df if months is None else filter_by_months(df, months)

    def month_folder(self, month: str) -> str:
        """Return the partition path for a month."""
        return f"{self.path}/{MONTH}={month}"

    def write(self, df: DataFrame, covering: Iterable[str] = ()) -> WriteResult:
        """Overwrite the month partitions present in ``df``.

        ``covering`` lists months to overwrite even if ``df`` has no rows for them. Such
        partitions are truncated, since a dynamic overwrite alone would leave stale rows behind.
        """
        observation = Observation()
        output_df = self._stored_columns(df)
        if DATE in self.types:
            # A month of daily rows is small, so write one date-sorted file instead of one per task.
            output_df = output_df.hint("rebalance", MONTH).sortWithinPartitions(
                MONTH, DATE
            )
        observed_df = output_df.observe(
            observation, F.count("*").alias("rows"), F.collect_set(MONTH).alias(MONTH)
        )
        overwrite_partitions(observed_df, self.path, MONTH)
        result = WriteResult(observation.get["rows"], sorted(observation.get[MONTH]))
        for folder in map(self.month_folder, set(covering) - set(result.months)):
            if files.exists(self.spark, folder):
                output_df.drop(MONTH).limit(0).write.mode("overwrite").parquet(folder)
        return result

    def publish(self, df: DataFrame, covering: Iterable[str] = ()) -> WriteResult:
        """Write ``df``, then read the written months back and raise if the row count differs."""
        result = self.write(df, covering)
        actual_count = self.read(result.months).count()
        if actual_count != result.rows:
            raise VerificationError(
                f"{self.path}: wrote {result.rows} rows but read {actual_count}"
            )
        return result

    def row_counts(self, months: Iterable[str] | None = None) -> dict[str, int]:
        """Return the row count per month, reading only Parquet footers."""
        return count_rows_by_month(self.read(months))

    def verify(self, expected_counts: dict[str, int]) -> None:
        """Raise ``VerificationError`` unless each month has the expected row count."""
        actual_counts = self.row_counts(expected_counts)
        mismatched_months = sorted(
            month
            for month, count in expected_counts.items()
            if actual_counts.get(month, 0) != count
        )
        if mismatched_months:
            raise VerificationError(
                f"{self.path}: row counts differ for {', '.join(mismatched_months)}"
            )

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(quoted, self.types))


class SchemaOnReadDataset(MonthlyDataset):
    """A dataset that preserves each month's source schema and applies the declared one on read."""

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        return conform_and_union(self.spark, self.as_delivered(months), self.types)

    def as_delivered(self, months: Iterable[str] | None = None) -> list[DataFrame]:
        """Return one DataFrame per distinct schema, optionally filtered to the given months."""
        partition_dirs = files.children(self.spark, self.path, f"{MONTH}=*")
        existing_months = {folder.partition("=")[2] for folder in partition_dirs}
        months_by_schema = defaultdict(list)
        for month in sorted(
            existing_months if months is None else existing_months & set(months)
        ):
            months_by_schema[
                files.read_parquet_schema(self.spark, self.month_folder(month))
            ].append(month)
        months_by_schema.pop(None, None)
        reader = self.spark.read.option("basePath", self.path)
        return [
            filter_by_months(reader.parquet(*map(self.month_folder, group)), group)
            for group in months_by_schema.values()
        ]

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class Lake:
    """The datasets under one folder; ``lake["silver/trips"]`` is one of them."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> MonthlyDataset:
        dataset_cls = SchemaOnReadDataset if name == "bronze/trips" else MonthlyDataset
        return dataset_cls(self.spark, self.path(name), DATASET_SCHEMAS[name])

    def path(self, name: str) -> str:
        """Return the path of a dataset, whether or not it is partitioned by month."""
        return f"{self.folder}/{name}"
