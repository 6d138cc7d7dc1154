"""Read landing directories as streams and run jobs over the available files."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tripflow.operators.months import filter_by_months, get_source_months
from tripflow.schemas import Types, to_ddl
from tripflow.sources import csv_files

Job = Callable[[DataFrame], DataStreamWriter]


def read_parquet_stream(
    spark: SparkSession, path: str, types: Types, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the declared schema."""
    return _stream_reader(spark, files_per_batch).schema(to_ddl(types)).parquet(path)


def read_csv_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the CSV files under ``path``. Files are never split across batches."""
    return csv_files.with_file_metadata(
        _stream_reader(spark, files_per_batch).text(path, lineSep="\n")
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume a job from its checkpoint, process all available data and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_table(
    batches: Iterable[DataFrame],
    job: Job,
    path: str,
    session: SparkSession | None = None,
) -> None:
    """Replay historical data through a streaming job, as in an initial backfill.

    Each batch is written as Parquet files under ``path``. The job processes it and stops, then
    resumes from its checkpoint for the next one. It runs in ``session`` if one is given.
    """
    for batch_df in batches:
        batch_df.write.mode("append").parquet(f"{path}/landing")
        spark = session or batch_df.sparkSession
        stream = read_parquet_stream(spark, f"{path}/landing", dict(batch_df.dtypes))
        run_available_now(job(stream), f"{path}/checkpoint")


def replay_csv(batches: Iterable[DataFrame], job: Job, path: str) -> None:
    """Replay DataFrames of numbered lines as CSV files. See :func:`replay_table`."""
    for index, lines in enumerate(batches):
        csv_files.write_files(lines, f"{path}/landing/delivery-{index}")
        run_available_now(
            job(read_csv_stream(lines.sparkSession, f"{path}/landing")),
            f"{path}/checkpoint",
        )


def split_by_month(df: DataFrame, max_batches: int = 3) -> list[DataFrame]:
    """Split rows into up to ``max_batches`` batches of consecutive source months, oldest first."""
    months = get_source_months(df)
    size = -(-len(months) // max_batches) or 1
    return [
        filter_by_months(df, months[i : i + size]) for i in range(0, len(months), size)
    ]


def split_by_load(loads: DataFrame, max_batches: int = 3) -> list[DataFrame]:
    """Split rows into up to ``max_batches`` batches of consecutive load numbers, oldest first."""
    first, last = loads.agg(F.min("load_no"), F.max("load_no")).first()
    if first is None:
        return []
    starts = sorted(
        {first + (last - first + 1) * i // max_batches for i in range(max_batches)}
    )
    ends = [start - 1 for start in starts[1:]] + [last]
    return [
        loads.filter(F.col("load_no").between(*bounds)) for bounds in zip(starts, ends)
    ]


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
