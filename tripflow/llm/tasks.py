"""Helpers for running Python functions in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow import files
from tripflow.schemas import unique_column_name
from tripflow.scratch import new_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def annotate(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``func`` takes one Arrow array per input column and returns one tuple per row. Only the input
    columns are serialized to the Python workers.
    """
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(output_schema))

    def compute_annotations(*arrays: pa.Array) -> pa.Array:
        results = pa.array(list(func(*arrays)), arrow_type)
        _release_arrow_memory()
        return results

    # Mark the UDF nondeterministic so a filter on its result doesn't make Spark evaluate it twice.
    udf = F.arrow_udf(compute_annotations, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, udf(*input_cols))
        .withColumns({name: F.col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Transform each partition's batches with ``func``, which yields dicts of column arrays."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_arrow_memory()

    return df.mapInArrow(map_partition, schema)


def to_object_array(array: pa.Array) -> np.ndarray:
    """Convert strings or bytes to Python objects, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False)


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``chunk_bytes`` plus one text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // chunk_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def rebatch_by_key(
    batches: Batches,
    key: str,
    weight_func: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Batches:
    """Rebatch rows sorted by ``key`` to a target weight of ``limit``, never splitting a key.

    A batch exceeds the limit by at most one key's rows, which the caller must keep bounded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        group_ends = np.flatnonzero(keys[1:] != keys[:-1])
        batch_ids = (
            np.cumsum(weight_func(combined), dtype=np.int64)[group_ends] // limit
        )
        start = 0
        for end in (group_ends[np.diff(batch_ids, prepend=0) > 0] + 1).tolist():
            yield combined[start:end]
            start = end
        pending = [combined[start:]]
    yield from pending


@contextmanager
def early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files when it ends, unless the session already configures cleanup.

    By default, shuffle files remain until JVM garbage collection, so a sequence of jobs needs
    enough disk space for all of its shuffles at once.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if no limit is configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir() and spark.sparkContext not in _contexts_with_package:
        archive_path = files.qualify_path(
            spark, f"{new_folder(spark, package_dir.name)}.zip"
        )
        files.write_bytes(spark, archive_path, _zip_package(package_dir))
        spark.sparkContext.addPyFile(archive_path)
        _contexts_with_package.add(spark.sparkContext)


def _release_arrow_memory() -> None:
    """Release unused Arrow memory so reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
