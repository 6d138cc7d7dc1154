"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tripflow import files
from tripflow.errors import PipelineError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "own_stashes"
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's shared folder for intermediate results.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise PipelineError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tripflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregated DataFrame to avoid recomputing it in plans that reuse it."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so downstream reads can use column pruning."""
    folder = new_folder(df.sparkSession, "stash")
    _materialized_folders.get([]).append((df.sparkSession, folder))
    return _write_and_read_back(df, folder)


@contextmanager
def stashed(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit. Use the result only in the block."""
    folder = new_folder(df.sparkSession, "stash")
    try:
        yield _write_and_read_back(df, folder)
    finally:
        _delete_materialized_folder(df.sparkSession, folder)


@contextmanager
def temporary_stashes() -> Iterator[None]:
    """On exit, delete only the folders that :func:`materialize` created inside this block.

    It also works as a decorator, for a job that writes all of its results before returning.
    """
    created_folders: list[tuple[SparkSession, str]] = []
    token = _materialized_folders.set(created_folders)
    try:
        yield
    finally:
        _materialized_folders.reset(token)
        for spark, folder in created_folders:
            _delete_materialized_folder(spark, folder)


def leaves_only_its_result[**P](
    operator: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Wrap an operator to checkpoint its result, then delete its much larger intermediate files."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with temporary_stashes():
            return checkpoint(operator(*args, **kwargs))

    return wrapper


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _delete_materialized_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = files.locate(spark, folder)
    filesystem.delete(path, True)
