"""An append-only Parquet sink with exactly-once semantics for streaming batches."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import files
from tripflow.schemas import Types, to_ddl
from tripflow.sources.frames import create_arrow_dataframe
from tripflow.sources.lake import overwrite_partitions, read_or_empty

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID, so a retried batch overwrites its previous attempt."""

    spark: SparkSession
    path: str
    types: Types
    partition_by: tuple[str, ...] = ()

    def append(
        self, df: DataFrame, batch_id: int, sorted_by: Sequence[str] = ()
    ) -> None:
        """Write one batch. Sorting enables data skipping within each file on filtered reads."""
        batch_df = df.selectExpr(*self.types, f"{batch_id}L AS {BATCH_ID}")
        if sorted_by:
            batch_df = batch_df.sortWithinPartitions(
                *self.partition_by, BATCH_ID, *sorted_by
            )
        overwrite_partitions(batch_df, self.path, *self.partition_by, BATCH_ID)

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._stamped().drop(BATCH_ID)

    def before(self, batch_id: int) -> DataFrame:
        """Return rows from batches before ``batch_id``, ignoring prior attempts at that batch."""
        return self._stamped().filter(F.col(BATCH_ID) < batch_id).drop(BATCH_ID)

    def partitions_before(self, batch_id: int, values: Iterable[int]) -> DataFrame:
        """Like :meth:`before`, but list and read only ``values`` of the first partition column."""
        column, values = self.partition_by[0], sorted(set(values))
        existing = set(files.children(self.spark, self.path))
        paths = [
            f"{self.path}/{name}"
            for v in values
            if (name := f"{column}={v}") in existing
        ]
        if not paths:
            return create_arrow_dataframe(self.spark, [], self.types)
        reader = self.spark.read.schema(to_ddl({**self.types, BATCH_ID: "bigint"}))
        df = reader.option("basePath", self.path).parquet(*paths)
        return df.filter(
            F.col(column).isin(values) & (F.col(BATCH_ID) < batch_id)
        ).drop(BATCH_ID)

    def _stamped(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, {**self.types, BATCH_ID: "bigint"})
