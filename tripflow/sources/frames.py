"""Helpers for creating small DataFrames and unioning DataFrames with different schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.operators.casting import conform_to_schema
from tripflow.schemas import Types, to_ddl


def create_arrow_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: Types
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def conform_and_union(
    spark: SparkSession,
    dfs: Iterable[DataFrame],
    schema: Types,
    strict_times: bool = True,
) -> DataFrame:
    """Conform ``dfs`` to the schema and union them. Return an empty DataFrame if there are none."""
    conformed_dfs = [conform_to_schema(df, schema, strict_times) for df in dfs]
    return (
        reduce(DataFrame.union, conformed_dfs)
        if conformed_dfs
        else create_arrow_dataframe(spark, [], schema)
    )
