"""Skew-tolerant joins between a large table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tripflow.schemas import unique_column_name, quoted
from tripflow.scratch import checkpoint

BROADCAST_SETTING = "spark.tripflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

TASK_ROWS_SETTING = "spark.tripflow.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# A key is hot if it accounts for this fraction of a sample, so at most 200 keys can be hot.
HOT_KEY_FRACTION = 0.005
SAMPLE_FRACTION = 0.01
MAX_SALTS = 4096

# A stream cannot be sampled in advance, so every key is salted with a small number of salts.
STREAM_SALTS = 16

_ROW_OVERHEAD_BYTES = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    stored: bool = False,
    measured_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per join key, avoiding partition skew.

    If the lookup's estimated size is below the session's broadcast threshold, it is broadcast
    and ``rows`` is not shuffled. Otherwise both sides are shuffled, with hot keys salted.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is checkpointed
    to avoid recomputation; set ``stored`` to skip this if it is cheap to re-read. Pass
    ``measured_bytes`` if its :func:`estimate_total_bytes` result is already known.
    """
    lookup = lookup if stored else checkpoint(lookup)
    if measured_bytes is None:
        measured_bytes = lookup.agg(estimate_total_bytes(lookup)).first()[0]
    if measured_bytes < broadcast_bytes(lookup):
        return _join(rows, F.broadcast(lookup), keys, how, nulls_match)
    return salted_join(rows, lookup, keys, how, nulls_match=nulls_match)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run the salted shuffle path of :func:`lookup_join`, for a lookup that grows with the input.

    Hot keys are detected by sampling ``rows``, so it should be cheap to read twice.
    """
    salt_col = unique_column_name(rows, "salt")
    rows, lookup = _salt_hot_keys(rows, lookup, keys, salt_col)
    return _join(rows, lookup, [*keys, salt_col], how, nulls_match).drop(salt_col)


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the DataFrame's in-memory size when broadcast."""
    size_exprs = (
        _build_value_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return F.expr(
        f"coalesce(sum({' + '.join([str(_ROW_OVERHEAD_BYTES), *size_exprs])}), 0)"
    )


def broadcast_bytes(df: DataFrame) -> int:
    """Return the size, per :func:`estimate_total_bytes`, below which the session broadcasts a lookup."""
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(df: DataFrame) -> int:
    """Return the session's target number of full rows for a task to hold in memory."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    key_aliases = {key: unique_column_name(rows, f"lookup_{key}") for key in keys}
    equality_op = "<=>" if nulls_match else "="
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _build_value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _build_value_size_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        return f"8 + coalesce(octet_length(CAST({value_sql} AS STRING)), 0)"
    return "8"


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key and replicate its lookup row for every salt value.

    The salt is derived from the input partition ID. Unlike a row hash, it can separate exact
    duplicates, and unlike a random number, it is deterministic across task retries.
    """
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))
    if rows.isStreaming:
        is_hot = F.lit(True)
        num_salts = min(get_shuffle_partitions(rows), STREAM_SALTS)
    else:
        sample_df = rows.select(key_hash.alias("key_hash")).sample(
            SAMPLE_FRACTION, seed=0
        )
        is_hot = key_hash.isin(
            sample_df.freqItems(["key_hash"], HOT_KEY_FRACTION).first()[0]
        )
        num_salts = min(get_shuffle_partitions(rows), MAX_SALTS)
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return rows.withColumn(salt_col, row_salt), lookup.withColumn(salt_col, lookup_salt)
