"""Document keys and helpers for joining results back to their source rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import unique_column_name

DOCUMENT_KEY_COLUMNS = ["doc", "variant"]

_MAX_ID = 2**63 - 1


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 in ``column`` so Python can decode it, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> dict[str, Column]:
    """Return non-null expressions for ``DOCUMENT_KEY_COLUMNS``, which sort in corpus order."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return {"doc": doc_id, "variant": F.xxhash64(text_bytes())}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    join: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Left-join the non-key columns of ``lookup`` onto ``df``, with nulls for unmatched rows.

    ``keys`` maps each join key in ``lookup`` to the expression that computes it from ``df``. The
    keys get temporary names so they cannot collide with any column of ``df``.
    """
    temp_names = {name: unique_column_name(df, name) for name in keys}
    keyed = df.withColumns({temp_names[name]: expr for name, expr in keys.items()})
    keyed = keyed.drop(*(name for name in lookup.columns if name not in keys))
    joined = join(
        keyed, lookup.withColumnsRenamed(temp_names), list(temp_names.values()), "left"
    )
    return joined.drop(*temp_names.values())
