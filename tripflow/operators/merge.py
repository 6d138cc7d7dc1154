"""SQL ``MERGE`` and ``DELETE ... NOT IN`` implemented as DataFrame transformations.

SQL semantics apply throughout. Null keys never match. Duplicate target rows are all updated and
duplicate new keys are all inserted, but multiple source rows matching a target row raise an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.errors import AmbiguousMergeError
from tripflow.operators.casting import require_columns
from tripflow.operators.joins import lookup_join, estimate_total_bytes
from tripflow.schemas import quoted
from tripflow.scratch import materialize


def find_ambiguous_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that would fail a merge: duplicated in the source and present in the target."""
    duplicate_keys_df = (
        source.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    return duplicate_keys_df.join(target.select(*keys).distinct(), [*keys])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the source into the target and add each row's ``action``: updated, inserted or kept.

    Matched rows are overwritten with all source values, including nulls.
    """
    return _merge(target, source, keys)[0]


def prune(
    target: DataFrame, source: DataFrame, key: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the target after ``DELETE WHERE key NOT IN (SELECT key FROM source)``.

    ``NOT IN`` uses three-valued logic: a null key in the source deletes nothing, a null key in
    the target is retained, and an empty source deletes everything. With ``scope``, the delete
    runs separately for each scope present in the source, and other scopes are unchanged.
    """
    keys = [*scope, key]
    is_unmatched = F.col("_listed").isNull()
    source_keys_df = source.select(*keys).distinct().withColumn("_listed", F.lit(True))
    flagged_df = lookup_join(target, source_keys_df, keys, "left")
    if scope:
        return _delete_unmatched_by_scope(
            flagged_df, is_unmatched, key, source, scope
        ).drop("_listed")
    return _delete_unmatched(
        flagged_df, is_unmatched, key, source.agg(_all_keys_not_null(key)).first()[0]
    ).drop("_listed")


def sync(
    target: DataFrame, source: DataFrame, key: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`upsert` and then :func:`prune`, sharing a single join on the merge keys."""
    merged_df, keys_not_null = _merge(target, source, [*scope, key])
    if scope:
        return _delete_unmatched_by_scope(
            merged_df, F.col("action") == "kept", key, source, scope
        )
    return _delete_unmatched(merged_df, F.col("action") == "kept", key, keys_not_null)


def _merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, bool | None]:
    """Return the merged rows and whether the source has no nulls in ``keys[-1]`` (``None`` if empty)."""
    require_columns(source, target.columns, "the merge source")
    value_cols = [name for name in target.columns if name not in keys]
    is_source = F.col("_offered")
    is_matched = F.col("_matched").eqNullSafe(True)
    combined_df = target.withColumn("_offered", F.lit(False)).union(
        source.select(*target.columns, F.lit(True))
    )

    # A matched key that passes the ambiguity check has one source row, so max() returns its values.
    can_match = F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    source_by_key_df = combined_df.groupBy(*keys).agg(
        F.count_if(is_source).alias("_offers"),
        F.some(~is_source & can_match).alias("_matched"),
        *(
            F.max(F.when(is_source, F.col(name))).alias(f"_new_{name}")
            for name in value_cols
        ),
    )
    source_by_key_df = materialize(source_by_key_df.filter(F.col("_offers") > 0))
    min_ambiguous_key = F.min(
        F.when(is_matched & (F.col("_offers") > 1), F.struct(*keys))
    )
    ambiguous_key, size_bytes, keys_not_null = source_by_key_df.agg(
        min_ambiguous_key,
        estimate_total_bytes(source_by_key_df),
        _all_keys_not_null(keys[-1]),
    ).first()
    if ambiguous_key:
        raise AmbiguousMergeError(
            f"several source rows match the target row {ambiguous_key.asDict()}"
        )

    update_exprs = {
        name: F.when(is_matched, F.col(f"_new_{name}")).otherwise(F.col(name))
        for name in value_cols
    }
    action = (
        F.when(is_source, "inserted")
        .when(is_matched, "updated")
        .otherwise("kept")
        .alias("action")
    )
    joined_df = lookup_join(
        combined_df,
        source_by_key_df,
        keys,
        "left",
        stored=True,
        measured_bytes=size_bytes,
    )
    merged_df = joined_df.filter(~(is_source & is_matched)).withColumns(update_exprs)
    return merged_df.select(*target.columns, action), keys_not_null


def _all_keys_not_null(key: str) -> Column:
    return F.every(F.col(key).isNotNull()).alias("_all_keyed")


def _delete_unmatched(
    df: DataFrame, is_unmatched: Column, key: str, keys_not_null: bool | None
) -> DataFrame:
    if keys_not_null is None:
        return df.limit(0)
    return df.filter(~(is_unmatched & F.col(key).isNotNull())) if keys_not_null else df


def _delete_unmatched_by_scope(
    df: DataFrame,
    is_unmatched: Column,
    key: str,
    source: DataFrame,
    scope: Sequence[str],
) -> DataFrame:
    flagged_df = lookup_join(
        df, source.groupBy(*scope).agg(_all_keys_not_null(key)), scope, "left"
    )
    should_delete = (
        is_unmatched & F.col(key).isNotNull() & F.col("_all_keyed").eqNullSafe(True)
    )
    return flagged_df.filter(~should_delete).drop("_all_keyed")
