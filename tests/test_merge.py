"""Tests for SQL merge and prune semantics. Rows are written ``key:value``, with ``-`` for null."""

import pytest

from tests.builders import create_df
from tests.compare import assert_rows
from tripflow.errors import AmbiguousMergeError, SchemaError
from tripflow.operators import merge

KEY_VALUE_SCHEMA = {"key": "string", "value": "string"}


def rows(text):
    return [
        tuple(None if field == "-" else field for field in row.split(":"))
        for row in text.split()
    ]


@pytest.mark.parametrize(
    ("target", "source", "merged", "synced"),
    [
        ("a:1 b:2", "b:9 c:3", "a:1 b:9 c:3", "b:9 c:3"),
        ("a:1", "a:-", "a:-", "a:-"),
        ("a:1 -:2", "", "a:1 -:2", ""),
        ("a:1 -:2", "b:3", "a:1 -:2 b:3", "-:2 b:3"),
        ("a:1 -:2", "-:5", "a:1 -:2 -:5", "a:1 -:2 -:5"),
        ("a:1 a:2", "a:9", "a:9 a:9", "a:9 a:9"),
        ("a:1", "b:2 b:3", "a:1 b:2 b:3", "b:2 b:3"),
        ("", "a:1", "a:1", "a:1"),
    ],
)
def test_merge_and_prune(spark, target, source, merged, synced):
    target = create_df(spark, rows(target), KEY_VALUE_SCHEMA)
    source = create_df(spark, rows(source), KEY_VALUE_SCHEMA)
    upserted_df = merge.upsert(target, source, ["key"]).drop("action")
    assert_rows(upserted_df, rows(merged))
    assert_rows(merge.prune(upserted_df, source, "key"), rows(synced))
    assert_rows(merge.sync(target, source, "key").drop("action"), rows(synced))


def test_upsert_rejects_multiple_source_rows_matching_one_target_row(spark):
    target_df = create_df(spark, rows("a:1"), KEY_VALUE_SCHEMA)
    source_df = create_df(spark, rows("a:2 a:2"), KEY_VALUE_SCHEMA)
    with pytest.raises(AmbiguousMergeError, match="'key': 'a'"):
        merge.upsert(target_df, source_df, ["key"])


def test_upsert_rejects_source_with_missing_columns(spark):
    target_df = create_df(spark, rows("a:1"), KEY_VALUE_SCHEMA)
    with pytest.raises(SchemaError, match="lacks value"):
        merge.upsert(target_df, target_df.drop("value"), ["key"])
