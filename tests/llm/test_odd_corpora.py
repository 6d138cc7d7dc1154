"""Edge-case tests for all operators and pipeline stages: unusual rows, columns and empty input."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import create_df
from tests.llm.corpora import DOCUMENT_SCHEMA, create_documents_df, generate_prose
from tripflow.llm.byte_dedup import remove_repeated_bytes
from tripflow.llm.decontamination import find_leaks
from tripflow.llm.licenses import scan_licenses
from tripflow.llm.pii import replace_personal_data
from tripflow.llm.quality_rules import apply_quality_rules
from tripflow.llm.simhash import near_duplicate_groups
from tripflow.llm.substring_dedup import remove_repeated_words
from tripflow.llm.toxicity import score_toxicity

# The insult, email address and benchmark question are synthetic test data.
BENCHMARK_QUESTION = (
    "How many of the eleven ferries that cross the northern strait also run in winter?"
)
TEXT_PREFIX = generate_prose(random.Random(1), 36)
TEXT_SUFFIX = (
    f"{TEXT_PREFIX}\nYou stupid idiot.\nMail a@example.org.\n{BENCHMARK_QUESTION}\n"
)
TEXT_SUFFIX += "Released under the MIT License."
LONG_TEXT = "\n".join(
    [
        TEXT_PREFIX,
        generate_prose(random.Random(2), 150_000),
        "x" * 20_000 + ".",
        TEXT_SUFFIX,
    ]
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Twice."),
    (4, "Twice."),
    (4, "Rival."),
    (None, "No id."),
]
EDGE_CASE_ROWS += [(None, None), (9, LONG_TEXT)]

# Each entry holds an operator, a predicate that is true only if it processed the end of
# LONG_TEXT, and a predicate for null or empty text.
OPERATORS = {
    "toxicity": (score_toxicity, "size(hits) = 2", "score < 0.1"),
    "licenses": (scan_licenses, "license = 'MIT'", "license = 'none'"),
    "words": (remove_repeated_words, "n_removed = 36", "text = '' AND n_words = 0"),
    "shuffled words": (
        lambda docs: remove_repeated_words(docs, broadcast_words=-1),
        "n_removed = 36",
        "n_words = 0",
    ),
    "bytes": (
        remove_repeated_bytes,
        "size(spans) = 3",
        "n_bytes = 0 AND size(spans) = 0",
    ),
    "leaks": (
        lambda docs: find_leaks(
            docs,
            create_documents_df(docs.sparkSession, [BENCHMARK_QUESTION]).toDF(
                "item_id", "text"
            ),
        ),
        "contaminated",
        "NOT contaminated",
    ),
    "simhash": (
        near_duplicate_groups,
        "component_id = 9",
        "fingerprint = 0 AND component_id = 1",
    ),
    "quality": (
        apply_quality_rules,
        "n_dup_lines = 3 AND kept",
        "n_words = 0 AND NOT kept",
    ),
    "pii": (
        lambda docs: replace_personal_data(docs, b"key"),
        "size(entities) = 1",
        "size(entities) = 0",
    ),
}
INTERNAL_COLUMN_NAMES = "doc variant _doc start route size count root content _result _salt document a.b".split()
OUTPUT_COLUMN_NAMES = "score hits License findings spans n_words leaks fingerprint kept entities ids offset".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    invalid_utf8_df = spark.sql("SELECT 5L, CAST(X'61FF62C2' AS STRING)")
    conflicting_columns = dict.fromkeys(
        INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES, F.lit("mine")
    )
    return (
        create_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
        .union(invalid_utf8_df)
        .withColumns(conflicting_columns)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_result_for_every_edge_case_row(odd_docs, name):
    operator, long_text_check, empty_text_check = OPERATORS[name]
    result = operator(odd_docs)
    passthrough_checks = [
        f"`{column}` = 'mine'" for column in INTERNAL_COLUMN_NAMES if name != "simhash"
    ]
    rows = result.selectExpr(
        "doc_id", long_text_check, empty_text_check, *passthrough_checks
    ).collect()
    assert Counter(row[0] for row in rows) == Counter(
        [5, *(doc_id for doc_id, _ in EDGE_CASE_ROWS)]
    )
    assert [row[0] for row in rows if row[1]] == [9]
    assert all(row[2] for row in rows if row[0] in (1, 2))
    assert all(all(row[3:]) for row in rows)
    assert len(set(map(str.lower, result.columns))) == len(result.columns)


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("texts", [[], [None]])
def test_operator_handles_empty_or_null_corpus(spark, name, texts):
    assert len(OPERATORS[name][0](create_documents_df(spark, texts)).collect()) == len(
        texts
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("toxicity", [1, 2, 3, 4, 4, 4, 5, None, None]),
        ("simhash_dedup", [1, 4, 4, 5, 9, None]),
        ("decontamination", [1, 2, 3, 4, 4, 4, 5, None, None]),
        ("pii", [1, 2, 3, 4, 4, 4, 5, 9, None, None]),
        ("packing", [1, 2, 3, 4, 4, 4, 5, 9, None, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, tmp_path, name, kept_ids
):
    create_df(spark, [], {"doc_id": "bigint", "toxic": "int"}).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_documents_df(spark, [BENCHMARK_QUESTION]).toDF(
        "item_id", "text"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, odd_docs, str(tmp_path))
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == odd_docs.dtypes
        result = result.filter(
            " AND ".join(f"`{column}` = 'mine'" for column in odd_docs.columns[2:])
        )
    assert Counter(row[0] for row in result.select("doc_id").collect()) == Counter(
        kept_ids
    )
    assert stage(spark, odd_docs.limit(0), str(tmp_path)).isEmpty()
