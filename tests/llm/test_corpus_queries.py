"""Tests for the predefined corpus queries and the pipeline, using the sample tables."""

import hashlib
import html
import re
import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm.test_exact_dedup import reference_byte_dedup
from tests.llm.test_quality_rules import METRIC_COLUMNS, plain_measures
from tests.llm.test_simhash import plain_fingerprint, reference_component_roots
from tripflow.llm import queries
from tripflow.sources.inputs import input_path


@pytest.fixture(scope="module")
def table(data_dir):
    return lambda name: pd.read_parquet(input_path(data_dir, name))


@pytest.fixture(scope="module")
def docs(table):
    labelled_pdf = (
        table("documents").merge(table("labels"), how="left").sort_values("doc_id")
    )
    benchmark_items = table("benchmark").text.tolist()
    return labelled_pdf.assign(
        has_item=[
            any(item in text for item in benchmark_items) for text in labelled_pdf.text
        ]
    )


@pytest.fixture
def answer(spark, data_dir, docs):
    """Return a function that runs a query and joins its result to the labelled documents."""
    return lambda query: docs.merge(
        query(spark, data_dir).toPandas(), on="doc_id", suffixes=("", "_new")
    )


def test_repeated_words_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{input_path(data_dir, 'documents')}'"
        )
        expected = pa.table(connection.sql(queries.REPEATED_WORDS_SQL))
    assert_rows(queries.repeated_words(spark, data_dir), expected)


def test_repeated_bytes_match_brute_force_reference(spark, data_dir, docs):
    reference_rows = zip(docs.doc_id, reference_byte_dedup(docs.text, 200))
    expected = [
        (doc_id, *counts, hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (kept_bytes, *counts) in reference_rows
    ]
    assert_rows(queries.repeated_bytes(spark, data_dir), expected)


def test_simhash_groups_match_pairwise_reference(spark, data_dir, docs):
    doc_ids = docs.doc_id.tolist()
    fingerprints = list(map(plain_fingerprint, docs.text))
    group_ids = [doc_ids[root] for root in reference_component_roots(fingerprints, 3)]
    assert_rows(
        queries.simhash_groups(spark, data_dir),
        zip(doc_ids, map("{:016x}".format, fingerprints), group_ids),
    )


def test_toxicity_is_accurate_on_held_out_labels(answer):
    result_pdf = answer(queries.toxicity_scores)
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert result_pdf.score.between(0, 1).all()
    held_out_pdf = result_pdf[result_pdf.held_out & result_pdf.toxic.notna()]
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.93


def test_detects_family_of_each_license_notice(answer):
    result_pdf = answer(queries.license_families)
    family_markers = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT L",
        "proprietary": "All rights",
    }
    expected = [
        ",".join(family for family, marker in family_markers.items() if marker in text)
        for text in result_pdf.text
    ]
    assert result_pdf.families.tolist() == expected


def test_detects_all_verbatim_leaks_with_few_extra_matches(answer):
    result_pdf = answer(queries.benchmark_leaks)
    assert result_pdf.contaminated[result_pdf.has_item].all()
    assert 0 < result_pdf.contaminated.sum() <= 1.1 * result_pdf.has_item.sum()


def test_quality_verdicts_match_labels(answer):
    result_pdf = answer(queries.quality_verdicts)
    assert [*result_pdf[[*METRIC_COLUMNS]].itertuples(index=False)] == list(
        map(plain_measures, result_pdf.text)
    )
    eval_pdf = result_pdf[~result_pdf.base_failed & result_pdf.quality.notna()]
    assert (eval_pdf.kept == eval_pdf.quality).mean() >= 0.98


def test_replaces_pii_and_secrets_and_leaves_other_texts_unchanged(answer):
    for row in answer(queries.pseudonymised_texts).itertuples():
        sensitive_values = re.findall(
            r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\d{3}\) 555-\d{4}|AKIA\w+|[0-9a-f]{40}",
            row.text,
        )
        assert not any(value in row.text_new for value in sensitive_values)
        assert (row.text_new != row.text) == (row.n_entities > 0)


def test_page_texts_match_article_content(spark, data_dir, table):
    pages_pdf = table("pages")
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        for page in pages_pdf.html
    )
    expected_texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    result_df = queries.page_texts(spark, data_dir).drop("path", "by_consensus")
    assert_rows(
        result_df,
        zip(pages_pdf.page_id, pages_pdf.url, expected_texts, map(len, expected_texts)),
    )


def test_packed_chunks_cover_all_tokens_without_gaps(answer, docs):
    chunks_pdf = answer(queries.packed_pieces).sort_values(["sequence_id", "offset"])
    lengths_by_sequence = chunks_pdf.groupby("sequence_id").length
    assert (lengths_by_sequence.cumsum() == chunks_pdf.offset + chunks_pdf.length).all()
    assert (
        lengths_by_sequence.sum().max() <= 4096
        and lengths_by_sequence.sum().mean() > 0.99 * 4096
    )
    assert (
        chunks_pdf.groupby("doc_id").length.transform("sum") == chunks_pdf.doc_tokens
    ).all()
    assert set(chunks_pdf.doc_id) == set(docs.doc_id)


def test_pipeline_packs_clean_deduplicated_documents(answer, docs):
    packed_pdf = answer(corpus_pipeline.run).query("start == 0")
    assert not packed_pdf.has_item.any() and packed_pdf.text.is_unique
    assert packed_pdf.toxic.sum() <= 0.3 * docs.toxic.sum()
    clean_pdf = docs.drop_duplicates("text").query("toxic == 0 and not has_item")
    assert clean_pdf.doc_id.isin(packed_pdf.doc_id).mean() >= 0.97
