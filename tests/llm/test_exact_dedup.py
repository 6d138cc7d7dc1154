"""Tests for word- and byte-level substring deduplication against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    generate_texts_with_duplicates,
    words,
)
from tripflow.llm import passages
from tripflow.llm.byte_dedup import remove_repeated_bytes
from tripflow.llm.run_index import RunLengthIndex, suffix_array
from tripflow.llm.substring_dedup import remove_repeated_words
from tripflow.llm.suffix_automaton import SuffixAutomaton
from tripflow.llm.units import WordUnits

SHORT_TEXTS_STRATEGY = st.lists(
    st.text("ab\0", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=5
)
DEDUP_CONFIGS = {
    "broadcast": {},
    "shuffled": {"broadcast_words": 0},
    "crowded": {"broadcast_words": 0, "route_bytes": 3000},
}


def reference_word_dedup(texts, window_size):
    seen = set()
    for text in texts:
        tokens, removed_positions = (text or "").encode().split(), set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            removed_positions.update(
                range(start, start + window_size) if window in seen else ()
            )
            seen.add(window)
        yield [
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        ], len(tokens), len(removed_positions)


def reference_byte_dedup(texts, window_size):
    texts = [(text or "").encode() for text in texts]
    windows = [
        [
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows in zip(texts, windows):
        duplicate_starts = [
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ]
        removed_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        kept_bytes = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed_positions
        )
        yield kept_bytes, len(text), len(removed_positions), sum(
            pos - 1 not in removed_positions for pos in removed_positions
        )


@pytest.mark.parametrize(
    ("way", "length"), [*((way, 20) for way in DEDUP_CONFIGS), ("shuffled", 2)]
)
def test_word_dedup_removes_only_previously_seen_windows(spark, way, length):
    texts = generate_texts_with_duplicates(seed=length)
    result_df = remove_repeated_words(
        create_documents_df(spark, texts).repartition(3), length, **DEDUP_CONFIGS[way]
    )
    rows = collect_sorted_by_id(result_df, "text", "n_words", "n_removed")
    assert [(text.encode().split(), *counts) for text, *counts in rows] == [
        *reference_word_dedup(texts, length)
    ]


@pytest.mark.parametrize(
    ("length", "route_bytes"), [(200, 2**20), (200, 3000), (9, 2**20)]
)
def test_byte_dedup_removes_all_occurrences_of_duplicate_windows(
    spark, length, route_bytes
):
    texts = generate_texts_with_duplicates(seed=route_bytes)
    result_df = remove_repeated_bytes(
        create_documents_df(spark, texts), length, route_bytes=route_bytes
    )
    rows = collect_sorted_by_id(
        result_df, "kept_bytes", "n_bytes", "n_removed", F.size("spans")
    )
    assert rows == [*reference_byte_dedup(texts, length)]


def test_word_dedup_preserves_line_breaks(spark):
    result_df = remove_repeated_words(
        create_documents_df(spark, ["a b c", "x\ny a  b\tc\nz\n\nw"]), 3
    )
    assert collect_sorted_by_id(result_df, "text", "spans") == [
        ("a b c", []),
        ("x\ny z\n\nw", [(2, 5)]),
    ]


@pytest.mark.parametrize("way", ["broadcast", "shuffled"])
def test_word_dedup_ignores_duplicate_rows_and_orders_null_ids_last(spark, way):
    docs = create_df(
        spark,
        [(None, "a b c"), (7, "a b c"), (7, "a b c"), (-1, "b c d")],
        DOCUMENT_SCHEMA,
    )
    result_df = remove_repeated_words(docs, 3, **DEDUP_CONFIGS[way]).select(
        "doc_id", "n_removed"
    )
    assert_rows(result_df, [(None, 3), (7, 0), (7, 0), (-1, 0)])


def test_byte_dedup_ignores_duplicate_rows_but_removes_duplicates_across_ids(spark):
    docs = create_df(
        spark, [(1, "abcd"), (1, "abcd"), (2, "wxyz"), (3, "wxyz")], DOCUMENT_SCHEMA
    )
    result_df = remove_repeated_bytes(docs, 3).select("doc_id", "n_removed")
    assert_rows(result_df, [(1, 0), (1, 0), (2, 4), (3, 4)])


def test_bounded_routes_prevent_skew_from_line_shared_by_all_documents(spark):
    rng = random.Random(1)
    shared_line = words(rng, 18)
    docs = create_documents_df(
        spark,
        (
            " ".join([*words(rng, 20), *shared_line, *words(rng, 20)])
            for _ in range(300)
        ),
    )
    shared_passages = passages.find_shared_passages(
        docs, passages.Windows(WordUnits, 20)
    )

    def count_oversized_routes(routed_passages):
        route_sizes_df = routed_passages.distinct.groupBy("route").agg(
            F.sum(F.length("text")).alias("load")
        )
        return route_sizes_df.filter("load > 5000").count()

    assert count_oversized_routes(shared_passages) and not count_oversized_routes(
        shared_passages.with_bounded_routes(5000)
    )


@given(SHORT_TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_suffix_automaton_finds_longest_earlier_match(texts):
    records = [
        ((doc_id, 0), 0, [bytes([byte]) for byte in text])
        for doc_id, text in enumerate(texts)
    ]
    automaton = SuffixAutomaton(records)
    for doc_id, text in enumerate(texts):
        expected = [
            max(
                end - start
                for start in range(end + 1)
                if any(
                    text[start:end] in earlier_text
                    for earlier_text in (*texts[:doc_id], text[: end - 1])
                )
            )
            for end in range(1, len(text) + 1)
        ]
        assert automaton.matching_statistics(records[doc_id]) == expected


@given(SHORT_TEXTS_STRATEGY, st.integers(1, 40))
@settings(deadline=None, database=None)
def test_run_length_index_finds_longest_repeat_at_each_position(texts, max_length):
    index = RunLengthIndex(texts, max_length)
    match_lengths = np.minimum(index.matching_statistics(), max_length)
    counts = Counter(
        t[start:end] for t in texts for end in range(len(t) + 1) for start in range(end)
    )
    for doc_offset, text in zip(index.starts, texts):
        for start in range(len(text)):
            longest_match = sum(
                counts[text[start:end]] > 1 for end in range(start + 1, len(text) + 1)
            )
            assert match_lengths[doc_offset + start] == min(longest_match, max_length)


@given(st.lists(st.integers(1, 3), min_size=1, max_size=200))
@settings(deadline=None, database=None)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.uint16)).tolist() == expected


def test_duplicate_texts_add_at_most_two_index_runs():
    text = " ".join(words(random.Random(2), 300)).encode()
    assert RunLengthIndex([text] * 30, 200).runs <= RunLengthIndex([text], 200).runs + 2
