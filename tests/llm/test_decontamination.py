"""Tests for detecting exact and fuzzy benchmark matches in synthetic documents."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm.corpora import collect_sorted_by_id, create_documents_df, edited, words
from tripflow.llm import decontamination
from tripflow.llm.cgk import edit_distances
from tripflow.llm.decontamination import BenchmarkIndex, find_leaks

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
SYMBOLS_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=80)


def reference_edit_distances(pattern, text, anchored):
    column = list(range(len(pattern) + 1))
    for prefix_length, symbol in enumerate(text, 1):
        prev_column = column
        column = [prefix_length if anchored else 0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != symbol),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        yield column[-1]


@given(SYMBOLS_STRATEGY, SYMBOLS_STRATEGY, st.booleans())
@settings(deadline=None, database=None)
def test_bit_parallel_edit_distances_match_reference(pattern, text, anchored):
    assert [*edit_distances(pattern, text, anchored)] == [
        *reference_edit_distances(pattern, text, anchored)
    ]


def test_meets_target_recall_at_edit_limit_without_false_positives():
    rng = random.Random(1)
    items = [words(rng, rng.randint(10, 90)) for _ in range(60)]
    benchmark = pa.table(
        {"item_id": range(60), "text": [" ".join(item) for item in items]}
    )
    cases = [
        (item_id, len(items[item_id]) // 5 + extra_edits)
        for item_id in range(60)
        for extra_edits in (0, 0, 0, 0, 0, 3)
    ]
    texts = [
        words(rng, 9) + edited(rng, items[item_id], num_edits) + words(rng, 9)
        for item_id, num_edits in cases
    ]
    matches = BenchmarkIndex(benchmark, 0.2, 0.98).search(
        pa.array([" ".join(text) for text in texts])
    )

    num_within_limit = 0
    for (item_id, _), text, leaks in zip(cases, texts, matches):
        num_edits = min(reference_edit_distances(items[item_id], text, anchored=False))
        is_leak = num_edits <= len(items[item_id]) // 5
        num_within_limit += is_leak
        assert (
            not leaks
            or is_leak
            and min((leak.item_id, leak.edits) for leak in leaks)
            == (item_id, num_edits)
        )
    assert sum(map(bool, matches)) >= 0.98 * num_within_limit


@pytest.mark.parametrize("index_bytes", [2**20, 150])
def test_locates_leaks_ignoring_case_and_punctuation(spark, index_bytes):
    question = (
        "Which river flows through the old town of Zürich, and where does it end?"
    )
    other_item = " ".join(words(random.Random(2), 15))
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, other_item),
        (3, None),
        (4, "?"),
    ]
    texts = [
        "Quiz: “WHICH river flows through the old town of ZÜRICH” – and\nwhere does it end",
        f"{other_item} and {other_item}",
        "which river runs through the town of Zürich and where does it end",
        "Which river flows through the old",
        "town of Zürich, and where does it end?",
    ]
    result_df = find_leaks(
        create_documents_df(spark, texts),
        create_df(spark, items, BENCHMARK_SCHEMA),
        index_bytes=index_bytes,
    )
    assert collect_sorted_by_id(result_df, "contaminated", "leaks") == [
        (True, [(None, 1, 15, 0), (1, 1, 15, 0)]),
        (True, [(2, 0, 15, 0), (2, 16, 31, 0)]),
        (True, [(None, 0, 13, 2), (1, 0, 13, 2)]),
        (False, []),
        (False, []),
    ]


def test_empty_benchmark_produces_no_leaks(spark):
    assert collect_sorted_by_id(
        find_leaks(
            create_documents_df(spark, ["a b"]), create_df(spark, [], BENCHMARK_SCHEMA)
        ),
        "leaks",
    ) == [[]]


def test_very_short_items_require_exact_match():
    index = BenchmarkIndex(
        pa.table({"item_id": [1, 2], "text": ["solo", "one two"]}), 0.2, 0.98
    )
    matches = index.search(pa.array(["solo", "one three two", "", "one two"]))
    assert matches == [[(1, 0, 1, 0)], [], [], [(2, 0, 2, 0)]]


def test_matches_full_span_of_long_item_alongside_short_item():
    rng = random.Random(3)
    long_item = words(rng, 1000)
    short_item = words(rng, 20)
    edited_texts = [
        words(rng, 400) + edited(rng, long_item, 200) + words(rng, 400)
        for _ in range(10)
    ]
    texts = [
        [*short_item, *long_item, "and", *long_item],
        long_item[200:],
        long_item[:799],
        *edited_texts,
    ]
    benchmark = pa.table(
        {"item_id": [1, 2], "text": [" ".join(long_item), " ".join(short_item)]}
    )
    matches = BenchmarkIndex(benchmark, 0.2, 0.98).search(
        pa.array([" ".join(text) for text in texts])
    )
    assert sorted(matches[0]) == [(1, 20, 1020, 0), (1, 1021, 2021, 0), (2, 0, 20, 0)]
    assert matches[1:3] == [[(1, 0, 800, 200)], []]
    for text, leaks in zip(edited_texts, matches[3:]):
        num_edits = min(edit_distances(long_item, text, anchored=False))
        assert min((leak.item_id, leak.edits) for leak in leaks) == (1, num_edits)


def test_falls_back_to_direct_comparison_when_cgk_repetitions_exceed_limit(monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_REPETITIONS", 0)
    rng = random.Random(4)
    item = words(rng, 40)
    texts = [
        words(rng, 7 * num_edits) + edited(rng, item, num_edits)
        for num_edits in range(40)
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": [1], "text": [" ".join(item)]}), 0.45, 0.98
    )
    matches = index.search(pa.array([" ".join(text) for text in texts]))
    expected = [
        min(reference_edit_distances(item, text, anchored=False)) <= 18
        for text in texts
    ]
    assert [*map(bool, matches)] == expected
