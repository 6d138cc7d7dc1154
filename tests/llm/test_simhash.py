"""Tests for SimHash fingerprints, bit-sliced distances and grouping against brute force."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.builders import create_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    edited,
    words,
)
from tripflow.llm import simhash
from tripflow.llm.bit_slices import find_pairs_within_radius
from tripflow.llm.components import find_connected_components


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_component_roots(values, radius):
    """Return the lowest index in each value's connected component, linking values within radius."""
    labels = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if hamming_distance(values[i], values[j]) <= radius:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_clustered_fingerprints(rng, count):
    centres = [rng.getrandbits(64) for _ in range(4)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(count)
    )
    return np.array(
        [rng.choice(centres) ^ mask for mask in flip_masks], np.uint64
    ).view(np.int64)


def test_groups_match_brute_force_connected_components(spark):
    rng = random.Random(1)
    originals = [words(rng, 400) for _ in range(6)]
    texts = [
        " ".join(edited(rng, rng.choice(originals), rng.randint(0, 3)))
        for _ in range(150)
    ]
    texts += [None, "", " \n", "one", "ONE\t", "one two", "É", "é", "a b c a b c a b c"]
    fingerprints = list(map(plain_fingerprint, texts))
    actual = collect_sorted_by_id(
        simhash.near_duplicate_groups(create_documents_df(spark, texts)),
        "fingerprint",
        "component_id",
    )
    expected = list(zip(fingerprints, reference_component_roots(fingerprints, 3)))
    assert [(value % 2**64, group) for value, group in actual] == expected
    assert len({group for _, group in actual}) < len(set(fingerprints)) / 2


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_search_matches_brute_force_per_bucket(radius):
    values = generate_clustered_fingerprints(random.Random(radius), 300)
    bucket_ends = np.repeat([1, 64, 65, 250, 300], [1, 63, 1, 185, 50])
    expected = [
        (i, j)
        for i, j in combinations(range(300), 2)
        if j < bucket_ends[i]
        and hamming_distance(int(values[i]), int(values[j])) <= radius
    ]
    assert (
        sorted(zip(*find_pairs_within_radius(values, bucket_ends, radius))) == expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_splitting_large_buckets_preserves_connectivity(spark):
    values = sorted(
        set(generate_clustered_fingerprints(random.Random(2), 500).tolist())
    )
    fingerprints = create_df(spark, zip(values), {"fingerprint": "bigint"})
    roots = find_connected_components(
        simhash.find_near_duplicate_edges(fingerprints, 3, bucket_size=20)
    )
    expected_roots = reference_component_roots(values, 3)
    assert_rows(
        roots,
        [
            (values[i], values[root])
            for i, root in enumerate(expected_roots)
            if i != root
        ],
    )


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (999, n) for n in range(500, 600)
    ]
    roots = dict(
        collect_rows(
            find_connected_components(
                create_df(spark, edges, {"node": "bigint", "parent": "bigint"})
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (None, "a b c"),
        (2, "other"),
        (None, "alone"),
    ]
    deduplicated = simhash.drop_near_duplicates(create_df(spark, rows, DOCUMENT_SCHEMA))
    assert_rows(deduplicated, [(2, "A B C"), (2, "other"), (None, "alone")])
