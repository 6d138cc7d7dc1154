"""Round-trip tests for tokenization, chunking and packing against the reference tokenizer."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import create_df
from tests.compare import assert_rows
from tests.llm.corpora import create_documents_df, generate_prose
from tripflow.llm import packing
from tripflow.llm.tokenization import CachingEncoder, tokenize

CHUNK_SCHEMA = {"doc_id": "bigint", "start": "int", "length": "int"}
EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's 1,024 — ΟΔΟΣ İ é ́ 🚕 x\x1c<|endoftext|>y",
    "a" * 9000,
]
EDGE_CASE_TEXTS += ["ÉTÉ, Größe. ÿ.. ñ,. µm ªº Þorn×2"]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def reference_worst_fit_decreasing(histogram, capacity):
    """Assign chunks, longest first, to the shortest sequence and return sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not sequence_lengths or min(sequence_lengths) + length > capacity:
            sequence_lengths.append(0)
        sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
    return sorted(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(
        Path(get_tokenizer_path(name)).read_text(), memory_bytes=60_000
    )
    for _ in range(6):
        texts = [generate_prose(rng, 200), *rng.sample(EDGE_CASE_TEXTS, 2)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(ids_of, encoder.encode(pa.array(texts)).to_pylist())) == expected
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 40)[: rng.randrange(400)] for _ in range(300)),
    ]
    chunks = packing.split_into_chunks(
        tokenize(create_documents_df(spark, texts), get_tokenizer_path(), 2), 128
    )
    packed = packing.pack(chunks, 128)
    sequences = {
        row[0]: row for row in packing.assemble_sequences(packed, 7, 128).collect()
    }

    reconstructed = [[] for _ in texts]
    for chunk in packed.orderBy("start").collect():
        assert len(reconstructed[chunk.doc_id]) == chunk.start
        reconstructed[chunk.doc_id] += ids_of(sequences[chunk.sequence_id].ids)[
            chunk.offset :
        ][: chunk.length]
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert sorted(sequences) == list(range(len(sequences)))
    for _, ids, lengths in sequences.values():
        assert ids_of(ids)[sum(lengths) :] == [7] * (128 - sum(lengths))
    assert sum(map(len, reconstructed)) > 0.98 * 128 * len(sequences)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 25)))
@settings(deadline=None, database=None)
def test_histogram_plan_matches_worst_fit_decreasing(histogram):
    plan = list(packing.shortest_pack_first(histogram, 32))
    sequence_lengths = Counter()
    for length, count in sorted(histogram.items(), reverse=True):
        for rank in range(1, count + 1):
            placement = max(
                entry
                for entry in plan
                if entry.length == length and entry.first_rank <= rank
            )
            sequence, slot = divmod(rank - placement.first_rank, placement.per_sequence)
            assert (
                sequence_lengths[placement.first_sequence + sequence]
                == placement.offset + slot * length
            )
            sequence_lengths[placement.first_sequence + sequence] += length
    assert sorted(sequence_lengths.values()) == reference_worst_fit_decreasing(
        histogram, 32
    )


def test_duplicate_chunks_get_distinct_positions_and_preserve_columns(spark):
    chunks = create_df(spark, [(None, 0, 3)] * 5, CHUNK_SCHEMA).selectExpr(
        "*", "'x' AS rank", "9 AS offset"
    )
    positions = [(0, 0), (3, 0), (0, 1), (3, 1), (0, 2)]
    assert_rows(
        packing.pack(chunks, 7),
        [(None, 0, 3, "x", *position) for position in positions],
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack(create_df(spark, [(1, 0, length)], CHUNK_SCHEMA), 8)
