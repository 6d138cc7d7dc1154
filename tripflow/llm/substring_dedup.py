"""Word-level exact substring deduplication with suffix automata."""

import pickle
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import passages
from tripflow.llm.corpus import document_key, text_bytes
from tripflow.llm.suffix_automaton import Passage, SuffixAutomaton
from tripflow.llm.tasks import (
    Batches,
    annotate,
    map_batches,
    to_object_array,
    rebatch_by_key,
)
from tripflow.llm.units import WordUnits, find_true_runs

# An automaton uses about 400 bytes per word in a Python worker, so this is roughly 100 MB.
BROADCAST_WORDS = 2**18
BROADCAST_SHARDS = 2

_RESULT_SCHEMA = f"text binary, n_words bigint, n_removed bigint, {passages.SPANS_DDL}"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    *,
    broadcast_words: int = BROADCAST_WORDS,
    route_bytes: int = passages.ROUTE_BYTES,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by document
    id, then by position. Matches are computed against the original input, so the first occurrence
    is kept. The result contains the deduplicated ``text``, the original ``n_words``,
    ``n_removed`` and the removed ``spans`` as word offsets, with ``end`` exclusive.

    The reference set consists of the distinct passages that may contain duplicates. Executors
    build one suffix automaton per shard of it. If it has at most ``broadcast_words`` words, the
    automata are broadcast and matched against whole documents. Otherwise they stay on the
    executors and passages are shuffled to their shard. Both strategies remove the same words.

    Null and empty texts produce an empty text with zero words. Long texts are processed in full.
    Duplicate rows count as one document and are not deduplicated against each other. See
    :mod:`tripflow.llm` for the handling of null or duplicate ids, empty input and other columns.
    """
    reference = passages.find_shared_passages(
        docs, passages.Windows(WordUnits, min_words)
    )
    if (reference.distinct.agg(F.sum("size")).first()[0] or 0) <= broadcast_words:
        deduped = _deduplicate_by_document(docs, reference.distinct, min_words)
    else:
        deduped = _deduplicate_by_passage(
            docs, reference.with_bounded_routes(route_bytes), min_words
        )
    return deduped.withColumn("text", F.col("text").cast("string"))


def _deduplicate_by_document(
    docs: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    shards = reference.withColumn("shard", F.pmod("route", F.lit(BROADCAST_SHARDS)))
    shards = shards.repartition("shard").sortWithinPartitions("shard")
    pickled = map_batches(shards, _build_pickled_automata, "automaton binary").collect()
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        [pickle.loads(row[0]) for row in pickled]
    )

    def deduplicate_batch(texts: pa.Array, *key_arrays: pa.Array) -> Iterator[tuple]:
        for text, *doc_key in zip(
            to_object_array(texts), *(array.to_pylist() for array in key_arrays)
        ):
            doc_passage = (tuple(doc_key), 0, text.split())
            match_lengths = np.zeros(len(doc_passage[2]), np.int64)
            for automaton in broadcast_automata.value:
                match_lengths = np.maximum(
                    match_lengths, automaton.matching_statistics(doc_passage)
                )
            starts, ends = _find_match_spans(match_lengths, min_words)
            yield _remove_spans(
                text, passages.merge_spans(list(zip(starts.tolist(), ends.tolist())))
            )

    return annotate(
        docs, deduplicate_batch, _RESULT_SCHEMA, text_bytes(), *document_key().values()
    )


def _deduplicate_by_passage(
    docs: DataFrame, reference: passages.SharedPassages, min_words: int
) -> DataFrame:
    matches = reference.match_in_shards(partial(_match_shard, min_words=min_words))
    duplicates = reference.copies.filter(~F.col("is_first")).drop("is_first")

    def deduplicate_batch(texts: pa.Array, spans: pa.ListArray) -> Iterator[tuple]:
        return map(
            _remove_spans, to_object_array(texts), passages.iter_merged_spans(spans)
        )

    docs_with_spans = passages.with_spans(docs, matches.unionByName(duplicates))
    return annotate(
        docs_with_spans, deduplicate_batch, _RESULT_SCHEMA, text_bytes(), "spans"
    )


def _build_pickled_automata(batches: Batches) -> Iterator[dict]:
    for shard in rebatch_by_key(
        batches, "shard", lambda batch: batch["size"].to_numpy(), limit=1
    ):
        yield {"automaton": [pickle.dumps(SuffixAutomaton(_extract_passages(shard)))]}


def _match_shard(shard: pa.RecordBatch, min_words: int) -> tuple[np.ndarray, ...]:
    shard_passages = _extract_passages(shard)
    match_lengths = map(
        SuffixAutomaton(shard_passages).matching_statistics, shard_passages
    )
    starts, ends = _find_match_spans(
        np.fromiter(chain.from_iterable(match_lengths), np.int64), min_words
    )
    sizes = shard["size"].to_numpy()
    passage_offsets = np.cumsum(sizes) - sizes
    passage_indices = np.searchsorted(passage_offsets, starts, "right") - 1
    return passage_indices, starts - passage_offsets[passage_indices], ends - starts


def _extract_passages(shard: pa.RecordBatch) -> list[Passage]:
    docs, variants, starts = (
        shard[name].to_numpy().tolist() for name in ("doc", "variant", "start")
    )
    return list(
        zip(
            zip(docs, variants),
            starts,
            map(bytes.split, to_object_array(shard["text"])),
        )
    )


def _find_match_spans(
    match_lengths: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word spans covered by matches of at least ``min_words`` words."""
    first_match_ends, ends = find_true_runs(match_lengths >= min_words)
    return first_match_ends - min_words + 1, ends


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple:
    """Remove ``spans`` and return a result row. Remaining words keep the whitespace after them."""
    if not spans:
        return text, len(text.split()), 0, spans
    words = _WORD_AND_SPACE.findall(text)
    remaining_words = list(
        chain.from_iterable(words[gap] for gap in passages.iter_gaps(spans, len(words)))
    )
    return (
        b"".join(remaining_words).rstrip(),
        len(words),
        len(words) - len(remaining_words),
        spans,
    )
