"""Exact substring deduplication across a corpus, using run-length BWT indexes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.llm import passages
from tripflow.llm.corpus import text_bytes
from tripflow.llm.run_index import RunLengthIndex
from tripflow.llm.tasks import annotate, to_object_array
from tripflow.llm.units import ByteUnits, find_true_runs


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, *, route_bytes: int = passages.ROUTE_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Duplicates are detected on the original input and never span documents. Adds ``kept_bytes``
    (binary, because a removal may split a multi-byte character), ``n_bytes``, ``n_removed`` and
    the maximal removed ``spans``, each with an exclusive ``end``.

    Candidate passages are grouped into shards of bounded size. A shard consists mostly of
    near-duplicates, so its Burrows-Wheeler transform has few runs. Each task builds a run-length
    index per shard, streams the passages' matching statistics and marks the long matches.

    Null or empty texts produce no bytes and no spans, and long texts are never truncated.
    Duplicate rows count as one document and do not match each other. See :mod:`tripflow.llm` for
    the handling of null and duplicate ids, empty tables and other columns.
    """
    shared = passages.find_shared_passages(docs, passages.Windows(ByteUnits, min_bytes))
    shared = shared.with_bounded_routes(route_bytes)
    matches = shared.match_in_shards(partial(_match_shard, min_bytes=min_bytes))
    docs_with_spans = passages.with_spans(
        docs, matches.unionByName(shared.copies.drop("is_first"))
    )
    result_schema = (
        f"kept_bytes binary, n_bytes bigint, n_removed bigint, {passages.SPANS_DDL}"
    )
    return annotate(
        docs_with_spans, _remove_spans, result_schema, text_bytes(), "spans"
    )


def _match_shard(shard: pa.RecordBatch, min_bytes: int) -> tuple[np.ndarray, ...]:
    index = RunLengthIndex(to_object_array(shard["text"]), horizon=min_bytes)
    starts, ends = find_true_runs(index.matching_statistics() >= min_bytes)
    passage_indices = np.searchsorted(index.starts, starts, "right") - 1
    return (
        passage_indices,
        starts - index.starts[passage_indices],
        ends - starts + min_bytes - 1,
    )


def _remove_spans(texts: pa.Array, marks: pa.ListArray) -> Iterator[tuple]:
    for text, spans in zip(to_object_array(texts), passages.iter_merged_spans(marks)):
        kept_bytes = b"".join(text[gap] for gap in passages.iter_gaps(spans, len(text)))
        yield kept_bytes, len(text), len(text) - len(kept_bytes), spans
