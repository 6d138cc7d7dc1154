"""Detect benchmark contamination in documents, including approximate matches."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.cgk import WalkHashes, edit_distances
from tripflow.llm.corpus import sanitize_utf8
from tripflow.llm.passages import merge_spans
from tripflow.llm.tasks import annotate, chunk_by_bytes
from tripflow.llm.units import TermUnits, hash_ngrams, concat_ranges, find_true_runs
from tripflow.operators.ordering import with_running_totals, bucket_by_hash
from tripflow.schemas import unique_column_name
from tripflow.scratch import materialize

# Approximate amount of benchmark text per index. The resulting index takes tens of megabytes.
INDEX_BYTES = 4 * 2**20

# Growth factor between length buckets. Items in the same bucket share a window size.
SIZE_STEP = 1.25

# CGK walks diverge over many edits, so longer items are hashed in segments of at most this size.
SEGMENT_WORDS = 96

CALIBRATION_PROBES = 512
MAX_REPETITIONS = 1024

_LEAKS = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"
_PAIR_BITS = 23
_BLOCK_BYTES = 2**21
_WALKS_AT_ONCE = 2**15


class Leak(NamedTuple):
    """A document's word span ``[start, end)`` at edit distance ``edits`` from a benchmark item."""

    item_id: int | None
    start: int
    end: int
    edits: int


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    target_recall: float = 0.98,
    *,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Annotate each document with its benchmark ``leaks`` and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is tokenised into lowercase
    alphanumeric words. A leak is a span whose word-level Levenshtein distance to an item is at
    most ``max_edit_share`` times the item's length. Each item-sized candidate window is hashed
    with CGK walks, using enough repetitions to reach ``target_recall`` on copies with that many
    random edits. Exact copies are always found, and every leak is verified by exact edit distance.

    Items may be any length. Long items are hashed in segments and verified in full; any leak has
    at least one segment within ``max_edit_share``. If ``MAX_REPETITIONS`` walks do not reach the
    target recall, every candidate window is verified without hashing.

    The benchmark is broadcast in chunks of about ``index_bytes``, with one pass over the documents
    per chunk.

    Null or empty texts and items produce no matches, nor does an empty benchmark. Long texts are
    never truncated. Items with identical text are reported separately, duplicate benchmark rows
    are reported once, and null item ids stay null. Ties in edit distance are broken by earliest
    end, then shortest span. See :mod:`tripflow.llm` for the handling of ids, duplicate rows, empty
    tables and other columns.
    """
    if not (0 <= max_edit_share < 0.5 and 0 < target_recall < 1):
        raise ValueError(
            "max_edit_share must lie in [0, 0.5) and target_recall in (0, 1)"
        )
    result = docs.withColumn("leaks", F.array().cast(_LEAKS))
    for chunk_idx, items in enumerate(_split_benchmark(benchmark, index_bytes)):
        index = BenchmarkIndex(items, max_edit_share, target_recall)
        result = _add_leaks(materialize(result) if chunk_idx else result, index)
    return result.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in chunks that exceed ``index_bytes`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_utf8().alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + 8
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= index_bytes:
        yield items.toArrow()
        return
    bucketed = bucket_by_hash(
        items.withColumn("order", F.xxhash64("item_id", "text")), "order"
    )
    with_totals = materialize(
        with_running_totals(bucketed, [], ["order"], {"filled": item_bytes})
    )
    for offset in range(0, total_bytes, index_bytes):
        yield with_totals.filter(
            F.col("filled").between(offset + 1, offset + index_bytes)
        ).toArrow()


def _add_leaks(docs: DataFrame, index: "BenchmarkIndex") -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(index)
    temp_col = unique_column_name(docs, "more")

    def search_batch(texts: pa.Array) -> Iterator[tuple]:
        for chunk in chunk_by_bytes(texts, _BLOCK_BYTES):
            yield from zip(index_bc.value.search(texts[chunk]))

    annotated = annotate(docs, search_batch, f"{temp_col} {_LEAKS}", sanitize_utf8())
    return annotated.withColumn("leaks", F.concat("leaks", temp_col)).drop(temp_col)


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: np.ndarray
    max_edits: int

    def occurrences(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the best ``(start, end, edits)`` per run of end positions within ``max_edits``."""
        pattern = self.words.tolist()
        distances = np.fromiter(
            edit_distances(pattern, words, anchored=False), np.int64
        )
        for run_start, run_end in zip(*find_true_runs(distances <= self.max_edits)):
            end = int(run_start + distances[run_start:run_end].argmin()) + 1
            rev_words = words[max(end - len(pattern) - self.max_edits, 0) : end][::-1]
            edits = int(distances[end - 1])
            length = (
                list(edit_distances(pattern[::-1], rev_words, anchored=True)).index(
                    edits
                )
                + 1
            )
            yield end - length, end, edits


@dataclass(frozen=True)
class _Segment:
    """A slice of the benchmark item at index ``item``.

    ``before`` and ``after`` bound how many words a leak can extend on either side of the slice.
    """

    item: int
    words: np.ndarray
    max_edits: int
    before: int
    after: int

    def edited(self, rng: np.random.Generator) -> list[int]:
        """Return the words after ``max_edits`` random edits, right-padded with random words."""
        random_words = rng.integers(1, 2**64, 2 * self.max_edits, np.uint64).tolist()
        words = self.words.tolist()
        for _ in range(self.max_edits):
            position = int(rng.integers(len(words)))
            num_deleted, num_inserted = ((1, 0), (0, 1), (1, 1))[rng.integers(3)]
            words[position : position + num_deleted] = [
                random_words.pop()
            ] * num_inserted
        return words + random_words


class _LengthBucket:
    """LSH tables for segments of similar length."""

    def __init__(self, segments: Sequence[_Segment], target_recall: float):
        self.segments = segments
        self.window = min(len(seg.words) for seg in segments)
        self.reach = max(len(seg.words) + seg.max_edits for seg in segments)
        # Each edit changes at most two word bigrams.
        self.intact_pairs = min(
            len(seg.words) - 1 - 2 * seg.max_edits for seg in segments
        )
        self.hashes = self._calibrated(
            target_recall, np.random.default_rng(self.window)
        )
        if self.hashes is not None:
            windows = np.array([seg.words[: self.window] for seg in segments])
            keys = self.hashes.keys(windows).ravel()
            order = np.argsort(keys)
            self._keys = keys[order]
            self._owners = (order % len(segments)).astype(np.int32)

    def candidates(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> set[tuple]:
        """Return the ``(segment index, window start)`` pairs that share a hash key.

        Windows are truncated at ``ends``. Without hash functions, every pair is a candidate and
        each returned start represents the next ``reach`` positions in its text.
        """
        if self.hashes is None:
            is_first = np.diff(starts // self.reach + ends, prepend=-1) != 0
            return set(product(range(len(self.segments)), starts[is_first].tolist()))
        pairs: set[tuple] = set()
        batch_size = max(_WALKS_AT_ONCE // self.hashes.repetitions, 1)
        for batch in (
            slice(i, i + batch_size) for i in range(0, len(starts), batch_size)
        ):
            positions = starts[batch, None] + np.arange(self.window)
            windows = words.take(positions, mode="clip") * (
                positions < ends[batch, None]
            )
            keys = self.hashes.keys(windows).ravel()
            key_offsets = self._keys.searchsorted(keys)
            hits = np.flatnonzero(self._keys.take(key_offsets, mode="clip") == keys)
            counts = self._keys.searchsorted(keys[hits], "right") - key_offsets[hits]
            segment_indices = self._owners[concat_ranges(key_offsets[hits], counts)]
            matched_starts = np.repeat(starts[batch][hits % len(windows)], counts)
            pairs.update(zip(segment_indices.tolist(), matched_starts.tolist()))
        return pairs

    def _calibrated(
        self, target_recall: float, rng: np.random.Generator
    ) -> WalkHashes | None:
        """Return hashes with the fewest repetitions that reach ``target_recall``.

        Recall is estimated on randomly edited segments. Returns None if ``MAX_REPETITIONS`` is
        not enough.
        """
        probe_indices = rng.integers(len(self.segments), size=CALIBRATION_PROBES)
        probes = [self.segments[i] for i in probe_indices]
        originals = np.array([seg.words[: self.window] for seg in probes])
        edited_copies = np.array(
            [seg.edited(rng)[: self.window] for seg in probes], np.uint64
        )
        repetitions = 64
        while repetitions <= MAX_REPETITIONS:
            hashes = WalkHashes.draw(self.window, repetitions, rng)
            matched = np.logical_or.accumulate(
                hashes.keys(originals) == hashes.keys(edited_copies)
            )
            if (
                passing_indices := np.flatnonzero(matched.mean(axis=1) >= target_recall)
            ).size:
                return hashes.first(passing_indices[0] + 1)
            repetitions *= 2
        return None


class BenchmarkIndex:
    """An index of benchmark items for approximate matching against batches of texts."""

    def __init__(self, items: pa.Table, max_edit_share: float, target_recall: float):
        items = items.sort_by([("text", "ascending"), ("item_id", "ascending")])
        terms = TermUnits(items["text"].combine_chunks())
        words = terms.symbols()
        self._is_known_pair = np.zeros(2**_PAIR_BITS, bool)
        self._is_known_pair[_bigram_slots(words)] = True
        self._items: list[_BenchmarkItem] = []
        buckets = defaultdict(list)
        for item_id, start, size in zip(
            items["item_id"].to_pylist(), terms.first, terms.sizes
        ):
            if size:
                item = _BenchmarkItem(
                    item_id,
                    words[start : start + size],
                    _max_edit_distance(size, max_edit_share),
                )
                for seg in _split_into_segments(len(self._items), item, max_edit_share):
                    buckets[int(np.log(len(seg.words)) / np.log(SIZE_STEP))].append(seg)
                self._items.append(item)
        self._classes = [
            _LengthBucket(segments, target_recall) for segments in buckets.values()
        ]

    def search(self, texts: pa.Array) -> list[list[Leak]]:
        """Return the leaks in each text. Texts must be non-null.

        A window is hashed only if enough of its bigrams occur in the benchmark. This count filter
        has no false negatives and skips the CGK walks for most uncontaminated text.
        """
        terms = TermUnits(texts)
        words = terms.symbols()
        text_ends = terms.first + terms.sizes
        bigram_hits = np.flatnonzero(self._is_known_pair[_bigram_slots(words)])
        candidate_spans = defaultdict(list)
        for bucket in self._classes:
            starts = _find_dense_window_starts(
                bigram_hits, bucket.intact_pairs, bucket.reach - 1, len(words)
            )
            for seg_idx, start in bucket.candidates(
                words, starts, text_ends[terms.text_of(starts)]
            ):
                seg = bucket.segments[seg_idx]
                span = (
                    start - bucket.reach - seg.before,
                    start + 2 * bucket.reach + seg.after,
                )
                candidate_spans[seg.item, terms.text_of(start)].append(span)
        leaks: list[list[Leak]] = [[] for _ in terms.sizes]
        for (item_idx, text_idx), spans in sorted(candidate_spans.items()):
            item, offset = self._items[item_idx], int(terms.first[text_idx])
            for begin, end in merge_spans(sorted(spans)):
                begin, end = max(begin, offset), min(end, text_ends[text_idx])
                leaks[text_idx] += [
                    Leak(
                        item.item_id,
                        begin - offset + hit_start,
                        begin - offset + hit_end,
                        edits,
                    )
                    for hit_start, hit_end, edits in item.occurrences(
                        words[begin:end].tolist()
                    )
                ]
        return leaks


def _max_edit_distance(size: int, max_edit_share: float) -> int:
    return int(round(max_edit_share * size, 9))


def _split_into_segments(
    item_idx: int, item: _BenchmarkItem, max_edit_share: float
) -> Iterator[_Segment]:
    """Split an item into the fewest similarly sized segments of at most ``SEGMENT_WORDS`` words."""
    size = len(item.words)
    num_segments = -(-size // SEGMENT_WORDS)
    for begin, end in pairwise(
        size * i // num_segments for i in range(num_segments + 1)
    ):
        margins = (
            remaining and remaining + item.max_edits
            for remaining in (begin, size - end)
        )
        yield _Segment(
            item_idx,
            item.words[begin:end],
            _max_edit_distance(end - begin, max_edit_share),
            *margins,
        )


def _bigram_slots(words: np.ndarray) -> np.ndarray:
    return (hash_ngrams(words, 2) >> np.uint64(64 - _PAIR_BITS)).view(np.int64)


def _find_dense_window_starts(
    hits: np.ndarray, min_hits: int, width: int, size: int
) -> np.ndarray:
    """Return the starts below ``size`` of windows containing at least ``min_hits`` hits.

    Each window covers ``width`` positions. ``hits`` must be a sorted array of positions.
    """
    if min_hits <= 0:
        return np.arange(size)
    last_hits = hits[min_hits - 1 :]
    latest = hits[: len(last_hits)]
    earliest = np.maximum(last_hits - width + 1, 0)
    latest, earliest = latest[earliest <= latest], earliest[earliest <= latest]
    earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
    return concat_ranges(earliest, latest - earliest + 1)
