"""Co-locate passages that may share a text window on the same shard, and filter out the rest.

A full corpus does not fit in one index, and comparing every pair of shards is quadratic. Instead,
each window is assigned an *anchor*: the minimum hash of the shorter n-grams it contains
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same anchor, and
adjacent windows usually do too. Windows with a unique anchor cannot be duplicates. The rest are
extracted as passages and assigned a *route*, a partition key that depends only on the anchor, so
all occurrences of a window reach the same shard. Hashes are used only for partitioning;
duplicates are confirmed by comparing the text itself.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_lookup,
    alias_columns,
    text_bytes,
)
from tripflow.llm.tasks import (
    Batches,
    early_shuffle_cleanup,
    map_batches,
    rebatch_by_key,
)
from tripflow.llm.units import ByteUnits, hash_ngrams
from tripflow.operators.joins import lookup_join, salted_join
from tripflow.scratch import materialize, stashed

SPANS_DDL = "spans array<struct<start: int, end: int>>"

# A shard holds complete routes up to about SHARD_BYTES. Routes above ROUTE_BYTES are split first.
SHARD_BYTES = 2**19
ROUTE_BYTES = 2**17

# Anchors that occur at most this often share the route of a cell that contains them (a block of
# CELL_WINDOWS window lengths). Duplicated text is then shuffled as a few long passages.
MAX_SHARING_COUNT = 64
CELL_WINDOWS = 8

_POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start"]
_POSITION_DDL = "doc bigint, variant bigint, start int"
_WINDOW_BATCH_SIZE = 2**16

Matcher = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """Specification of sliding windows of ``length`` consecutive units within a text."""

    unit: type[ByteUnits]
    length: int

    def __post_init__(self):
        if self.length < 2:
            raise ValueError("a window needs at least two units")

    @property
    def cell(self) -> int:
        return CELL_WINDOWS * self.length


@dataclass(frozen=True)
class SharedPassages:
    """Passages covering every duplicate window, identified by document, ``start`` and ``size``.

    ``distinct`` holds the first occurrence of each ``text`` per ``route``. ``copies`` holds all
    occurrences of texts duplicated within a route, with the first flagged by ``is_first``.
    """

    windows: Windows
    distinct: DataFrame
    copies: DataFrame

    def with_bounded_routes(self, route_bytes: int = ROUTE_BYTES) -> "SharedPassages":
        """Split skewed routes by rerouting their passages on full-window hashes.

        A line shared by many documents sends all of its different contexts to one route. Hashing
        the full window separates those contexts, and identical windows are deduplicated.
        """
        route_sizes = self.distinct.groupBy("route").agg(
            F.sum(F.length("text")).alias("load")
        )
        hot_routes = materialize(
            route_sizes.filter(F.col("load") > route_bytes).select("route")
        )
        if hot_routes.isEmpty():
            return self
        non_skewed, skewed = (
            lookup_join(self.distinct, hot_routes, ["route"], how, stored=True)
            for how in ("left_anti", "left_semi")
        )
        rerouted = _build_shared_passages(
            skewed.select(*_POSITION_COLUMNS, "text"), self.windows, self.windows.length
        )
        return SharedPassages(
            self.windows,
            non_skewed.unionByName(rerouted.distinct),
            self.copies.unionByName(rerouted.copies),
        )

    def match_in_shards(self, matcher: Matcher) -> DataFrame:
        """Run ``matcher`` on each shard of the distinct passages and return the matches.

        ``matcher`` must return each match's passage index, unit offset in that passage and size.
        """

        def find_matches(batches: Batches) -> Iterator[dict]:
            for shard in rebatch_by_key(
                batches, "route", _text_byte_lengths, SHARD_BYTES
            ):
                passage_idx, offset, size = matcher(shard)
                yield {**_get_positions(shard, passage_idx, offset), "size": size}

        shards = self.distinct.repartition("route").sortWithinPartitions("route")
        return map_batches(shards, find_matches, f"{_POSITION_DDL}, size int")


def find_shared_passages(docs: DataFrame, windows: Windows) -> SharedPassages:
    """Find the passages in a corpus that may contain a duplicate window."""
    texts = docs.select(
        *alias_columns({**document_key(), "start": F.lit(0), "text": text_bytes()})
    )
    return _build_shared_passages(texts, windows, anchor_length=-(-windows.length // 3))


def with_spans(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add each document's matches as sorted, unmerged ``spans``, or null if it has none."""
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    spans = matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    return join_lookup(docs, spans, document_key())


def iter_merged_spans(spans: pa.ListArray) -> Iterator[list[tuple[int, int]]]:
    """Iterate over the merged ``spans`` of each row."""
    pairs = list(
        zip(*(field.to_numpy().tolist() for field in spans.flatten().flatten()))
    )
    ends = np.cumsum(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    return (merge_spans(pairs[start:end]) for start, end in zip([0, *ends], ends))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def iter_gaps(spans: list[tuple[int, int]], size: int) -> Iterator[slice]:
    """Iterate over the slices of ``[0, size)`` that the merged spans do not cover."""
    boundaries = [0, *(boundary for span in spans for boundary in span), size]
    return map(slice, boundaries[::2], boundaries[1::2])


def _build_shared_passages(
    texts: DataFrame, windows: Windows, anchor_length: int
) -> SharedPassages:
    """Extract runs of windows with a repeated anchor as passages, and deduplicate them."""
    find_runs = partial(
        _split_into_anchor_runs, windows=windows, anchor_length=anchor_length
    )
    run_schema = (
        f"{_POSITION_DDL}, offset int, windows int, anchor bigint, occurrences int"
    )
    passage_schema = f"{_POSITION_DDL}, size int, route bigint, text binary"
    with early_shuffle_cleanup(texts.sparkSession):
        with stashed(map_batches(texts, find_runs, run_schema)) as runs:
            routed = materialize(_route_repeated_runs(runs, windows, anchor_length))
        extracted = map_batches(
            texts.join(routed, _POSITION_COLUMNS),
            partial(_extract_passages, windows=windows),
            passage_schema,
        )
        with stashed(extracted) as passages:
            distinct = materialize(_deduplicate_passages(passages))
            return SharedPassages(
                windows,
                distinct,
                materialize(_find_duplicate_passages(passages, distinct)),
            )


def _route_repeated_runs(
    runs: DataFrame, windows: Windows, anchor_length: int
) -> DataFrame:
    """Route the runs with a repeated anchor and collect them into one sorted array per text.

    A full-window anchor has no surrounding context, so its passages are always substrings of the
    cell whose route they share, regardless of how often it occurs.
    """
    cell_hash = F.xxhash64(*_POSITION_COLUMNS, F.floor(F.col("offset") / windows.cell))
    use_cell_route = (F.col("count") <= MAX_SHARING_COUNT) | F.lit(
        anchor_length == windows.length
    )
    route = F.when(use_cell_route, F.col("cell")).otherwise(F.col("anchor"))
    routes = (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("count"), F.min(cell_hash).alias("cell"))
        .filter(F.col("count") > 1)
        .select("anchor", route.alias("route"))
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("offset", "windows", "route")))
    return (
        salted_join(runs, routes, ["anchor"])
        .groupBy(*_POSITION_COLUMNS)
        .agg(sorted_runs.alias("runs"))
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    position = F.struct(*_POSITION_COLUMNS)
    return (
        passages.groupBy("route", "size", "text")
        .agg(
            F.min(position).alias("first"),
            (F.min(position) != F.max(position)).alias("has_copy"),
        )
        .select("first.*", "size", "route", "text", "has_copy")
    )


def _find_duplicate_passages(passages: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return all occurrences of duplicated passages, flagging the first with ``is_first``.

    Joining on position instead of text keeps a frequent passage from becoming a hot key.
    """
    joined = passages.join(
        distinct.select(*_POSITION_COLUMNS, "has_copy"), _POSITION_COLUMNS, "left"
    )
    duplicates = joined.filter(F.coalesce("has_copy", F.lit(True)))
    return duplicates.select(
        *_POSITION_COLUMNS, "size", F.col("has_copy").isNotNull().alias("is_first")
    )


def _split_into_anchor_runs(
    batches: Batches, windows: Windows, anchor_length: int
) -> Iterator[dict]:
    """Split each text's windows into runs that share an anchor, and count occurrences per run."""
    for batch in batches:
        units = windows.unit(batch["text"])
        if units.sizes.max() < windows.length:
            continue
        text_idx, offset, count, anchor = _find_anchor_occurrences(
            units, windows.length, anchor_length
        )
        run_starts = _find_group_starts(text_idx, anchor, offset // windows.cell)
        yield {
            **_get_positions(batch, text_idx[run_starts], 0),
            "offset": offset[run_starts],
            "windows": np.add.reduceat(count, run_starts),
            "anchor": anchor[run_starts].view(np.int64),
            "occurrences": np.diff(run_starts, append=len(text_idx)),
        }


def _find_anchor_occurrences(
    units: ByteUnits, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor occurrence's text index, first window offset, window count and hash."""
    anchor_starts, anchors = map(
        np.concatenate, zip(*_winnow(units.symbols(), length, anchor_length))
    )
    window_counts = np.maximum(units.sizes - length + 1, 0)
    boundaries = np.sort(
        np.concatenate([anchor_starts, units.first, units.first + window_counts])
    )
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    text_idx = units.text_of(boundaries[:-1])
    offset = starts - units.first[text_idx]
    anchor = anchors[np.searchsorted(anchor_starts, starts, "right") - 1]
    in_bounds = (counts > 0) & (offset < window_counts[text_idx])
    return tuple(column[in_bounds] for column in (text_idx, offset, counts, anchor))


def _winnow(symbols: np.ndarray, length: int, anchor_length: int) -> Iterator[tuple]:
    """Yield, in batches, the window indices where the anchor changes and the new anchor hashes.

    An anchor that spans two batches is counted twice, at the cost of one unnecessary passage.
    """
    position_mask = np.uint64(2**32 - 1)
    for start in range(0, len(symbols) - length + 1, _WINDOW_BATCH_SIZE):
        hashes = hash_ngrams(
            symbols[start : start + _WINDOW_BATCH_SIZE + length - 1], anchor_length
        )
        # Store the position in the low 32 bits to break ties in favor of the leftmost n-gram.
        sort_keys = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(sort_keys, length - anchor_length + 1)
        run_starts = _find_group_starts(min_keys)
        yield start + run_starts, hashes[min_keys[run_starts] & position_mask]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _extract_passages(batches: Batches, windows: Windows) -> Iterator[dict]:
    """Merge adjacent runs with the same route and cell into passages, and extract their text."""
    for batch in batches:
        units, runs = windows.unit(batch["text"]), batch["runs"].flatten()
        text_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
        offset, count, route = (field.to_numpy() for field in runs.flatten())
        cumulative_gap = offset - (np.cumsum(count) - count)
        group_starts = _find_group_starts(
            text_idx, route, cumulative_gap, offset // windows.cell
        )
        size = np.add.reduceat(count, group_starts) + windows.length - 1
        unit_starts = units.first[text_idx[group_starts]] + offset[group_starts]
        yield {
            **_get_positions(batch, text_idx[group_starts], offset[group_starts]),
            "size": size,
            "route": route[group_starts],
            "text": units.stretches(unit_starts, unit_starts + size),
        }


def _find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and the indices of rows that differ from the previous row in any column."""
    changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.append(True, changed))


def _get_positions(
    batch: pa.RecordBatch, rows: np.ndarray, offset: np.ndarray | int
) -> dict:
    positions = {name: batch[name].to_numpy()[rows] for name in _POSITION_COLUMNS}
    return {**positions, "start": positions["start"] + offset}


def _text_byte_lengths(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch["text"]).to_numpy()
