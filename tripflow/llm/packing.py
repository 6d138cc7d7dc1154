"""Pack documents into fixed-length training sequences with little padding.

The packing plan is computed from the length histogram, whose size is independent of the corpus
size, using shortest-pack-first histogram packing (Krell et al., "Efficient sequence packing
without cross-contamination", 2021).
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tokenization import ID_BYTES
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordering import BUCKET, with_running_totals, get_bucket_count
from tripflow.scratch import materialize
from tripflow.sources.frames import create_arrow_dataframe

CAPACITY = 4096


class Placement(NamedTuple):
    """Assignment of equal-length chunks to consecutive sequences.

    Chunks starting at ``first_rank`` fill sequences starting at ``first_sequence``. Each sequence
    receives ``per_sequence`` chunks, beginning at token ``offset``.
    """

    length: int
    first_rank: int
    first_sequence: int
    offset: int
    per_sequence: int


class _PackingPattern(NamedTuple):
    """``count`` consecutive sequences with identical chunk lengths and ``used`` tokens each."""

    used: int
    first_sequence: int
    count: int


def split_into_chunks(tokenized: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split each row's ``ids`` into chunks of ``capacity`` tokens, plus any remainder.

    Each chunk has ``doc_id``, ``doc_tokens``, ``ids``, ``length`` and ``start``, its token offset
    in the document. Documents that fit in one sequence are never split. Duplicate rows and rows
    with a null ID are processed like any other. Other columns are dropped.
    """
    non_empty_docs = tokenized.select(
        "doc_id", "ids", (F.length("ids") / ID_BYTES).cast("bigint").alias("doc_tokens")
    ).filter(F.col("doc_tokens") > 0)
    starts = F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity)))
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
    ids = F.substring(
        "ids", (F.col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    return non_empty_docs.withColumn("start", starts).select(
        "doc_id", "start", length.alias("length"), ids.alias("ids"), "doc_tokens"
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    Chunks must have a ``doc_id``, a ``start`` and a ``length`` between 1 and ``capacity``.
    Sequences are numbered from 0, filled contiguously and hold at most ``capacity`` tokens.
    Chunks of equal length are ordered by a hash of ``doc_id`` and ``start``, so packing is
    reproducible. Duplicate chunks and chunks with a null ID each get their own position. Empty
    input returns no rows. Existing ``sequence_id`` and ``offset`` columns are overwritten; all
    other columns pass through.
    """
    sort_key = F.xxhash64("doc_id", "start").alias("order")
    row_struct = F.struct("*").alias("piece")
    keyed_chunks = materialize(
        chunks.select(F.col("length").cast("bigint"), sort_key, row_struct)
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keyed_chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have between 1 and {capacity} tokens"
        )

    plan = _group_placements_by_length(
        chunks.sparkSession, shortest_pack_first(histogram, capacity)
    )
    candidates = F.filter(
        "placements", lambda placement: placement.first_rank <= F.col("rank")
    )
    assigned_chunks = (
        lookup_join(
            _rank_within_length(keyed_chunks, histogram), plan, ["length"], stored=True
        )
        .withColumn("placement", F.element_at(candidates, -1))
        .select("piece", "length", "rank", "placement.*")
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("offset + (rank - first_rank) % per_sequence * length")
    chunk = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned_chunks.select(chunk.alias("piece")).select("piece.*")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and the chunk ``lengths``.

    The lengths mark document boundaries for attention masking.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign chunks, longest first, to the shortest sequences that can fit them.

    Sequences are tracked as patterns with a count, and each length adds at most two patterns, so
    the cost depends only on the capacity. A new sequence takes as many chunks of the current
    length as fit; otherwise a corpus of equally short documents would use one sequence each.
    """
    patterns: list[_PackingPattern] = []
    num_sequences = 0
    for length, num_chunks in sorted(histogram.items(), reverse=True):
        remaining = num_chunks
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                used, first_sequence, available = heapq.heappop(patterns)
                per_sequence, count = 1, min(available, remaining)
                if count < available:
                    heapq.heappush(
                        patterns,
                        _PackingPattern(
                            used, first_sequence + count, available - count
                        ),
                    )
            else:
                used, first_sequence = 0, num_sequences
                per_sequence = min(capacity // length, remaining)
                count = remaining // per_sequence
                num_sequences += count
            yield Placement(
                length, num_chunks - remaining + 1, first_sequence, used, per_sequence
            )
            heapq.heappush(
                patterns,
                _PackingPattern(used + per_sequence * length, first_sequence, count),
            )
            remaining -= count * per_sequence


def _group_placements_by_length(
    spark: SparkSession, placements: Iterator[Placement]
) -> DataFrame:
    schema = dict.fromkeys(Placement._fields, "bigint")
    df = create_arrow_dataframe(
        spark, (placement._asdict() for placement in placements), schema
    )
    sorted_placements = F.sort_array(F.collect_list(F.struct(*Placement._fields[1:])))
    return df.groupBy("length").agg(sorted_placements.alias("placements"))


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each length from 1, bucketing frequent lengths to avoid a skewed sort."""
    bucket_size = sum(histogram.values()) // get_bucket_count(chunks) + 1
    rows = (
        {"length": length, "slices": n // bucket_size + 1}
        for length, n in histogram.items()
    )
    bucket_counts = create_arrow_dataframe(
        chunks.sparkSession, rows, {"length": "bigint", "slices": "bigint"}
    )
    # Bucket by the high bits of the hash so that ranks do not depend on the number of buckets.
    bucket_id = F.shiftright(F.shiftright("order", 32) * F.col("slices"), 32)
    bucketed = lookup_join(chunks, bucket_counts, ["length"], stored=True).withColumn(
        BUCKET, bucket_id
    )
    return with_running_totals(bucketed, ["length"], ["order"], {"rank": F.lit(1)})
