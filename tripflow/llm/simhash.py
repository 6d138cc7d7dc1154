"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tripflow.llm.bit_slices import find_pairs_within_radius
from tripflow.llm.components import find_connected_components, find_local_components
from tripflow.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    alias_columns,
    text_bytes,
)
from tripflow.llm.tasks import (
    Batches,
    annotate,
    map_batches,
    to_object_array,
    rebatch_by_key,
)
from tripflow.operators.joins import lookup_join, salted_join
from tripflow.schemas import unique_column_name
from tripflow.scratch import leaves_only_its_result, materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Buckets with more fingerprints than this are split further before pairwise comparison.
BUCKET_SIZE = 2048

_ROWS_PER_COMPARISON = 4096


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its group.

    Two documents share an edge if the Hamming distance between their fingerprints is at most
    ``max_distance``. Each group is a connected component, identified by its smallest id. No edge
    is missed: identical fingerprints are deduplicated, and large buckets are split, not truncated.

    Null and empty texts have fingerprint zero and are matched normally. Long texts are never
    truncated, and duplicate rows are preserved. A row with a null id is assigned to its group but
    does not affect ``component_id``, which is null only if every id in the group is null. Empty
    input returns no rows, and other columns are ignored.
    """
    members = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_join(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, preserving all columns.

    The first row in the ordering defined by :mod:`tripflow.llm` is kept. Ties between rows with
    the same id and text are broken arbitrarily.
    """
    members = _assign_groups(docs, shingle_words, max_distance, BUCKET_SIZE)
    key_cols = {
        unique_column_name(docs, name): column
        for name, column in document_key().items()
    }
    first_keys = members.groupBy("root").agg(
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first")
    )
    deduped = docs.withColumns(key_cols).dropDuplicates([*key_cols])
    return deduped.join(
        first_keys.select("first.*").toDF(*key_cols), [*key_cols], "left_semi"
    ).drop(*key_cols)


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half the shingle hashes.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. Repeated shingles count once per occurrence.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return (``node``, ``parent``) edges connecting all near-duplicate ``fingerprint`` values.

    Each bucket emits at most one edge per fingerprint, regardless of how many of its pairs match.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    bucketed = _assign_buckets(
        fingerprints.select("fingerprint").distinct(), max_distance, bucket_size
    )
    bucketed = bucketed.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    return map_batches(bucketed, find_edges, "node bigint, parent bigint")


@leaves_only_its_result
def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``root``, its group's smallest fingerprint."""

    def compute_fingerprints(texts: pa.Array) -> Iterator[tuple]:
        return (
            (compute_simhash(text, shingle_words),) for text in to_object_array(texts)
        )

    keyed = docs.select(
        "doc_id", *alias_columns({**document_key(), "text": text_bytes()})
    )
    hashed = materialize(
        annotate(keyed, compute_fingerprints, "fingerprint bigint", "text").drop("text")
    )
    components = find_connected_components(
        find_near_duplicate_edges(hashed, max_distance, bucket_size)
    )
    joined = salted_join(
        hashed, components.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Assign each fingerprint to several small buckets so every near-duplicate pair shares one.

    By the pigeonhole principle, a pair within ``max_distance`` matches exactly on at least one of
    ``max_distance + 1`` bit blocks. The same holds for the bits not yet used in the bucket key, so
    oversized buckets are split again on those. This handles both corpus growth and skew from large
    near-duplicate groups.
    """
    n_blocks = max(max_distance + 1, 2)
    remaining_bits = 64
    finalized = []
    bucketed = fingerprints.withColumns(
        {"bucket": F.lit(0), "rest": F.col("fingerprint")}
    )
    while remaining_bits >= n_blocks:
        bucketed = materialize(
            _split_buckets(bucketed, n_blocks, remaining_bits // n_blocks)
        )
        remaining_bits -= remaining_bits // n_blocks
        bucket_counts = bucketed.groupBy("bucket").count()
        oversized = materialize(
            bucket_counts.filter(F.col("count") > bucket_size).select("bucket")
        )
        if oversized.isEmpty():
            break
        finalized.append(
            lookup_join(bucketed, oversized, ["bucket"], "left_anti", stored=True)
        )
        bucketed = lookup_join(
            bucketed, oversized, ["bucket"], "left_semi", stored=True
        )
    return reduce(DataFrame.unionByName, finalized, bucketed).drop("rest")


def _split_buckets(bucketed: DataFrame, n_blocks: int, block_bits: int) -> DataFrame:
    """Emit one row per bit block, hashing the block into ``bucket`` and removing it from ``rest``."""
    sub_buckets = []
    for offset in range(0, n_blocks * block_bits, block_bits):
        shifted = F.shiftrightunsigned("rest", offset)
        bucket = F.xxhash64(
            "bucket", F.lit(offset), shifted.bitwiseAND(2**block_bits - 1)
        )
        high_bits = F.shiftleft(F.shiftrightunsigned(shifted, block_bits), offset)
        rest = high_bits.bitwiseOR(F.col("rest").bitwiseAND(2**offset - 1))
        sub_buckets.append(F.struct(bucket.alias("bucket"), rest.alias("rest")))
    return bucketed.select("fingerprint", F.inline(F.array(*sub_buckets)))


def _find_spanning_edges(batches: Batches, max_distance: int) -> Iterator[dict]:
    rebatched = rebatch_by_key(
        batches, "bucket", lambda batch: np.ones(len(batch)), _ROWS_PER_COMPARISON
    )
    for batch in rebatched:
        buckets = batch["bucket"].to_numpy()
        hashes = batch["fingerprint"].to_numpy()
        pairs = find_pairs_within_radius(
            hashes, np.searchsorted(buckets, buckets, "right"), max_distance
        )
        parents = hashes[find_local_components(len(hashes), *pairs)]
        yield {"node": hashes[parents != hashes], "parent": parents[parents != hashes]}
