"""Merge duplicates in tables where nearly all rows are distinct.

A plain aggregation first builds a map-side hash table of each scan task's rows. With few
duplicates this does not reduce the shuffle, and the table uses about ten times the on-disk size
of the task's input.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import files
from tripflow.functions.numeric import count_total
from tripflow.operators.joins import broadcast_bytes, get_rows_per_task
from tripflow.schemas import unique_column_name
from tripflow.scratch import checkpoint

MergeAggregates = Mapping[str, Callable[[str], Column]]

# Approximate rows sampled per task. A key is hot if its sampled count exceeds half this number.
SAMPLE_ROWS_PER_TASK = 100

# Assumed minimum on-disk size of a distinct row.
MIN_STORED_BYTES = 8

# Size of one Bloom filter word when broadcast as a row with its index.
BLOOM_WORD_BYTES = 32


def merge_duplicates(
    df: DataFrame, keys: Sequence[str], aggregates: MergeAggregates
) -> DataFrame:
    """Merge rows with equal ``keys`` (null-safe), combining each column using ``aggregates``.

    Each aggregate must leave a single value unchanged and support re-aggregating its own results,
    as sum and min do. Rows are repartitioned by key, with the partition count based on the row
    count, and then merged. Only hot keys are pre-aggregated before the shuffle. ``df`` is counted
    and sampled first, so it should be cheap to rescan. Sampling affects the plan, never the result.
    """
    df, rows_per_task = df.select(*keys, *aggregates), get_rows_per_task(df)
    if (
        df.isStreaming
        or _files_fit_one_task(df, rows_per_task)
        or (row_count := df.count()) <= rows_per_task
    ):
        return _aggregate_by_key(df, keys, aggregates)
    if (
        row_count > rows_per_task * _get_bypass_merge_threshold(df)
        and _max_bloom_words(df) > 0
    ):
        return _merge_with_bloom_filter(df, keys, aggregates, row_count)
    return _repartition_and_merge(
        df, keys, aggregates, row_count, _sample_hot_hashes(df, keys)
    )


def _aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregates: MergeAggregates
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )


def _repartition_and_merge(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: MergeAggregates,
    row_count: int,
    hot_hashes: list[int],
) -> DataFrame:
    if hot_hashes:
        is_hot = F.xxhash64(*keys).isin(hot_hashes)
        df = df.filter(~is_hot).unionByName(
            _aggregate_by_key(df.filter(is_hot), keys, aggregates)
        )
    num_partitions = max(
        -(-row_count // get_rows_per_task(df)),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return _aggregate_by_key(df.repartition(num_partitions, *keys), keys, aggregates)


def _merge_with_bloom_filter(
    df: DataFrame, keys: Sequence[str], aggregates: MergeAggregates, row_count: int
) -> DataFrame:
    """Shuffle all key hashes, then shuffle and merge only the rows that may be duplicates.

    Duplicate hashes are broadcast as a Bloom filter whose size is bounded regardless of their
    number. Rows that do not match it are unique. The rest are compared on the full key, so the
    result is exact.
    """
    key_hash = F.xxhash64(*keys)
    hash_col = unique_column_name(df, "key_hash")
    group_size = F.col("size")
    hashes = df.select(key_hash.alias(hash_col), F.lit(1).alias("size"))
    hot_hashes = _sample_hot_hashes(hashes, [hash_col])
    duplicate_hashes = checkpoint(
        _repartition_and_merge(
            hashes, [hash_col], {"size": F.sum}, row_count, hot_hashes
        ).filter(group_size > 1)
    )
    is_hot = 2 * group_size > get_rows_per_task(df)
    duplicate_hash_count, duplicate_row_count, hot_hashes = duplicate_hashes.agg(
        F.count("*"),
        count_total(group_size),
        F.collect_list(F.when(is_hot, F.col(hash_col))),
    ).first()
    candidates, unique_df = _split_by_bloom_filter(
        df.withColumn(hash_col, key_hash), duplicate_hashes, hash_col
    )
    # The false positive rate is below the filter's ratio of inserted hashes to bits.
    false_positives = (
        (row_count - duplicate_row_count)
        * duplicate_hash_count
        // (64 * _max_bloom_words(df))
    )
    merged_df = _repartition_and_merge(
        candidates,
        keys,
        aggregates,
        min(row_count, duplicate_row_count + false_positives),
        hot_hashes,
    )
    return merged_df.unionByName(unique_df)


def _split_by_bloom_filter(
    df: DataFrame, hashes: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``hash_col`` may be in ``hashes`` and the rest.

    Both outputs omit ``hash_col``. Each hash sets two bits in a single 64-bit word of the filter,
    so each row needs only one lookup.
    """
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    word_index = F.pmod(hash_col, F.lit(_max_bloom_words(df))).alias(word_col)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_col} >>> {shift}) % 64))" for shift in (52, 58)
        )
    )
    bloom_filter = hashes.groupBy(word_index).agg(F.bit_or(mask).alias(bits_col))
    joined_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    is_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    matched_df, unmatched_df = (
        joined_df.filter(condition).drop(hash_col, word_col, bits_col)
        for condition in (is_match, ~is_match)
    )
    return matched_df, unmatched_df


def _max_bloom_words(df: DataFrame) -> int:
    return broadcast_bytes(df) // BLOOM_WORD_BYTES


def _sample_hot_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    sample = df.sample(min(1.0, SAMPLE_ROWS_PER_TASK / get_rows_per_task(df)), seed=0)
    hash_counts = sample.groupBy(F.xxhash64(*keys)).count()
    return [
        key_hash
        for key_hash, _ in hash_counts.filter(
            2 * F.col("count") > SAMPLE_ROWS_PER_TASK
        ).collect()
    ]


def _get_bypass_merge_threshold(df: DataFrame) -> int:
    """Return the shuffle partition count above which a task first buffers its rows in memory."""
    conf = df.sparkSession.sparkContext.getConf()
    return int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def _files_fit_one_task(df: DataFrame, rows_per_task: int) -> bool:
    """Check from the input file sizes whether the rows fit in one task, avoiding a count."""
    locations = (files.locate(df.sparkSession, unquote(uri)) for uri in df.inputFiles())
    cumulative_bytes = accumulate(
        fs.getFileStatus(path).getLen() for fs, path in locations
    )
    within_limit = (
        total <= rows_per_task * MIN_STORED_BYTES for total in cumulative_bytes
    )
    return next(within_limit, False) and all(within_limit)
