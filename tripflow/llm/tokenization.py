"""Text tokenization using a Hugging Face ``tokenizers`` file."""

import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tripflow.llm.corpus import sanitize_utf8
from tripflow.llm.tasks import annotate, chunk_by_bytes, to_object_array

ID_BYTES = 4

# Per-worker cache size, enough for the token ids of about two million words.
MEMORY_BYTES = 80 * 2**20

_BYTES_PER_CALL = 2**15
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = f"^[{_PLAIN_LETTERS}]+[.,]?$"

# Each fast path is enabled only if it produces the same ids as the full tokenizer on these samples.
_PLAIN_PROBES = ("word", "Capital,", "mIXed.", "S", _PLAIN_LETTERS)
_SPACING_PROBE = "One word,  and\tanother's:\n\n12 3 . é ! done"


def tokenize(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Add ``ids``: the full text's token ids followed by ``eos_id``, as little-endian 32-bit values.

    No other special tokens are added, and a null or empty text produces only ``eos_id``. The
    tokenizer file is read once on the driver and broadcast, so executors don't need access to it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        CachingEncoder(tokenizer_json)
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def encode_batch(texts: pa.Array) -> Iterator[tuple]:
        return (
            (ids + eos_bytes,)
            for ids in to_object_array(broadcast_encoder.value.encode(texts))
        )

    return annotate(docs, encode_batch, "ids binary", sanitize_utf8())


class CachingEncoder:
    """An encoder that caches token ids per word when the tokenizer is whitespace-insensitive."""

    def __init__(self, tokenizer_json: str, memory_bytes: int = MEMORY_BYTES):
        self._definition = tokenizer_json
        self._memory_bytes = memory_bytes
        self._known: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each non-null text as packed bytes."""
        if not self._ignores_spacing:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism: a task has one core, and each extra thread allocates its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        text_ids, *word_ids = to_object_array(
            self._encode_each(pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()]))
        )
        return text_ids == b"".join(word_ids)

    @cached_property
    def _respells_plain_words(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array([*_PLAIN_PROBES, *filter(str.isalpha, added_tokens)])
        return self._encode_plain(probes) == self._encode_each(probes)

    @cached_property
    def _spellings(self) -> list[str]:
        """Translation table from each Latin-1 code point to its normalized, pre-tokenized form."""
        chars = list(map(chr, range(0x100)))
        if normalizer := self._tokenizer.normalizer:
            chars = list(map(normalizer.normalize_str, chars))
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            chars = [
                "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(x))
                for x in chars
            ]
        return chars

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        cached_words = pa.chunked_array(
            [batch["word"] for batch in self._known], words.type
        )
        cached_ids = pa.chunked_array(
            [batch["ids"] for batch in self._known], pa.binary()
        )
        word_indices = pc.index_in(cached_words, value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays(
            [*cached_ids.filter(word_indices.is_valid()).chunks, new_ids]
        )
        self._remember(pa.record_batch({"word": new_words, "ids": new_ids}))
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Cache ``entries``. On overflow, evict the newer half, since frequent words appear early."""
        self._known.append(entries)
        while sum(batch.nbytes for batch in self._known) > self._memory_bytes:
            del self._known[len(self._known) // 2 :]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Plain words skip the normalizer and pre-tokenizer, which dominate runtime."""
        if not self._respells_plain_words:
            return self._encode_each(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        plain_indices = pc.indices_nonzero(is_plain)
        other_indices = pc.indices_nonzero(pc.invert(is_plain))
        ids = [
            self._encode_plain(words.take(plain_indices)),
            self._encode_each(words.take(other_indices)),
        ]
        return pa.concat_arrays(ids).take(
            pc.sort_indices(pa.concat_arrays([plain_indices, other_indices]))
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        tokenize_word = self._tokenizer.model.tokenize
        char_map = self._spellings
        ids = []
        punct_tokens = {char: tokenize_word(char_map[ord(char)]) for char in ".,"}
        for word in to_object_array(words):
            tokens = tokenize_word(
                word.rstrip(".,").translate(char_map)
            ) + punct_tokens.get(word[-1], [])
            ids.append(array("I", [token.id for token in tokens]).tobytes())
        return pa.array(ids, pa.binary())

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            array("I", encoding.ids).tobytes()
            for chunk in chunk_by_bytes(texts, _BYTES_PER_CALL)
            for encoding in encode(
                to_object_array(texts[chunk]).tolist(), add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.binary())
