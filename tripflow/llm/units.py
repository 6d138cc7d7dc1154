"""Tokenize a batch of texts into words or bytes, stored as flat NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Hashing is vectorized, eight bytes at a time. The few words longer than this are hashed one by one.
_LONG_WORD_BYTES = 64

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

# UTF-8 lead byte and sequence length of the ranges treated as punctuation and symbols, not letters:
# U+0080 to U+00BF, and U+2000 to U+2FFF.
_SYMBOL_RANGES = ((0xC2, 2), (0xE2, 3))


class ByteUnits:
    """Byte tokens of non-null texts, concatenated in ``data`` with a newline after each text.

    Text ``i`` starts at byte ``offsets[i]`` and has ``sizes[i]`` tokens, starting at token index
    ``first[i]``.
    """

    def __init__(self, texts: pa.Array):
        raw = texts.cast(pa.binary())
        self.data = b"\n".join([*raw.to_numpy(zero_copy_only=False), b""])
        self.sizes = pc.binary_length(raw).to_numpy().astype(np.int64)
        self.offsets = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.first = self.offsets

    def symbols(self) -> np.ndarray:
        """Return an unsigned integer for each token. Equal tokens get the same value."""
        return np.frombuffer(self.data, np.uint8)

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the original bytes of each token span."""
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given token."""
        return np.searchsorted(self.first, token_indices, "right") - 1


class WordUnits(ByteUnits):
    """Word tokens split on ASCII whitespace, with byte offsets in ``begins`` and ``ends``."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.begins, self.ends = find_true_runs(self._in_word())
        self.first = np.searchsorted(self.begins, self.offsets)
        self.sizes = np.diff(self.first, append=len(self.begins))

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        windows = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.begins
        hashes = mix64(windows[self.begins] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                windows[self.begins[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        hashes[pending] = list(
            map(xxh64_intdigest, self.stretches(pending, pending + 1))
        )
        return hashes

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return super().stretches(self.begins[starts], self.ends[ends - 1])

    def _in_word(self) -> np.ndarray:
        return np.frombuffer(self.data.translate(_NOT_SPACE), bool)


class TermUnits(WordUnits):
    """Lowercase alphanumeric tokens, excluding punctuation."""

    def __init__(self, texts: pa.Array):
        super().__init__(pc.utf8_lower(texts))

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the vocabulary and each token's index in it."""
        offsets = np.append(np.column_stack([self.begins, self.ends]), len(self.data))
        terms_and_separators = pa.StringArray.from_buffers(
            len(offsets) - 1,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        )
        encoded_terms = terms_and_separators.take(
            np.arange(0, len(offsets) - 1, 2)
        ).dictionary_encode()
        return encoded_terms.dictionary, encoded_terms.indices.to_numpy()

    def _in_word(self) -> np.ndarray:
        data = np.frombuffer(self.data, np.uint8)
        word_mask = np.frombuffer(self.data.translate(_LETTER_OR_DIGIT), bool).copy()
        for lead_byte, length in _SYMBOL_RANGES:
            word_mask[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        return word_mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, so each input bit affects all output bits."""
    for _ in range(2):
        values = values * np.uint64(_HASH_MULTIPLIER)
        values ^= values >> np.uint64(32)
    return values


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` symbols by repeatedly doubling the hashed span."""
    hashes = symbols * np.uint64(_HASH_MULTIPLIER)
    span = 1
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, step, 2**64))
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes
