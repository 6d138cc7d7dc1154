"""Locality-sensitive hashing for edit distance between sequences of word hashes.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk that emits the
current symbol, then advances or stays based on a random bit derived from the step and the symbol.
Two walks misaligned by an edit soon realign, so a small edit distance maps to a small Hamming
distance. Sampling coordinates of the embedding then makes similar sequences likely to share a
hash (Zhang and Zhang, "EmbedJoin", 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SAMPLED_COORDINATES = 4

# A walk averages two steps per symbol, so this value keeps most walks within their window.
STEPS_PER_SYMBOL = 1.5


@dataclass(frozen=True)
class WalkHashes:
    """Independent LSH repetitions, each a CGK walk with a sample of its coordinates.

    ``coins`` holds one multiplier per step and repetition. ``samples`` holds a multiplier for
    each sampled step and zero elsewhere.
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(
        cls, window_size: int, repetitions: int, rng: np.random.Generator
    ) -> "WalkHashes":
        """Generate hash functions for a window size, each using a stratified sample of steps."""
        steps = max(int(STEPS_PER_SYMBOL * window_size), 1)
        coins, weights = (
            rng.integers(2**64, size=(2, steps, repetitions), dtype=np.uint64) | 1
        )
        sample_mask = np.zeros((steps, repetitions), bool)
        for stratum in np.array_split(
            np.arange(steps), min(SAMPLED_COORDINATES, steps)
        ):
            sample_mask[rng.choice(stratum, repetitions), np.arange(repetitions)] = True
        return cls(coins, weights * sample_mask)

    @property
    def repetitions(self) -> int:
        return self.coins.shape[1]

    def first(self, repetitions: int) -> "WalkHashes":
        """Return a copy with only the first ``repetitions`` hash functions."""
        return WalkHashes(
            self.coins[:, :repetitions].copy(), self.samples[:, :repetitions].copy()
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash each row of ``windows`` once per repetition. Zeros are padding and stop the walk."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        cursors = np.tile(
            np.arange(0, padded.size, padded.shape[1]), (self.repetitions, 1)
        )
        keys = np.zeros(cursors.shape, np.uint64)
        for coins, samples in zip(self.coins, self.samples):
            symbols = padded.take(cursors)
            sampled_reps = np.flatnonzero(samples)
            keys[sampled_reps] += symbols[sampled_reps] * samples[sampled_reps, None]
            symbols *= coins[:, None]
            symbols >>= np.uint64(63)
            cursors += symbols.view(np.int64)
        return keys


def edit_distances(
    pattern: Sequence[int], text: Sequence[int], anchored: bool
) -> Iterator[int]:
    """Yield the exact edit distance from ``pattern`` to a substring ending at each text position.

    If ``anchored``, the substring is a prefix of ``text``; otherwise it starts wherever the
    distance is minimised. Implements the bit-parallel algorithm of Myers (1999).
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    distance = len(pattern)
    last_bit = len(pattern) - 1
    mask = (1 << len(pattern)) - 1
    v_pos, v_neg = mask, 0
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        h_pos = h_pos << 1 | anchored
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
        yield distance
