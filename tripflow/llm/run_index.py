"""A run-length compressed Burrows-Wheeler (BWT) index, sampled at run boundaries.

The index follows Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text
searching in BWT-runs bounded space" (2020). Matching statistics are streamed as in Boucher et
al., "PHONI" (2021), except that self-matches are excluded.
"""

from collections.abc import Sequence

import numpy as np

# Symbol 0 is end-of-text padding, 1 is the separator, and the 256 byte values follow.
_SEPARATOR = 1
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class RunLengthIndex:
    """An index over byte strings that stores a few integers per BWT run.

    Neither the text nor its suffix array is retained, so near-duplicates add little memory. Match
    lengths are exact up to ``horizon``; a longer match is reported as at least that long.
    """

    def __init__(self, texts: Sequence[bytes], horizon: int):
        self.sizes = np.fromiter(map(len, texts), np.int64)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8) + np.uint16(
            _SEPARATOR + 1
        )
        symbols[self.starts + self.sizes] = _SEPARATOR

        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self._end_rows = np.argsort(suffixes[: len(texts)])
        self._heads = np.flatnonzero(np.append(True, bwt[1:] != bwt[:-1]))
        self._tails = np.append(self._heads[1:], len(symbols)) - 1

        run_symbols = bwt[self._heads]
        runs_by_symbol = np.argsort(run_symbols, kind="stable")
        run_lengths = (self._tails - self._heads + 1)[runs_by_symbol]
        self._shifts = np.empty(self.runs, np.int64)
        self._shifts[runs_by_symbol] = (
            np.cumsum(run_lengths) - run_lengths - self._heads[runs_by_symbol]
        )

        # The LF mapping makes the last row of a run adjacent to the first row of the next run of
        # the same symbol. Their samples give the longest common prefix (LCP) of those suffixes.
        same_symbol = (
            run_symbols[runs_by_symbol[:-1]] == run_symbols[runs_by_symbol[1:]]
        )
        prev_runs = runs_by_symbol[:-1][same_symbol]
        next_runs = runs_by_symbol[1:][same_symbol]
        tail_samples = suffixes[self._tails[prev_runs]]
        head_samples = suffixes[self._heads[next_runs]]
        boundary_lcp = 1 + _common_prefix_lengths(
            symbols, tail_samples, head_samples, horizon
        )
        self._across_head, self._across_tail = np.zeros((2, self.runs), np.int32)
        self._across_head[next_runs] = self._across_tail[prev_runs] = boundary_lcp

    @property
    def runs(self) -> int:
        """The number of equal-symbol runs in the BWT."""
        return len(self._heads)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest match between each position and any other position.

        The result for byte ``j`` of text ``i`` is at ``starts[i] + j``. All texts are processed
        together, from last byte to first. A row's longest match is with the row above or below.
        Within a run both LCPs grow by one per step; at a run boundary the sampled LCP caps them.
        """
        longest_first = np.argsort(-self.sizes)
        sizes = self.sizes[longest_first]
        rows = self._end_rows[longest_first]
        ends = self.starts[longest_first] + sizes
        lcp_above, lcp_below = np.zeros((2, len(rows)), np.int32)
        match_lengths = np.zeros(self._tails[-1] + 1, np.int32)
        active_counts = np.searchsorted(-sizes, -np.arange(sizes[0]))
        for step, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            lcp_above = lcp_above[:n_active] + 1
            lcp_below = lcp_below[:n_active] + 1
            run = self._tails.searchsorted(rows)
            np.minimum(
                lcp_above,
                self._across_head[run],
                out=lcp_above,
                where=rows == self._heads[run],
            )
            np.minimum(
                lcp_below,
                self._across_tail[run],
                out=lcp_below,
                where=rows == self._tails[run],
            )
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self._shifts[run]
        return match_lengths


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_KEY, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]

    suffixes = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    rows = np.arange(size)
    tied = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    order = np.argsort(keys)
    while rows.size:
        keys, tied = keys[order], tied[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        group_ranks = np.maximum.accumulate(rows * is_group_start) + 1
        suffixes[rows], ranks[tied] = tied, group_ranks
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows, tied = rows[unresolved], tied[unresolved]
        keys = (
            group_ranks[unresolved] << 32
            | ranks[np.minimum(tied + prefix_length, size)]
        )
        # The keys are already sorted except within small groups, which a merge-based sort exploits.
        order = np.argsort(keys, kind="stable")
        prefix_length = 2 * prefix_length
    return suffixes


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, horizon: int
) -> np.ndarray:
    """Return each suffix pair's LCP length, comparing four symbols at a time up to ``horizon``."""
    padded = np.append(symbols, np.zeros(4, symbols.dtype)).astype("<u2")
    packed_symbols = np.ndarray(len(symbols) + 1, "<u8", padded, strides=(2,))
    lengths = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    for offset in range(0, horizon, 4):
        diff_bits = (
            packed_symbols[left[active_pairs] + offset]
            ^ packed_symbols[right[active_pairs] + offset]
        )
        lengths[active_pairs] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 16
        )
        active_pairs = active_pairs[diff_bits == 0]
    return lengths
