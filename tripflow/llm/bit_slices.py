"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at once."""

import numpy as np

from tripflow.llm.units import concat_ranges

LANES = 64

# Unrelated fingerprints differ in about half their bits, so the first checks prune most blocks.
_EARLY_EXIT_CHECK_INTERVAL = 8
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs ``i < j < ends[i]`` whose 64-bit fingerprints differ in at most ``radius`` bits.

    Each probe compares one fingerprint with a block of 64. Its bit-sliced counter has one word
    per counter bit and one lane per fingerprint in the block. The counter is biased so a lane
    overflows when its distance exceeds the radius. A probe is pruned once all lanes overflow.
    """
    fingerprints = fingerprints.view(np.uint64)
    planes = to_bit_planes(fingerprints)
    query, block, active_mask = _build_probes(ends)
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        active_mask * np.uint64(bias >> position & 1) for position in range(width)
    ]
    for start_bit in range(0, 64, _EARLY_EXIT_CHECK_INTERVAL):
        query_fingerprints = fingerprints[query]
        differences = [
            planes[bit][block] ^ -(query_fingerprints >> np.uint64(bit) & np.uint64(1))
            for bit in range(start_bit, start_bit + _EARLY_EXIT_CHECK_INTERVAL)
        ]
        for plane_a, plane_b in zip(differences[::2], differences[1::2]):
            active_mask &= ~_carry_save_add(counter_bits, plane_a, plane_b)
        active_probes = np.flatnonzero(active_mask)
        query, block, active_mask, *counter_bits = (
            values[active_probes]
            for values in (query, block, active_mask, *counter_bits)
        )
    probe, lane = np.nonzero(_unpack_bits(active_mask))
    return query[probe], block[probe] * LANES + lane


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that word ``[b, k]`` holds bit ``b`` of fingerprints ``64 k`` to ``64 k + 63``."""
    bits = np.pad(_unpack_bits(fingerprints), ((0, -len(fingerprints) % LANES), (0, 0)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _build_probes(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, block index and lane mask for each fingerprint's candidate blocks."""
    query_indices = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    first_blocks = (query_indices + 1) // LANES
    counts = (ends[query_indices] - 1) // LANES - first_blocks + 1
    query = np.repeat(query_indices, counts)
    block = concat_ranges(first_blocks, counts)
    low, high = (
        np.clip(bound - block * LANES, 0, LANES) for bound in (query + 1, ends[query])
    )
    return query, block, _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]


def _carry_save_add(
    counter_bits: list[np.ndarray], plane_a: np.ndarray, plane_b: np.ndarray
) -> np.ndarray:
    """Add two bit planes to the counters with a carry-save adder and return the overflow mask."""
    partial_sum = plane_a ^ plane_b
    carry = plane_a & plane_b | counter_bits[0] & partial_sum
    counter_bits[0] = counter_bits[0] ^ partial_sum
    for bit in range(1, len(counter_bits)):
        counter_bits[bit], carry = counter_bits[bit] ^ carry, counter_bits[bit] & carry
    return carry


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
