"""Bit-sliced Hamming distance search over 64 fingerprints at a time.

Fingerprints are transposed into bit planes: word ``k`` of plane ``p`` holds bit ``p`` of the 64 fingerprints
in block ``k``, one per lane. Comparing a query with a block takes one XOR per plane. The 64 distances
accumulate in vertical counters, and the block is pruned as soon as all of them exceed the radius.
"""

from __future__ import annotations

import numpy as np

from sidelined.llm.batches import concat_ranges

BITS = LANES = 64
_ALL_LANES_MASK = np.uint64(2**LANES - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into an array of shape (planes, blocks)."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, radius: int, equal_bits: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices ``i`` and ``j`` of pairs within Hamming distance ``radius``, where ``starts[i] <= j < i``.

    Bit planes set in the ``equal_bits`` mask are assumed to match and are skipped.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    n_blocks = np.where(
        indices > starts, (indices - 1) // LANES - starts // LANES + 1, 0
    )
    query_idx, block_idx = np.repeat(indices, n_blocks), concat_ranges(
        starts // LANES, n_blocks
    )
    skip_low = np.maximum(starts[query_idx] - LANES * block_idx, 0).astype(np.uint64)
    skip_high = np.maximum(LANES * (block_idx + 1) - query_idx, 0).astype(np.uint64)
    active_lanes = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)

    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = np.array(
        [
            np.full(len(active_lanes), _ALL_LANES_MASK * (bias >> bit & 1))
            for bit in range(counter_bits)
        ]
    )
    planes_to_check = [plane for plane in range(BITS) if not equal_bits >> plane & 1]
    for offset in range(0, len(planes_to_check), 2):
        queries = fingerprints[query_idx]
        differences = [
            planes[plane, block_idx] ^ (_ALL_LANES_MASK * (queries >> plane & 1))
            for plane in planes_to_check[offset : offset + 2]
        ]
        active_lanes &= ~_carry_save_add(counters, *differences)
        active_idx = np.flatnonzero(active_lanes)
        query_idx, block_idx, active_lanes, counters = (
            query_idx[active_idx],
            block_idx[active_idx],
            active_lanes[active_idx],
            counters[:, active_idx],
        )
        if not len(active_idx):
            break
    pair_idx, lane_idx = np.nonzero(_unpack_bits(active_lanes))
    return query_idx[pair_idx], LANES * block_idx[pair_idx] + lane_idx


def _carry_save_add(
    counters: np.ndarray, a: np.ndarray, b: np.ndarray | int = 0
) -> np.ndarray:
    """Add two bits to the counter of each lane with a carry-save adder, and return the lanes that overflow."""
    partial_sum = a ^ b
    carry = (a & b) | (partial_sum & counters[0])
    counters[0] ^= partial_sum
    for counter_plane in counters[1:]:
        counter_plane ^= carry
        carry &= ~counter_plane
    return carry


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)
