"""Simple-8b word-aligned encoding of unsigned 32-bit ids, with escapes.

The top four bits of each 64-bit word are a selector that divides the other 60 bits into equal-width slots,
least significant first. An all-ones slot is an escape: its id is the next entry in a separate list, so one
large id does not widen adjacent slots. Words never span blocks of ``IDS_PER_BLOCK`` ids, and each block's
word and escape offsets are stored, so decoding can start at any block.

Encoding and decoding are vectorized: all words with the same selector are processed at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sidelined.llm.batches import lengths_to_offsets

# Slot count and bits per slot for each selector. The first two selectors encode runs of zeros.
SELECTOR_SLOT_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
IDS_PER_BLOCK = 1024
_PAYLOAD_BITS = 60
# Divisible by every slot count, so per-id costs can be compared as small integers.
_SLOT_COUNT_LCM = 1680
_BLOCKS_PER_BATCH = 256


class PackedIds(NamedTuple):
    """Encoded ids. ``blocks`` holds each block's word offset and escape offset, followed by the two totals."""

    blocks: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> PackedIds:
    """Encode the ids, zero-padding the last block."""
    blocks = np.pad(
        ids.astype(np.uint32, copy=False), (0, -len(ids) % IDS_PER_BLOCK)
    ).reshape(-1, IDS_PER_BLOCK)
    batches = [
        _encode_blocks(blocks[i : i + _BLOCKS_PER_BATCH])
        for i in range(0, len(blocks) or 1, _BLOCKS_PER_BATCH)
    ]
    words, escapes, n_words, n_escapes = (
        np.concatenate(column) for column in zip(*batches)
    )
    return PackedIds(
        np.column_stack([lengths_to_offsets(n_words), lengths_to_offsets(n_escapes)]),
        words,
        escapes,
    )


def decode(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids in the range [``start``, ``stop``), reading only the blocks that contain them."""
    (first_word, first_escape), (end_word, end_escape) = packed.blocks[
        [start // IDS_PER_BLOCK, -(-stop // IDS_PER_BLOCK)]
    ]
    words = packed.words[first_word:end_word]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(np.take(SELECTOR_SLOT_COUNTS, selectors))
    ids = np.zeros(offsets[-1], np.uint32)
    is_escaped = np.zeros(offsets[-1], bool)
    for selector, slots, width in _nonzero_width_layouts(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        values = words[word_indices] >> (slots * width).astype(np.uint64) & (
            2**width - 1
        )
        positions = offsets[word_indices] + slots
        ids[positions], is_escaped[positions] = values, values == 2**width - 1
    ids[is_escaped] = packed.escapes[first_escape:end_escape]
    return ids[start % IDS_PER_BLOCK :][: stop - start]


def _encode_blocks(
    blocks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode full blocks, returning the words, the escapes and the per-block count of each."""
    ids = blocks.ravel()
    best_selectors = _cheapest_selectors(blocks).ravel()
    is_word_start = _mark_word_starts(
        np.array(SELECTOR_SLOT_COUNTS, np.uint8).take(best_selectors)
    )
    offsets = np.flatnonzero(is_word_start)
    selectors = best_selectors[offsets]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    is_escaped = np.zeros(len(ids), bool)
    for selector, slots, width in _nonzero_width_layouts(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        positions = offsets[word_indices] + slots
        values = np.minimum(ids[positions].astype(np.uint64), 2**width - 1)
        is_escaped[positions] = values == 2**width - 1
        words[word_indices] |= np.bitwise_or.reduce(
            values << (slots * width).astype(np.uint64)
        )
    counts_per_block = [
        np.count_nonzero(flags.reshape(blocks.shape), axis=1)
        for flags in (is_word_start, is_escaped)
    ]
    return words, ids[is_escaped], *counts_per_block


def _nonzero_width_layouts(selectors: np.ndarray) -> list[tuple[int, np.ndarray, int]]:
    """Return (selector, column vector of slot indices, bit width) for each selector in use with a nonzero width."""
    used = np.flatnonzero(np.bincount(selectors))
    return [
        (
            selector,
            np.arange(SELECTOR_SLOT_COUNTS[selector])[:, None],
            SELECTOR_BIT_WIDTHS[selector],
        )
        for selector in used
        if SELECTOR_BIT_WIDTHS[selector]
    ]


def _cheapest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return the selector with the fewest bits per id for a word starting at each id. An escape costs half a word."""
    min_costs = np.full(blocks.shape, np.iinfo(np.uint16).max, np.uint16)
    for selector, (n_slots, width) in enumerate(
        zip(SELECTOR_SLOT_COUNTS, SELECTOR_BIT_WIDTHS)
    ):
        overflows = _sliding_sums(
            (blocks >= max(2**width - 1, 1)).view(np.uint8), n_slots
        ).astype(np.uint16)
        if not width:
            # Zero runs cannot encode escapes, so any nonzero id must make them cost more than one word per id.
            overflows = np.minimum(overflows, 1) * (2 * n_slots)
        costs = (overflows + 2) * (
            len(SELECTOR_SLOT_COUNTS) * _SLOT_COUNT_LCM // n_slots
        ) + selector
        min_costs_view = min_costs[:, : costs.shape[1]]
        np.minimum(min_costs_view, costs, out=min_costs_view)
    return (min_costs & (len(SELECTOR_SLOT_COUNTS) - 1)).astype(np.uint8)


def _sliding_sums(flags: np.ndarray, width: int) -> np.ndarray:
    sums, span = flags, 1
    for bit in f"{width:b}"[1:]:
        sums = sums[:, :-span] + sums[:, span:]
        span = 2 * span
        if bit == "1":
            sums = sums[:, :-1] + flags[:, span:]
            span = span + 1
    return sums


def _mark_word_starts(slot_counts: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word start positions, advancing through all blocks at once, one word at a time."""
    is_word_start = np.zeros(len(slot_counts), bool)
    positions = np.arange(0, len(slot_counts), IDS_PER_BLOCK)
    while len(positions):
        is_word_start[positions] = True
        positions += slot_counts[positions]
        positions = positions[positions % IDS_PER_BLOCK > 0]
    return is_word_start
