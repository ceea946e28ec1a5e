"""Build a shard's suffix array and longest common prefix (LCP) array with external-memory induced sorting.

This follows Bingmann, Fischer and Osipov ("Inducing suffix and LCP arrays in external memory", 2013),
operating on blocks of tuples. A suffix is *L-type* if it is greater than the next one and *S-type*
otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Given the sorted
LMS suffixes, an ascending pass induces the order of all L-type suffixes, from which a descending pass
induces the order of all S-type suffixes. An initial pair of passes assigns lexicographic names to the LMS
substrings, and the LMS suffixes are sorted by recursing on those names.

Each pass drains a priority queue of tuples. A tuple holds a suffix's position and, in ``SHARED``, its LCP
with the previous tuple, or 0 if that must be computed from the text. Unlike in the paper, tuples do not
store their preceding symbols: the text is read in place, from a file if it is large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from sidelined.llm.spilling import (
    POSITION,
    PRIORITY,
    SHARED,
    PriorityQueue,
    SpillManager,
    SpillableDeque,
    stable_argsort,
    pack_tuples,
)

MAX_TEXT_BYTES = 2**31 - 2**16
_UPWARD, _DOWNWARD = 2, -2
# With at least this many pairs, one pass per symbol is cheaper than building a matrix of all their symbols.
_MANY_PAIRS = 256
Blocks = Iterable[np.ndarray]


def iter_suffixes_descending(
    text: np.ndarray, depth: int, spill: SpillManager
) -> Iterator[np.ndarray]:
    """Iterate over the suffixes of the byte array ``text`` in descending order, with LCPs capped at ``depth``."""
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(
            f"a shard of {len(text)} bytes is beyond 32-bit positions; use smaller shards"
        )
    return (
        _RecursionLevel(text, np.arange(256), depth, spill).descending()
        if len(text)
        else iter(())
    )


class _RecursionLevel:
    """One recursion level, holding its text and its LMS positions (``valleys``).

    Less than one block of the text's symbols falls between any two adjacent ``splitters``.
    """

    def __init__(
        self, text: np.ndarray, splitters: np.ndarray, depth: int, spill: SpillManager
    ):
        self.text = text
        self.splitters = splitters
        self.depth = depth
        self.spill = spill
        self.valleys = spill.array(
            _iter_lms_positions(text, spill.block_rows), np.int32
        )

    def descending(self) -> Iterator[np.ndarray]:
        return self._both_sweeps(
            self._ascending_valleys() if len(self.valleys) else (), self.depth
        )

    def _ascending_valleys(self) -> Iterator[np.ndarray]:
        """Yield the sorted LMS suffixes. Matching names give most of each LCP; the remainder is read from the text."""
        prev_position = len(self.text)
        for block in self._reversed(self._reduced().descending()):
            lms_indices = block[:, POSITION]
            reduced_lcp = block[:, SHARED]
            positions = self.valleys[lms_indices]
            known_lcp = (
                self.valleys[lms_indices + reduced_lcp] - positions + (reduced_lcp > 0)
            )
            lcp = _compute_lcp_lengths(
                self.text,
                positions,
                _shift_right(positions, prev_position),
                known_lcp,
                self.depth,
            )
            yield pack_tuples(0, positions, lcp)
            prev_position = positions[-1]

    def _reduced(self) -> _RecursionLevel:
        """Build the next level from the LMS substring names. The reduced text is at most half as long."""
        block_rows = self.spill.block_rows
        name_queue = PriorityQueue(
            self.spill, np.arange(block_rows, len(self.valleys), block_rows)
        )
        splitters = []
        name_count = 0
        for lms_indices, names in self._named_stretches():
            name_queue.push(pack_tuples(lms_indices, names))
            splitters.extend(names[-name_count % block_rows :: block_rows])
            name_count += len(names)
        text = self.spill.array(
            (_order_by_priority(block) for block, _ in name_queue.drain()), np.int32
        )
        return _RecursionLevel(
            text, np.unique(splitters), -(-self.depth // 2), self.spill
        )

    def _named_stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield LMS indices and the lexicographic names of their LMS substrings. Equal substrings share a name."""
        text = self.text
        lms = self.valleys
        block_rows = self.spill.block_rows
        unsorted_lms = (
            pack_tuples(0, lms[start : start + block_rows])
            for start in range(0, len(lms), block_rows)
        )
        prev_name = prev_position = prev_length = 0
        for positions in self._regrouped(
            map(self._valleys_in, self._both_sweeps(unsorted_lms, depth=0))
        ):
            lms_indices = _searchsorted_in_order(lms, positions)
            ends = np.where(
                lms_indices + 1 < len(lms),
                lms.take(lms_indices + 1, mode="clip"),
                len(text),
            )
            lengths = ends - positions + 1
            limits = np.where(lengths == _shift_right(lengths, prev_length), lengths, 0)
            is_new = (
                _compute_lcp_lengths(
                    text, positions, _shift_right(positions, prev_position), 0, limits
                )
                < lengths
            )
            names = prev_name - np.cumsum(is_new)
            yield lms_indices, names
            prev_name = names[-1]
            prev_position = positions[-1]
            prev_length = lengths[-1]

    def _valleys_in(self, descending_block: np.ndarray) -> np.ndarray:
        s_positions = descending_block[:, POSITION][
            np.flatnonzero(descending_block[:, PRIORITY] & 1 == 0)
        ]
        return s_positions.compress(
            (s_positions > 0)
            & (self.text.take(s_positions - 1) > self.text.take(s_positions))
        )

    def _both_sweeps(self, lms_blocks: Blocks, depth: int) -> Iterator[np.ndarray]:
        l_type_blocks = map(_filter_induced, self._sweep(lms_blocks, _UPWARD, depth))
        return self._sweep(self._reversed(l_type_blocks), _DOWNWARD, depth)

    def _sweep(self, seeds: Blocks, direction: int, depth: int) -> Iterator[np.ndarray]:
        """Yield the sorted ``seeds`` merged with all suffixes they induce. LCPs are skipped if ``depth`` is 0.

        A suffix's priority is its first symbol times ``direction``, plus one for a seed. Each suffix induces
        its predecessor in the text unless the predecessor would have a lower priority.
        """

        def get_priority(positions: np.ndarray) -> np.ndarray:
            return self.text.take(positions).astype(np.int32) * direction

        queue = PriorityQueue(
            self.spill, np.unique(direction * self.splitters[:, None] + np.arange(3))
        )
        if direction == _UPWARD:
            last_position = np.array([len(self.text) - 1])
            queue.push(pack_tuples(get_priority(last_position), last_position))
        for block in seeds:
            block[:, PRIORITY] = get_priority(block[:, POSITION]) + 1
            queue.push(block)

        prev_position = len(self.text)
        for block, priority_bound in queue.drain():
            if priority_bound > block[0, PRIORITY]:
                block = _induce_chains(block, get_priority, priority_bound)
            positions, lcp = block[:, POSITION].astype(np.int64), block[:, SHARED]
            symbols = self.text.take(positions - 1)
            induced_priorities = np.multiply(symbols, direction, dtype=np.int32)
            inducers = np.flatnonzero(
                (positions > 0) & (induced_priorities >= priority_bound)
            )
            inducers = inducers[
                stable_argsort(
                    symbols[inducers] if direction == _UPWARD else ~symbols[inducers]
                )
            ]
            induced = pack_tuples(induced_priorities[inducers], positions[inducers] - 1)
            if depth:
                unknown = np.flatnonzero(lcp == 0)
                neighbor_positions = np.where(
                    unknown > 0, positions[unknown - 1], prev_position
                )
                lcp[unknown] = _compute_lcp_lengths(
                    self.text, positions[unknown], neighbor_positions, 0, depth
                )
                # For adjacent suffixes with the same first symbol, the LCP is 1 + the minimum LCP between their inducers.
                pairs = np.flatnonzero(induced[1:, PRIORITY] == induced[:-1, PRIORITY])
                downcast_lcp = lcp.astype(np.min_scalar_type(depth))
                min_lcp = _range_minima(
                    downcast_lcp, inducers[pairs] + 1, inducers[pairs + 1] + 1
                )
                induced[pairs + 1, SHARED] = np.minimum(min_lcp, depth - 1) + 1
            queue.push(induced)
            prev_position = positions[-1]
            yield block

    def _reversed(self, blocks: Blocks) -> Iterator[np.ndarray]:
        """Yield the tuples in reverse order, shifting LCPs so that each still refers to the preceding tuple."""
        stack, carry_lcp = SpillableDeque(self.spill), 0
        for block in self._regrouped(blocks):
            stack.append(block)
        while stack:
            _, positions, lcp = stack.take_last()[::-1].T
            yield pack_tuples(0, positions, _shift_right(lcp, carry_lcp))
            carry_lcp = lcp[-1]

    def _regrouped(self, blocks: Blocks) -> Iterator[np.ndarray]:
        """Coalesce small or empty blocks into larger ones, preserving row order."""
        buffer, buffered_rows = [], 0
        for block in blocks:
            buffer.append(block)
            buffered_rows += len(block)
            if 2 * buffered_rows >= self.spill.block_rows:
                yield np.concatenate(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield np.concatenate(buffer)


def _filter_induced(block: np.ndarray) -> np.ndarray:
    return block.compress(block[:, PRIORITY] & 1 == 0, axis=0)


def _order_by_priority(block: np.ndarray) -> np.ndarray:
    """Return the tuple values in priority order. The priorities must be consecutive integers."""
    priorities = block[:, PRIORITY].astype(np.int64)
    values = np.empty(len(block), np.int32)
    values[priorities - priorities.min()] = block[:, POSITION]
    return values


def _searchsorted_in_order(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Run ``searchsorted``, looking up the values in sorted order for better CPU cache locality."""
    order = stable_argsort(values)
    indices = np.empty(len(values), np.int64)
    indices[order] = np.searchsorted(sorted_array, values[order])
    return indices


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([[fill_value], values[:-1]])


def _iter_lms_positions(text: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    """Yield the LMS positions, where the symbol value decreases and the next change is an increase."""
    changes = np.empty(0, np.int64)
    for start in range(0, len(text) - 1, chunk_size):
        chunk = text[start : start + chunk_size + 1]
        changes = np.concatenate(
            [changes[-1:], start + 1 + np.flatnonzero(chunk[1:] != chunk[:-1])]
        )
        is_decrease = text[changes] < text[changes - 1]
        yield changes[:-1].compress(is_decrease[:-1] & ~is_decrease[1:])


def _induce_chains(
    block: np.ndarray, get_priority: Callable, priority_bound: int
) -> np.ndarray:
    """Sort a multi-priority page, adding the chains of suffixes it induces within its own priority range.

    Within a priority, induced suffixes follow the queued tuples in the order of their inducers. Pointer
    doubling over the inducers resolves that order in a number of steps logarithmic in the chain length.
    """
    levels = [block]
    parents = [np.arange(len(block))]
    offset = 0
    while len(levels[-1]):
        priorities, positions, _ = levels[-1].T
        induced_priorities = get_priority(positions - 1)
        inducers = np.flatnonzero(
            (positions > 0)
            & (priorities <= induced_priorities)
            & (induced_priorities < priority_bound)
        )
        levels.append(
            pack_tuples(induced_priorities[inducers], positions[inducers] - 1)
        )
        parents.append(offset + inducers)
        offset += len(priorities)
    page = np.concatenate(levels)
    parents = np.concatenate(parents)

    in_chain = np.arange(len(page)) >= len(block)
    in_chain[parents[len(block) :]] = True
    chain_indices = np.flatnonzero(in_chain)
    keys = page[chain_indices, PRIORITY].astype(np.int64) << 32 | np.minimum(
        chain_indices, len(block)
    )
    parents = np.cumsum(in_chain)[parents[chain_indices]] - 1
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == len(keys):
            break
        keys = ranks << 32 | ranks[parents]
        parents = parents[parents]
    page[len(block) :] = page[len(block) :].take(
        np.argsort(ranks[chain_indices >= len(block)]), axis=0
    )
    return page.take(stable_argsort(page[:, PRIORITY]), axis=0)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for each range, using a sparse table."""
    levels = np.frexp((stops - starts).astype(np.float32))[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        np.minimum(
            table[level, : -(2**level)],
            table[level, 2**level :],
            out=table[level + 1, : -(2**level)],
        )
    row_offsets = levels.astype(np.int64) * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )


def _compute_lcp_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray | int,
    limits: np.ndarray | int,
) -> np.ndarray:
    """Return each suffix pair's LCP length, capped at ``limits``, assuming the first ``known_lcp`` symbols match."""
    limits = np.minimum(limits, len(text) - np.maximum(left, right))
    lcp = np.zeros(len(left), np.int64) + known_lcp
    pending = np.flatnonzero(lcp < limits)
    while len(pending):
        stride = min(128, 4 + 8192 // len(pending))
        offsets = lcp[pending]
        match_counts = _count_matching_symbols(
            text, left[pending] + offsets, right[pending] + offsets, stride
        )
        lcp[pending] = offsets = offsets + match_counts
        pending = pending.compress(
            (match_counts == stride) & (offsets < limits[pending])
        )
    return np.minimum(lcp, limits)


def _count_matching_symbols(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, stride: int
) -> np.ndarray:
    """Count leading matches, up to ``stride``, for each position pair. Reads past the end repeat the last symbol."""
    if len(left) < _MANY_PAIRS:
        offsets = np.arange(stride)[:, None]
        is_equal = text.take(left + offsets, mode="clip") == text.take(
            right + offsets, mode="clip"
        )
        return np.logical_and.accumulate(is_equal).sum(axis=0)
    is_equal = np.ones(len(left), bool)
    match_counts = np.zeros(len(left), np.uint8)
    for offset in range(min(stride, len(text))):
        is_equal &= text[offset:].take(left, mode="clip") == text[offset:].take(
            right, mode="clip"
        )
        match_counts += is_equal.view(np.uint8)
    return match_counts
