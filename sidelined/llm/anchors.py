"""Minimizer-based prefiltering to discard unique windows before the shuffle.

A window's anchor is its minimizer: the n-gram within it that has the lowest hash (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows have identical anchors, so a window whose anchor occurs once in
the corpus is unique. Adjacent windows usually share an anchor, so each run of them is stored as one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sidelined.llm.batches import hash_windows

_WINDOWS_PER_CHUNK = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class AnchoredRuns(NamedTuple):
    """Runs of ``length`` consecutive windows sharing an ``anchor``, from symbol offset ``start`` in text ``row``."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray


def find_anchored_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> AnchoredRuns:
    """Group each text's windows of ``window`` symbols into runs that share a minimizer of ``anchor`` symbols."""
    if not 1 <= anchor <= window:
        raise ValueError(f"an anchor of {anchor} does not fit a window of {window}")
    chunks = [
        np.empty((4, 0), np.int64),
        *_iter_runs_by_chunk(symbols, offsets, window, anchor),
    ]
    anchors, rows, starts, lengths = np.hstack(chunks)
    return AnchoredRuns(
        anchors, rows, starts.astype(np.int32), lengths.astype(np.int32)
    )


def _iter_runs_by_chunk(
    symbols: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> Iterator[np.ndarray]:
    """Yield runs, processing the input in chunks that fit the CPU cache regardless of text length."""
    eligible_rows = np.flatnonzero(np.diff(offsets) >= window)
    text_bounds = np.column_stack(
        [offsets[eligible_rows], offsets[eligible_rows + 1] - window + 1]
    ).ravel()
    for chunk_start in range(0, len(symbols) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = hash_windows(
            symbols[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1], anchor
        )
        anchor_idx = _sliding_argmin(hashes, window - anchor + 1)
        is_boundary = np.concatenate(
            [[True], anchor_idx[1:] != anchor_idx[:-1], [True]]
        )
        is_boundary[
            text_bounds[
                slice(
                    *np.searchsorted(
                        text_bounds, [chunk_start, chunk_start + len(anchor_idx)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        run_starts = chunk_start + run_bounds[:-1]
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        runs = np.array(
            [
                hashes[anchor_idx[run_bounds[:-1]]].view(np.int64),
                rows,
                run_starts - offsets[rows],
                np.diff(run_bounds),
            ]
        )
        yield runs[:, run_starts + window <= offsets[rows + 1]]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return (keys & _POSITION_MASK).view(np.int64)
