"""NumPy views and hashes of the Arrow batches that tasks receive.

Many texts are held as one flat array with ``offsets``: text ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sidelined.llm.corpus import WHITE_SPACE

# The odd multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def split_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds under ``size`` bytes, not counting the slice's last value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def release_unused_memory() -> None:
    """Hand back what Arrow and the C library would otherwise keep for as long as the worker lives, idle or not."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The values of ``data`` between the ``offsets``, as bytes, without copying them."""
    bounds = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_words(
    texts: pa.Array, separators: str = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word between ASCII ``separators``, which include the space, and the texts' offsets."""
    # The padding parts the texts, and lets eight bytes be read from anywhere in a word.
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" " * 8)
    )
    in_word = data.tobytes().translate(
        bytes(chr(byte) not in separators for byte in range(256))
    )
    edges = np.flatnonzero(np.diff(np.frombuffer(in_word, bool), prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    counts = (lengths + 7) >> 3
    skipped = concat_ranges(0, counts) << 3
    left = np.repeat(lengths, counts) - skipped
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        np.repeat(starts, counts) + skipped
    ]
    chunks <<= (np.maximum(8 - left, 0) << 3).view(np.uint64)
    hashes = np.add.reduceat(
        mix64(chunks + left.view(np.uint64) * GOLDEN), lengths_to_offsets(counts)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive symbols: a polynomial, built up by doubling its span."""
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, span = symbols, 1
    for digit in f"{width:b}"[1:]:
        hashes = hashes[:-span] * pow(GOLDEN, span, 2**64) + hashes[span:]
        span = 2 * span
        if digit == "1":
            hashes = hashes[:-1] * GOLDEN + symbols[span:]
            span = span + 1
    return mix64(hashes)
