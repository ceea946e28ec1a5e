"""Deques and priority queues of suffix tuples that spill to disk when they exceed a task's memory budget.

Tuples are processed in blocks: arrays with one row of ``PRIORITY``, ``POSITION`` and ``SHARED`` per tuple.
"""

from __future__ import annotations

import uuid
import weakref
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem

PRIORITY, POSITION, SHARED = range(3)
_TUPLE_BYTES = 12
# Memory overhead of a NumPy array, excluding its data.
_BLOCK_OVERHEAD_BYTES = 160


def pack_tuples(
    priorities: np.ndarray | int,
    positions: np.ndarray,
    lcp_lengths: np.ndarray | int = 0,
) -> np.ndarray:
    block = np.empty((len(positions), 3), np.int32)
    block[:, PRIORITY], block[:, POSITION], block[:, SHARED] = (
        priorities,
        positions,
        lcp_lengths,
    )
    return block


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices, using counting sort for bytes and NumPy's much faster value sort for 32-bit keys."""
    if keys.itemsize == 1:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64)
    packed <<= 32
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= 2**32 - 1
    return packed


class SpillManager:
    """Context manager for a task's memory budget and a spill directory under ``uri`` that is deleted on exit."""

    def __init__(self, uri: str, memory_bytes: int):
        self._files, base_dir = FileSystem.from_uri(uri)
        if isinstance(self._files, LocalFileSystem):
            self._files = LocalFileSystem(use_mmap=True)
        self._folder = f"{base_dir}/spill-{uuid.uuid4().hex}"
        self._removals: list[weakref.finalize] = []
        self.memory_bytes = memory_bytes
        self.block_rows = max(4, memory_bytes // 1024)
        self.bytes_held = 0
        self.tapes_in_memory: set[SpillableDeque] = set()

    def __enter__(self) -> SpillManager:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for finalizer in self._removals:
            finalizer.detach()
        if self._removals:
            self._files.delete_dir(self._folder)

    @property
    def files_written(self) -> int:
        return len(self._removals)

    def array(self, chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate chunks into a read-only array. Large arrays spill to a file, memory-mapped if it is local."""
        chunks, buffered, n_bytes = (
            (chunk.astype(dtype, copy=False) for chunk in chunks),
            [np.empty(0, dtype)],
            0,
        )
        for chunk in chunks:
            buffered.append(chunk)
            n_bytes += chunk.nbytes
            if n_bytes > self.memory_bytes // 4:
                return np.frombuffer(
                    self._write(chain(buffered, chunks)).read_buffer(), dtype
                )
        return np.concatenate(buffered)

    def make_room(self) -> None:
        """If the memory budget is exceeded, spill all in-memory blocks to one new file, grouped by deque."""
        if self.bytes_held <= self.memory_bytes:
            return
        deques = list(self.tapes_in_memory)
        file = self._write(block for deque in deques for block in deque.in_memory)
        start = 0
        for deque in deques:
            stop = start + sum(map(len, deque.in_memory))
            offsets = [*range(start, stop, self.block_rows), stop]
            deque.on_disk.extend(
                _SpillSegment(file, *bounds) for bounds in pairwise(offsets)
            )
            deque.in_memory.clear()
            start = stop
        self.tapes_in_memory.clear()
        self.bytes_held = 0

    def _write(self, chunks: Iterable[np.ndarray]):
        """Write chunks to a new file and return a read handle. The file is deleted once the handle is unreferenced."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        self._files.create_dir(self._folder)
        with self._files.open_output_stream(path, buffer_size=2**20) as stream:
            for chunk in chunks:
                stream.write(chunk.tobytes())
        file = self._files.open_input_file(path)
        self._removals.append(weakref.finalize(file, self._files.delete_file, path))
        return file


class _SpillSegment(NamedTuple):
    file: object
    first: int
    stop: int

    def read(self) -> np.ndarray:
        content = self.file.read_at(
            (self.stop - self.first) * _TUPLE_BYTES, self.first * _TUPLE_BYTES
        )
        return np.frombuffer(content, np.int32).reshape(-1, 3)


class SpillableDeque:
    """A sequence of blocks that can be popped from either end. Older blocks may be spilled to disk."""

    def __init__(self, spill_manager: SpillManager):
        self._spill = spill_manager
        self.on_disk: list[_SpillSegment] = []
        self.in_memory: list[np.ndarray] = []

    def __bool__(self) -> bool:
        return bool(self.on_disk or self.in_memory)

    def append(self, block: np.ndarray) -> None:
        self.in_memory.append(block)
        self._spill.tapes_in_memory.add(self)
        self._spill.bytes_held += block.nbytes + _BLOCK_OVERHEAD_BYTES
        self._spill.make_room()

    def take_first(self) -> np.ndarray:
        return (
            self.on_disk.pop(0).read()
            if self.on_disk
            else self._released(self.in_memory.pop(0))
        )

    def take_last(self) -> np.ndarray:
        return (
            self._released(self.in_memory.pop())
            if self.in_memory
            else self.on_disk.pop().read()
        )

    def _released(self, block: np.ndarray) -> np.ndarray:
        self._spill.bytes_held -= block.nbytes + _BLOCK_OVERHEAD_BYTES
        return block


class PriorityQueue:
    """A monotone priority queue: pushed priorities must not be below the last one popped. Ties are FIFO.

    The ascending ``boundaries`` split priorities into buckets, each a ``SpillableDeque``. A single-priority
    bucket needs no sorting, so it can be any size. Any other bucket is yielded as one block to be sorted in memory.
    """

    def __init__(self, spill_manager: SpillManager, boundaries: np.ndarray):
        self._spill = spill_manager
        self._edges = np.concatenate(
            [[np.iinfo(np.int32).min], boundaries, [np.iinfo(np.int32).max]]
        ).astype(np.int32)
        self._pages: dict[int, SpillableDeque] = defaultdict(
            lambda: SpillableDeque(spill_manager)
        )

    def push(self, block: np.ndarray) -> None:
        if (block[1:, PRIORITY] < block[:-1, PRIORITY]).any():
            block = block.take(stable_argsort(block[:, PRIORITY]), axis=0)
        offsets = np.searchsorted(block[:, PRIORITY], self._edges)
        for bucket_id in np.flatnonzero(offsets[1:] > offsets[:-1]).tolist():
            self._pages[bucket_id].append(
                block[offsets[bucket_id] : offsets[bucket_id + 1]].copy()
            )

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield blocks in priority order, each with the lowest priority that may still be pushed after it.

        Tuples within a block are in insertion order.
        """
        for bucket_id, (lower, upper) in enumerate(pairwise(self._edges.tolist())):
            bucket = self._pages[bucket_id]
            is_single_priority = upper == lower + 1
            while bucket:
                blocks, n_rows = [], 0
                while bucket and not (
                    is_single_priority and n_rows >= self._spill.block_rows
                ):
                    blocks.append(bucket.take_first())
                    n_rows += len(blocks[-1])
                yield np.concatenate(blocks), lower if is_single_priority else upper
            del self._pages[bucket_id]
