"""Near-duplicate document detection with SimHash.

Fingerprints within a small Hamming distance match exactly on some groups of bits, so they are bucketed by
those groups and compared within each bucket using bit slicing. No matches are missed: identical fingerprints
are deduplicated first, and oversized buckets are split by applying the same principle to their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, map_from_arrays

from sidelined.functions.arrays import constant_array
from sidelined.llm.batches import split_by_size
from sidelined.llm.bit_slices import BITS, find_close_pairs
from sidelined.llm.corpus import documents, materialize_step
from sidelined.llm.union_find import roots
from sidelined.operators.joins import lookup_join
from sidelined.storage import row_count

SEED = 42
_BUCKET_KEY = ["mask", "key"]
_SHINGLES_PER_CHUNK = 2**15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 4096
) -> DataFrame:
    """Return the ``fingerprint`` (64 bits in a bigint) and ``component_id`` for each ``doc_id``.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Each connected component
    is identified by its minimum document id. ``bucket_rows`` caps the bucket size and never affects the result.

    Texts without words, including nulls, have fingerprint zero and are matched like any other.
    See ``corpus.documents`` for the handling of null or duplicate ids and extra columns.
    """
    fingerprints = materialize_step(compute_fingerprints(docs, shingle_words))
    nodes = materialize_step(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    with_roots = nodes.join(
        roots(find_hamming_edges(nodes, radius, bucket_rows)), "node", "left"
    )
    components = with_roots.select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return lookup_join(fingerprints, components, ["fingerprint"])


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the ``fingerprint`` for each ``doc_id``: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Duplicate
    shingles are counted. A text with fewer words is a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_size(batches, "text"):
            fingerprints = [
                _compute_fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(b"".join(fingerprints), "<i8"),
                }
            )

    return documents(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    tokens = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(tokens, offset, None)
                for offset in range(min(shingle_words, len(tokens)))
            ]
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    votes = np.zeros(BITS, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return np.packbits(votes > 0).tobytes()


def find_hamming_edges(nodes: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Return edges (``a``, ``b``) that connect, directly or transitively, any two nodes within Hamming ``radius``.

    The fingerprints in ``nodes`` must be distinct.
    """
    if bucket_rows < 2**radius:
        raise ValueError(
            f"a radius of {radius} needs buckets of at least {2**radius} rows"
        )
    # Initial buckets are keyed on two groups of bits, which keeps them small even with billions of documents.
    refined_masks = {0: _refine_mask(0, radius, groups=2)}
    members = nodes.withColumn("mask", lit(0).cast("bigint"))
    finalized = []
    while True:
        mask_lookup = map_from_arrays(
            constant_array(refined_masks, "bigint"),
            constant_array(refined_masks.values(), "array<bigint>"),
        )
        members = members.select(
            "node", "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        )
        members = members.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        oversized = materialize_step(
            members.groupBy(_BUCKET_KEY).count().where(col("count") > bucket_rows)
        )
        if not row_count(oversized):
            break
        finalized.append(members.join(oversized, _BUCKET_KEY, "left_anti"))
        members = materialize_step(members.join(oversized, _BUCKET_KEY, "left_semi"))
        masks = [row["mask"] for row in oversized.select("mask").distinct().collect()]
        refined_masks = {mask: _refine_mask(mask, radius, groups=1) for mask in masks}
    buckets = (
        reduce(DataFrame.unionByName, finalized, members)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )
    return buckets.mapInArrow(
        partial(_link_buckets, radius=radius), "a bigint, b bigint"
    )


def _refine_mask(mask: int, radius: int, groups: int) -> list[int]:
    """Return wider masks such that two fingerprints within ``radius`` that match on ``mask`` match on at least one."""
    free_bits = [
        -(2**bit) if bit == BITS - 1 else 2**bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    group_masks = [
        sum(free_bits[offset :: radius + groups]) for offset in range(radius + groups)
    ]
    return [
        mask + sum(combination) for combination in combinations(group_masks, groups)
    ]


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_complete_buckets(batches):
        for mask in np.unique(rows[0]):
            _, keys, fingerprints, nodes = rows[:, rows[0] == mask]
            pairs = find_close_pairs(
                fingerprints.astype(np.uint64),
                np.searchsorted(keys, keys),
                radius,
                int(mask),
            )
            root_nodes = nodes[_component_roots(len(nodes), *pairs)]
            yield pa.record_batch(
                {"a": nodes[nodes != root_nodes], "b": root_nodes[nodes != root_nodes]}
            )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the masks, keys, fingerprints and nodes of sorted batches, split only at bucket boundaries."""
    rows = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                rows,
                [
                    batch[name].to_numpy()
                    for name in (*_BUCKET_KEY, "fingerprint", "node")
                ],
            ]
        )
        in_last_bucket = (rows[:2] == rows[:2, -1:]).all(axis=0)
        yield rows[:, ~in_last_bucket]
        rows = rows[:, in_last_bucket]
    yield rows


def _component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's connected component, so a task emits at most one edge per member."""
    parents = np.arange(n_nodes)
    while (parents[src] != parents[dst]).any():
        edge_roots = parents[src], parents[dst]
        np.minimum.at(parents, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
