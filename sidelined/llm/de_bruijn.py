"""Deduplicate word spans by compacting the corpus's de Bruijn graph.

Each window of k words is an edge from its first k - 1 words (``tail``) to its last k - 1 (``head``), and
each document is a walk. Edges that occur at least twice are merged into nonbranching paths. Each path's
words are hashed at its first occurrence, and every later occurrence is verified against that digest
before it is removed.

As in genome assembly (Chikhi, Limasset and Medvedev, 2016), compaction starts within minimizers: if all
runs of edges that share an anchor contain the same word sequence, each run is emitted as a single row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lead,
    sort_array,
    struct,
    xxhash64,
)

from sidelined.llm.anchors import find_anchored_runs
from sidelined.llm.batches import (
    split_by_size,
    mix64,
    concat_ranges,
    hash_windows,
    hash_words,
)
from sidelined.llm.corpus import documents, materialize_step
from sidelined.storage import release

_EDGE_KEY = ["tail", "head", "length"]
_SPAN_FIELDS = ("start", "end", "source_id", "source_start")
_SPANS = pa.list_(pa.struct({name: pa.int64() for name in _SPAN_FIELDS}))
_WORD_AND_SPACE = re.compile(rb"\s*+\S+\s*")


def remove_repeated_spans(
    docs_df: DataFrame, window: int = 20, anchor: int = 8, separator: str | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start offset, and are matched against the original input.
    The output has one row per ``doc_id`` with ``n_words``, ``n_removed``, the removed ``spans`` (zero-based
    word offsets, end exclusive, plus the source location) and the remaining ``text``. Whitespace is preserved
    unless a ``separator`` is given to join the words. ``anchor`` affects performance, not the result.

    Nothing is removed from texts that are null, empty or shorter than a window. Among identical texts, the
    one with the smallest id is kept. See ``corpus.documents`` for how null ids, duplicate ids and extra
    columns are handled.
    """
    if not 2 <= anchor <= window:
        raise ValueError(
            "the anchor needs at least two words, and at most those of a window"
        )
    docs_df = documents(docs_df).withColumn("text", col("text").cast("binary"))
    walks_df = _find_candidate_walks(docs_df, window, anchor)
    edges_df = materialize_step(_find_repeated_edges(walks_df))
    paths_df = materialize_step(
        _add_path_digests(_find_nonbranching_paths(edges_df), docs_df, window)
    )
    duplicates_df = materialize_step(_collect_duplicate_spans(walks_df, paths_df))
    release(walks_df, edges_df, paths_df)

    fields = ",".join(f"{name}:bigint" for name in _SPAN_FIELDS)
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<{fields}>>, text string"
    return docs_df.join(duplicates_df, "doc_id", "left").mapInArrow(
        partial(_remove_spans_in_batches, separator=separator), schema
    )


def _find_candidate_walks(docs_df: DataFrame, window: int, anchor: int) -> DataFrame:
    """Locate walks of ``length`` edges from ``tail`` to ``head`` whose anchor occurs at least twice."""
    find_runs = partial(_find_runs, window=window, anchor=anchor)
    runs_df = materialize_step(
        docs_df.mapInArrow(
            find_runs,
            "anchor bigint, spelling bigint, doc_id bigint, start int, length int",
        )
    )
    has_identical_runs = F.min("spelling") == F.max("spelling")
    anchors_df = runs_df.groupBy("anchor").agg(
        count("*").alias("n"), has_identical_runs.alias("whole")
    )
    repeated_anchors_df = materialize_step(anchors_df.where("n > 1").drop("n"))
    candidates = runs_df.join(repeated_anchors_df, "anchor").groupBy("doc_id")
    candidates = materialize_step(
        candidates.agg(collect_list(struct("start", "length", "whole")).alias("runs"))
    )
    release(runs_df, repeated_anchors_df)
    schema = "tail bigint, head bigint, length int, doc_id bigint, start int"
    walks_df = materialize_step(
        docs_df.join(candidates, "doc_id").mapInArrow(
            partial(_emit_edges, window=window), schema
        )
    )
    release(candidates)
    return walks_df


def _find_repeated_edges(walks_df: DataFrame) -> DataFrame:
    """Return each repeated edge with its first occurrence and checksums of all its entry and exit positions."""
    edges_df = walks_df.groupBy(_EDGE_KEY).agg(
        count("*").alias("n"),
        F.min(struct("doc_id", "start")).alias("source"),
        bit_xor(xxhash64("doc_id", "start")).alias("entries"),
        bit_xor(xxhash64("doc_id", col("start") + col("length"))).alias("exits"),
    )
    return edges_df.where("n > 1").select(*_EDGE_KEY, "source.*", "entries", "exits")


def _find_nonbranching_paths(edges_df: DataFrame) -> DataFrame:
    """Return each maximal path's first edge, source ``doc_id`` and ``start``, and number of ``windows``.

    Two edges are merged when they share a node and the walks leaving one are exactly those entering the
    other, so any walk over a path's first edge traverses the whole path. Unmatched edges mark the path
    endpoints. Each path is contiguous in its source document, so endpoints can be paired without iteration.
    """
    incoming_df = edges_df.select(
        col("head").alias("node"),
        col("exits").alias("walkers"),
        struct("doc_id", (col("start") + col("length")).alias("start")).alias("stop"),
    )
    outgoing_df = edges_df.select(
        col("tail").alias("node"),
        col("entries").alias("walkers"),
        struct("doc_id", "start").alias("at"),
        *_EDGE_KEY,
    )
    endpoints_df = incoming_df.join(outgoing_df, ["node", "walkers"], "full").where(
        "stop IS NULL OR at IS NULL"
    )
    endpoints_df = endpoints_df.select(
        inline(array(coalesce("at", "stop"))),
        col("at").isNotNull().alias("opens"),
        *_EDGE_KEY,
    )
    next_offset = lead("start").over(
        Window.partitionBy("doc_id").orderBy("start", "opens")
    )
    return (
        endpoints_df.withColumn("windows", next_offset - col("start"))
        .where("opens")
        .drop("opens")
    )


def _add_path_digests(
    paths_df: DataFrame, docs_df: DataFrame, window: int
) -> DataFrame:
    """Add each path's ``size`` in words and the ``digest`` of those words in its source document."""
    path = struct(*_EDGE_KEY, "start", (col("windows") + window - 1).alias("size"))
    source_docs_df = docs_df.join(
        paths_df.groupBy("doc_id").agg(collect_list(path).alias("paths")), "doc_id"
    )
    schema = "tail bigint, head bigint, length int, source_start int, size int, source_id bigint, digest binary"
    return source_docs_df.mapInArrow(_digest_paths, schema)


def _collect_duplicate_spans(walks_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    duplicates_df = walks_df.join(paths_df, _EDGE_KEY).where(
        "doc_id <> source_id OR start <> source_start"
    )
    spans_by_doc = duplicates_df.withColumn("end", col("start") + col("size")).groupBy(
        "doc_id"
    )
    return spans_by_doc.agg(
        sort_array(collect_list(struct(*_SPAN_FIELDS, "digest"))).alias("spans")
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_size(batches, "text"):
        word_hashes, offsets = hash_words(batch["text"])
        runs = find_anchored_runs(word_hashes, offsets, window, anchor)
        node_hashes = hash_windows(word_hashes, window - 1)
        tail_idx = offsets[runs.row] + runs.start
        # A run has fewer than ``window`` edges, so its first and last nodes cover all of its words.
        run_hashes = (
            mix64(node_hashes[tail_idx]) ^ node_hashes[tail_idx + runs.length]
        ).view(np.int64) + runs.length
        locations = {
            "doc_id": batch["doc_id"].take(runs.row),
            "start": runs.start,
            "length": runs.length,
        }
        yield pa.record_batch(
            {"anchor": runs.anchor, "spelling": run_hashes, **locations}
        )


def _emit_edges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run flagged as ``whole``, and one row per edge for all other runs."""
    for batch in split_by_size(batches, "text"):
        word_hashes, offsets = hash_words(batch["text"])
        node_hashes = hash_windows(word_hashes, window - 1).view(np.int64)
        start, length, is_compactable = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["runs"].flatten().flatten()
        )
        rows_per_run = np.where(is_compactable, 1, length)
        row_idx = np.repeat(
            np.repeat(np.arange(len(batch)), batch["runs"].value_lengths()),
            rows_per_run,
        )
        start = concat_ranges(start, rows_per_run).astype(np.int32)
        length = np.repeat(length // rows_per_run, rows_per_run)
        tail_idx = offsets[row_idx] + start
        edges = {
            "tail": node_hashes[tail_idx],
            "head": node_hashes[tail_idx + length],
            "length": length,
        }
        yield pa.record_batch(
            {**edges, "doc_id": batch["doc_id"].take(row_idx), "start": start}
        )


def _digest(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def _digest_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_size(batches, "text"):
        words = [text.split() for text in batch["text"].to_pylist()]
        paths = pa.RecordBatch.from_struct_array(batch["paths"].flatten())
        row_idx = np.repeat(np.arange(len(batch)), batch["paths"].value_lengths())
        locations = zip(row_idx, paths["start"].to_numpy(), paths["size"].to_numpy())
        digests = pa.array(
            [
                _digest(words[row][start : start + size])
                for row, start, size in locations
            ]
        )
        paths = paths.rename_columns({"start": "source_start"})
        yield paths.append_column(
            "source_id", batch["doc_id"].take(row_idx)
        ).append_column("digest", digests)


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch], separator: str | None
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_size(batches, "text"):
        results = [
            _remove_verified_spans(row["text"], row["spans"] or [], separator)
            for row in batch.to_pylist()
        ]
        n_words, n_removed, spans, texts = map(list, zip(*results))
        counts = {"doc_id": batch["doc_id"], "n_words": n_words, "n_removed": n_removed}
        yield pa.record_batch(
            {
                **counts,
                "spans": pa.array(spans, _SPANS),
                "text": pa.array(texts, pa.string()),
            }
        )


def _remove_verified_spans(
    text: bytes, spans: list[dict], separator: str | None
) -> tuple[int, int, list[dict], bytes]:
    words = text.split()
    verified_spans = [
        span
        for span in spans
        if _digest(words[span["start"] : span["end"]]) == span["digest"]
    ]
    keep_mask = bytearray(b"\1" * len(words))
    for span in verified_spans:
        keep_mask[span["start"] : span["end"]] = bytes(span["end"] - span["start"])
    if separator is not None:
        text = separator.encode().join(compress(words, keep_mask))
    elif verified_spans:
        text = b"".join(compress(_WORD_AND_SPACE.findall(text), keep_mask))
    return len(words), keep_mask.count(0), verified_spans, text
