"""Exact substring deduplication using suffix arrays.

Spark partitions the corpus so that identical windows always land in the same shard, and each task suffix-sorts
its shard in external memory. Shards consist of segments: runs of windows whose anchors occur more than once.
Each anchor is assigned to one of the text buckets that contain it, and that bucket (``home``) is the partition
key. Copies of a passage are therefore co-located as long segments with very little overlap.

A hot anchor (one with very many occurrences) would skew its shard. Its identical segments are deduplicated by
an aggregation, and the distinct ones are split again with whole windows as anchors to spread them over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    length,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from sidelined.llm.anchors import find_anchored_runs
from sidelined.llm.batches import split_by_size, flatten_bytes, lengths_to_offsets
from sidelined.llm.corpus import documents, materialize_step
from sidelined.llm.induced_sorting import iter_suffixes_descending
from sidelined.llm.spilling import (
    POSITION,
    SHARED,
    PriorityQueue,
    SpillManager,
    pack_tuples,
)
from sidelined.storage import release, row_count, get_scratch_dir

# A passage is a document or a segment of one, starting at byte offset ``origin``.
_PASSAGE_KEY = ["doc_id", "origin"]
_BUCKET_BITS = 14


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    anchor: int = 32,
    skew_threshold: int = 256,
    shard_bytes: int = 2**28,
    memory_bytes: int = 2**26,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also starts earlier in the corpus.

    Corpus order is by document id, then byte offset. Substrings may overlap but never cross documents, and
    are matched against the original input. The result has, per ``doc_id``: ``n_bytes``, ``n_removed``,
    the maximal removed ``spans`` (end exclusive) and the ``kept`` bytes, which may end mid-character.

    The other parameters only affect performance: anchors with more than ``skew_threshold`` occurrences are
    redistributed, shards average at most ``shard_bytes``, and a task's queues spill to the shared scratch
    directory once they exceed ``memory_bytes``.

    Nothing is removed from null, empty or short texts. Among identical texts, the one with the smallest id is
    kept. See ``corpus.documents`` for how null ids, duplicate ids and extra columns are handled.
    """
    if window < 2 or not 1 <= anchor <= window:
        raise ValueError("a window needs at least two bytes, and room for its anchor")
    spark = docs.sparkSession
    texts = documents(docs).select("doc_id", col("text").cast("binary").alias("bytes"))

    passages = texts.withColumn("origin", lit(0))
    segment_dfs = []
    duplicate_dfs = []
    # Deduplicate hot windows as merged runs first. Only those that remain hot are deduplicated individually.
    for anchor_size, merge_hot_runs in (
        (anchor, False),
        (window, True),
        (window, False),
    ):
        segment_dfs.append(
            _build_candidate_segments(
                passages, window, anchor_size, skew_threshold, merge_hot_runs
            )
        )
        hot_segments = segment_dfs[-1].where("home IS NULL")
        first_occurrences = hot_segments.groupBy("bytes").agg(
            F.min(struct(*_PASSAGE_KEY)).alias("first")
        )
        passages = materialize_step(first_occurrences.select("first.*", "bytes"))
        duplicate_dfs.append(
            hot_segments.join(passages, _PASSAGE_KEY, "left_anti").select(
                "doc_id", "origin", "end"
            )
        )
        if not row_count(passages):
            break

    segments = reduce(DataFrame.union, segment_dfs).where("home IS NOT NULL")
    total_bytes = segments.agg(F.sum(col("end") - col("origin"))).first()[0] or 0
    n_shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_bytes // shard_bytes),
    )
    shards = (
        segments.repartition(n_shards, "home")
        .select(*_PASSAGE_KEY, "bytes")
        .sortWithinPartitions(*_PASSAGE_KEY)
    )
    find_repeats = partial(
        _find_repeats_in_shard,
        window=window,
        uri=get_scratch_dir(spark).uri,
        memory_bytes=memory_bytes,
    )
    repeats = shards.mapInArrow(find_repeats, "doc_id bigint, start int, end int")
    spans = materialize_step(
        _merge_byte_ranges(reduce(DataFrame.union, duplicate_dfs, repeats))
    )
    release(*segment_dfs)

    deduped = when(col("spans").isNull(), col("bytes")).otherwise(
        _remove_spans(col("bytes"), col("spans"))
    )
    return texts.join(spans, "doc_id", "left").select(
        "doc_id",
        length("bytes").cast("bigint").alias("n_bytes"),
        coalesce("n_removed", lit(0)).alias("n_removed"),
        coalesce("spans", array()).alias("spans"),
        deduped.alias("kept"),
    )


def _build_candidate_segments(
    passages: DataFrame,
    window: int,
    anchor: int,
    skew_threshold: int,
    merge_hot_runs: bool,
) -> DataFrame:
    """Assign each candidate window to one segment: a passage with its ``end`` and ``home`` (null for hot anchors).

    Adjacent runs with the same ``home`` are merged. Runs with hot anchors are merged only if ``merge_hot_runs`` is set.
    """
    find_runs = partial(_find_runs, window=window, anchor=anchor)
    runs = materialize_step(
        passages.mapInArrow(
            find_runs, "anchor bigint, doc_id bigint, origin int, start int, length int"
        )
    )
    bucket = F.min(xxhash64(*_PASSAGE_KEY, shiftright("start", _BUCKET_BITS)))
    anchors = runs.groupBy("anchor").agg(count("*").alias("n"), bucket.alias("home"))
    buckets = materialize_step(
        anchors.where("n > 1").select(
            "anchor", when(col("n") <= skew_threshold, col("home")).alias("home")
        )
    )

    window_spec = Window.partitionBy(*_PASSAGE_KEY).orderBy("start")
    prev_run = lag(struct("home", (col("start") + col("length")).alias("stop"))).over(
        window_spec
    )
    same_bucket = (
        prev_run["home"].eqNullSafe(col("home"))
        if merge_hot_runs
        else prev_run["home"] == col("home")
    )
    extends_prev = same_bucket & (prev_run["stop"] == col("start"))
    candidates = runs.join(buckets, "anchor").withColumn(
        "first", when(extends_prev, None).otherwise(col("start"))
    )
    merged = candidates.withColumn(
        "first",
        F.max("first").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    merged = merged.groupBy(*_PASSAGE_KEY, "first", "home").agg(
        (F.sum("length") + window - 1).cast("int").alias("size")
    )
    bounds = materialize_step(merged)
    release(runs, buckets)

    origin = col("origin") + col("first")
    content = substring("bytes", col("first") + 1, col("size"))
    segments = bounds.join(passages, _PASSAGE_KEY).select(
        "doc_id", origin, origin + col("size"), content, "home"
    )
    segments = materialize_step(
        segments.toDF("doc_id", "origin", "end", "bytes", "home")
    )
    release(bounds)
    return segments


def _merge_byte_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into ``spans`` and sum their lengths as ``n_removed``."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = ranges.withColumn(
        "first", when(col("start") <= prev_max_end, None).otherwise(col("start"))
    )
    marked = marked.withColumn(
        "start",
        F.max("first").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    spans = marked.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_removed"),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def extract_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], length(content))
        return substring(content, start + 1, end - start).cast("string")

    # array_join only accepts strings; neither cast changes the underlying bytes.
    return array_join(transform(sequence(lit(0), size(spans)), extract_gap), "").cast(
        "binary"
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_size(batches, "bytes"):
        runs = find_anchored_runs(*flatten_bytes(batch["bytes"]), window, anchor)
        passage_keys = {name: batch[name].take(runs.row) for name in _PASSAGE_KEY}
        yield pa.record_batch(
            {
                "anchor": runs.anchor,
                **passage_keys,
                "start": runs.start,
                "length": runs.length,
            }
        )


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], window: int, uri: str, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges covered by duplicate windows. Segments must be sorted so shard order is corpus order."""
    metadata = [np.empty((3, 0), np.int64)]

    def iter_segment_bytes() -> Iterator[np.ndarray]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["bytes"])
            metadata.append(
                np.array(
                    [
                        batch["doc_id"].to_numpy(),
                        batch["origin"].to_numpy(),
                        np.diff(offsets),
                    ]
                )
            )
            yield data

    with SpillManager(uri, memory_bytes) as spill_manager:
        text = spill_manager.array(iter_segment_bytes(), np.uint8)
        doc_ids, origins, sizes = np.hstack(metadata)
        offsets = lengths_to_offsets(sizes)
        position_queue = PriorityQueue(
            spill_manager, np.arange(0, len(text), 4 * spill_manager.block_rows)
        )
        for starts in _find_duplicate_starts(
            iter_suffixes_descending(text, window, spill_manager), offsets, window
        ):
            position_queue.push(pack_tuples(starts, starts))
        for block, _ in position_queue.drain():
            starts = np.sort(block[:, POSITION])
            is_gap = np.diff(starts) > 1
            first_pos, last_pos = (
                starts[np.append(True, is_gap)],
                starts[np.append(is_gap, True)],
            )
            segment_idx = np.searchsorted(offsets, first_pos, "right") - 1
            shift = (origins[segment_idx] - offsets[segment_idx]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[segment_idx],
                    "start": first_pos + shift,
                    "end": last_pos + shift + window,
                }
            )


def _find_duplicate_starts(
    suffixes: Iterator[np.ndarray], offsets: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield all but the earliest start in each interval of identical windows, ignoring windows that cross segments."""
    sentinel = offsets[-1]
    carried_earliest = np.empty(0, np.int64)
    for block in suffixes:
        is_interval_start = block[:, SHARED] < window
        # Most intervals are singletons and have no duplicates. The last interval may continue in the next block.
        candidates = np.flatnonzero(
            ~(is_interval_start & np.append(is_interval_start[1:], False))
        )
        starts = block[candidates, POSITION].astype(np.int64)
        intervals = np.cumsum(is_interval_start[candidates])
        earliest = np.full(intervals[-1] + 1, sentinel)
        in_bounds = (
            starts + window <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        starts = np.concatenate([carried_earliest, starts[in_bounds]])
        intervals = np.concatenate(
            [np.zeros_like(carried_earliest), intervals[in_bounds]]
        )
        np.minimum.at(earliest, intervals, starts)
        yield starts.compress(starts != earliest[intervals])
        carried_earliest = earliest[-1:][earliest[-1:] != sentinel]
