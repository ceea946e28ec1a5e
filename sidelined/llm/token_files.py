"""Read and write tokenized documents as Simple-8b encoded binary shards.

An output directory contains ``shards/*.s8b`` and a Parquet ``manifest`` listing each ``file`` with its
``n_documents``, ``n_tokens`` and global ``start`` offset. Every task attempt writes unique file names and
Spark commits the manifest, so files from failed or duplicate attempts are never read.

Shards are little-endian, with every section aligned for memory mapping:

    magic     8 bytes
    counts    4 x int64: documents, blocks, words, escapes
    doc_ids   int64 per document
    offsets   int64 per document, plus an end entry: offset of its first token
    blocks    2 x int64 per block, plus an end pair: offsets of its first word and first escape
    words     uint64 each
    escapes   uint32 each
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from sidelined.errors import CommitError, SourceError
from sidelined.llm import simple8b
from sidelined.llm.batches import binary_array, split_by_size, release_unused_memory
from sidelined.llm.corpus import materialize_step
from sidelined.llm.tokenizing import Encoder
from sidelined.operators.ordering import OrderBy, RangePartitioning, with_running_totals
from sidelined.storage import Location, release

MAGIC = b"S8BIDS01"
MAX_TOKENIZER_BYTES = 2**27
_IDS_PER_BATCH = 2**18
_FILES_PER_TASK = 16
# Tokenizing one document costs at least as much as assigning row numbers to this many rows.
_ROWS_PER_DOCUMENT = 50


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    order_by: OrderBy = ("doc_id",),
    shard_bytes: int = 2**23,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new ``output_dir`` in the given order.

    Each shard covers about ``shard_bytes`` of text, and documents are never split. Null text is treated as empty
    and yields only ``end_id``. Duplicate ids are all written, since a data mix repeats documents on purpose.
    Ties are broken by id, then text. Rows with a null id are dropped, and other columns are ignored.
    """
    spark = docs.sparkSession
    target = Location(spark, output_dir)
    if target.exists():
        raise CommitError(
            f"{output_dir} exists; token files are written to a new folder"
        )
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise SourceError(f"{tokenizer_file} is too large to be sent to every executor")
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    text = coalesce(col("text").cast("string"), lit(""))
    keyed_docs = docs.select(col("doc_id").cast("bigint"), text, *order_by).toDF(
        "doc_id", "text", *sort_keys
    )
    ranges = RangePartitioning.of(
        keyed_docs.where(col("doc_id").isNotNull()),
        sort_keys,
        weight=_ROWS_PER_DOCUMENT,
    )
    ordered = (
        ranges.one_per_task(ranges.rows)
        .sortWithinPartitions(*sort_keys, "doc_id", "text")
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_shards,
        uri=(target / "shards").uri,
        tokenizer=tokenizer,
        end_id=end_id,
        size=shard_bytes,
    )
    entry_schema = (
        "task bigint, part bigint, file string, n_documents bigint, n_tokens bigint"
    )
    shards = materialize_step(ordered.mapInArrow(write_partition, entry_schema))
    cumulative = with_running_totals(shards, ["task", "part"], {"end": col("n_tokens")})
    manifest = cumulative.select(
        "file", "n_documents", "n_tokens", (col("end") - col("n_tokens")).alias("start")
    )
    manifest.write.parquet((target / "manifest").path)
    release(shards)
    tokenizer.destroy()


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian 32-bit integers."""
    source = Location(spark, input_dir)
    manifest = spark.read.parquet((source / "manifest").path).select("file", "start")
    n_files = manifest.count()
    n_partitions = max(
        1,
        min(n_files, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        n_files // _FILES_PER_TASK,
    )
    read_partition = partial(_read_shards, uri=(source / "shards").uri)
    return manifest.repartition(n_partitions).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def parse_shard(
    content: pa.Buffer | bytes,
) -> tuple[np.ndarray, np.ndarray, simple8b.PackedIds]:
    """Return zero-copy views of a shard's document ids, document offsets and encoded token ids."""
    if bytes(content[: len(MAGIC)]) != MAGIC:
        raise ValueError("not a shard of token ids")
    header = np.frombuffer(content, "<i8", 4, len(MAGIC))
    n_documents, n_blocks, n_words, n_escapes = header
    counts = (n_documents, n_documents + 1, 2 * n_blocks + 2, n_words, n_escapes)
    sections = []
    byte_offset = len(MAGIC) + header.nbytes
    for dtype, count in zip(("<i8", "<i8", "<i8", "<u8", "<u4"), counts):
        sections.append(np.frombuffer(content, dtype, count, byte_offset))
        byte_offset += sections[-1].nbytes
    doc_ids, offsets, blocks, words, escapes = sections
    return doc_ids, offsets, simple8b.PackedIds(blocks.reshape(-1, 2), words, escapes)


def _serialize_shard(
    doc_ids: np.ndarray, offsets: np.ndarray, packed: simple8b.PackedIds
) -> bytes:
    header = [
        len(doc_ids),
        len(packed.blocks) - 1,
        len(packed.words),
        len(packed.escapes),
    ]
    index = np.concatenate([header, doc_ids, offsets, packed.blocks.ravel()])
    return b"".join(
        [
            MAGIC,
            index.astype("<i8"),
            packed.words.astype("<u8"),
            packed.escapes.astype("<u4"),
        ]
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    fs, shard_dir = FileSystem.from_uri(uri)
    fs.create_dir(shard_dir)
    partition_id = TaskContext.get().partitionId()
    for shard_idx, batch in enumerate(_split_into_shards(batches, size)):
        name = f"{partition_id:05}-{shard_idx:05}-{uuid.uuid4().hex[:16]}.s8b"
        n_tokens = _write_shard(
            batch, _get_cached_encoder(tokenizer), end_id, fs, f"{shard_dir}/{name}"
        )
        release_unused_memory()
        entry = {
            "task": partition_id,
            "part": shard_idx,
            "file": name,
            "n_documents": len(batch),
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _write_shard(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, fs: FileSystem, path: str
) -> int:
    """Write the documents as one shard and return its token count."""
    ids, offsets = encoder.encode(batch["text"])
    release_unused_memory()
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    with fs.open_output_stream(path) as stream:
        stream.write(
            _serialize_shard(batch["doc_id"].to_numpy(), offsets, simple8b.encode(ids))
        )
    return len(ids)


def _get_cached_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the worker's encoder, stored on the broadcast value so that its token cache persists across tasks."""
    if "encoder" not in tokenizer.value:
        # A task has one core, and each extra tokenizer thread would allocate its own cache and heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in split_by_size(batches, "text", max(1, size // 8)):
        buffered.append(batch)
        if sum(chunk.nbytes for chunk in buffered) >= size:
            shard, buffered = pa.concat_batches(buffered), []
            yield shard
    if buffered:
        yield pa.concat_batches(buffered)


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, shard_dir = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{shard_dir}/{entry['file']}") as stream:
            doc_ids, offsets, packed = parse_shard(stream.read())
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _IDS_PER_BATCH, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(doc_ids)]):
            bounds = offsets[start : stop + 1]
            ids = simple8b.decode(packed, bounds[0], bounds[-1]).astype(
                "<u4", copy=False
            )
            metadata = {
                "doc_id": doc_ids[start:stop],
                "start": entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
            }
            yield pa.record_batch(
                {**metadata, "ids": binary_array(ids, bounds - bounds[0])}
            )
    release_unused_memory()
