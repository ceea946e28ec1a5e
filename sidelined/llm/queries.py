"""Corpus operators with their production parameters. Each query takes a SparkSession and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from sidelined.llm import (
    chat,
    de_bruijn,
    decontamination,
    fuzzy_lines,
    mixing,
    quality,
    sanitising,
    simhash,
    suffix_dedup,
    token_files,
)
from sidelined.llm.corpus import read_table
from sidelined.storage import get_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a digest of its PII spans, and all spans replaced by sanitising."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return sanitising.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in sanitising.ENTITY_PATTERNS
        ],
        sha2(format_spans(filter_spans(*sanitising.ENTITY_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after per-source boilerplate removal."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).drop(
        "text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return decontamination.mark_contaminated(docs, items)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return fuzzy_lines.remove_similar_lines(read_table(spark, data_dir, "documents"))


def repeated_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 20-word windows and a digest of the remaining words."""
    deduped = de_bruijn.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), separator=" "
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in repeated 100-byte substrings and a digest of the remaining bytes."""
    deduped = suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    )
    n_spans = size("spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and mask each conversation once per participant, with that participant as the assistant."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a weighted source mix the same size as the corpus."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).documents


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read them back and return each document's offset and checksum."""
    return write_and_index_tokens(read_table(spark, data_dir, "documents"))


def write_and_index_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write and index token files. Defaults to the scratch directory and the tokenizer in ``$TOKENIZER_DIR``."""
    output_dir = output_dir or get_scratch_dir(docs.sparkSession).new_child().path
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(docs, output_dir, tokenizer_file, END_ID)
    tokenized = token_files.read_token_files(docs.sparkSession, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
