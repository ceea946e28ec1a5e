"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last return exactly the columns in ``DOCUMENT_COLUMNS``.

The first four stages handle edge cases the same way: null text is treated as empty, rows with a null ID are
dropped, and rows sharing an ID count as one document. Empty input produces empty output. Mixing upsamples
documents under their original ID, and the last stage writes every copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sidelined.llm.corpus import documents, read_table, materialize_step
from sidelined.llm.decontamination import find_leaks
from sidelined.llm.mixing import mix_sources
from sidelined.llm.quality import evaluate_quality
from sidelined.llm.queries import SOURCE_WEIGHTS, write_and_index_tokens
from sidelined.llm.simhash import find_near_duplicate_groups
from sidelined.storage import release

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail the quality rules, and strip boilerplate lines from the rest."""
    valid_docs = evaluate_quality(docs, carry=["lang", "source"]).where("kept")
    return valid_docs.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group. Documents with no words form one group."""
    return _exclude_documents(
        docs, find_near_duplicate_groups(docs).where("doc_id <> component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the ``benchmark`` table."""
    return _exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each. Documents with no words are dropped."""
    draws = mix_sources(docs, SOURCE_WEIGHTS).draws
    return _select_document_columns(docs).join(draws.select("doc_id"), "doc_id")


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files, then read back each row's ``doc_id``, ``start``, ``n_tokens`` and checksum."""
    return write_and_index_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs, previous_docs = materialize_step(stage(spark, docs, sf_dir)), docs
        if stage_index:
            release(previous_docs)
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. The IDs are materialized so Spark knows their size and shuffles text only if needed."""
    return _select_document_columns(docs).join(
        materialize_step(excluded_docs.select("doc_id")), "doc_id", "left_anti"
    )


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return documents(docs, "source", "lang", "n_chars").select(DOCUMENT_COLUMNS)
