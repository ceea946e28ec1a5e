"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    SCHEMA,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)


def apply_stage(stage, spark, rows, data_dir):
    result_df = stage(spark, make_documents_df(spark, rows), data_dir)
    assert result_df.dtypes == spark.createDataFrame(SCHEMA.empty_table()).dtypes
    return result_df


def test_quality_rules_drop_documents_and_lines(spark, small_dir):
    rows = [
        (i, f"Accept all cookies\n{generate_text(i, 30)}", "a") for i in range(8)
    ] + make_edge_case_rows()
    result = collect_by_id(
        apply_stage(corpus_pipeline.apply_quality_rules, spark, rows, small_dir)
    )
    assert result.keys() == {*range(8), 9004, 9005, 2**62}
    assert tuple(result[3]) == (
        3,
        generate_text(3, 30),
        None,
        "a",
        len(generate_text(3, 30)),
    )


def test_keeps_one_document_per_near_duplicate_group(spark, small_dir):
    rows = [
        (1, "Some Words here"),
        (2, "some words  here"),
        (3, generate_text(3, 50)),
        *make_edge_case_rows(),
    ]
    result = collect_by_id(
        apply_stage(corpus_pipeline.drop_near_duplicates, spark, rows, small_dir),
        "text",
    )
    assert result == {
        doc_id: text
        for doc_id, text in get_texts_by_id(rows).items()
        if doc_id not in (2, 9001, 9002)
    }


def test_drops_documents_containing_benchmark_items(spark, small_dir):
    benchmark_text = pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0].as_py()
    rows = [(1, f"{generate_text(1, 50)} {benchmark_text}"), *make_edge_case_rows()]
    assert collect_by_id(
        apply_stage(corpus_pipeline.drop_benchmark_leaks, spark, rows, small_dir),
        "text",
    ) == get_texts_by_id(make_edge_case_rows())


def test_mixing_upsamples_small_sources(spark, small_dir):
    rows = apply_stage(
        corpus_pipeline.mix_to_weights, spark, make_edge_case_rows(), small_dir
    ).collect()
    assert Counter(row.doc_id for row in rows) == {
        9004: 3,
        9005: 3,
        9007: 3,
        -(2**62): 3,
    }


def test_write_token_ids_preserves_duplicate_documents(spark, small_dir):
    rows = corpus_pipeline.write_token_ids(
        spark, make_documents_df(spark, make_edge_case_rows()), small_dir
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows() if row[0] is not None
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, small_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df(spark, []), small_dir
        ).collect()
        == []
    )


def test_pipeline_writes_deduplicated_mix_with_contiguous_offsets(
    spark, small_dir, sample_texts
):
    rows = corpus_pipeline.run(spark, small_dir).sort("start").collect()
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    copy_counts = Counter(row.doc_id for row in rows)
    texts = {sample_texts[doc_id] for doc_id in copy_counts}
    assert (
        len(sample_texts) / 3 < len(texts) == len(copy_counts)
        and 1 < max(copy_counts.values()) <= 3
    )
    assert all(len(text.split()) >= 20 for text in texts)
