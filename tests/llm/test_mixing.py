"""Test source mixing against a reference fair queue and hand-computed targets."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from sidelined.llm import queries
from sidelined.llm.mixing import mix_sources
from tests.llm.corpora import (
    resolve_documents,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.plain import words


def test_redistributes_excess_budget_from_capped_sources(spark, as_if_large):
    # In code point order, the source weights are 5, 2, 1, 5 and 2. "B" is capped first, then "a".
    counts = {"B": 1, "a": 6, "b": 50, "é": 30, None: 13}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]
    result = collect_by_id(
        mix_sources(make_documents_df(spark, rows), (5, 2, 1)).documents
    )
    targets = {"B": 30, "a": 180, "b": 98.75, "é": 493.75, None: 197.5}
    assert {
        sources[doc_id]: row.target for doc_id, row in result.items()
    } == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [
            row for doc_id, row in result.items() if sources[doc_id] == source
        ]
        assert abs(sum(row.taken for row in source_rows) - target) <= 10
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert sum(row.taken for row in result.values()) == 1000


def test_draws_match_reference_fair_queue(spark, as_if_large):
    rows = [
        (i, generate_text(i, 1 + i % 7), "abc"[i % 3]) for i in range(90)
    ] + make_edge_case_rows()
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("a", 1.0), ("b", 1.0), (None, None)],
        "source string, weight double",
    )
    mix = mix_sources(
        make_documents_df(spark, rows), weights_df, budget_share=0.01, seed=5
    )
    doc_stats = collect_by_id(mix.documents)
    docs = resolve_documents(rows)
    assert {doc_id: row.size for doc_id, row in doc_stats.items()} == {
        key: len(words(docs[key][0])) for key in docs
    }

    candidates_df = spark.createDataFrame(
        [(epoch, key) for epoch in range(3) for key in docs], "epoch int, doc_id bigint"
    )
    queued_words, schedule = Counter(), []
    for epoch, doc_id in candidates_df.sort(
        "epoch", xxhash64(lit(5), "epoch", "doc_id")
    ).collect():
        size = doc_stats[doc_id].size
        source = docs[doc_id][1]
        queued_words[source] += size
        if size and source in ("a", "b"):
            schedule.append(
                (queued_words[source] / doc_stats[doc_id].target, doc_id, epoch)
            )
    remaining_budget = 0.01 * sum(row.size for row in doc_stats.values())
    expected = []
    for _, doc_id, epoch in sorted(schedule):
        if (remaining_budget := remaining_budget - doc_stats[doc_id].size) >= 0:
            expected.append((len(expected) + 1, doc_id, epoch))
    assert (
        sorted(map(tuple, mix.draws.select("position", "doc_id", "epoch").collect()))
        == expected
    )
    assert (
        doc_stats[0].target == pytest.approx(3 * doc_stats[1].target)
        and doc_stats[2].target == 0
    )


def test_query_is_within_one_document_of_each_target(spark, small_dir, sample_rows):
    result = collect_by_id(queries.source_mix(spark, small_dir))
    assert result == collect_by_id(queries.source_mix(spark, small_dir))
    max_doc_size = max(row.size for row in result.values())
    for source in {row["source"] for row in sample_rows}:
        source_rows = [
            result[row["doc_id"]] for row in sample_rows if row["source"] == source
        ]
        assert (
            source_rows[0].target
            <= 3 * source_rows[0].source_size
            == 3 * sum(row.size for row in source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max_doc_size
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )


def test_empty_or_blank_corpus_samples_nothing(spark):
    assert mix_sources(make_documents_df(spark, []), (1,)).documents.collect() == []
    blank_mix = mix_sources(make_documents_df(spark, [(1, None), (2, " ")]), (1,))
    assert collect_by_id(blank_mix.documents, "target", "taken") == {
        1: (0, 0),
        2: (0, 0),
    }
