"""Test leak detection with injected benchmark items, and alignment against a Smith-Waterman reference."""

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from sidelined.llm import queries
from sidelined.llm.alignment import align
from sidelined.llm.decontamination import find_leaks, mark_contaminated
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)

ITEM_SCHEMA = "item_id bigint, text string, words string"


def best_score(item, passage):
    previous_row = [0] * (len(passage) + 1)
    max_score = 0
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    previous_row[i] + (2 if item_word == passage_word else -1),
                    previous_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        previous_row = row
        max_score = max(max_score, *row)
    return max_score


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
@settings(deadline=None, database=None)
def test_align_returns_optimal_score_and_matching_span(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert score == best_score(item, passage) == best_score(item, passage[start:end])


def test_detects_edited_items_without_false_positives(spark, as_if_large):
    first_item = generate_text(1, 40)
    second_item = generate_text(2, 30)
    short_item = generate_text(3, 4)
    second_words = second_item.split()
    items = [
        (1, first_item),
        (7, first_item.upper()),
        (2, second_item),
        (2, second_item),
        (3, short_item),
        (4, "ba"),
        (5, None),
        (6, ""),
    ]
    items.append((None, generate_text(30, 50)))
    rows = [
        (
            1,
            f"{generate_text(10, 100)} {first_item} {generate_text(11, 50)} {first_item}",
        ),
        (2, f"{generate_text(12, 5000)} {replace_random_words(first_item, 0, 8)}"),
        (3, "“" + ",\n".join(second_words).title() + "”"),
        (
            4,
            " ".join(
                [
                    *second_words[:8],
                    "an",
                    "added",
                    "remark",
                    *second_words[8:20],
                    *second_words[22:],
                ]
            ),
        ),
        (5, f"{short_item} {generate_text(13, 30)} {second_item}"),
        (
            6,
            f"{generate_text(14, 50)} {' '.join(second_words[:5])} {generate_text(15, 50)}",
        ),
        (7, " ".join(reversed(second_words))),
        (8, generate_text(30, 50)),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows)
    items_df = spark.createDataFrame([(*item, "clash") for item in items], ITEM_SCHEMA)
    leaks = {
        (leak.doc_id, leak.item_id): leak
        for leak in find_leaks(docs_df, items_df).collect()
    }
    assert leaks.keys() == {(1, 1), (2, 1), (3, 2), (4, 2), (5, 2), (5, 3)}
    assert tuple(leaks[1, 1])[2:] == (80, 1.0, 100, 140)
    assert leaks[2, 1].score == best_score(first_item.split(), rows[1][1].split())
    assert (leaks[3, 2].similarity, leaks[4, 2].score) == (1.0, 2 * 28 - 3 - 2)

    result = collect_by_id(
        mark_contaminated(docs_df, items_df), "contaminated", "n_items", "item_id"
    )
    expected_contaminated = {
        1: (True, 1, 1),
        2: (True, 1, 1),
        3: (True, 1, 2),
        4: (True, 1, 2),
        5: (True, 2, 2),
    }
    assert (
        result
        == dict.fromkeys(get_texts_by_id(rows), (False, 0, None))
        | expected_contaminated
    )


def test_item_present_in_every_document_still_has_seeds(spark):
    item = generate_text(1, 20)
    docs_df = make_documents_df(spark, [(doc_id, item) for doc_id in range(50)])
    assert (
        find_leaks(
            docs_df, spark.createDataFrame([(1, item, None)], ITEM_SCHEMA)
        ).count()
        == 50
    )


def test_query_flags_sample_documents_containing_benchmark_items(
    spark, small_dir, sample_texts
):
    items = [
        " ".join(text.split())
        for text in pq.read_table(f"{small_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = {
        doc_id: any(item in " ".join(text.split()) for item in items)
        for doc_id, text in sample_texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_id(queries.benchmark_contamination(spark, small_dir), "contaminated")
        == expected
    )


def test_empty_tables_have_no_leaks(spark):
    empty_items_df, single_item_df = (
        spark.createDataFrame(rows, ITEM_SCHEMA)
        for rows in ([], [(1, generate_text(1, 20), None)])
    )
    assert collect_by_id(
        mark_contaminated(
            make_documents_df(spark, [(1, generate_text(1, 20))]), empty_items_df
        ),
        "contaminated",
    ) == {1: False}
    assert (
        mark_contaminated(make_documents_df(spark, []), single_item_df).collect() == []
    )
