"""Test repeated span removal against a brute-force sliding window reference."""

import random

import pytest

from sidelined.llm import de_bruijn, queries
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.llm.plain import mark_repeated_positions, sha256, words


def expected_rows(texts, window):
    words_by_id = {doc_id: tuple(words(text)) for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(mask),
            sum(mask),
            " ".join(
                word
                for word, is_repeated in zip(words_by_id[doc_id], mask)
                if not is_repeated
            ),
        )
        for doc_id, mask in mark_repeated_positions(words_by_id, window).items()
    }


@pytest.mark.parametrize(("window", "anchor"), [(20, 8), (5, 2)])
def test_branches_cycles_and_edge_cases_match_brute_force(
    spark, as_if_large, window, anchor
):
    rng = random.Random(window)
    passage = generate_text(1, 120)
    rows = [
        (i, f"{generate_text(i + 50, i % 5)} {replace_random_words(passage, i, i % 4)}")
        for i in range(25)
    ]
    rows += [(i, " ".join(rng.choices("ab", [9, 1], k=i))) for i in range(25, 70)]
    rows += [
        (70, f"{generate_text(2, 7)}\n" * 40),
        (71, f"{generate_text(3, 33)} " * 3),
        (72, generate_text(9006, 50_000)),
        *make_edge_case_rows(),
    ]
    texts = get_texts_by_id(rows)
    result = collect_by_id(
        de_bruijn.remove_repeated_spans(
            make_documents_df(spark, rows), window, anchor, separator=" "
        )
    )
    assert {
        key: (row.n_words, row.n_removed, row.text) for key, row in result.items()
    } == expected_rows(texts, window)
    words_by_id = {doc_id: words(text) for doc_id, text in texts.items()}
    for doc_id, row in result.items():
        for start, end, source_id, source_start in row.spans:
            assert (source_id, source_start) < (doc_id, start)
            assert (
                words_by_id[doc_id][start:end]
                == words_by_id[source_id][source_start : source_start + end - start]
            )


def test_removes_duplicate_passage_as_one_span_and_preserves_whitespace(spark):
    passage = generate_text(1, 500)
    rows = [
        (1, f"first {passage} last"),
        (2, f" Title\n\nsome\twords {passage}\nthe  end\n"),
    ]
    result = collect_by_id(
        de_bruijn.remove_repeated_spans(make_documents_df(spark, rows))
    )
    assert (result[1].text, result[1].spans) == (rows[0][1], [])
    assert (result[2].text, list(map(tuple, result[2].spans))) == (
        " Title\n\nsome\twords the  end\n",
        [(3, 503, 1, 1)],
    )


def test_keeps_span_with_mismatched_digest():
    spans = [
        {"start": start, "end": start + 2, "digest": de_bruijn._digest([b"a", b"b"])}
        for start in (0, 2)
    ]
    assert de_bruijn._remove_verified_spans(b"a b a c", spans, " ") == (
        4,
        2,
        spans[:1],
        b"a c",
    )


def test_query_matches_brute_force_on_sample(spark, small_dir, sample_texts):
    expected = {
        key: (*row[:2], sha256(row[2]))
        for key, row in expected_rows(sample_texts, 20).items()
    }
    assert (
        collect_by_id(
            queries.repeated_span_dedup(spark, small_dir),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert de_bruijn.remove_repeated_spans(make_documents_df(spark, [])).collect() == []
