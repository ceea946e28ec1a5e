"""Test quality metrics against brute force and boilerplate removal against hand-computed cases."""

import random
from collections import Counter

from sidelined.llm import queries
from sidelined.llm.quality import QualityRules, evaluate_quality
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.llm.plain import uses_python_udf, words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force_on_edge_cases(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(["a ", "a ", "<b>\n", "\t"], k=i))) for i in range(120)
    ]
    rows += [
        (200, "a\r\na\n\n\n \n \na"),
        (201, f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"),
        *make_edge_case_rows(),
    ]
    result_df = evaluate_quality(make_documents_df(spark, rows))
    assert collect_by_id(result_df, *METRIC_COLUMNS) == {
        doc_id: compute_quality_metrics(text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    assert not uses_python_udf(result_df)


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, as_if_large
):
    menu = generate_text(0, 30)
    rows = [
        (i, f"{menu}\n\n{generate_text(i, 40)}\nPage  {i} of 99", "a")
        for i in range(1, 4)
    ]
    rows += [(4, f"PAGE 7 OF 8\n{menu.upper()}\n{generate_text(4, 25)}", "a")]
    # Edge cases: too few documents on the host, exact duplicates, too small a share of the host, and a null host.
    rows += [(i, f"{menu}\n{generate_text(i, 5)}", "b") for i in range(10, 13)]
    rows += [(i, menu, "c") for i in range(20, 30)]
    rows += [
        (i, f"{menu if i < 34 else ''}\n{generate_text(i, 40)}", "d")
        for i in range(30, 60)
    ]
    rows += [(i, f"{generate_text(i, 40)}\n{menu}", None) for i in range(60, 64)]
    result_df = evaluate_quality(
        make_documents_df(spark, rows),
        rules=QualityRules(max_line_documents=3, max_line_share=0.2),
    )
    result = collect_by_id(
        result_df, "kept", "n_lines_removed", "n_words_removed", "text"
    )
    assert result[1] == (True, 2, 34, f"\n{generate_text(1, 40)}")
    assert result[4] == (False, 2, 34, generate_text(4, 25))
    assert result[60] == (True, 1, 30, generate_text(60, 40))
    assert all(
        result[doc_id] == (True, 0, 0, text)
        for doc_id, text, host in rows
        if host in ("b", "c", "d")
    )


def test_removes_rare_footers_on_hot_host_and_keeps_clean_documents_and_near_duplicates(
    spark, as_if_large
):
    article = "\n".join(generate_text(seed, 40) for seed in range(5000, 5004))
    bodies = {i: generate_text(i, 30) for i in range(3000)}
    bodies |= {3000 + i: replace_random_words(article, i, i % 3) for i in range(90)}
    # A line shared by five documents is kept; a line shared by six counts as boilerplate.
    bodies |= {i: f"{bodies[i]}\nThanks for reading" for i in range(10, 15)}
    bodies[0] = generate_text(0, 18)
    footers = dict.fromkeys(range(6), "\nAll rights reserved.")
    footers |= dict.fromkeys(
        [*range(20, 25), *range(3000, 3010)], "\nAccept all cookies"
    )
    rows = [
        (doc_id, body + footers.get(doc_id, ""), "hot")
        for doc_id, body in bodies.items()
    ]
    result = collect_by_id(
        evaluate_quality(make_documents_df(spark, rows)), "base_failed", "kept", "text"
    )
    assert result == {
        doc_id: (False, doc_id != 0, body) for doc_id, body in bodies.items()
    }


def test_template_heavy_pages_are_not_treated_as_near_duplicates(spark):
    rows = [
        (
            i,
            f"{generate_text(5000, 80) if i < 6 else ''}\n{generate_text(i, 20)}",
            "hot",
        )
        for i in range(700)
    ]
    result = collect_by_id(
        evaluate_quality(make_documents_df(spark, rows)), "kept", "n_words_removed"
    )
    assert result == {i: (False, 80) if i < 6 else (True, 0) for i in range(700)}


def test_query_computes_metrics_and_keeps_prose_on_sample(
    spark, small_dir, sample_texts
):
    result = collect_by_id(
        queries.quality_verdicts(spark, small_dir), *METRIC_COLUMNS, "kept"
    )
    assert {doc_id: row[:-1] for doc_id, row in result.items()} == {
        doc_id: compute_quality_metrics(text) for doc_id, text in sample_texts.items()
    }
    outcome_counts = Counter(row[-2:] for row in result.values())
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, False] < 0.02 * outcome_counts[False, True]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
