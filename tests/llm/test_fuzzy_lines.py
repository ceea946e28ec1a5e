"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, product
from string import ascii_lowercase

import pytest

from sidelined.llm import corpus, queries
from sidelined.llm.fuzzy_lines import LineSimilarityConfig, remove_similar_lines
from sidelined.llm.shingles import band_keys, jaccard
from sidelined.storage import materialize
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.llm.plain import connected_components, words
from tests.support.measures import get_plan_shuffles


def shingles(line):
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


def are_near_duplicates(left, right):
    min_size, max_size = sorted([len(left), len(right)])
    return 5 * min_size >= 4 * max_size and 5 * len(left & right) >= 4 * len(
        left | right
    )


def removed_lines(texts):
    lines_by_position = {
        (doc_id, line_no): line
        for doc_id, text in sorted(texts.items())
        for line_no, line in enumerate(text.split("\n"))
        if words(line)
    }
    first_positions = {
        line: position for position, line in reversed(lines_by_position.items())
    }
    shingle_sets = {
        position: shingles(line) for line, position in first_positions.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if are_near_duplicates(shingle_sets[a], shingle_sets[b])
    ]
    return lines_by_position.keys() - set(
        connected_components(shingle_sets, edges).values()
    )


def get_removed_lines(result):
    return {
        (doc_id, line_no)
        for doc_id, row in result.items()
        for line_no in row.removed_lines
    }


@pytest.mark.parametrize("crowd", [2, 256])
def test_clusters_chains_and_edge_cases_match_brute_force(spark, as_if_large, crowd):
    base_line = generate_text(1, 30)
    chain = [generate_text(2, 40)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    rows = [
        (
            i,
            f"{replace_random_words(base_line, i, i % 4)}\n\nok\n{generate_text(i + 100, 10)}",
        )
        for i in range(60)
    ]
    rows += [(100 + 5 * step % 13, line) for step, line in enumerate(chain)]
    rows += [
        (200, "ok\nok!\n \n \nok"),
        (201, "ha ho " * 900),
        (202, "ha ho " * 700),
        *make_edge_case_rows(),
    ]
    texts = get_texts_by_id(rows)
    # With one row per band, the false negative rate at the threshold is about 1 in 10 ** 14.
    deduplicated_df = remove_similar_lines(
        make_documents_df(spark, rows),
        LineSimilarityConfig(bands=20, band_rows=1),
        crowd,
    )
    result = collect_by_id(deduplicated_df)
    expected = removed_lines(texts)
    assert result.keys() == texts.keys() and get_removed_lines(result) == expected
    for doc_id, text in texts.items():
        retained_lines = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in expected
        ]
        assert (result[doc_id].n_removed, result[doc_id].text) == (
            text.count("\n") + 1 - len(retained_lines),
            "\n".join(retained_lines),
        )


def test_default_bands_have_high_recall_near_threshold(spark):
    pairs = [
        (line := generate_text(seed, 20), replace_random_words(line, seed, 1))
        for seed in range(1000)
    ]
    expected = {
        (doc_id, 1)
        for doc_id, (left, right) in enumerate(pairs)
        if are_near_duplicates(shingles(left), shingles(right))
    }
    actual = get_removed_lines(
        collect_by_id(
            remove_similar_lines(
                make_documents_df(spark, enumerate(map("\n".join, pairs)))
            )
        )
    )
    assert (
        300 < len(expected) < 900
        and actual <= expected
        and len(actual) >= 0.99 * len(expected)
    )


def test_default_bands_have_high_recall_for_short_lines_near_threshold(spark):
    # Random letters keep the pairs dissimilar from each other. Each line is extended as far as the threshold allows.
    rng = random.Random(0)
    lengths = [*range(11, 31)] * 250
    extended_lines = [
        "".join(rng.choices(ascii_lowercase, k=length + (length - 6) // 4))
        for length in lengths
    ]
    pairs = [(line[:length], line) for line, length in zip(extended_lines, lengths)]
    assert all(
        are_near_duplicates(shingles(left), shingles(right)) for left, right in pairs
    )
    actual = get_removed_lines(
        collect_by_id(
            remove_similar_lines(
                make_documents_df(spark, enumerate(map("\n".join, pairs)))
            )
        )
    )
    assert actual <= {(doc_id, 1) for doc_id in range(len(pairs))}
    for length_range in (range(11, 21), range(21, 31)):
        expected = {
            (doc_id, 1)
            for doc_id, length in enumerate(lengths)
            if length in length_range
        }
        assert len(actual & expected) >= 0.99 * len(expected)


def test_query_matches_brute_force_on_sample(spark, small_dir, sample_texts):
    assert get_removed_lines(
        collect_by_id(queries.fuzzy_line_dedup(spark, small_dir))
    ) == removed_lines(sample_texts)


def test_no_step_uses_python_udfs(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(corpus, "materialize", explain_and_materialize)
    rows = [
        (i, replace_random_words(generate_text(1, 30), i, i % 5)) for i in range(30)
    ]
    original_conf = spark.conf.getAll
    explain_and_materialize(
        remove_similar_lines(make_documents_df(spark, rows), crowd=2)
    )
    plans = capsys.readouterr().out
    assert not re.search("EvalPython|InArrow|InPandas", plans)
    assert all(f"{column}#" in plans for column in ("buckets", "bitmap", "shingles"))
    assert spark.conf.getAll == original_conf


def test_jaccard_is_exact_at_every_length(spark):
    # Synthetic text with one- to four-byte characters, from an alphabet small enough that shingles repeat.
    text = "".join(random.Random(0).choices("aé字😀", weights=[9, 1, 1, 1], k=150))
    pairs = [
        (length, text[:length], text[length // 9 : length + length % 3])
        for length in range(1, 150)
    ]
    similarity_df = jaccard(
        spark.createDataFrame(pairs, "pair int, one string, other string"), ["pair"], 7
    )
    shingle_sets = {
        pair_id: (shingles(left), shingles(right)) for pair_id, left, right in pairs
    }
    assert dict(similarity_df.collect()) == {
        pair_id: len(a & b) / len(a | b) for pair_id, (a, b) in shingle_sets.items()
    }


def test_duplicate_lines_are_hashed_once_and_minhashes_are_not_shuffled(
    spark, monkeypatch
):
    captured = {}

    def spy_band_keys(texts_df, *args):
        band_keys_df = band_keys(texts_df, *args)
        captured.update(
            texts=sorted(row.text for row in texts_df.collect()),
            shuffles=get_plan_shuffles(band_keys_df),
        )
        return band_keys_df

    monkeypatch.setattr("sidelined.llm.shingles.band_keys", spy_band_keys)
    footer = generate_text(0, 12)
    bodies = [generate_text(seed, 12) for seed in range(1, 21)]
    rows = [
        (doc_id, f"{footer}\n{body}\n \n{footer}") for doc_id, body in enumerate(bodies)
    ]
    assert get_removed_lines(
        collect_by_id(remove_similar_lines(make_documents_df(spark, rows)))
    ) == removed_lines(dict(rows))
    assert captured["texts"] == sorted([footer, *bodies])
    assert (
        len(captured["shuffles"])
        == len(get_plan_shuffles(make_documents_df(spark, rows))) + 1
    )
    assert all(len(columns) < 10 for _, columns in captured["shuffles"])


def test_jaccard_threshold_keeps_matching_pairs_with_repeated_shingles(spark):
    # Synthetic text from a two-letter alphabet so that shingles repeat, plus a pair exactly at the threshold.
    text = "".join(random.Random(1).choices("ab", k=120))
    texts = [
        text[:length] * n_repeats for length in range(5, 120, 6) for n_repeats in (1, 3)
    ] + ["abcdefghij", "abcdefghijk"]
    pairs = [
        (pair_id, *text_pair) for pair_id, text_pair in enumerate(product(texts, texts))
    ]
    pairs_df = spark.createDataFrame(pairs, "pair int, one string, other string")
    expected = {
        pair_id
        for pair_id, left, right in pairs
        if are_near_duplicates(shingles(left), shingles(right))
    }
    assert {
        row.pair for row in jaccard(pairs_df, ["pair"], 7, at_least=0.8).collect()
    } == expected
    assert len(texts) < len(expected) < len(pairs)


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).collect() == []
