"""Quality filtering: per-document text metrics and removal of boilerplate lines repeated within a host.

Everything is a DataFrame operation. Metrics are row-level array expressions. Lines, and the word bigrams
of near-duplicate candidates, are hashed before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from sidelined.llm.corpus import documents, let, materialize_step, remove_lines, words
from sidelined.llm.union_find import roots
from sidelined.operators.joins import lookup_join
from sidelined.storage import release

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of its words are in repeated windows.

    A line is boilerplate if it appears in more than ``max_line_documents`` documents of the same host.
    A threshold below ``line_documents_ceiling`` is raised to ``max_line_share`` of the host's document
    count, capped at that ceiling, so with the defaults it is five regardless of host size.

    A document is rejected if boilerplate removal leaves less than ``min_kept_share`` of its words, or
    fewer than ``min_words``. Two texts are near duplicates if both their word count ratio and the Jaccard
    similarity of their word bigrams are at least ``near_copy_similarity``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_kept_share: float = 0.5
    line_documents_ceiling: int = 5
    near_copy_similarity: float = 0.8


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the metrics, ``kept`` flag, boilerplate-free ``text`` and ``carry`` columns for each ``doc_id``.

    Metrics are computed on the original text: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words``
    (words in eight-word windows that occur more than once) and ``base_failed``. ``n_lines_removed`` and
    ``n_words_removed`` count the removed boilerplate.

    Line comparison ignores case, whitespace and numeric values, and blank lines are never removed.
    Exact duplicate documents count once, as do near duplicates of a frequent line's representative
    document, so duplication alone does not turn a text into boilerplate.
    Documents with a null host are treated as one host. A null or empty text has no words and fails.
    See ``corpus.documents`` for the handling of null or duplicate ids and extra columns.
    """
    docs = documents(docs, *dict.fromkeys([host_col, *carry]))
    lines = materialize_step(
        _hash_lines(docs.select("doc_id", "text", col(host_col).alias("host")))
    )
    boilerplate = _find_boilerplate(lines, docs, rules)
    release(lines)

    with_metrics = docs.select(
        "doc_id", "text", *carry, inline(array(_compute_text_metrics(col("text"))))
    )
    n_words = col("n_words")
    n_removed = coalesce("n_words_removed", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = n_words - n_removed < greatest(
        rules.min_kept_share * n_words, lit(rules.min_words)
    )
    # The boilerplate side grows in proportion to the corpus, so it should never be broadcast.
    return with_metrics.join(boilerplate.hint("merge"), "doc_id", "left").select(
        *with_metrics.drop("text").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        coalesce(array_size("numbers"), lit(0)).cast("bigint").alias("n_lines_removed"),
        n_removed.alias("n_words_removed"),
        remove_lines(col("text"), col("numbers")).alias("text"),
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's position, ``line`` hash, document ``content`` hash and word count."""
    hashed = docs.select(
        "doc_id", "host", xxhash64("text").alias("content"), lower("text").alias("text")
    )
    lines = hashed.select(
        "doc_id",
        "host",
        "content",
        posexplode(split("text", "\n")).alias("number", "raw"),
    )

    def build_line_features(tokens: Column) -> Column:
        line = regexp_replace(array_join(tokens, " "), "[0-9]+", "0")
        return struct(xxhash64(line).alias("line"), size(tokens).alias("n_words"))

    with_features = lines.select(
        "*", inline(array(let(words(col("raw")), build_line_features)))
    )
    return with_features.drop("raw").where("n_words > 0")


def _find_boilerplate(
    lines: DataFrame, docs: DataFrame, rules: QualityRules
) -> DataFrame:
    line_docs = materialize_step(
        _find_docs_with_frequent_lines(lines, rules.max_line_documents)
    )
    duplicate_roots = _find_near_duplicate_roots(
        line_docs, docs, rules.near_copy_similarity
    )
    # A distinct count first groups by the counted value too, which avoids skew from a hot host or line.
    host_counts = lines.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    with_roots = lookup_join(line_docs, duplicate_roots, {"doc_id": "node"})
    counts = with_roots.groupBy("host", "line").agg(
        count_distinct(coalesce("root", "doc_id")).alias("documents")
    )
    frequent = lookup_join(
        counts.where(col("documents") > rules.max_line_documents),
        host_counts,
        ["host"],
        null_safe=True,
    )
    threshold = least(
        rules.max_line_share * col("host_documents"), lit(rules.line_documents_ceiling)
    )
    matched = lookup_join(
        lines,
        frequent.where(col("documents") > threshold),
        ["line", "host"],
        "left_semi",
        null_safe=True,
    )
    aggregations = collect_list("number").alias("numbers"), F.sum("n_words").alias(
        "n_words_removed"
    )
    boilerplate = materialize_step(matched.groupBy("doc_id").agg(*aggregations))
    release(line_docs)
    return boilerplate


def _find_docs_with_frequent_lines(lines: DataFrame, threshold: int) -> DataFrame:
    """Find the documents containing each ``line`` that occurs in more than ``threshold`` distinct texts of a ``host``.

    Each distinct text is represented by its minimum ``doc_id`` and its word count (``size``).
    """
    counts = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("documents")
    )
    matched = lookup_join(
        lines,
        counts.where(col("documents") > threshold),
        ["line", "host"],
        "left_semi",
        null_safe=True,
    )
    line_docs = (
        matched.groupBy("host", "line", "content")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("content")
    )
    return line_docs.join(
        lines.groupBy("doc_id").agg(F.sum("n_words").alias("size")).hint("merge"),
        "doc_id",
    )


def _find_near_duplicate_roots(
    line_docs: DataFrame, docs: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the connected components of near duplicates among documents that share a frequent line.

    Documents are compared only with the line's representative: the lowest-id document with the most common
    word count. A hot line therefore costs one comparison per document.
    """
    sizes = line_docs.groupBy("host", "line", "size").agg(
        F.count("*").alias("texts"), F.min("doc_id").alias("doc_id")
    )
    representatives = sizes.groupBy("host", "line").agg(
        F.max(struct("texts", "size", "doc_id")).alias("typical")
    )
    candidates = lookup_join(
        line_docs, representatives, ["line", "host"], null_safe=True
    ).where("doc_id <> typical.doc_id")
    candidates = candidates.where(
        least("size", "typical.size")
        >= min_similarity * greatest("size", "typical.size")
    )
    pairs = materialize_step(
        candidates.selectExpr("doc_id AS a", "typical.doc_id AS b").distinct()
    )

    ids = materialize_step(
        pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
    )
    bigrams = array_distinct(_hash_windows(words(col("text")), 2)).alias("word_pairs")
    bigram_sets = materialize_step(
        docs.select("doc_id", "text")
        .join(ids, "doc_id", "left_semi")
        .select("doc_id", bigrams)
    )
    with_bigrams = lookup_join(
        lookup_join(pairs, bigram_sets.toDF("a", "one"), ["a"]),
        bigram_sets.toDF("b", "other"),
        ["b"],
    )
    jaccard = let(
        size(array_intersect("one", "other")),
        lambda intersection_size: try_divide(
            intersection_size, size("one") + size("other") - intersection_size
        ),
    )
    components = roots(with_bigrams.where(jaccard >= min_similarity).select("a", "b"))
    release(pairs, ids, bigram_sets)
    return components


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_metrics(tokens: Column) -> Column:
        metrics = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": let(_hash_windows(tokens), _count_words_in_repeats),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in metrics.items()]
        )

    return let(words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _hash_windows(tokens: Column, width: int = WINDOW_WORDS) -> Column:
    """Compute a 64-bit hash of each sliding window of ``width`` words by recursively combining half-window hashes."""

    def combine_halves(hashes: Column, span: int) -> Column:
        count = greatest(size(hashes) - span, lit(0))
        left_hashes = F.slice(hashes, 1, count)
        right_hashes = F.slice(hashes, span + 1, count)
        return zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: shiftleft(left, span).bitwiseXOR(right),
        )

    def build_hashes(span: int) -> Column:
        if span == 1:
            return transform(tokens, lambda word: xxhash64(word))
        return let(
            build_hashes(span // 2), lambda halves: combine_halves(halves, span // 2)
        )

    return build_hashes(width)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Texts without duplicates skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
