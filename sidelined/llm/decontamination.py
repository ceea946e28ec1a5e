"""Detect benchmark items in training documents, including edited or partially paraphrased copies.

Rare word n-grams from the items act as seeds. Joining on the seeds produces candidate passage-item pairs,
which are scored with Smith-Waterman alignment. Only two fixed-size bit filters are broadcast. They prune
irrelevant words and documents before the shuffles and never affect the result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    percent_rank,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
)

from sidelined.llm.alignment import MATCH, align
from sidelined.llm.batches import split_by_size, hash_windows, hash_words
from sidelined.llm.corpus import WHITE_SPACE, documents, materialize_step
from sidelined.operators.joins import lookup_join
from sidelined.storage import release

# Non-ASCII whitespace and punctuation from the Latin-1, General Punctuation and CJK blocks.
_OTHER_SEPARATORS = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_FILTER_BITS = 26


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of ``seed_words`` words from an item. It is rare if its surprisal, based on corpus
    word frequencies, is at least ``min_seed_bits`` and it occurs in at most ``max_seed_items`` distinct
    items. The rarer half of an item's n-grams are always selected, so every item has seeds.

    Alignment scores +2 per matching word and -1 per substitution, insertion or deletion. A leak must reach
    both ``min_similarity`` times the item's full score and ``min_score``. An exact match of the whole item
    always counts, as does a score of at least ``sure_score`` (13 matching words by default).
    """

    seed_words: int = 3
    min_seed_bits: float = 28.0
    max_seed_items: int = 50
    min_similarity: float = 0.5
    min_score: int = 16
    sure_score: int = 26

    def required_score(self, full_score: Column) -> Column:
        threshold = greatest(self.min_similarity * full_score, lit(self.min_score))
        return least(threshold, full_score, lit(self.sure_score))


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the ``score``, ``similarity`` and span of the best alignment for each leaked (``doc_id``, ``item_id``).

    ``start`` and ``end`` (exclusive) are zero-based word offsets in the document. Tokenization ignores case
    and punctuation. Ties go to the earliest alignment. Items with identical words are deduplicated to the
    smallest id. Items with a null id or fewer words than a seed never match, nor do null or empty texts.
    See ``corpus.documents`` for how document ids and other columns are handled.
    """
    return _compute_leaks(documents(docs), items, rules)


def mark_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return every ``doc_id`` with ``contaminated``, ``n_items`` and its most similar leak (see ``find_leaks``)."""
    docs = documents(docs)
    leak = struct("item_id", "score", "similarity", "start", "end")
    best_leak = min_by(leak, struct(-col("similarity"), "item_id"))
    doc_leaks = (
        _compute_leaks(docs, items, rules)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), best_leak.alias("leak"))
    )
    joined = (
        docs.select("doc_id").join(doc_leaks, "doc_id", "left").fillna({"n_items": 0})
    )
    return joined.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "leak.*"
    )


def _compute_leaks(docs: DataFrame, items: DataFrame, rules: LeakRules) -> DataFrame:
    items = materialize_step(_deduplicate_items(items, rules.seed_words))
    seeds = materialize_step(
        _find_rare_seeds(items, _compute_word_surprisals(docs, items), rules)
    )
    candidate_docs = materialize_step(
        _extract_ngrams(docs, rules.seed_words, _build_bit_filter(seeds.select("gram")))
    )

    seed_hits = candidate_docs.select("doc_id", inline("grams")).join(seeds, "gram")
    passages = _find_candidate_regions(seed_hits).join(
        candidate_docs.select("doc_id", "words"), "doc_id"
    )
    passages = passages.withColumn(
        "passage", F.slice("words", col("first") + 1, "size")
    ).drop("words", "size")
    alignments = passages.join(items.select("item_id", "words"), "item_id").mapInArrow(
        _align_batches,
        "doc_id bigint, item_id bigint, full_score bigint, score bigint, start bigint, end bigint",
    )
    leaks = alignments.where(col("score") >= rules.required_score(col("full_score")))
    leak = struct(
        "score", (col("score") / col("full_score")).alias("similarity"), "start", "end"
    )
    best_leak = min_by(leak, struct(-col("score"), "end", "start")).alias("leak")
    result = materialize_step(
        leaks.groupBy("doc_id", "item_id")
        .agg(best_leak)
        .select("doc_id", "item_id", "leak.*")
    )
    release(items, seeds, candidate_docs)
    return result


def _deduplicate_items(items: DataFrame, seed_words: int) -> DataFrame:
    texts = items.select(
        col("item_id").cast("bigint"), col("text").cast("string")
    ).dropna()
    by_words = _extract_ngrams(texts, seed_words).groupBy("words")
    return by_words.agg(
        F.min("item_id").alias("item_id"), first("grams").alias("grams")
    )


def _compute_word_surprisals(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the surprisal in ``bits`` of each item ``word`` from its corpus frequency."""
    vocabulary = items.select(explode("words").alias("word")).distinct()
    count_words = partial(_count_words, wanted=_build_bit_filter(vocabulary))
    partial_counts = docs.select("text").mapInArrow(
        count_words, "word bigint, n bigint"
    )
    word_counts = materialize_step(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    total_words = (
        word_counts.where(col("word").isNull()).agg(F.sum("n")).first()[0] or 0
    )
    probability = (coalesce("n", lit(0)) + 1) / (total_words + 1)
    return vocabulary.join(word_counts, "word", "left").select(
        "word", (-log2(probability)).alias("bits")
    )


def _find_rare_seeds(
    items: DataFrame, surprisals: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return each seed ``gram`` with its item id, the item's length, and its first and last position in the item."""
    item_words = items.select(
        "item_id", posexplode("words").alias("place", "word")
    ).join(surprisals, "word")
    ngram_window = (
        Window.partitionBy("item_id")
        .orderBy("place")
        .rowsBetween(0, rules.seed_words - 1)
    )
    ngram_surprisals = item_words.select(
        "item_id", "place", F.sum("bits").over(ngram_window).alias("bits")
    )
    occurrences = items.select(
        "item_id", size("words").alias("length"), inline("grams")
    )
    ngrams = (
        occurrences.join(ngram_surprisals, ["item_id", "place"])
        .groupBy("item_id", "length", "gram")
        .agg(
            F.min("bits").alias("bits"),
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
        )
    )
    item_counts = (
        items.select(explode(array_distinct("grams.gram")).alias("gram"))
        .groupBy("gram")
        .count()
    )
    excess_items = greatest(col("count") - rules.max_seed_items, lit(0))
    rank = percent_rank().over(
        Window.partitionBy("item_id").orderBy(excess_items, desc("bits"))
    )
    is_rare = (excess_items == 0) & (col("bits") >= rules.min_seed_bits)
    seeds = (
        lookup_join(ngrams, item_counts, ["gram"])
        .withColumn("rank", rank)
        .where(is_rare | (col("rank") <= 0.5))
    )
    return seeds.select("gram", "item_id", "length", "first_place", "last_place")


def _find_candidate_regions(seed_hits: DataFrame) -> DataFrame:
    """Return the word ranges to align: the item spans implied by seed hits, padded by the item length on both sides."""
    position, length = col("place"), col("length")
    regions = seed_hits.groupBy(
        "doc_id", "item_id", floor((position - col("first_place")) / length)
    ).agg(
        greatest(F.min(position - col("last_place") - length), lit(0)).alias("first"),
        F.max(position - col("first_place") + 2 * length).alias("stop"),
    )
    return regions.select(
        "doc_id", "item_id", "first", (col("stop") - col("first")).alias("size")
    )


def _extract_ngrams(
    texts: DataFrame, ngram_size: int, wanted: Broadcast | None = None
) -> DataFrame:
    """Return each text's id, hashed ``words``, and ``grams`` with their positions.

    If given, the ``wanted`` bit filter restricts the n-grams. Texts with no remaining n-grams are dropped.
    """
    id_col = texts.columns[0]

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_size(batches, "text"):
            words, offsets = _hash_normalized_words(batch["text"])
            ngrams = hash_windows(words, ngram_size)
            starts = (
                np.arange(len(ngrams))
                if wanted is None
                else np.flatnonzero(_might_contain(wanted, ngrams))
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + ngram_size <= offsets[rows + 1]
            starts, rows = starts[in_bounds], rows[in_bounds]
            fields = {
                "place": (starts - offsets[rows]).astype(np.int32),
                "gram": ngrams[starts].view(np.int64),
            }
            ngram_lists = pa.ListArray.from_arrays(
                np.searchsorted(starts, offsets),
                pa.record_batch(fields).to_struct_array(),
            )
            word_lists = pa.ListArray.from_arrays(offsets, words.view(np.int64))
            yield pa.record_batch(
                {id_col: batch[id_col], "words": word_lists, "grams": ngram_lists}
            ).take(np.unique(rows))

    schema = f"{id_col} bigint, words array<bigint>, grams array<struct<place:int,gram:bigint>>"
    return texts.mapInArrow(extract_from_batches, schema)


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return hash_words(normalized, WHITE_SPACE + string.punctuation)


def _count_words(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of words that pass the ``wanted`` filter, plus the total word count under a null key."""
    for batch in batches:
        total_words, matches = 0, [np.empty(0, np.uint64)]
        for chunk in split_by_size([batch], "text"):
            words, _ = _hash_normalized_words(chunk["text"])
            total_words += len(words)
            matches.append(words[_might_contain(wanted, words)])
        words, counts = np.unique(
            np.concatenate(matches).view(np.int64), return_counts=True
        )
        word_keys = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
        yield pa.record_batch({"word": word_keys, "n": np.append(counts, total_words)})


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            batch["words"].to_numpy(zero_copy_only=False),
            batch["passage"].to_numpy(zero_copy_only=False),
        )
        rows = [(MATCH * len(item), *align(item, passage)) for item, passage in pairs]
        full_score, score, start, end = np.array(rows, np.int64).reshape(-1, 4).T
        offsets = batch["first"].to_numpy()
        results = {
            "full_score": full_score,
            "score": score,
            "start": offsets + start,
            "end": offsets + end,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "item_id": batch["item_id"], **results}
        )


def _build_bit_filter(hashes: DataFrame) -> Broadcast:
    """Broadcast a bitset indexed by the leading bits of a hash column. It uses 8 MB regardless of row count."""
    bit_indices = hashes.select(
        shiftrightunsigned(hashes.columns[0], 64 - _FILTER_BITS).alias("bit")
    )
    cells = bit_indices.groupBy(expr("bit div 64 AS cell")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    nonzero_cells = cells.toArrow()
    bitset = np.zeros(2**_FILTER_BITS // 64, "<i8")
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def _might_contain(wanted: Broadcast, hashes: np.ndarray) -> np.ndarray:
    bit_indices = (hashes >> (64 - _FILTER_BITS)).view(np.int64)
    return (
        wanted.value[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
    ).view(bool)
