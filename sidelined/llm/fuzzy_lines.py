"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Distinct lines are bucketed with MinHash LSH over their character shingles. Each candidate pair is verified
with exact Jaccard similarity, and union-find is used to keep one line per connected component.

To avoid all-pairs comparison, a bucket's members are first compared only with its most frequent line (the
pivot), which usually connects them all. If a bucket still spans several components, the remaining edges
between them are found with a self-join for small buckets, or with prefix filtering (Xiao, Wang, Lin and Yu,
2008) for large ones. Shingle bitmaps prune most of these candidates without reading their text. Neither
filter has false negatives, so no edge within a bucket is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sidelined.llm import shingles
from sidelined.llm.corpus import documents, let, materialize_step
from sidelined.llm.union_find import roots
from sidelined.operators.joins import lookup_join
from sidelined.session import settings, get_unset_settings
from sidelined.storage import release, row_count

_BITMAP_CELLS = 64
_EPSILON = 1e-9
_STEP_SETTINGS = {
    # Most joins have one much smaller side. If all its partitions are small, a shuffled hash join avoids sorting.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Materialized steps contain mostly hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for line deduplication.

    Lines are near duplicates if their sets of ``shingle_chars``-character shingles have a Jaccard similarity
    of at least ``threshold``. A pair with similarity ``s`` shares a bucket with probability
    ``1 - (1 - s ** band_rows) ** bands``: by default 99.5% at the threshold, and over 99.9% at 0.85 or above.
    """

    shingle_chars: int = 7
    threshold: float = 0.8
    bands: int = 10
    band_rows: int = 4


def remove_similar_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    crowd: int = 256,
) -> DataFrame:
    """Keep only the first line, by ``doc_id`` and line number, in each connected component of similar lines.

    Returns one row per ``doc_id`` with ``n_removed``, ``removed_lines`` (zero-based line numbers) and the
    remaining ``text``. Buckets with more than ``crowd`` distinct lines use prefix filtering.

    Lines and shingles are identified by 64-bit hashes. Lines shorter than a shingle match only exact
    duplicates, and blank lines are always kept. Null text is treated as empty, i.e. one blank line. See
    ``corpus.documents`` for how null or duplicate ids and other columns are handled.
    """
    docs = documents(docs)
    with settings(
        docs.sparkSession, get_unset_settings(docs.sparkSession, _STEP_SETTINGS)
    ):
        lines_to_keep = _find_lines_to_keep(docs, config, crowd)
    result_struct = _retain_lines(col("text"), coalesce("kept", array())).alias("cut")
    deduplicated = docs.join(lines_to_keep, "doc_id", "left").select(
        "doc_id", result_struct
    )
    return deduplicated.select(
        "doc_id", size("cut.removed_lines").cast("bigint").alias("n_removed"), "cut.*"
    )


def _retain_lines(text: Column, keep_indices: Column) -> Column:
    """Drop non-blank lines not in ``keep_indices`` and return a struct of ``removed_lines`` and remaining ``text``."""

    def filter_lines(lines: Column) -> Column:
        indices = sequence(lit(0), size(lines) - 1)

        def build_result(removed: Column) -> Column:
            filtered_text = array_join(
                transform(array_except(indices, removed), lambda i: lines[i]), "\n"
            )
            output_text = when(size(removed) > 0, filtered_text).otherwise(text)
            return struct(removed.alias("removed_lines"), output_text.alias("text"))

        return let(
            F.filter(
                array_except(indices, keep_indices), lambda i: _has_word(lines[i])
            ),
            build_result,
        )

    return let(split(text, "\n"), filter_lines)


def _find_lines_to_keep(
    docs: DataFrame, config: LineSimilarityConfig, crowd: int
) -> DataFrame:
    """Return ``kept`` per document: the indices of its non-blank lines that come first in their component."""
    signatures = materialize_step(_compute_line_signatures(docs, config))
    line_buckets = signatures.select("line", explode("buckets").alias("bucket"))
    shared_buckets = materialize_step(
        line_buckets.groupBy("bucket").count().where("count > 1")
    )
    members = materialize_step(
        line_buckets.join(shared_buckets, "bucket").join(
            signatures.drop("buckets"), "line"
        )
    )

    # Only lines that share a bucket are compared or can have their first occurrence removed.
    candidates = members.select("line", "doc_id", "number").distinct()
    texts = materialize_step(_lookup_line_texts(docs, candidates))
    labeled = _with_component(
        candidates,
        _find_component_roots(members.drop("doc_id", "number"), texts, config, crowd),
    )

    position = struct("doc_id", "number")
    canonical = labeled.groupBy("component").agg(F.min(position).alias("keeper"))
    duplicates = (
        lookup_join(labeled, canonical, ["component"])
        .where(position != col("keeper"))
        .select("doc_id", "number")
    )
    combined = signatures.select("doc_id", "number").unionByName(
        duplicates.toDF("doc_id", "surplus"), allowMissingColumns=True
    )
    keep_indices = array_except(collect_list("number"), collect_list("surplus"))
    # Repartition first: a document's lines span many tasks, so partial aggregation would only build singleton lists.
    lines_to_keep = materialize_step(
        combined.repartition("doc_id").groupBy("doc_id").agg(keep_indices.alias("kept"))
    )
    release(signatures, shared_buckets, members, texts)
    # Nearly every document has a row in this table, so it should never be broadcast.
    return lines_to_keep.hint("merge")


def _has_word(text: Column) -> Column:
    return (F.ascii(text) > ord(" ")) | text.rlike(r"\S")


def _compute_line_signatures(
    docs: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return each distinct non-blank ``line`` with its ``copies``, ``buckets`` and first ``doc_id`` and ``number``.

    Exact duplicates are removed first, so each signature is computed once, in a single task, and its
    MinHash values are never shuffled.
    """
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "text")
    )
    by_line = lines.where(_has_word(col("text"))).groupBy(
        xxhash64("text").alias("line")
    )
    distinct_lines = by_line.agg(
        F.count("*").alias("copies"),
        F.min(struct("doc_id", "number", "text")).alias("first"),
    )
    first_occurrences = distinct_lines.select("line", "copies", "first.*")
    keys = ["line", "copies", "doc_id", "number"]
    return shingles.band_keys(
        first_occurrences, keys, config.shingle_chars, config.bands, config.band_rows
    )


def _lookup_line_texts(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``line`` hash and ``text`` for each (``doc_id``, ``number``) position."""
    line_indices = positions.groupBy("doc_id").agg(
        collect_list("number").alias("numbers")
    )
    selected_lines = let(
        split("text", "\n"), lambda lines: transform("numbers", lambda i: lines[i])
    )
    texts = docs.join(line_indices, "doc_id").select(
        explode(selected_lines).alias("text")
    )
    return texts.select(xxhash64("text").alias("line"), "text")


def _find_component_roots(
    members: DataFrame, texts: DataFrame, config: LineSimilarityConfig, crowd: int
) -> DataFrame:
    pivots = members.groupBy("bucket").agg(
        F.max(struct("copies", "line"))["line"].alias("pivot")
    )
    pivot_pairs = materialize_step(
        lookup_join(members, pivots, ["bucket"]).where("line <> pivot")
    )
    line_roots = roots(
        _verify_pairs(pivot_pairs.select("line", "pivot"), texts, config)
    )
    unresolved = materialize_step(
        _filter_unresolved_buckets(pivot_pairs.where("count > 2"), line_roots)
    )
    if row_count(unresolved):
        line_roots = roots(
            _verify_pairs(
                _find_remaining_pairs(unresolved, texts, config, crowd), texts, config
            ).union(line_roots)
        )
    release(pivot_pairs, unresolved)
    return line_roots


def _with_component(df: DataFrame, line_roots: DataFrame) -> DataFrame:
    joined = df.join(line_roots.withColumnRenamed("node", "line"), "line", "left")
    return joined.withColumn("component", coalesce("root", "line")).drop("root")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Filter pairs of distinct lines to those meeting the Jaccard threshold, returned as ``a`` and ``b``."""
    pairs = pairs.select(
        least(*pairs.columns).alias("a"), greatest(*pairs.columns).alias("b")
    ).distinct()
    text_pairs = pairs.join(texts.toDF("a", "one"), "a").join(
        texts.toDF("b", "other"), "b"
    )
    return shingles.jaccard(
        text_pairs, ["a", "b"], config.shingle_chars, config.threshold
    ).select("a", "b")


def _min_required_overlap(total_size: Column, threshold: float) -> Column:
    return total_size * (threshold / (1 + threshold)) - _EPSILON


def _filter_unresolved_buckets(members: DataFrame, line_roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, labeled with their current component."""
    labeled = _with_component(members.select("bucket", "count", "line"), line_roots)
    bucket_flags = labeled.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("divided")
    )
    return lookup_join(labeled, bucket_flags.where("divided"), ["bucket"], "left_semi")


def _find_remaining_pairs(
    unresolved: DataFrame, texts: DataFrame, config: LineSimilarityConfig, crowd: int
) -> DataFrame:
    """Return all candidate pairs that could still connect two components within a bucket."""
    shingle_chars = config.shingle_chars
    size_bound = greatest(length("text") - shingle_chars + 1, lit(1))
    lines = (
        unresolved.select("line")
        .distinct()
        .join(texts, "line")
        .withColumn("size_bound", size_bound)
    )
    bitmaps = materialize_step(
        shingles.build_bitmaps(
            lines, ["line", "size_bound"], shingle_chars, _BITMAP_CELLS
        )
    )

    small_buckets = unresolved.where(col("count") <= crowd)
    line_buckets = (
        small_buckets.groupBy("line", "component")
        .agg(collect_list("bucket").alias("buckets"))
        .join(bitmaps, "line")
    )
    members = line_buckets.withColumn("bucket", explode("buckets"))
    # Evaluate each pair only in its first shared bucket. A single expression ensures the cheap checks run first.
    is_first_bucket = array_min(array_intersect("one.buckets", "other.buckets")) == col(
        "bucket"
    )
    is_candidate = when(
        expr("one.component < other.component") & is_first_bucket,
        _passes_bitmap_filter(config.threshold),
    )
    pairs = (
        members.alias("one")
        .join(members.alias("other"), "bucket")
        .where(is_candidate)
        .select("one.line", "other.line")
    )

    large_bucket_lines = unresolved.where(col("count") > crowd).select(
        "line", "component"
    )
    if not large_bucket_lines.isEmpty():
        shingle_sets = shingles.build_shingle_sets(
            large_bucket_lines.distinct().join(texts, "line"),
            ["line", "component"],
            shingle_chars,
        )
        prefix_pairs = _find_prefix_pairs(
            _build_prefixes(shingle_sets, config.threshold), config.threshold
        )
        prefix_pairs = prefix_pairs.join(bitmaps.alias("one"), expr("a = one.line"))
        prefix_pairs = prefix_pairs.join(bitmaps.alias("other"), expr("b = other.line"))
        pairs = pairs.union(
            prefix_pairs.where(_passes_bitmap_filter(config.threshold)).select("a", "b")
        )
    return pairs.toDF("a", "b")


def _passes_bitmap_filter(threshold: float) -> Column:
    """Check whether ``one`` and ``other`` could meet the similarity threshold.

    Each bit that differs between their bitmaps implies a shingle that occurs in only one of the lines.
    """
    bit_counts = zip_with(
        "one.bitmap",
        "other.bitmap",
        lambda left, right: bit_count(left.bitwiseXOR(right)),
    )
    hamming_distance = aggregate(bit_counts, lit(0), lambda acc, count: acc + count)
    total_size = col("one.size_bound") + col("other.size_bound")
    return hamming_distance <= total_size - 2 * _min_required_overlap(
        total_size, threshold
    )


def _build_prefixes(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each line's prefix: enough of its rarest shingles that any similar line must share one.

    ``rest`` counts the line's shingles from the current one onward, in rarest-first order.
    """
    shingle_sets = materialize_step(shingle_sets)
    exploded = shingle_sets.selectExpr(
        "line", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    with_counts = lookup_join(
        exploded, exploded.groupBy("shingle").count(), ["shingle"]
    )
    frequency_window = Window.partitionBy("line").orderBy(desc("count"), "shingle")
    ranked = (
        with_counts.withColumn("rest", row_number().over(frequency_window))
        .where("count > 1")
        .drop("count")
    )
    prefixes = materialize_step(
        ranked.where(col("rest") >= threshold * col("size") - _EPSILON)
    )
    release(shingle_sets)
    return prefixes


def _find_prefix_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return pairs from different components that share a prefix shingle and pass the positional filter.

    Each shingle's largest component is excluded from the probe side, so it is never joined with itself.
    """
    component_counts = prefixes.groupBy("shingle", "component").count()
    largest = component_counts.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    probes = (
        lookup_join(prefixes, largest, ["shingle"])
        .where("component <> largest")
        .alias("one")
    )
    min_overlap = _min_required_overlap(col("one.size") + col("other.size"), threshold)
    is_candidate = (col("one.component") != col("other.component")) & (
        least("one.rest", "other.rest") >= min_overlap
    )
    pairs = probes.join(prefixes.alias("other"), "shingle").where(is_candidate)
    return pairs.select(
        col("one.line").alias("a"), col("other.line").alias("b")
    ).distinct()
