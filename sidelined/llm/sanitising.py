"""Mask personal data (PII) and the terms that could be used to re-identify it.

Protected entities are detected with regular expressions. The disclosure risk of a term ``t`` for an entity
``c`` is their pointwise mutual information in the corpus, normalised by the entity's information content,

    disclosure(t, c) = log(p(c, t) / (p(c) p(t))) / -log p(c),

where ``p`` is the fraction of documents (Sánchez and Batet, "C-sanitized", 2016). It is 1 for a term that
never occurs without the entity. A high-risk term is generalised to its prefix, or removed if the prefix is
also high-risk. Everything is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    forall,
    inline,
    length,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from sidelined.functions.arrays import constant_array
from sidelined.llm.corpus import documents, let, materialize_step
from sidelined.operators.joins import lookup_join
from sidelined.storage import release

# Regexes for protected entities. Quantifiers are possessive and matching never restarts inside a failed
# run of characters, so runs of any length take linear time and cannot overflow the stack.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
# Tie-break order for spans with the same start offset.
KINDS = (*ENTITY_PATTERNS, "generalised", "removed")


@dataclass(frozen=True)
class DisclosureRules:
    """Thresholds for detecting and generalising risky terms.

    A term is risky if its disclosure is at least ``max_disclosure`` and it co-occurs with the entity in at
    least ``min_texts`` distinct texts. A single text is not enough to infer the association.
    A generalised term keeps its first ``stem_letters`` letters.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    stem_letters: int = 3

    def generalised(self, term: Column) -> Column:
        return concat(substring(term, 1, self.stem_letters), lit("*"))


def sanitise(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """Return the sanitised ``text`` and the replaced ``spans`` of the original text for each ``doc_id``.

    A span has a ``kind`` from ``KINDS``, and a ``start`` and exclusive ``end`` in code points. Entities
    are the leftmost non-overlapping matches of each kind that pass validation: octets up to 255 for an IP
    address, 12 to 19 digits and a valid Luhn checksum for a card, 9 to 15 digits for a phone number. Spans of
    different kinds may overlap. Risky terms are replaced only in documents containing the entity they disclose.

    A null text is treated as empty and has no spans. Exact duplicates count once towards ``min_texts``.
    See ``corpus.documents`` for the handling of null or duplicate ids and extra columns.
    """
    docs = documents(docs)
    candidates = materialize_step(
        docs.where(col("text").rlike("[0-9@]")).withColumn("content", xxhash64("text"))
    )
    entities = materialize_step(
        _find_matches(candidates, ENTITY_PATTERNS).where(_is_valid_entity())
    )
    risky_terms = _find_risky_terms(
        docs, candidates, _group_entities_by_doc_set(entities, candidates, rules), rules
    )
    entity_edits = entities.withColumn(
        "replacement", concat(lit("["), upper("kind"), lit("]"))
    )
    edits = materialize_step(
        _collect_edits_by_document(
            entity_edits.unionByName(_build_term_edits(candidates, risky_terms, rules))
        )
    )
    release(candidates, entities, risky_terms)

    spans = transform(
        "edits",
        lambda edit: struct(
            *[edit[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    text = when(col("edits").isNull(), col("text")).otherwise(
        _apply_edits(col("text"), col("edits"))
    )
    with_edits = docs.join(edits, "doc_id", "left")
    return with_edits.select(
        "doc_id", text.alias("text"), coalesce(spans, array()).alias("spans")
    )


def _find_matches(docs: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return each match's ``kind`` and ``value``, with code point and byte offsets from a running sum of lengths."""

    def extract_matches_and_gaps(kind: str) -> Column:
        values = regexp_extract_all("text", lit(patterns[kind]), 0)
        gaps = split("text", patterns[kind])
        return struct(lit(kind).alias("kind"), values.alias("value"), gaps.alias("gap"))

    matches = docs.select(
        "doc_id", inline(array(*map(extract_matches_and_gaps, patterns)))
    )
    matches = matches.select(
        "doc_id", "kind", posexplode(arrays_zip("value", "gap"))
    ).where("col.value IS NOT NULL")
    segment = concat("col.gap", "col.value")
    lengths = length(segment).alias("chars"), octet_length(segment).alias("bytes")
    running_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ends = F.sum("chars").over(running_window).alias("end"), F.sum("bytes").over(
        running_window
    ).alias("end_byte")
    with_offsets = matches.select(
        "doc_id", "kind", "pos", "col.value", *lengths
    ).select("doc_id", "kind", "value", *ends)
    return with_offsets.selectExpr(
        "*",
        "`end` - length(value) AS start",
        "end_byte - octet_length(value) AS start_byte",
    )


def _is_valid_entity() -> Column:
    kind = col("kind")
    digits = regexp_replace("value", "[^0-9]", "")
    is_valid_ip = forall(
        split("value", r"\."), lambda octet: octet.cast("double") <= 255
    )
    is_valid_card = when(
        length(digits).between(12, 19), _luhn_sum(digits) % 10 == 0
    ).otherwise(False)
    checks = when(kind == "ip", is_valid_ip).when(kind == "card", is_valid_card)
    return checks.when(kind == "phone", length(digits).between(9, 15)).otherwise(True)


def _luhn_sum(digits: Column) -> Column:
    weighted = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )


def _group_entities_by_doc_set(
    entities: DataFrame, candidates: DataFrame, rules: DisclosureRules
) -> DataFrame:
    """Group entities that occur in the same set of documents, returning each group's documents and document count.

    The group key is ``circle``. Entities in a group have identical co-occurrence counts with every term, so a
    page listing thousands of addresses is joined to its terms once rather than once per address.
    """
    kind = col("kind")
    normalised = when(
        kind.isin("card", "phone"), regexp_replace("value", "[^0-9]", "")
    ).otherwise(lower("value"))
    mentions = entities.select(
        "doc_id", xxhash64(kind, normalised).alias("entity")
    ).distinct()
    mentions = mentions.join(candidates.select("doc_id", "content"), "doc_id")
    entity_stats = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("doc_id")).alias("circle"),
        count("*").alias("with_entity"),
        count_distinct("content").alias("texts"),
    )
    frequent_mentions = lookup_join(
        mentions,
        entity_stats.where(col("texts") >= rules.min_texts),
        ["entity"],
        "inner",
    )
    return frequent_mentions.select("doc_id", "circle", "with_entity").distinct()


def _find_risky_terms(
    docs: DataFrame,
    candidates: DataFrame,
    entity_groups: DataFrame,
    rules: DisclosureRules,
) -> DataFrame:
    """Return (``doc_id``, ``term``) pairs where the plain or generalised term discloses an entity in the document."""

    def append_generalised(terms: Column) -> Column:
        return concat(
            terms,
            array_distinct(transform(terms, lambda term: rules.generalised(term))),
        )

    plain_terms = array_distinct(
        regexp_extract_all(lower("text"), lit(TERM_PATTERN), 0)
    )
    term = explode(let(plain_terms, append_generalised)).alias("term")
    frequencies = docs.select(term).groupBy("term").agg(count("*").alias("with_term"))
    frequencies = materialize_step(
        frequencies.where(col("with_term") >= rules.min_texts)
    )

    cooccurrences = materialize_step(
        entity_groups.join(candidates, "doc_id").select(
            "circle", "with_entity", "doc_id", "content", term
        )
    )
    pair_counts = cooccurrences.groupBy("circle", "with_entity", "term").agg(
        count("*").alias("with_both"), count_distinct("content").alias("texts")
    )
    frequent_pairs = pair_counts.where(col("texts") >= rules.min_texts).join(
        frequencies, "term"
    )
    information_content = log(docs.count() / col("with_entity"))
    pmi = information_content + log(col("with_both") / col("with_term"))
    risky_pairs = frequent_pairs.where(
        (information_content > 0) & (pmi >= rules.max_disclosure * information_content)
    )
    risky_terms = materialize_step(
        cooccurrences.join(risky_pairs, ["circle", "term"], "left_semi")
        .select("doc_id", "term")
        .distinct()
    )
    release(frequencies, cooccurrences)
    return risky_terms


def _build_term_edits(
    candidates: DataFrame, risky_terms: DataFrame, rules: DisclosureRules
) -> DataFrame:
    terms = _find_matches(
        candidates.join(risky_terms.select("doc_id").distinct(), "doc_id"),
        {"term": TERM_PATTERN},
    )
    matches = terms.withColumn("term", lower("value")).join(
        risky_terms, ["doc_id", "term"], "left_semi"
    )
    stems = risky_terms.withColumn("stem_is_risky", lit(True))
    matches = matches.withColumn("term", rules.generalised(col("term"))).join(
        stems, ["doc_id", "term"], "left"
    )
    stem_is_safe = col("stem_is_risky").isNull()
    edit_columns = {
        "kind": when(stem_is_safe, "generalised").otherwise("removed"),
        "replacement": when(stem_is_safe, rules.generalised(col("value"))).otherwise(
            ""
        ),
    }
    return matches.withColumns(edit_columns).drop("term", "stem_is_risky")


def _collect_edits_by_document(edits: DataFrame) -> DataFrame:
    """Collect each document's sorted ``edits``, dropping term edits that fall inside an entity.

    ``reach`` is the maximum end byte offset of the preceding edits.
    """
    ranked = edits.withColumn(
        "rank", array_position(constant_array(KINDS, "string"), col("kind"))
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = ranked.withColumn(
        "reach", coalesce(F.max("end_byte").over(preceding_window), lit(0))
    )
    filtered = ranked.where(
        col("kind").isin(*ENTITY_PATTERNS) | (col("end_byte") > col("reach"))
    )
    edit = struct(
        "start", "rank", "kind", "end", "start_byte", "end_byte", "reach", "replacement"
    )
    return filtered.groupBy("doc_id").agg(sort_array(collect_list(edit)).alias("edits"))


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply the edits to the text. Slices use byte offsets because locating a code point requires a linear scan."""

    def rewrite(text_bytes: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def render_segment(edit: Column) -> Column:
            segment = concat(
                slice_bytes(edit["reach"], edit["start_byte"]), edit["replacement"]
            )
            return when(edit["end_byte"] > edit["reach"], segment)

        suffix = slice_bytes(array_max(edits["end_byte"]), length(text_bytes))
        return concat(array_join(transform(edits, render_segment), ""), suffix)

    return let(text.cast("binary"), rewrite)
