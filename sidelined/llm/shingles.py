"""MinHash signatures, sets and bitmaps of character shingles for non-empty texts, using only DataFrame operations.

A shingle is a fixed-length sequence of code points, identified by a 64-bit hash. A text shorter than that
length is a single shingle. For signatures, a text's hashes are exploded into multi-column rows and then
aggregated: Spark generates code for that plan, whereas it would interpret a higher-order array function
once per MinHash value.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_union,
    coalesce,
    col,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from sidelined.llm.corpus import let
from sidelined.operators.rows import with_non_null_column
from sidelined.session import settings

# With twice as many columns per row, the generated method is too large for the JVM to compile.
_HASH_COLUMNS = [f"hash_{i}" for i in range(32)]
_CHAR_BYTES = 4
# A shingle hash is no more likely to collide with this sentinel than with another shingle's hash.
_SEPARATOR = 0


def band_keys(
    texts: DataFrame, keys: list[str], shingle_size: int, n_bands: int, band_size: int
) -> DataFrame:
    """Return the ``keys`` and LSH ``buckets`` of each ``text``: one hash per band of ``band_size`` MinHash values."""
    # Independent odd multipliers give independent permutations. XOR masks would not: the same few leading
    # bits of a short text's hashes would determine every minimum.
    rng = random.Random(0)
    multipliers = {
        f"minimum_{i}": int(rng.random() * 2**31) | 1
        for i in range(n_bands * band_size)
    }
    # Subexpression elimination computes each of these once. As columns, all would be copied for every minimum.
    high_bits = [f"int(shiftright({name}, 32))" for name in _HASH_COLUMNS]
    hashed = _explode_shingle_hashes(texts, shingle_size, _HASH_COLUMNS)
    # Integer overflow is intentional. An expression keeps the ANSI mode it was built under.
    with settings(texts.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        minhashes = [
            expr(
                f"min(least({', '.join(f'{bits} * {multiplier}' for bits in high_bits)})) AS {name}"
            )
            for name, multiplier in multipliers.items()
        ]
        signatures = hashed.groupBy(*keys).agg(*minhashes)
    names = list(multipliers)
    buckets = [
        xxhash64(lit(start), *names[start : start + band_size])
        for start in range(0, len(names), band_size)
    ]
    return signatures.select(*keys, array(*buckets).alias("buckets"))


def jaccard(
    pairs: DataFrame, keys: list[str], shingle_size: int, at_least: float = 0.0
) -> DataFrame:
    """Return the ``keys`` of each pair and the Jaccard ``similarity`` of the shingles of ``one`` and ``other``.

    Pairs with a similarity below ``at_least`` are filtered out.
    """
    hashed = pairs.select(
        *keys,
        *[_hash_shingles(name, shingle_size).alias(name) for name in ("one", "other")],
    )
    # array_union preserves first-occurrence order, so the separator's position gives the distinct count of ``one``.
    with_union = hashed.withColumn(
        "united",
        array_union(array_append("one", lit(_SEPARATOR).cast("bigint")), "other"),
    )
    union_size = size("united") - 1
    n_other_only = size("united") - array_position("united", _SEPARATOR)
    # Counting ``other`` with duplicates gives an upper bound on the similarity without building a second set.
    upper_bound, exact = (
        (size(other) - n_other_only) / union_size
        for other in ("other", array_distinct("other"))
    )
    scored = with_non_null_column(
        with_union, "similarity", when(upper_bound >= at_least, exact)
    )
    return scored.select(*keys, "similarity").where(col("similarity") >= at_least)


def build_shingle_sets(
    texts: DataFrame, keys: list[str], shingle_size: int
) -> DataFrame:
    """Return the ``keys`` and distinct ``shingles`` of each ``text``."""
    return texts.select(
        *keys, array_distinct(_hash_shingles("text", shingle_size)).alias("shingles")
    )


def build_bitmaps(
    texts: DataFrame, keys: list[str], shingle_size: int, n_cells: int
) -> DataFrame:
    """Return the ``keys`` of each ``text`` and a ``bitmap`` of ``n_cells`` 64-bit cells. Each shingle sets one bit."""
    exploded = _explode_shingle_hashes(texts, shingle_size, ["shingle"])
    by_cell = exploded.groupBy(
        *keys, expr(f"int(shiftrightunsigned(shingle, 6) % {n_cells}) AS cell")
    )
    cell_bits = by_cell.agg(expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits"))
    bitmap = array(
        *[expr(f"bit_or(if(cell = {cell}, bits, 0L))") for cell in range(n_cells)]
    )
    return cell_bits.groupBy(*keys).agg(bitmap.alias("bitmap"))


def _explode_shingle_hashes(
    texts: DataFrame, shingle_size: int, hash_cols: list[str]
) -> DataFrame:
    """Explode ``text`` into rows of shingle hashes in ``hash_cols``, padding the last row with duplicates."""
    encoded = texts.withColumn("text", _encode_utf32("text")).withColumn(
        "last", _last_shingle_start(col("text"), shingle_size)
    )
    encoded = encoded.withColumn(
        "at", explode(sequence(lit(1), "last", lit(_CHAR_BYTES * len(hash_cols))))
    )
    starts = [
        expr(f"least(at + {_CHAR_BYTES * i}, last)") for i in range(len(hash_cols))
    ]
    hashes = [
        _hash_at(col("text"), start, shingle_size).alias(name)
        for start, name in zip(starts, hash_cols)
    ]
    return encoded.select(*texts.drop("text").columns, *hashes)


def _hash_shingles(text_col: str, shingle_size: int) -> Column:
    """Return the hashes of all shingles in ``text_col``, including duplicates."""

    def build_hashes(encoded: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(encoded, shingle_size), lit(_CHAR_BYTES)
        )
        return transform(starts, lambda start: _hash_at(encoded, start, shingle_size))

    return let(_encode_utf32(text_col), build_hashes)


def _encode_utf32(text_col: str) -> Column:
    """Encode as fixed-width UTF-32 so that characters can be accessed by offset without a linear scan."""
    return coalesce(encode(text_col, "UTF-32"), lit(b""))


def _last_shingle_start(encoded: Column, shingle_size: int) -> Column:
    return greatest(length(encoded) - _CHAR_BYTES * shingle_size + 1, lit(1))


def _hash_at(encoded: Column, start: Column, shingle_size: int) -> Column:
    return xxhash64(substring(encoded, start, lit(_CHAR_BYTES * shingle_size)))
