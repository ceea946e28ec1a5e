"""An exact join of texts that are at most two edits apart.

Cut a candidate into segments. Two edits can damage only two of them, so what lies before, between
and after some pair of segments occurs unchanged in the other text: at its start, at most one place
aside, and at its end. Those three stretches, most of the text, are the join key. Only texts that
share a key are compared, so a large block is never compared pair by pair, and the number of keys
per text does not depend on its length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, levenshtein, substring, xxhash64

from sidelined.functions.arrays import constant_array

MAX_EDITS = 2
NUM_SEGMENTS = 6

_SEGMENT_PAIRS = list(combinations(range(NUM_SEGMENTS), 2))


def match_within_two_edits(
    probes: DataFrame,
    candidates: DataFrame,
    probe_text: str,
    candidate_text: str,
    block: Sequence[str],
) -> DataFrame:
    """All distinct (block, probe text, candidate text) with a Levenshtein ``distance`` of 2 or less.

    A probe has about eight times the keys of a candidate, so the probes should be the smaller side.
    """
    as_written = [(first, second, 0, 0) for first, second in _SEGMENT_PAIRS]
    left = _build_blocking_keys(probes, probe_text, block, _enumerate_edit_patterns())
    right = _build_blocking_keys(candidates, candidate_text, block, as_written)
    # Size estimates ignore how much the keys multiply the rows, so ask for a join that can spill.
    pairs = left.hint("merge").join(right, [*block, "_key"])
    distance = levenshtein(probe_text, candidate_text, MAX_EDITS).alias("distance")
    measured = pairs.select(*block, probe_text, candidate_text, distance)
    return measured.where(col("distance") >= 0).distinct()


def _enumerate_edit_patterns() -> list[tuple[int, int, int, int]]:
    """Each pair of damaged segments, with how far the middle can have moved and the text grown."""
    edits = []
    for first, second in _SEGMENT_PAIRS:
        if second == first + 1:
            edits += [
                (first, second, 0, growth)
                for growth in range(-MAX_EDITS, MAX_EDITS + 1)
            ]
        else:
            edits += [
                (first, second, shift, shift + rest)
                for shift, rest in product((-1, 0, 1), repeat=2)
            ]
    return edits


def _build_blocking_keys(
    df: DataFrame, text: str, block: Sequence[str], edits: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Per distinct text and edit, the key of the candidates that this edit would turn into the text."""
    table = constant_array(edits, "array<int>")
    texts = df.select(*block, text).distinct().withColumn("_length", F.length(text))
    first, second, shift, growth = (col("_edit")[index] for index in range(4))
    length = col("_length") - growth
    head_end, middle_start, middle_end, tail_start = (
        (segment * length / NUM_SEGMENTS).cast("int")
        for segment in (first, first + 1, second, second + 1)
    )
    head = F.left(text, head_end)
    middle = substring(text, middle_start + shift + 1, middle_end - middle_start)
    tail = F.right(text, length - tail_start)
    key = xxhash64(length, first, second, head, middle, tail).alias("_key")
    return (
        texts.withColumn("_edit", explode(table))
        .where(length >= 0)
        .select(*block, text, key)
    )
