"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count kept size start end line number host n_words fingerprint component_id spans words item_id target "
    "epoch bytes origin key_0 _range"
).split()
_SYLLABLES = "ba ce di fo gu ha jé ki lo mü na pe ri so tu va wø xi yo 字".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.getrandbits(32), 1) + "q"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text, source) rows with nulls, duplicates, conflicting and extreme IDs, and empty and long texts."""
    duplicate_row = (9004, generate_text(9004, 40), "a")
    return [
        (9000, None, None),
        (9001, "", "a"),
        (9002, " \t\r\n\x0b\x0c", None),
        (None, generate_text(9003, 30), "a"),
        duplicate_row,
        duplicate_row,
        (9005, "a lesser text", "b"),
        (9005, "the greater text " + generate_text(9005, 30), "a"),
        (-(2**62), "One word 😀", "b"),
        (2**62, generate_text(9006, 30_000), None),
        (9007, "x" * 50_000, "b"),
    ]


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, source) rows, with extra columns to test name collisions."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    table = pa.Table.from_pylist(records, SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["clash"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def resolve_documents(rows: Iterable[tuple]) -> dict[int, tuple]:
    """Map each non-null ID to its greatest (text, source), matching how the operators resolve duplicate IDs."""
    normalized_rows = [
        (row[0], row[1] or "", row[2] if len(row) > 2 else None)
        for row in rows
        if row[0] is not None
    ]
    sorted_rows = sorted(
        normalized_rows, key=lambda row: (row[0], row[1], row[2] is not None, row[2])
    )
    return {doc_id: (text, source) for doc_id, text, source in sorted_rows}


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    return {doc_id: text for doc_id, (text, _) in resolve_documents(rows).items()}


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``df`` into a dict keyed by ``doc_id``, asserting that the IDs are unique.

    Values are full rows by default, scalars if one column is given, or tuples if several are.
    """
    rows = df.collect()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    if len(columns) == 1:
        return {row["doc_id"]: row[columns[0]] for row in rows}
    return {
        row["doc_id"]: tuple(row[name] for name in columns) if columns else row
        for row in rows
    }
