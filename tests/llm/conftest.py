"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(small_dir) -> list[dict]:
    return pq.read_table(f"{small_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_rows}
