"""Test suffix sorting against a naive sort and substring deduplication against a brute-force sliding window."""

import os
import random
import tracemalloc
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sidelined.llm import queries
from sidelined.llm.induced_sorting import iter_suffixes_descending
from sidelined.llm.spilling import SpillManager
from sidelined.llm.suffix_dedup import _find_repeats_in_shard, remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.llm.plain import mark_repeated_positions, sha256

REPEATED_BYTES_STRATEGY = st.tuples(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=9).map(bytes), st.integers(1, 9)
)


def expected_rows(texts, window):
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    rows = {}
    for doc_id, repeat_mask in mark_repeated_positions(encoded_texts, window).items():
        retained_bytes = bytes(
            byte
            for byte, is_repeat in zip(encoded_texts[doc_id], repeat_mask)
            if not is_repeat
        )
        rows[doc_id] = (
            len(repeat_mask),
            sum(repeat_mask),
            sum(is_repeat for is_repeat, _ in groupby(repeat_mask)),
            retained_bytes,
        )
    return rows


@given(
    st.lists(REPEATED_BYTES_STRATEGY, max_size=6),
    st.sampled_from([1, 5, 300]),
    st.sampled_from([500, 20_000, 2**22]),
)
@settings(deadline=None, database=None, max_examples=60)
def test_suffix_order_and_lcp_match_naive_sort(
    tmp_path_factory, repeats, max_lcp, memory_bytes
):
    text = b"".join(fragment * count for fragment, count in repeats)
    with SpillManager(tmp_path_factory.getbasetemp().as_uri(), memory_bytes) as spill:
        blocks = iter_suffixes_descending(np.frombuffer(text, np.uint8), max_lcp, spill)
        actual = [
            (position, lcp) for block in blocks for _, position, lcp in block.tolist()
        ]
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_array = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, [len(text), *suffix_array])
    ]
    assert actual == [
        (start, min(lcp, max_lcp)) for start, lcp in zip(suffix_array, lcp_array)
    ]


def test_oversized_shard_spills_to_disk_and_cleans_up(tmp_path):
    text = (generate_text(1, 50_000) * 3).encode()
    count, previous_prefix = 0, b"\xff"
    tracemalloc.start()
    with SpillManager(tmp_path.as_uri(), memory_bytes=2**20) as spill:
        for block in iter_suffixes_descending(
            np.frombuffer(text, np.uint8), 100, spill
        ):
            prefix = text[block[0, 1] :][:200]
            assert prefix <= previous_prefix
            count, previous_prefix = count + len(block), prefix
        assert spill.files_written > 20
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    # An in-memory suffix array alone would take four bytes per input byte.
    assert count == len(text) and peak_bytes < 4 * len(text)
    assert not list(tmp_path.iterdir())


def test_shard_search_avoids_random_access_per_suffix(tmp_path, monkeypatch):
    texts = {i: generate_text(i % 198, 60) for i in range(200)}
    encoded_texts = [text.encode() for text in texts.values()]
    shard = pa.record_batch(
        {
            "doc_id": list(texts),
            "origin": [0] * len(encoded_texts),
            "bytes": encoded_texts,
        }
    )
    original_searchsorted = np.searchsorted
    unsorted_lookup_counts = []

    def searchsorted_spy(sorted_array, values, side="left"):
        if (np.diff(values.astype(np.int64)) < 0).any():
            unsorted_lookup_counts.append(len(values))
        return original_searchsorted(sorted_array, values, side)

    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    ranges = pa.Table.from_batches(
        _find_repeats_in_shard([shard], 100, tmp_path.as_uri(), 2**22)
    ).to_pylist()
    actual = {
        (row["doc_id"], offset)
        for row in ranges
        for offset in range(row["start"], row["end"])
    }
    repeat_masks = mark_repeated_positions(dict(zip(texts, encoded_texts)), 100)
    assert actual == {
        (doc_id, offset)
        for doc_id, mask in repeat_masks.items()
        for offset, is_repeat in enumerate(mask)
        if is_repeat
    }
    assert actual and sum(unsorted_lookup_counts) < sum(map(len, encoded_texts)) / 10


@pytest.mark.parametrize(("window", "anchor", "crowd"), [(100, 32, 256), (12, 4, 3)])
def test_overlaps_frequent_repeats_and_edge_cases_match_brute_force(
    spark, as_if_large, window, anchor, crowd
):
    rng = random.Random(window)
    passage = generate_text(1, 120)
    rows = [
        (i, f"{generate_text(i + 50, i % 5)} {replace_random_words(passage, i, i % 4)}")
        for i in range(25)
    ]
    rows += [(i, "".join(rng.choices("aé", [30, 1], k=4 * i))) for i in range(25, 70)]
    rows += [
        (70, f"{generate_text(2, 7)}\n" * 400),
        (71, passage[:60]),
        (72, passage[60:120]),
        *make_edge_case_rows(),
    ]
    result = collect_by_id(
        remove_repeated_bytes(
            make_documents_df(spark, rows), window, anchor, crowd, memory_bytes=2**19
        )
    )
    actual = {
        doc_id: (row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for doc_id, row in result.items()
    }
    assert actual == expected_rows(get_texts_by_id(rows), window)


def test_query_matches_brute_force_on_sample(spark, small_dir, sample_texts):
    expected = {
        doc_id: (*row[:3], sha256(row[3]))
        for doc_id, row in expected_rows(sample_texts, 100).items()
    }
    result_df = queries.repeated_byte_dedup(spark, small_dir)
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []
