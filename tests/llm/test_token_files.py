"""Test Simple-8b round trips and compare token files with tokenizer output for unsplit texts."""

import os
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sidelined.errors import CommitError
from sidelined.llm import queries, simple8b, tokenizing
from sidelined.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sa1é€字😀\x00\x1c\x85\xa0 　",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokenizing.Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8),
    st.integers(0, 10**6),
)
@settings(deadline=None, database=None)
def test_simple8b_round_trips_any_slice_of_ids(runs, seed):
    rng = np.random.default_rng(seed)
    ids = np.concatenate(
        [[], *[rng.integers(0, 2**bit_width, count) for bit_width, count in runs]]
    ).astype(np.uint32)
    packed, (start, stop) = simple8b.encode(ids), sorted(
        rng.integers(0, len(ids) + 1, 2)
    )
    assert simple8b.decode(packed, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.decode(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_escapes_outlier_without_increasing_bit_width():
    packed = simple8b.encode(np.array([5, 50_000, *[6] * 18]))
    assert packed.words[0] == 4 << 60 | int("6" * 18 + "75", 8)
    assert packed.escapes.tolist() == [50_000]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=12,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_splitting_and_caching_preserve_token_ids(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_cache_eviction_preserves_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 1000)
    for seed in range(5):
        assert encode_texts(encoder, [generate_text(seed, 200)]) == [
            ids_of(generate_text(seed, 200))
        ]


def test_shard_encoding_has_low_memory_overhead(encoder, ids_of):
    texts = [generate_text(seed, 200) for seed in range(10)] + [""]
    shard = pa.array(texts * 600)
    encode_texts(encoder, texts)
    tracemalloc.start()
    ids, offsets = encoder.encode(shard)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(
        ids, np.tile([token_id for text in texts for token_id in ids_of(text)], 600)
    )
    assert np.diff(offsets).tolist() == [len(ids_of(text)) for text in texts] * 600
    assert peak_bytes < ids.nbytes + shard.nbytes // 2


def test_other_tokenizers_fall_back_to_unsplit_texts():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    texts = ["Hello,  World.\nAgain", ""]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(tokenizing.Encoder(tokenizer_json), texts) == expected


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, as_if_large, tmp_path, tokenizer_file, ids_of
):
    rows = [(i, generate_text(i, i)) for i in range(60)] + make_edge_case_rows()
    output_dir = tmp_path / "token files"
    write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        tokenizer_file,
        end_id=2,
        shard_bytes=1000,
    )
    assert len(list(output_dir.glob("shards/*.s8b"))) > 8
    # Simulate a partial file left by a failed task attempt, using dummy content.
    (output_dir / "shards" / "00000-00000-failed.s8b").write_bytes(b"cut off")

    expected, start = [], 0
    for doc_id, text in sorted(
        (row[0], row[1] or "") for row in rows if row[0] is not None
    ):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert (
        sorted(map(tuple, read_token_files(spark, str(output_dir)).collect()))
        == expected
    )
    with pytest.raises(CommitError):
        write_token_files(
            make_documents_df(spark, rows), str(output_dir), tokenizer_file, end_id=2
        )


def test_token_files_can_be_ordered_by_mix_position(spark, tmp_path, tokenizer_file):
    docs_df = spark.createDataFrame(
        [(7, "a", 3), (9, "b", 2), (7, "a", 1)],
        "doc_id bigint, text string, position int",
    )
    write_token_files(
        docs_df, str(tmp_path / "ids"), tokenizer_file, end_id=2, order_by=["position"]
    )
    assert [
        row.doc_id
        for row in read_token_files(spark, str(tmp_path / "ids"))
        .sort("start")
        .collect()
    ] == [7, 9, 7]


def test_query_builds_token_index_on_sample(spark, small_dir, sample_texts, ids_of):
    expected, start = {}, 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert (
        collect_by_id(
            queries.token_file_index(spark, small_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.write_and_index_tokens(make_documents_df(spark, [])).collect() == []
