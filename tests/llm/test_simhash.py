"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sidelined.llm import queries
from sidelined.llm.bit_slices import find_close_pairs
from sidelined.llm.simhash import find_hamming_edges, find_near_duplicate_groups
from sidelined.llm.union_find import roots
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.llm.plain import connected_components, words


def fingerprint(text):
    tokens = words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text)
    )
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_components(fingerprints, radius=2):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return connected_components(fingerprints, edges)


def generate_clustered_fingerprints(count, seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        for _ in range(count)
    )
    return list(dict.fromkeys(rng.choice(centres) ^ mask for mask in flip_masks))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_counters_find_exactly_the_pairs_within_radius(radius):
    fingerprints = generate_clustered_fingerprints(150, radius) * 2
    bucket_starts = [0 if i < 200 else 200 for i in range(len(fingerprints))]
    expected = {
        (i, j)
        for i, value in enumerate(fingerprints)
        for j in range(bucket_starts[i], i)
        if (value ^ fingerprints[j]).bit_count() <= radius
    }
    assert (
        set(
            zip(
                *find_close_pairs(
                    np.array(fingerprints, np.uint64), np.array(bucket_starts), radius
                )
            )
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_components(spark, as_if_large):
    fingerprints = dict(enumerate(generate_clustered_fingerprints(300, seed=1)))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    edges_df = find_hamming_edges(
        spark.createDataFrame(signed_rows, "node bigint, fingerprint bigint"),
        radius=2,
        bucket_rows=12,
    )
    assert connected_components(
        fingerprints, edges_df.collect()
    ) == expected_components(fingerprints)


def test_groups_match_brute_force_on_edge_cases(spark, as_if_large):
    original = generate_text(1, 600)
    rows = [(i, replace_random_words(original, i, i % 6)) for i in range(30)]
    rows += [
        (40, "Two Words"),
        (41, "two\twords\n"),
        (42, "É"),
        (43, "é"),
        *make_edge_case_rows(),
    ]
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in get_texts_by_id(rows).items()
    }
    result = collect_by_id(find_near_duplicate_groups(make_documents_df(spark, rows)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in result.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in result.items()
    } == expected_components(fingerprints)
    assert [result[doc_id].component_id for doc_id in (41, 43, 9002)] == [40, 43, 9000]


def test_query_matches_brute_force_on_sample(spark, small_dir, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in expected_components(fingerprints).items()
    }
    assert (
        collect_by_id(
            queries.simhash_groups(spark, small_dir), "fingerprint", "component_id"
        )
        == expected
    )


def test_union_find_resolves_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(400, leaf) for leaf in range(300, 350)],
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    actual = roots(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
