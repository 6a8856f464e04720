"""Test SimHash fingerprints, vantage-point search and near-duplicate grouping against all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rollbook.llm import simhash
from rollbook.llm.vantage import VantagePointTree, find_pairs_within_radius
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, words
from tests.support.compare import force_large_data_plan, assert_rows_equal, table
from tests.support.made_up import make_df


def expected_fingerprint(text, size=3):
    tokens = (text or "").encode().lower().split()
    shingles = [
        tokens[n : n + size] for n in range(max(len(tokens) - size + 1, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def expected_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_components(rows, radius=2, size=3):
    doc_fingerprints = [
        (doc_id, expected_fingerprint(text, size)) for doc_id, text in rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        fingerprints, expected_pairs(fingerprints, radius)
    )
    return [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in doc_fingerprints
                    if other in components[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def make_clustered_fingerprints():
    """Generate sparse fingerprint clusters around random centres, plus one dense cluster in which ten bits vary."""
    rng = random.Random(8)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(900)
    ]
    dense_cluster = [centres[-1] ^ rng.getrandbits(10) << 27 for _ in range(500)]
    return sorted(
        map(
            signed,
            {rng.choice(centres) ^ mask for mask in flip_masks} | set(dense_cluster),
        )
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    expected = [
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in expected_components(rows)
    ]
    assert_rows_equal(simhash.find_near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_finds_each_pair_within_radius_once_across_shards(spark, radius):
    fingerprints = make_clustered_fingerprints()
    with force_large_data_plan(spark):
        pairs_df = find_pairs_within_radius(
            make_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
            radius,
            shard_size=60,
        )
        assert_rows_equal(
            pairs_df.selectExpr("least(one, other)", "greatest(one, other)"),
            expected_pairs(fingerprints, radius),
        )


def test_spanning_pairs_preserve_components_with_fewer_edges(spark):
    fingerprints = make_clustered_fingerprints()
    spanning_pairs = find_pairs_within_radius(
        make_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
        2,
        spanning=True,
    ).collect()
    assert find_connected_components(
        fingerprints, spanning_pairs
    ) == find_connected_components(fingerprints, expected_pairs(fingerprints, 2))
    assert len(spanning_pairs) < len(expected_pairs(fingerprints, 2)) / 2


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
    tree = VantagePointTree(points)
    num_comparisons = sum(
        len(queries) * len(tree.leaves[leaf])
        for leaf, queries in tree.reach(points[:1000], 2)
    )
    assert num_comparisons < 0.06 * 1000 * len(points)


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (20, LONG_TEXT + " more"), (None, "ONE")]
    expected = [
        (doc_id, signed(value), min_doc_id)
        for doc_id, value, min_doc_id in expected_components(rows)
    ]
    docs_df = make_documents_df(spark, rows)
    assert_rows_equal(simhash.group_near_duplicates(docs_df).drop("kept"), expected)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, 4, 5, 7, 8, 9, -10, 2**62, None, 12, 13, 13)],
    )


def test_groups_near_duplicates_transitively(spark):
    tokens = words("chain", 700)
    rows = [(n * 37 % 101, " ".join(tokens[2 * n : 2 * n + 500])) for n in range(100)]
    expected = expected_components(rows, radius=6, size=1)
    assert {min_doc_id for *_, min_doc_id in expected} == {0} and (
        expected[0][1] ^ expected[-1][1]
    ).bit_count() > 6
    with force_large_data_plan(spark):
        groups_df = simhash.group_near_duplicates(
            make_documents_df(spark, rows), shingle_words=1, max_distance=6
        )
        assert_rows_equal(
            groups_df,
            [(doc_id, signed(value), 0, doc_id == 0) for doc_id, value, _ in expected],
        )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
