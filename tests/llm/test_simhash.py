"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from marketframe.llm import queries, simhash
from marketframe.llm.hamming_trie import close_pairs
from tests.llm.support import (
    documents,
    read_fixture_docs,
    lower_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, get_data_dir


def reference_fingerprint(text):
    words = lower_words(text)
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(fingerprints, max_distance=2):
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = find_connected_components(distinct, brute_force_close_pairs(distinct))

    def get_min_doc_id(members):
        return min(
            (i for i, value in fingerprints if value in members and i is not None),
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(components[value]))
        for doc_id, value in fingerprints
    ]


bit_flip_masks = st.sets(
    st.sampled_from([1 << bit for bit in (0, 1, 2, 17, 31, 32, 62, 63)])
).map(sum)


@settings(deadline=None)
@given(
    st.lists(st.sets(bit_flip_masks, min_size=1), min_size=1, max_size=3),
    st.integers(0, 4),
)
def test_trie_join_finds_each_close_pair_once(tries, distance):
    leaves = np.array([leaf for trie in tries for leaf in sorted(trie)], np.uint64)
    left, right = close_pairs(leaves, np.array([len(trie) for trie in tries]), distance)
    expected = [
        pair for trie in tries for pair in brute_force_close_pairs(trie, distance)
    ]
    assert sorted(zip(leaves[left].tolist(), leaves[right].tolist())) == sorted(
        expected
    )


def test_splitting_skewed_subtries_preserves_connected_components(spark):
    rng = random.Random(3)
    skewed_fingerprints = {
        2**63 + sum(1 << bit for bit in rng.sample(range(24), 3)) for _ in range(150)
    }
    fingerprints = skewed_fingerprints | {rng.getrandbits(64) for _ in range(150)}
    fingerprints |= {
        value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        for value in fingerprints
    }
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    with patch.object(simhash, "MAX_LEAVES", 40):
        edges = [
            (low % 2**64, high % 2**64)
            for low, high in simhash.fingerprint_links(signed_df).collect()
        ]
        subtrie_sizes = Counter(
            (row.mask, row.path) for row in simhash._subtries(signed_df, 2).collect()
        )
    assert max(subtrie_sizes.values()) <= 40
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )


def test_groups_match_reference_on_fixture_documents(spark):
    groups = reference_groups(read_fixture_docs("sf0.001"))
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in groups
    ]
    assert to_multiset(
        queries.simhash_groups(spark, get_data_dir("sf0.001"))
    ) == Counter(expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    rows = [*make_edge_case_rows(), (7, long_text), (5, long_text.upper() + " more")]
    rows += [(doc_id, "a b c d") for doc_id in range(10, 20)]
    docs = with_clashing_columns(documents(spark, rows))
    expected = reference_groups(rows)
    actual = simhash.near_duplicate_groups(docs).collect()
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == Counter(expected)
    assert {row.component_id for row in actual if row.doc_id in (5, 7)} == {5}

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        (doc_id, value)
        for doc_id, value, component_id in expected
        if doc_id == component_id
    }
    deduplicated_rows = [
        (row.doc_id, reference_fingerprint(row.text))
        for row in deduplicated_df.collect()
    ]
    assert Counter(deduplicated_rows) == Counter(representatives)


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_dedup_prefers_max_long_id_over_null_id(spark):
    rows = [
        (doc_id, generate_text(seed, 60))
        for seed in range(4)
        for doc_id in (None, 2**63 - 1)
    ]
    deduplicated_rows = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert [row.doc_id for row in deduplicated_rows] == [2**63 - 1] * 4
