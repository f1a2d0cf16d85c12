"""Tests for pivot-table search, using brute-force inner products as the reference."""

import math

import numpy as np
import pytest

from marketframe.llm import exact_search, queries
from marketframe.llm.pivot_table import Regions, Shard, choose_pivots, pivot_distances
from tests.llm.support import read_fixture_table, table, with_clashing_columns
from tests.support import get_data_dir, values


def brute_force_top_k(
    vectors: dict[int, list], query_vectors: dict[int, list], k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors.items()):
        candidates = (item for item in vectors.items() if item[0] != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def search(spark, rows, query_vectors, k):
    vectors, query_vectors = (
        with_clashing_columns(
            spark.createDataFrame(list(input_rows), "vec_id long, vector array<long>")
        )
        for input_rows in (rows, query_vectors)
    )
    return values(
        exact_search.top_inner_products(
            exact_search.build_pivot_table(vectors), query_vectors, k
        )
    )


def make_shard(vectors: np.ndarray) -> tuple[Shard, np.ndarray]:
    distances = pivot_distances(vectors, choose_pivots(vectors, 32))
    return Shard(np.arange(len(vectors)), vectors, distances), distances


def test_matches_brute_force_on_fixture_embeddings(spark):
    rows = read_fixture_table("embeddings").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    result_df = queries.exact_top_products(spark, get_data_dir("sf0.01"))
    assert values(result_df) == brute_force_top_k(vectors, query_vectors, 5)


@pytest.mark.parametrize(
    ("width", "low", "high"), [(1, -9, 9), (2, -(2**30), 2**30), (3, 10**9, 10**9 + 4)]
)
def test_inner_product_upper_bounds_hold_even_when_tight(width, low, high):
    vectors = np.random.default_rng(width).integers(low, high, (400, width))
    shard, distances = make_shard(vectors)
    vectors_by_id = dict(enumerate(vectors.tolist()))
    singleton_regions = Regions(shard.ids, np.ones(400), *[distances] * 3)
    for row in range(40):
        assert (
            singleton_regions.ceilings(distances[row]) >= vectors @ vectors[row]
        ).all()
        assert (
            shard.ceilings(vectors[row], distances[row]) >= vectors @ vectors[row]
        ).all()
        ids, scores, _ = shard.search(row, vectors[row], distances[row], 5)
        assert list(zip(ids, scores)) == [
            hit[2:]
            for hit in brute_force_top_k(vectors_by_id, {row: vectors_by_id[row]}, 5)
        ]


def test_pivots_prune_most_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-100, 100, (50, 64)), 100, axis=0) + rng.integers(
        -5, 5, (5000, 64)
    )
    shard, distances = make_shard(vectors)
    evaluated_counts = [
        shard.search(row, vectors[row], distances[row], 5).n_evaluated
        for row in range(0, 5000, 50)
    ]
    assert np.mean(evaluated_counts) < 0.5 * len(vectors)


def test_queries_on_clustered_vectors_are_routed_to_few_regions(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_NUMBERS", 4000)
    original_search_regions = exact_search._search_regions
    visit_counts = []

    def search_regions_spy(pivot_table, routed_df, k):
        assert len(pivot_table.regions.numbers) == 24
        visit_counts.append(routed_df.selectExpr("sum(size(regions))").first()[0])
        return original_search_regions(pivot_table, routed_df, k)

    monkeypatch.setattr(exact_search, "_search_regions", search_regions_spy)
    centres = np.tile(1000 * np.eye(8, dtype=np.int64), (300, 1))
    vectors = dict(
        enumerate(
            (
                centres + np.random.default_rng(2).integers(-9, 10, centres.shape)
            ).tolist()
        )
    )
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 2400, 25)}
    assert search(
        spark, vectors.items(), query_vectors.items(), 5
    ) == brute_force_top_k(vectors, query_vectors, 5)
    assert sum(visit_counts) < 0.3 * 24 * len(query_vectors)


@pytest.mark.parametrize(("max_regions", "k"), [(4096, 7), (2, 7), (4096, 150)])
def test_handles_ties_and_duplicate_skew_across_shards_and_blocks(
    spark, monkeypatch, max_regions, k
):
    monkeypatch.setattr(exact_search, "BLOCK_NUMBERS", 3600)
    monkeypatch.setattr(exact_search, "MAX_REGIONS", max_regions)
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (450, 4)).tolist())
    )
    vectors |= dict.fromkeys(range(0, 450, 3), [2, 2, 0, -1])
    query_vectors = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 2}
    assert search(
        spark, vectors.items(), query_vectors.items(), k
    ) == brute_force_top_k(vectors, query_vectors, k)


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        -(2**63): [3, -1],
        0: [0, 0],
        1: [],
        2: [1] * 20_000,
        3: [3_000_000_000],
        2**63 - 1: [3, -1],
    }
    invalid_rows = [
        (None, [9]),
        (4, None),
        (5, [1, None]),
        (6, [2**32]),
        (7, [3_000_000_000] * 2),
    ]
    rows = [*valid_vectors.items(), *invalid_rows, (0, [0, 0]), (0, [5, 5])]
    high_dim_query = {8: [-1] * 30_000}
    assert search(
        spark, rows, [*rows, *high_dim_query.items()], 9
    ) == brute_force_top_k(valid_vectors, valid_vectors | high_dim_query, 9)


def test_quantize_floors_components_and_nulls_invalid_values(spark):
    components = [0.999, -0.001, 0.5, None, math.nan, math.inf, -1e300]
    embeddings_df = table(
        spark, "embeddings", [{"vec_id": 1, "embedding": components}, {"vec_id": 2}]
    )
    assert values(exact_search.quantize(embeddings_df)) == [
        (1, [255, -1, 128, *[None] * 4]),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("rows", "probes"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_empty_without_candidates_or_queries(spark, rows, probes):
    assert search(spark, rows, probes, 5) == []
