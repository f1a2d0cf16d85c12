"""Tests for collision-counting nearest neighbour search, using exact search as the reference."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from marketframe.llm import neighbours, queries, queries_sql
from marketframe.llm.collision_index import CollisionIndex, threshold_bit_sets
from tests.llm.support import read_fixture_table, table, with_clashing_columns
from tests.support import get_data_dir, run_sql, values


def vectors(spark, rows):
    return table(
        spark,
        "embeddings",
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
    )


@pytest.mark.parametrize("n_sets", [1, 2, 7, 64, 100])
def test_bit_sliced_counts_match_naive_counts(n_sets):
    bits = np.random.default_rng(n_sets).random((n_sets, 3, 128)) < 0.6
    packed = np.packbits(bits, axis=2).view(np.uint64)
    for threshold in range(n_sets + 1):
        meets_threshold = np.unpackbits(
            threshold_bit_sets(packed, threshold).view(np.uint8), axis=1
        )
        assert (meets_threshold == (bits.sum(axis=0) >= threshold)).all()


def test_index_has_high_recall_and_verifies_few_candidates():
    points = np.random.default_rng(1).normal(size=(6000, 48))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = CollisionIndex(
        np.arange(6000), points, n_projections=256, recall=0.8, seed=0
    )
    with patch.object(index, "_verify", wraps=index._verify) as verify_spy:
        results = index.search(np.arange(40), points[:40], 20)
    exact = np.argsort(-points[:40] @ points.T)[:, 1:21]
    assert (
        np.mean(
            [
                np.isin(exact_ids, ids).mean()
                for exact_ids, (ids, _) in zip(exact, results)
            ]
        )
        > 0.95
    )
    assert (
        sum(len(call.args[1]) for call in verify_spy.call_args_list) < 0.1 * 40 * 6000
    )


def test_recall_and_scores_on_fixture_embeddings(spark):
    exact = run_sql(
        "",
        queries_sql.EXACT_NEIGHBOURS,
        embeddings=read_fixture_table("embeddings", "sf0.1"),
    )
    exact = {
        (row["query_id"], row["vec_id"]): row["score"] for row in exact.to_pylist()
    }
    results = queries.embedding_neighbours(spark, get_data_dir("sf0.1")).collect()
    hits = [row for row in results if (row.query_id, row.vec_id) in exact]
    assert len(results) == len(exact) and len(hits) > 0.95 * len(exact)
    assert all(
        math.isclose(row.score, exact[row.query_id, row.vec_id], rel_tol=1e-12)
        for row in hits
    )


def test_recall_across_shards_and_blocks_with_skewed_norms_and_duplicates(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 16)) * rng.lognormal(sigma=1.5, size=(900, 1))
    points[::3] = points[0]
    vectors_df = vectors(spark, enumerate(points.tolist()))
    with patch.object(neighbours, "ROWS_PER_PART", 100):
        result_df = neighbours.nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 5 = 0"), k=10
        )
    scores = np.einsum("ik,jk->ij", points, points) - np.diag(np.full(900, np.inf))
    exact = {
        (q, v)
        for q in range(0, 900, 5)
        for v in np.argsort(-scores[q], kind="stable")[:10].tolist()
    }
    pairs = values(result_df, "query_id", "vec_id")
    assert len(pairs) == len(exact) and len(exact.intersection(pairs)) > 0.95 * len(
        exact
    )


def test_handles_ties_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    invalid_vectors.append([1e200, -1e200])
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (1, [-1.0, 0.0]),
    ]
    rows = with_clashing_columns(
        vectors(spark, [*rows, (None, [9.0, 0.0]), *enumerate(invalid_vectors, 10)])
    )
    result_df = neighbours.nearest_neighbours(
        rows, rows.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert values(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_handles_empty_input(spark):
    assert (
        neighbours.nearest_neighbours(vectors(spark, []), vectors(spark, [])).count()
        == 0
    )
