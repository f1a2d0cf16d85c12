"""Tests for source mixing: target sizes against hand-computed values, and sampling to meet those targets."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketframe.llm import mixing, queries, queries_sql
from tests.llm.support import (
    documents,
    read_fixture_table,
    make_edge_case_rows,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_same_table, to_multiset, get_data_dir, run_sql

CYCLE = mixing.cyclic_weights((1, 2, 3))


def test_sizes_match_sql_on_fixture_docs(spark):
    actual = queries.source_mix(spark, get_data_dir("sf0.01")).toArrow()
    expected = run_sql(
        "", queries_sql.SOURCE_SIZES, documents=read_fixture_table("documents")
    )
    assert_same_table(actual.select(expected.column_names), expected)
    rows = actual.to_pylist()
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert all(
        row["taken"] == row["copies"] * row["size"] <= 3 * row["size"] for row in rows
    )


def test_targets_and_samples_match_reference_on_fixture_docs(spark):
    docs = read_fixture_table("documents").to_pylist()
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights, capped_sources = {
        source: i % 3 + 1 for i, source in enumerate(sorted(sizes))
    }, set()
    for _ in sizes:
        remaining_words = sizes.total() - sum(
            3 * sizes[source] for source in capped_sources
        )
        words_per_weight = remaining_words / sum(
            weights[source] for source in sizes.keys() - capped_sources
        )
        capped_sources = {
            source
            for source in sizes
            if words_per_weight * weights[source] >= 3 * sizes[source]
        }

    rows_by_id = {
        row.doc_id: row
        for row in queries.source_mix(spark, get_data_dir("sf0.01")).collect()
    }
    for doc in docs:
        target = min(
            words_per_weight * weights[doc["source"]], 3 * sizes[doc["source"]]
        )
        sample_hash = 42
        for hash_input in (0, doc["doc_id"], xxh64_intdigest(doc["text"].encode(), 42)):
            sample_hash = xxh64_intdigest(hash_input.to_bytes(8, "little"), sample_hash)
        fraction, base_copies = math.modf(target / sizes[doc["source"]])
        sampled_words = (base_copies + (sample_hash / 2**64 < fraction)) * len(
            split_words(doc["text"])
        )
        assert (rows_by_id[doc["doc_id"]].target, rows_by_id[doc["doc_id"]].taken) == (
            pytest.approx(target),
            sampled_words,
        )


def test_single_document_sources_get_extra_copy_at_fractional_rate(spark):
    docs_df = spark.range(300).selectExpr(
        "id AS doc_id", "repeat('w ', 10) AS text", "string(id) AS source"
    )
    assert mixing.mix(
        docs_df, mixing.cyclic_weights([1]), share=1.3
    ).count() == pytest.approx(390, abs=20)


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    # Weights are assigned in code point order: B 1, a 2, ～ 3, \U0001f600 1 and null 2.
    sizes = {"a": 10, "B": 500, "～": 120, "\U0001f600": 270, None: 0}
    docs_df = documents(
        spark, [(0, "w " * size, source) for source, size in sizes.items()]
    )
    targets = {
        row.source: (row.weight, row.target)
        for row in mixing.source_rates(docs_df, CYCLE).collect()
    }
    assert targets == {
        "B": (1, 255),
        "a": (2, 30),
        "～": (3, 360),
        "\U0001f600": (1, 255),
        None: (2, 0),
    }


def test_sampling_approximates_targets_regardless_of_partitioning(
    spark, as_on_a_large_cluster
):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 7) + 1) AS text",
        "array('a', 'a', 'a', 'b', 'c')[id % 5] AS source",
    )
    weight_fn = mixing.fixed_weights({"a": 1, "b": 1})
    plan = mixing.plan_mix(docs_df, weight_fn).collect()
    for source, expected_copies in {"a": {0, 1}, "b": {2, 3}, "c": {0}}.items():
        rows = [row for row in plan if row.source == source]
        assert {row.copies for row in rows} == expected_copies
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=0.02
        )
    mixed_df = mixing.mix(docs_df.repartition(7), weight_fn)
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in plan}
    )


def test_multiple_seeds_reduce_error_for_small_sources_with_skewed_doc_sizes(spark):
    docs_df = spark.range(1200).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(pow(2, id % 11))) AS text",
        "string(id % 30) AS source",
    )

    def compute_relative_errors(seeds):
        per_source = mixing.plan_mix(docs_df, CYCLE, seeds=seeds).groupBy("source")
        return dict(
            per_source.agg(
                F.expr("abs(sum(size * copies) / max(target) - 1)")
            ).collect()
        )

    single_seed_errors = compute_relative_errors(mixing.SEEDS)
    best_seed_errors = compute_relative_errors(range(24))
    assert all(
        best_seed_errors[source] <= error
        for source, error in single_seed_errors.items()
    )
    assert max(best_seed_errors.values()) < 0.1 < max(single_seed_errors.values())


def test_extra_copy_probability_equals_fractional_rate_for_any_doc_size(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('w ', if(id % 2 = 0, 1, 30)) AS text", "'a' AS source"
    )
    avg_copies = dict(
        mixing.plan_mix(docs_df, CYCLE, share=1.3)
        .groupBy("size")
        .avg("copies")
        .collect()
    )
    assert avg_copies == pytest.approx({1: 1.3, 30: 1.3}, abs=0.02)


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "w " * 500_000)]
    rows = [(*row, [None, "", "b"][i % 3]) for i, row in enumerate(rows)]
    docs_df = with_clashing_columns(documents(spark, rows))
    plan = mixing.plan_mix(docs_df, CYCLE).collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    mixed_df = mixing.mix(docs_df, CYCLE, share=10)
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df) == Counter(
        {row: 3 * count for row, count in to_multiset(docs_df).items()}
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_returns_no_rows_for_empty_or_blank_input(spark, rows):
    assert mixing.mix(documents(spark, rows), CYCLE).count() == 0
