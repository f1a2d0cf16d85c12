"""Test the prefix trie against a reference built from full prefixes. All turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketframe.llm import conversations, prefix_trie
from tests.llm.plain_conversations import (
    generate_conversations,
    in_order,
    make_edge_case_turns,
    reference_trie,
    make_turns_df,
)
from tests.llm.support import with_clashing_columns
from tests.support import settings, values

COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


def collect_trie_nodes(trie: prefix_trie.PrefixTrie) -> list[tuple]:
    conv_ids_by_end_node = defaultdict(list)
    for conv_id, node in values(trie.ends, "conv_id", "node"):
        conv_ids_by_end_node[bytes(node)].append(conv_id)
    return [
        (*row, conv_ids_by_end_node[bytes(node)])
        for *row, node in values(trie.nodes, *COLUMNS, "node")
    ]


def test_trie_matches_hand_computed_example(spark):
    system_turns = [(conv_id, 0, "system", "be very brief") for conv_id in (1, 2, 3)]
    turns = make_turns_df(
        spark, [*system_turns, (2, 1, "user", "hi"), (3, 1, "user", "hello")]
    )
    assert collect_trie_nodes(
        prefix_trie.build_trie(turns, spark.range(4).toDF("conv_id"))
    ) == [
        (0, 0, None, 4, 1, 2, 6, [0]),
        (1, 1, 0, 3, 2, 2, 6, [1]),
        (2, 2, 1, 1, 0, 1, 0, [2]),
        (3, 2, 1, 1, 0, 1, 0, [3]),
    ]


@pytest.mark.parametrize("band_height", [2, 3, 64])
def test_deep_branches_match_reference_across_bands(
    spark, as_on_a_large_cluster, monkeypatch, band_height
):
    monkeypatch.setattr(prefix_trie, "RUN_TURNS", 5)
    monkeypatch.setattr(conversations, "MAX_WINDOW_TURNS", 12)
    # Conversation 100 + n follows a shared prefix for n turns and then diverges.
    branching_rows = [
        (100 + n, turn, "user", "a b" if turn < n else f"branch {n}")
        for n in range(26)
        for turn in range(n + n % 3)
    ]
    rows = [*generate_conversations(1, 80, 9, ["a b", "c"]), *branching_rows]
    trie = prefix_trie.build_trie(make_turns_df(spark, rows), band_height=band_height)
    assert collect_trie_nodes(trie) == reference_trie(in_order(rows))


def test_handles_edge_case_rows_and_reordered_turns(spark):
    reordered_rows = [
        (1, 0, "user", "a"),
        (1, 1, "user", "b"),
        (2, 0, "user", "b"),
        (2, 1, "user", "a"),
    ]
    rows = [*make_edge_case_turns(), *reordered_rows]
    turns = with_clashing_columns(make_turns_df(spark, rows))
    assert collect_trie_nodes(prefix_trie.build_trie(turns, turns)) == reference_trie(
        in_order(rows)
    )


def test_duplicate_turn_numbers_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    nodes = prefix_trie.build_trie(make_turns_df(spark, rows)).nodes
    assert values(nodes, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


def test_handles_empty_input(spark):
    assert collect_trie_nodes(prefix_trie.build_trie(make_turns_df(spark, []))) == []
    ids_only_trie = prefix_trie.build_trie(
        make_turns_df(spark, []), spark.range(2).toDF("conv_id")
    )
    assert collect_trie_nodes(ids_only_trie) == [(0, 0, None, 2, 0, 1, 0, [0, 1])]


def test_digest_accumulates_across_arrow_batches(spark):
    df = spark.range(100).selectExpr(
        "least(id % 10, 2) AS key", "-id AS place", "string(id) AS text"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        digests = values(
            conversations.joined_sha256(df, "key", ["place"], F.col("text"), "é")
        )
    texts = [
        "é".join(str(n) for n in range(99, -1, -1) if min(n % 10, 2) == key)
        for key in range(3)
    ]
    assert digests == [
        (key, hashlib.sha256(text.encode()).hexdigest())
        for key, text in enumerate(texts)
    ]
