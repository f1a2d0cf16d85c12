"""Build a trie of conversation prefixes to find shared prefixes and measure prefix caching savings.

Each node is a distinct sequence of leading turns. Its id is the XOR of one 128-bit hash per turn,
computed from depth, role and text, so ids come from a cumulative XOR and texts are never shuffled.
Subtree totals are rolled up in depth bands. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.conversations import number_turns
from marketframe.llm.frames import text_or_empty, words, materialize_step
from marketframe.operators.skew import salted_join

# The cumulative XOR window restarts after this many turns, so a long conversation is split across tasks.
RUN_TURNS = 4096

_HALVES = ("high", "low")


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its final ``node`` and ``depth``.

    Each node has an id (``node``), ``depth`` and ``parent``. ``conv_id`` is the smallest id among its
    ``n_convs`` conversations, and ``parent_conv_id`` is the same for its parent. ``n_children`` counts
    its children and ``n_words`` the words in its last turn. Two totals cover its subtree, including the
    node itself: ``n_leaves``, the leaf count, and ``saved_tokens``, the words that caching would avoid
    recomputing for every conversation after the first.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, band_height: int = 16
) -> PrefixTrie:
    """Build the prefix trie of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_ids`` may list additional conversations; those without turns end at the root, which has depth 0
    and no parent. If there are no conversations, the trie has no nodes.

    Turns are ordered by number, nulls first, with ties broken by a hash of role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and texts are compared in full
    regardless of length. Rows with a null ``conv_id`` and any extra columns are ignored.
    """
    paths = materialize_step(_build_node_paths(turns, conv_ids), "trie-visits")
    by_node = paths.groupBy("node", "depth", "parent", "n_words")
    nodes = materialize_step(
        by_node.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")),
        "trie",
    )
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = materialize_step(
        nodes.join(child_counts, "node", "left").fillna({"n_children": 0}), "trie"
    )

    weight_exprs = {
        "n_leaves": "bigint(n_children = 0)",
        "saved_tokens": "(n_convs - 1) * n_words",
    }
    weights = nodes.withColumns(
        {name: F.expr(expr) for name, expr in weight_exprs.items()}
    )
    totals = subtree_totals(paths, weights, list(weight_exprs), band_height)
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    enriched_nodes = salted_join(nodes, parents, ["parent"], ["node"], "left").join(
        totals, "node"
    )
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    return PrefixTrie(enriched_nodes, ends.select("conv_id", "last.*"))


def subtree_totals(
    paths: DataFrame, weights: DataFrame, values: Sequence[str], height: int
) -> DataFrame:
    """Sum the ``values`` columns over the subtree of each ``node`` in ``weights``.

    ``paths`` lists the ``node`` of each ``conv_id`` at every ``depth`` from 0, and ``weights`` has one
    such row per node. Depths are split into bands of ``height`` levels, each rooted in the last level
    of the band above. A node is replicated only to its ancestors within its band. The band roots form
    a tree that is ``height`` times shallower, whose totals are computed recursively, so a trie of
    depth d takes about ``log(d) / log(height)`` rounds.
    """
    if height < 2:
        raise ValueError(f"a band must be at least 2 deep, but is {height}")
    max_depth = weights.agg(F.max("depth")).first()[0] or 0
    return _roll_up(paths, weights, values, height, max_depth)


def _roll_up(
    paths: DataFrame,
    weights: DataFrame,
    values: Sequence[str],
    height: int,
    max_depth: int,
) -> DataFrame:
    if max_depth == 0:
        return weights.select("node", *values)
    sum_exprs = [F.sum(name).alias(name) for name in values]
    ancestors_expr = f"slice(chain, 2, int(depth - band * {height})) AS ancestors"
    banded = materialize_step(
        weights.filter("depth > 0")
        .withColumn("band", F.expr(f"(depth - 1) div {height}"))
        .join(_band_chains(paths, height), ["conv_id", "band"])
        .selectExpr(
            "node", "conv_id", "band", "chain[0] AS band_root", ancestors_expr, *values
        ),
        "trie-bands",
    )
    band_totals = banded.groupBy(
        F.col("band_root").alias("node"), F.col("band").alias("depth")
    ).agg(F.min("conv_id").alias("conv_id"), *sum_exprs)
    root_paths = paths.filter(f"depth % {height} = 0").withColumn(
        "depth", F.expr(f"depth div {height}")
    )
    root_totals = _roll_up(
        root_paths, band_totals, values, height, (max_depth - 1) // height
    )

    root = weights.filter("depth = 0").selectExpr(
        "node", "array(node) AS ancestors", *values
    )
    total_exprs = (f"{name} + coalesce(deeper.{name}, 0) AS {name}" for name in values)
    return (
        root.unionByName(banded.select(*root.columns))
        .join(
            root_totals.select("node", F.struct(*values).alias("deeper")),
            "node",
            "left",
        )
        .selectExpr("explode(ancestors) AS ancestor", *total_exprs)
        .groupBy(F.col("ancestor").alias("node"))
        .agg(*sum_exprs)
    )


def _band_chains(paths: DataFrame, height: int) -> DataFrame:
    """Return a ``chain`` per conversation and ``band``: the band root and up to ``height`` descendants."""
    bands_expr = f"array_distinct(array(greatest(depth - 1, 0) div {height}, depth div {height}))"
    return (
        paths.selectExpr("conv_id", "depth", "node", f"explode({bands_expr}) AS band")
        .groupBy("conv_id", "band")
        .agg(F.expr("sort_array(collect_list(struct(depth, node))).node AS chain"))
    )


def _build_node_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's ``node`` at every ``depth``, with its ``parent`` and ``n_words``."""
    role = F.coalesce("role", F.lit(""))
    content_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.length(role), role, text_or_empty()), 256)
    ).alias("content")
    n_words = F.size(words(text_or_empty())).cast("long").alias("n_words")
    numbered_turns = number_turns(
        turns.select("conv_id", "turn", content_hash, n_words), "content"
    )

    hash_halves = (
        f"bigint(conv(substr(step, {1 + 16 * i}, 16), 16, -10)) AS {h}"
        for i, h in enumerate(_HALVES)
    )
    turn_hash = F.expr("sha2(concat(content, binary(string(place))), 256)")
    hashed_turns = numbered_turns.withColumn("step", turn_hash).selectExpr(
        "conv_id",
        "place AS depth",
        f"place div {RUN_TURNS} AS run",
        "n_words",
        *hash_halves,
    )
    carry_window = (
        Window.partitionBy("conv_id")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        hashed_turns.groupBy("conv_id", "run")
        .agg(*(F.bit_xor(half).alias(half) for half in _HALVES))
        .select(
            "conv_id",
            "run",
            *(F.bit_xor(h).over(carry_window).alias(f"carried_{h}") for h in _HALVES),
        )
    )
    run_window = Window.partitionBy("conv_id", "run").orderBy("depth")
    node_hash = [
        F.bit_xor(h).over(run_window).bitwiseXOR(F.coalesce(f"carried_{h}", F.lit(0)))
        for h in _HALVES
    ]
    parent_hash = [
        value.bitwiseXOR(F.col(half))
        for value, half in zip(node_hash, _HALVES, strict=True)
    ]
    non_root_rows = hashed_turns.join(carries, ["conv_id", "run"]).select(
        "conv_id",
        "depth",
        "n_words",
        _node_id(node_hash).alias("node"),
        _node_id(parent_hash).alias("parent"),
    )

    all_conv_ids = numbered_turns.filter("place = 1").select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(
            conv_ids.select("conv_id").dropna()
        ).distinct()
    root_rows = all_conv_ids.withColumns(
        {"depth": F.lit(0), "n_words": F.lit(0), "node": _node_id([F.lit(0)] * 2)}
    )
    return non_root_rows.unionByName(root_rows, allowMissingColumns=True)


def _node_id(hash_halves: Sequence[Column]) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in hash_halves)))
