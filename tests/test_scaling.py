"""Scalability tests: skew handling, distributed ranking of large groups, and pruning in query plans."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketframe import session
from marketframe.operators import correlation, feed, pruning, skew
from marketframe.operators.components import connected_components
from marketframe.queries import backtests, loads, market, studies
from marketframe.sources.inputs import read_input
from tests.support import to_multiset, get_data_dir, settings, values


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 6,000 rows, half of which have key 0."""
    return spark.range(6_000).selectExpr("id", "if(id % 2 = 0, 0, id % 500) AS key")


@pytest.mark.parametrize("join", [skew.salted_join, skew.series_join, skew.lookup_join])
def test_skew_join_distributes_hot_key_without_changing_result(
    spark, as_on_a_large_cluster, lopsided, join
):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        joined_df = join(lopsided, lookup_df, ["key"], ["id"], "left")
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == to_multiset(
        lopsided.join(lookup_df, "key", "left")
    )
    assert max(Counter(row.task for row in rows).values()) < 0.2 * len(rows)


def test_key_filter_is_skipped_above_broadcast_limit(spark, lopsided, monkeypatch):
    keys_df = spark.range(1, 4).toDF("key")
    assert pruning.build_key_filter(keys_df, ["key"])(lopsided).count() == 24
    monkeypatch.setattr(pruning, "MAX_BROADCAST_HASHES", 2)
    assert pruning.build_key_filter(keys_df, ["key"])(lopsided) is lopsided


def test_rows_are_numbered_across_partitions(as_on_a_large_cluster, lopsided):
    expected_df = lopsided.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY id DESC)",
        "count(*) OVER (PARTITION BY key)",
    )
    assert to_multiset(
        skew.number_rows(lopsided, ["key"], [F.desc("id")])
    ) == to_multiset(expected_df)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(3).sample(range(200), 200)
    star = [(350, leaf) for leaf in range(300, 350)]
    edges = [
        sorted(edge)
        for edge in [*zip(chain, chain[1:], strict=False), *star, (901, 900)]
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "low int, high int")
    )
    expected_roots = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys(range(300, 351), 300)
        | {900: 900, 901: 900}
    )
    assert values(components_df) == sorted(expected_roots.items())


def test_market_filter_prunes_partitions(spark):
    plan = get_physical_plan(loads.market_select(spark, get_data_dir("sf0.001")))
    assert re.search(r"PartitionFilters: \[[^]]*market[^]]*kospi", plan)


def test_small_backtest_batch_prunes_columns_and_pushes_down_code_filter(spark):
    plan = get_physical_plan(backtests.universe_members(spark, get_data_dir("sf0.001")))
    assert "close_price" in plan and "volume" not in plan
    assert "PushedFilters: [IsNotNull(trade_date), In(code" in plan


def test_feed_filters_are_pushed_down_and_text_is_parsed_once(spark):
    feed_df = read_input(spark, get_data_dir("sf0.001"), "feed_rows")
    plan = get_physical_plan(feed.select_earliest_versions(feed_df))
    assert "EqualTo(adjusted,0)" in plan
    assert plan.count("regexp_extract(close_text") == 1


@pytest.mark.parametrize(
    "query",
    [
        backtests.buy_orders,
        studies.backtest_whole_market,
        studies.run_leaderboard,
        market.market_momentum_screen,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, query):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(query(spark, get_data_dir("sf0.001"))),
    )


@pytest.mark.parametrize(
    "query",
    [
        backtests.drawdown_trace,
        studies.backtest_parameter_sweep,
        market.watched_pair_correlation,
    ],
)
def test_plans_avoid_python_udfs_non_equi_joins_and_single_partitions(spark, query):
    plan = get_physical_plan(query(spark, get_data_dir("sf0.001")))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_backtest_avoids_shuffling_daily_rows_and_reuses_marks_exchange(spark):
    result_df = backtests.equity_curve(spark, get_data_dir("sf0.001"))
    result_df.collect()
    plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    final_stage = plan.partition("Exchange")[0]
    assert "arrays_zip(days" in final_stage and "lag(equity" in final_stage
    assert re.search(r"ReusedExchange .*marks.*opening", plan)


def test_series_is_shuffled_per_block_instead_of_per_pair(spark):
    entries_df = spark.range(600).selectExpr(
        "id % 3 AS run_id", "'kospi' AS market", "200 AS n_codes", "string(id) AS code"
    )
    pairs_df = correlation.watched_pairs(entries_df)
    groups_df = correlation._group_partners_by_block(
        pairs_df, correlation._assign_blocks(entries_df)
    )
    n_groups, n_pairs = groups_df.selectExpr("count(*)", "sum(size(partners))").first()
    assert n_pairs == 3 * 200 * 199 // 2 and n_groups < n_pairs / 30


def fake_cluster(checkpoint_dir: str | None, recorded_dirs: list):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_DIR: checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir():
    recorded_dirs = []
    assert (
        session.get_shared_dir(fake_cluster("hdfs:///shared", recorded_dirs))
        == "hdfs:///shared"
    )
    assert recorded_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR):
        session.get_shared_dir(fake_cluster(None, []))
