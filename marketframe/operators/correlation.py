"""Return correlations between symbols that appear on the same watch list.

Only pairs that share a watch list are generated, never a market's full cross join, and each pair is
computed once however many lists contain it. Symbols from the same lists are grouped into blocks, so a
symbol's returns are shuffled once per block that contains a partner, rather than once per partner.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.series import reindex
from marketframe.operators.components import connected_components
from marketframe.operators.history import collect_close_histories
from marketframe.operators.prices import filter_positive_closes
from marketframe.operators.skew import number_rows, salted_join, series_join
from marketframe.schemas import SYMBOL_KEY
from marketframe.session import materialize, run_concurrently

MIN_SHARED_DAYS = 60
CODES_PER_TILE = 128
CODES_PER_BLOCK = 64


def _return_series(bars: DataFrame, min_days: int) -> DataFrame:
    """Compute daily ``returns`` for each symbol that has at least ``min_days`` of them.

    ``days`` holds the matching epoch days. ``slots`` holds the same returns reindexed to every
    calendar day from the first, so another symbol's days can be looked up by offset.
    """
    current_closes = "slice(closes, 2, size(closes))"
    previous_closes = "slice(closes, 1, size(closes) - 1)"
    return (
        collect_close_histories(filter_positive_closes(bars))
        .filter(f"size(dates) > {min_days}")
        .selectExpr(
            *SYMBOL_KEY,
            "transform(slice(dates, 2, size(dates)), day -> unix_date(day)) AS days",
            f"zip_with({current_closes}, {previous_closes}, (price, previous) -> price / previous - 1) AS returns",
        )
        .withColumn(
            "slots",
            reindex("days", "returns", "sequence(days[0], element_at(days, -1))"),
        )
    )


def watched_pairs(entries: DataFrame) -> DataFrame:
    """Count the runs that list each pair ``code_a`` < ``code_b`` together.

    ``entries`` has one row per run and distinct code. Identical lists are exploded once. Long lists are
    split into tiles and repartitioned before exploding, so no single task generates all their pairs.
    """
    watch_lists = (
        entries.groupBy("run_id", "market")
        .agg(F.expr("sort_array(collect_list(code)) AS codes"))
        .groupBy("market", "codes")
        .agg(F.count("*").alias("n_runs"))
    )
    tiles = (
        watch_lists.selectExpr(
            "*", f"explode(sequence(1, size(codes), {CODES_PER_TILE})) AS start_a"
        )
        .selectExpr(
            "*", f"explode(sequence(start_a, size(codes), {CODES_PER_TILE})) AS start_b"
        )
        .selectExpr(
            "market",
            "n_runs",
            f"slice(codes, start_a, {CODES_PER_TILE}) AS codes_a",
            f"slice(codes, start_b, {CODES_PER_TILE}) AS codes_b",
        )
    )
    return (
        tiles.repartition("codes_a", "codes_b")
        .selectExpr("*", "explode(codes_a) AS code_a")
        .selectExpr("*", "explode(codes_b) AS code_b")
        .filter("code_a < code_b")
        .groupBy("market", "code_a", "code_b")
        .agg(F.sum("n_runs").alias("n_runs"))
    )


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Assign each symbol a ``block`` and an offset in it (``seat``), co-locating symbols by longest list."""
    longest_lists = entries.groupBy(*SYMBOL_KEY).agg(
        F.expr("max(struct(n_codes, run_id)) AS home")
    )
    return number_rows(longest_lists, ["market"], ["home", "code"]).selectExpr(
        *SYMBOL_KEY,
        f"(place - 1) div {CODES_PER_BLOCK} AS block",
        f"int((place - 1) % {CODES_PER_BLOCK}) AS seat",
    )


def _group_partners_by_block(pairs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Collect ``partners`` into one row per ``code_a`` and block."""
    with_block = salted_join(
        pairs,
        assignments.withColumnRenamed("code", "code_b"),
        ["market", "code_b"],
        ["code_a"],
    )
    partners = F.expr("collect_list(struct(code_b, seat, n_runs)) AS partners")
    return with_block.groupBy("market", "code_a", "block").agg(partners)


def pair_correlations(
    runs: DataFrame, bars: DataFrame, min_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Compute the Pearson correlation of daily returns for watched pairs sharing at least ``min_days``."""
    entries = runs.selectExpr(
        "run_id",
        "market",
        "size(codes) AS n_codes",
        "explode(array_distinct(codes)) AS code",
    )
    watched_bars = bars.join(entries.select(*SYMBOL_KEY).distinct(), SYMBOL_KEY)
    series = materialize(_return_series(watched_bars, min_days))
    eligible_entries = salted_join(
        entries, series.select(*SYMBOL_KEY), SYMBOL_KEY, ["run_id"]
    )
    pairs, assignments = run_concurrently(
        runs.sparkSession,
        lambda: materialize(watched_pairs(eligible_entries)),
        lambda: materialize(_assign_blocks(eligible_entries)),
    )
    block_partners = materialize(_group_partners_by_block(pairs, assignments))

    series_a = series.selectExpr("market", "code AS code_a", "days", "returns")
    blocks = (
        series.join(assignments, SYMBOL_KEY)
        .groupBy("market", "block")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(seat, days[0] AS first_day, slots))) AS seats"
            )
        )
    )
    with_a = series_join(block_partners, series_a, ["market", "code_a"], ["block"])
    with_both = series_join(
        with_a, blocks, ["market", "block"], ["code_a"], count_on=block_partners
    )
    # The built-in corr raises an error on a constant series.
    pearson = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"
    return (
        with_both.selectExpr("*", "inline(partners)")
        .selectExpr("*", "posexplode(returns) AS (i, x)")
        .selectExpr(
            *pairs.columns,
            "x",
            "get(seats[seat].slots, days[i] - seats[seat].first_day) AS y",
        )
        .filter("y IS NOT NULL")
        .groupBy(*pairs.columns)
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr(
                f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS correlation"
            ),
        )
        .filter(F.col("n_days") >= min_days)
    )


def correlation_clusters(
    correlations: DataFrame, bars: DataFrame, min_correlation: float = 0.5
) -> DataFrame:
    """Cluster symbols into connected components of correlated pairs; unlinked symbols are singletons."""
    edges = materialize(
        correlations.filter(F.col("correlation") >= min_correlation).selectExpr(
            "struct(market, code_a AS code) AS low",
            "struct(market, code_b AS code) AS high",
        )
    )
    degrees = edges.selectExpr("inline(array(low, high))").groupBy(*SYMBOL_KEY).count()
    members = connected_components(edges).selectExpr(
        "node.*", "root.code AS cluster_code"
    )
    cluster_key = ["market", "cluster_code"]
    sizes = members.groupBy(*cluster_key).agg(F.count("*").alias("cluster_size"))
    return (
        bars.select(*SYMBOL_KEY)
        .distinct()
        .join(salted_join(members, sizes, cluster_key, ["code"]), SYMBOL_KEY, "left")
        .join(degrees, SYMBOL_KEY, "left")
        .selectExpr(
            *SYMBOL_KEY,
            "coalesce(cluster_code, code) AS cluster_code",
            "coalesce(cluster_size, 1) AS cluster_size",
            "coalesce(count, 0) AS n_links",
        )
    )
