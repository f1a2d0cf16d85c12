"""Recommend symbols for a watch list using association rules mined from all watch lists.

Each pair of codes on a list supports the rule A -> B, whose confidence is the fraction of lists with A
that also contain B. A suggestion is scored by its highest-confidence rule. A list of n codes therefore
needs only the top ``n + top_k`` rules per code, since at least ``top_k`` new codes outrank any later rule.
This bounds the work per list, even for the most popular codes, while keeping the result exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.correlation import watched_pairs
from marketframe.operators.skew import lookup_join, number_rows, salted_join
from marketframe.schemas import SYMBOL_KEY
from marketframe.session import materialize


def valid_watch_lists(runs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each run's distinct codes that exist in the symbol master, in order of first appearance."""
    entries = runs.selectExpr(
        "run_id", "market", "posexplode(array_distinct(codes)) AS (pos, code)"
    )
    valid_symbols = symbols.filter("code != ''").select(*SYMBOL_KEY)
    return (
        lookup_join(entries, valid_symbols, SYMBOL_KEY, ["run_id"], "inner")
        .groupBy("run_id", "market")
        .agg(F.expr("sort_array(collect_list(struct(pos, code))).code AS codes"))
    )


def _explode_lists(watch_lists: DataFrame) -> DataFrame:
    return watch_lists.selectExpr(
        "run_id", "market", "size(codes) AS n_codes", "explode(codes) AS code"
    )


def mine_association_rules(watch_lists: DataFrame) -> DataFrame:
    """Return all ``code`` -> ``suggestion`` rules with their ``confidence`` and per-code rank (``place``)."""
    both_directions_sql = (
        "stack(2, code_a, code_b, code_b, code_a) AS (code, suggestion)"
    )
    pairs = materialize(watched_pairs(_explode_lists(watch_lists))).selectExpr(
        "market", "n_runs", both_directions_sql
    )
    symbol_counts = _explode_lists(watch_lists).groupBy(*SYMBOL_KEY).count()
    ranked = number_rows(pairs, SYMBOL_KEY, [F.desc("n_runs"), "suggestion"])
    return lookup_join(ranked, symbol_counts, SYMBOL_KEY, ["suggestion"]).selectExpr(
        *SYMBOL_KEY, "place", "suggestion", "n_runs / count AS confidence"
    )


def _popular_codes(watch_lists: DataFrame) -> DataFrame:
    """Rank each market's codes by popularity, with negative confidences so they sort below every rule."""
    counts = (
        _explode_lists(watch_lists)
        .groupBy("market", F.col("code").alias("suggestion"))
        .count()
    )
    return number_rows(counts, ["market"], [F.desc("count"), "suggestion"]).selectExpr(
        "market", "place", "suggestion", "double(-place) AS confidence"
    )


def suggest(watch_lists: DataFrame, targets: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend up to ``top_k`` new codes for each list in ``targets``, using rules from ``watch_lists``.

    If the rules yield too few, fall back to the market's most popular codes for the remainder.
    """

    def get_candidates(
        queries: DataFrame, ranking: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        lookups = queries.selectExpr(
            "run_id", *join_keys, f"explode(sequence(1L, n_codes + {top_k})) AS place"
        )
        matches = salted_join(lookups, ranking, [*join_keys, "place"], ["run_id"])
        return matches.select("run_id", F.col("suggestion").alias("code"), "confidence")

    existing = _explode_lists(targets)
    # Repartition first so that a long list's rule lookups are not all generated in a single task.
    by_rule = get_candidates(
        existing.repartition("run_id", "code"),
        mine_association_rules(watch_lists),
        SYMBOL_KEY,
    )
    fallback = get_candidates(
        targets.withColumn("n_codes", F.size("codes")),
        _popular_codes(watch_lists),
        ["market"],
    )
    rank_window = Window.partitionBy("run_id").orderBy(F.desc("score"), "code")
    return (
        by_rule.union(fallback)
        .groupBy("run_id", "code")
        .agg(F.max("confidence").alias("score"))
        .join(existing, ["run_id", "code"], "left_anti")
        .select(
            "run_id", F.row_number().over(rank_window).alias("place"), "code", "score"
        )
        .filter(F.col("place") <= top_k)
    )


def held_out_suggestions(
    runs: DataFrame, symbols: DataFrame, top_k: int = 5
) -> DataFrame:
    """Hold out the last code of each list with at least three codes, and flag suggestions that match it."""
    watch_lists = materialize(
        valid_watch_lists(runs, symbols).selectExpr(
            "run_id",
            "market",
            "if(size(codes) >= 3, element_at(codes, -1), NULL) AS hidden",
            "if(size(codes) >= 3, slice(codes, 1, size(codes) - 1), codes) AS codes",
        )
    )
    test_lists = watch_lists.filter("hidden IS NOT NULL")
    suggestions = suggest(watch_lists.drop("hidden"), test_lists.drop("hidden"), top_k)
    return suggestions.join(test_lists.select("run_id", "hidden"), "run_id").selectExpr(
        *suggestions.columns, "code = hidden AS is_hidden"
    )
