"""Parse feed response pages, check fetch completeness and detect pages filed under the wrong symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.parsing import blank_sql
from marketframe.operators.feed import type_lines
from marketframe.operators.pruning import build_key_filter
from marketframe.operators.skew import first_per_key, salted_join
from marketframe.schemas import FETCH, SYMBOL_KEY
from marketframe.session import materialize

PAGE_LINE_KEY = ["page_id", "line_no"]
# Sort key that puts page lines in arrival order.
PAGE_LINE_ORDER = ["received_at", *PAGE_LINE_KEY]

# The feed sets this flag when more pages of the fetch follow.
_HAS_MORE = "(next_flag <=> '2')"
# Join key for matching a page line to a stored bar.
_QUOTE = ["trade_date", "close_price", "volume"]
_SORTED_QUOTES = f"sort_array(collect_list(struct({', '.join(_QUOTE)})))"


def count_lines_sql() -> str:
    """Return SQL that counts ``page_lines`` before the first blank date (null for a null array)."""
    blank_flags = f"transform(page_lines, line -> {blank_sql('line.date_text')})"
    return f"int(array_position(array_append({blank_flags}, true), true)) - 1"


def page_lines(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per line, ignoring the stale data from the first blank date onward.

    Repeated pages are not deduplicated.
    """
    return (
        pages.selectExpr(
            "*", f"{count_lines_sql()} AS n_lines", f"{_HAS_MORE} AS has_more"
        )
        .selectExpr("*", "posexplode(slice(page_lines, 1, n_lines)) AS (line_no, line)")
        .selectExpr(
            *PAGE_LINE_KEY, *FETCH.names, "page_no", "has_more", "received_at", "line.*"
        )
    )


def check_fetch_completeness(pages: DataFrame) -> DataFrame:
    """Report whether each fetch has all its pages and, if not, which page to resume from."""
    # The first missing page is page 1 or follows a received page, so add null-id placeholders for those.
    page_slots = "stack(3, bigint(page_no), page_id, page_no + 1L, NULL, 1L, NULL) AS (page_no, page_id)"
    is_complete = "coalesce(final_page < first_absent, false)"
    return (
        pages.selectExpr(*FETCH.names, "next_flag", page_slots)
        .groupBy(*FETCH.names, "page_no")
        .agg(
            F.expr("count(DISTINCT page_id) AS n_replies"),
            F.expr(f"bool_or(page_id IS NOT NULL AND NOT {_HAS_MORE}) AS is_final"),
        )
        .groupBy(*FETCH.names)
        .agg(
            F.expr("int(count_if(n_replies > 0)) AS n_pages"),
            F.expr("int(sum(greatest(n_replies - 1, 0))) AS n_retries"),
            F.expr("int(min(page_no) FILTER (WHERE is_final)) AS final_page"),
            F.expr(
                "int(min(page_no) FILTER (WHERE n_replies = 0 AND page_no > 0)) AS first_absent"
            ),
        )
        .selectExpr(
            "* EXCEPT (first_absent)",
            f"{is_complete} AS is_complete",
            f"if({is_complete}, NULL, first_absent) AS resume_page",
        )
    )


def misfiled_pages(pages: DataFrame, bars: DataFrame) -> DataFrame:
    """Find pages where another symbol matches at least half the quotes, and more than their own symbol.

    Lines and stored bars are compared as (date, close, volume) quotes. Joining all quotes to all bars
    would fan out on common quotes. To avoid that, pages are pruned if all other symbols combined match
    less than half their quotes, or if their own symbol matches them all. Pages and symbols are then
    deduplicated by content, and each page is compared only with its candidate owners.
    """
    stored_quotes = bars.filter("close_price > 0 AND volume > 0").select(
        *SYMBOL_KEY, *_QUOTE
    )
    overlapping_pages = build_key_filter(
        materialize(_find_overlapping_pages(pages, stored_quotes)), ["page_id"]
    )(pages)
    page_quotes = materialize(_extract_page_quotes(overlapping_pages).distinct())
    matched_bars = materialize(
        build_key_filter(page_quotes, _QUOTE)(stored_quotes).join(
            page_quotes, _QUOTE, "left_semi"
        )
    )
    suspect_pages = materialize(_find_suspect_pages(page_quotes, matched_bars))
    quotes = suspect_pages.selectExpr(
        "content_id", "n_needed", "inline(quotes)"
    ).distinct()
    symbol_quotes = materialize(_find_distinct_quote_matches(quotes, matched_bars))
    matches = (
        _possible_owners(quotes, symbol_quotes)
        .join(quotes, "content_id")
        .join(symbol_quotes, [*SYMBOL_KEY, *_QUOTE])
        .groupBy("content_id", "n_needed", *SYMBOL_KEY)
        .agg(F.expr("int(count(*)) AS n_matching"))
        .filter("n_matching >= n_needed")
        .selectExpr(
            "*", "-n_matching AS misfit", "market AS owner_market", "code AS owner_code"
        )
    )
    owner_key = ["owner_market", "owner_code"]
    best_matches = first_per_key(
        matches, ["content_id"], ["misfit", *owner_key], ["n_matching"]
    )
    return salted_join(
        suspect_pages.drop("quotes"), best_matches, ["content_id"], ["page_id"]
    ).select("page_id", *SYMBOL_KEY, *owner_key, "n_compared", "n_matching")


def _extract_page_quotes(pages: DataFrame) -> DataFrame:
    """Extract quotes from valid, unadjusted lines with positive close and volume, keeping duplicates."""
    return (
        type_lines(page_lines(pages.filter("adjusted = 0")))
        .filter("bad_fields = '' AND close_price > 0 AND volume > 0")
        .select("page_id", *SYMBOL_KEY, *_QUOTE)
    )


def _find_overlapping_pages(pages: DataFrame, stored_quotes: DataFrame) -> DataFrame:
    """Return the ids of pages where other symbols combined may match at least half the quotes.

    An existence check avoids join fan-out on common quotes. Quotes are looked up by hash, which sorts
    faster. Matched quotes count once per line and unmatched quotes once per hash, so a hash collision
    can only cause a false positive.
    """
    stored_hashes = stored_quotes.select(F.xxhash64(*_QUOTE), *SYMBOL_KEY).toDF(
        "held_hash", "held_market", "held_code"
    )
    same_hash = F.col("held_hash") == F.col("quote_hash").outer()
    same_market = F.col("held_market").eqNullSafe(F.col("page_market").outer())
    same_code = F.col("held_code").eqNullSafe(F.col("page_code").outer())
    other_symbol_matches = stored_hashes.filter(same_hash & ~(same_market & same_code))
    page_key = ["page_id", "page_market", "page_code"]
    return (
        _extract_page_quotes(pages)
        .select("page_id", *SYMBOL_KEY, F.xxhash64(*_QUOTE))
        .toDF(*page_key, "quote_hash")
        # Partition by hash so the aggregation and the lookup share one shuffle.
        .repartition("quote_hash")
        .groupBy(*page_key, "quote_hash")
        .agg(F.count("*").alias("n_lines"))
        .withColumn("is_elsewhere", other_symbol_matches.exists())
        .groupBy(*page_key)
        .agg(
            F.expr(
                "sum(if(is_elsewhere, n_lines, 0)) >= count_if(NOT is_elsewhere) AS is_contested"
            )
        )
        .filter("is_contested")
        .select("page_id")
    )


def _find_suspect_pages(page_quotes: DataFrame, stored_quotes: DataFrame) -> DataFrame:
    """Find pages with quotes their own symbol lacks; ``n_needed`` is another symbol's match threshold."""
    return (
        page_quotes.join(
            stored_quotes.selectExpr("*", "true AS is_own"),
            [*SYMBOL_KEY, *_QUOTE],
            "left",
        )
        .groupBy("page_id", *SYMBOL_KEY)
        .agg(
            F.expr("int(count(*)) AS n_compared"),
            F.expr("greatest(ceil(count(*) / 2), count(is_own) + 1) AS n_needed"),
            F.expr(f"{_SORTED_QUOTES} AS quotes"),
        )
        .filter("n_needed <= n_compared")
        .selectExpr(
            "*", "unhex(sha2(to_json(struct(n_needed, quotes)), 256)) AS content_id"
        )
    )


def _find_distinct_quote_matches(
    quotes: DataFrame, stored_quotes: DataFrame
) -> DataFrame:
    """Return the stored bars that match ``quotes``, deduplicating symbols by their matched quotes.

    Symbols with identical matches tie on every page, so only the lowest symbol key is kept.
    """
    quotes_by_symbol = (
        stored_quotes.join(quotes.select(*_QUOTE), _QUOTE, "left_semi")
        .groupBy(*SYMBOL_KEY)
        .agg(F.expr(f"{_SORTED_QUOTES} AS quotes"))
    )
    deduplicated = first_per_key(quotes_by_symbol, ["quotes"], SYMBOL_KEY)
    return deduplicated.selectExpr(*SYMBOL_KEY, "inline(quotes)")


def _possible_owners(quotes: DataFrame, holders: DataFrame) -> DataFrame:
    """Find candidate symbols that may match at least ``n_needed`` of a page's quotes.

    Uses prefix filtering: a qualifying symbol must match a quote outside the ``n_needed - 1`` most
    frequent, so those can be excluded from the join without missing it.
    """
    quote_counts = holders.groupBy(*_QUOTE).agg(F.count("*").alias("n_holders"))
    frequency_window = Window.partitionBy("content_id").orderBy(
        F.desc("n_holders"), *_QUOTE
    )
    rare_quotes = materialize(
        salted_join(quotes, quote_counts, _QUOTE, ["content_id"])
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place >= n_needed")
    )
    return (
        salted_join(rare_quotes, holders, _QUOTE, ["content_id"])
        .select("content_id", *SYMBOL_KEY)
        .distinct()
    )
