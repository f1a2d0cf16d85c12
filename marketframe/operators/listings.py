"""Parse the broker's code lists, look up symbol names and detect listing changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.rules import Rule, with_failure_reason
from marketframe.schemas import SYMBOL_KEY

# The broker's ids for the two stock markets. Other ids refer to other product groups.
MARKET_IDS = {"0": "kospi", "10": "kosdaq"}

# Maximum field lengths in the symbol master, in characters.
MAX_CODE_LENGTH = 6
MAX_NAME_LENGTH = 40
NEW_SYMBOL_RULES = [
    Rule("length", ["code"], limits=[MAX_CODE_LENGTH], reason="code_too_long"),
    Rule("required", ["symbol_name"], reason="name_missing"),
    Rule("length", ["symbol_name"], limits=[MAX_NAME_LENGTH], reason="name_too_long"),
]


def explode_code_lists(code_lists: DataFrame) -> DataFrame:
    """Explode each list into one row per non-empty code, untrimmed; ``market`` is null for other product groups."""
    market_map = F.create_map(
        *(F.lit(text) for pair in MARKET_IDS.items() for text in pair)
    )
    return code_lists.select(
        "list_id",
        "received_at",
        "market_id",
        F.try_element_at(market_map, "market_id").alias("market"),
        F.expr("explode(split(codes, ';')) AS code"),
    ).filter("code != ''")


def summarize_code_occurrences(code_lists: DataFrame) -> DataFrame:
    """Return the list count and the first and last seen times per product group and code."""
    return (
        explode_code_lists(code_lists)
        .groupBy("market_id", "code", "market")
        .agg(
            F.expr("count(DISTINCT list_id) AS n_lists"),
            F.expr("min(received_at) AS first_seen"),
            F.expr("max(received_at) AS last_seen"),
        )
    )


def get_listed_symbols(code_lists: DataFrame) -> DataFrame:
    """Return the distinct symbols listed for the two stock markets."""
    return (
        explode_code_lists(code_lists)
        .filter("market IS NOT NULL")
        .select(*SYMBOL_KEY)
        .distinct()
    )


def attach_names(codes: DataFrame, code_names: DataFrame) -> DataFrame:
    """Add the broker's ``symbol_name`` for each code, null if it has none."""
    return codes.join(code_names.distinct(), "code", "left").select(
        *codes.columns, "symbol_name"
    )


def find_new_symbol_candidates(
    listed: DataFrame, code_names: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Find listed symbols missing from the master, with their names and a ``reason`` if they fail validation."""
    new_symbols = listed.join(symbols, SYMBOL_KEY, "left_anti")
    return with_failure_reason(
        attach_names(new_symbols, code_names), NEW_SYMBOL_RULES
    ).drop("rule_no")


def get_stored_codes(symbols: DataFrame) -> DataFrame:
    """Return the master's distinct codes across all markets, flagged ``code_is_stored``."""
    return symbols.selectExpr("code", "true AS code_is_stored").distinct()


def detect_listing_changes(
    code_lists: DataFrame, code_names: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Compare the broker's lists with the master to find new, moved, delisted or renamed symbols."""
    listed = get_listed_symbols(code_lists).selectExpr("*", "true AS is_listed")
    stored = symbols.selectExpr(
        *SYMBOL_KEY, "symbol_name AS stored_name", "true AS is_stored"
    )
    change_kind = """CASE
        WHEN is_stored IS NULL THEN if(code_is_stored, 'moved', 'new')
        WHEN is_listed IS NULL THEN if(code != '', 'delisted', NULL)
        WHEN symbol_name != stored_name THEN 'renamed' END"""
    return (
        attach_names(listed.join(stored, SYMBOL_KEY, "full"), code_names)
        .join(get_stored_codes(symbols), "code", "left")
        .selectExpr(
            *SYMBOL_KEY,
            f"{change_kind} AS change_kind",
            "stored_name",
            "symbol_name AS broker_name",
        )
        .filter("change_kind IS NOT NULL")
    )
