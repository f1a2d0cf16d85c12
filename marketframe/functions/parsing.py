"""Strict parsers for number and date strings. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unlike trim(), this covers tabs, line breaks and the ideographic space that the feed uses as padding.
_PADDING = r"\p{IsWhite_Space}*+"
_YEAR = "(?!0000)[0-9]{4}"
_FORM_DATE = "[0-9]{2}/[0-9]{2}/" + _YEAR


def _trim_and_match_sql(text: str, pattern: str) -> str:
    """Build SQL that returns the trimmed text if it matches ``pattern``, and null otherwise."""
    # Fast path: nearly all padding is plain spaces, and RLIKE is cheaper than regexp_extract.
    padded_pattern = rf"r'\A{_PADDING}({pattern}){_PADDING}\z'"
    return rf"""CASE WHEN {text} RLIKE r'\A *+{pattern} *+\z' THEN trim({text})
        WHEN {text} RLIKE {padded_pattern} THEN regexp_extract({text}, {padded_pattern}) END"""


def blank_sql(text: str) -> str:
    """Build a SQL predicate that matches null, empty or whitespace-only text."""
    return rf"({text} IS NULL OR {text} RLIKE r'\A{_PADDING}\z')"


def parse_integer(text: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint."""
    return F.expr(f"try_cast({_trim_and_match_sql(text, '[+-]?[0-9]++')} AS BIGINT)")


def parse_count(text: str, sql_type: str) -> Column:
    """Parse ASCII digits with an optional plus sign as a positive integer of type ``sql_type``."""
    return F.expr(
        f"try_cast({_trim_and_match_sql(text, '[+]?0*+[1-9][0-9]*+')} AS {sql_type})"
    )


def parse_ymd(text: str) -> Column:
    """Parse eight ASCII digits as a valid ``yyyyMMdd`` date."""
    digits = _trim_and_match_sql(text, _YEAR + "[0-9]{4}")
    # Casting yyyy-MM-dd is several times faster than parsing with a date pattern.
    iso_date = (
        f"overlay(overlay({digits} PLACING '-' FROM 7 FOR 0) PLACING '-' FROM 5 FOR 0)"
    )
    return F.expr(f"try_cast({iso_date} AS DATE)")


def parse_date_range(text: str) -> dict[str, Column]:
    """Parse ``MM/DD/YYYY - MM/DD/YYYY`` into ``start_date`` and ``end_date``, ignoring all spaces."""

    def extract_date(group: int) -> Column:
        pattern = rf"r'\A({_FORM_DATE})-({_FORM_DATE})\z'"
        date_text = f"regexp_extract(replace({text}, ' '), {pattern}, {group})"
        return F.expr(f"try_to_date({date_text}, 'MM/dd/yyyy')")

    return {"start_date": extract_date(1), "end_date": extract_date(2)}
