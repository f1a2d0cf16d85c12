"""Exact integer arithmetic for money and percentages.

Rounded percentages determine which symbols a backtest buys, so they are rounded from the exact
quotient rather than a floating-point approximation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS = 10_000

# With a numerator below 2**52, floating-point error cannot push a quotient across a rounding boundary.
_LARGEST_DOUBLE_SAFE_CHANGE = 2**52 // BASIS_POINTS


def scale_down(value: str, numerator: str, denominator: str) -> Column:
    """Compute ``floor(value * numerator / denominator)`` for positive bigints, or null on overflow."""
    product = f"(CAST({value} AS DECIMAL(19, 0)) * {numerator})"
    quotient = f"try_divide({product} - {product} % {denominator}, {denominator})"
    return F.expr(f"try_cast({quotient} AS BIGINT)")


def _half_even_sql(numerator: str, denominator: str) -> str:
    dividend = f"CAST({numerator} AS DECIMAL(30, 0))"
    divisor = f"CAST({denominator} AS DECIMAL(19, 0))"
    # Subtracting the remainder modulo twice the divisor gives an even quotient; rounding adds 0, 1 or 2.
    remainder = f"pmod({dividend}, 2 * {divisor})"
    increment = (
        f"int(2 * {remainder} > {divisor}) + int(2 * {remainder} >= 3 * {divisor})"
    )
    return f"double(({dividend} - {remainder}) / {divisor} + ({increment}))"


def divide_half_even(numerator: str, denominator: str) -> Column:
    """Round the exact quotient to the nearest integer, ties to even, and return it as a double.

    The denominator must be positive.
    """
    return F.expr(_half_even_sql(numerator, denominator))


def change_pct(new: str, old: str) -> Column:
    """Compute the percent change from a positive ``old`` to ``new``, rounded half-even to two decimals.

    The result is exact for all non-negative bigints and is never negative zero.
    """
    change = f"({new} - {old})"
    double_sql = f"rint({change} * {BASIS_POINTS} / {old}) + 0D"
    decimal_sql = _half_even_sql(f"{change} * {BASIS_POINTS}BD", old)
    is_double_safe = f"abs({change}) < {_LARGEST_DOUBLE_SAFE_CHANGE}"
    return F.expr(f"if({is_double_safe}, {double_sql}, {decimal_sql}) / 100")


def basis_points(percent: str) -> Column:
    """Convert a two-decimal percentage to integer basis points, which sum without rounding error."""
    return F.expr(f"CAST(rint({percent} * 100) AS DECIMAL(24, 0))")
