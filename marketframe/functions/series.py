"""Expressions over time series stored as arrays, one element per day, oldest first.

Arguments should be plain columns: Spark re-evaluates an expression inside a higher-order array
function for every element.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary search step sizes, large enough to cover every day in the years 1 to 9999.
_SEARCH_STEPS = ", ".join(str(2**power) for power in range(21, -1, -1))


def count_before(dates: str, cutoff: str, inclusive: bool = False) -> Column:
    """Count the sorted ``dates`` before ``cutoff`` using binary search."""
    is_before = f"get({dates}, n + step - 1) {'<=' if inclusive else '<'} {cutoff}"
    return F.expr(
        f"aggregate(array({_SEARCH_STEPS}), 0, (n, step) -> if({is_before}, n + step, n))"
    )


def reindex(dates: str, values: str, calendar: str) -> Column:
    """Align the series to ``calendar``, with null for missing dates."""
    merged = f"""map_zip_with(
        map_from_arrays({calendar}, {calendar}),
        map_from_arrays({dates}, {values}),
        (key, day, value) -> named_struct('day', day, 'value', value))"""
    on_calendar = f"filter(map_values({merged}), point -> point.day IS NOT NULL)"
    return F.expr(
        f"if({dates} = {calendar}, {values}, sort_array({on_calendar}).value)"
    )


def _non_null_indices_sql(values: str, step: str) -> str:
    return (
        f"filter(sequence(0, size({values}) - 1, {step}), i -> {values}[i] IS NOT NULL)"
    )


def non_null_indices(values: str, step: str) -> Column:
    """Return the indices 0, ``step``, ``2 * step``, ... at which a non-empty array is not null."""
    return F.expr(_non_null_indices_sql(values, step))


def fill_forward(values: str) -> Column:
    """Replace each null with the previous non-null value; leading nulls are preserved."""
    valid_indices = _non_null_indices_sql(values, "1")
    segments = f"""zip_with(
        concat(array(0), {valid_indices}),
        array_append({valid_indices}, size({values})),
        (lo, hi) -> array_repeat({values}[lo], hi - lo))"""
    return F.expr(
        f"if(exists({values}, v -> v IS NULL), flatten({segments}), {values})"
    )
