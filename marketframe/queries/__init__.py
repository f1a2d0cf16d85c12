"""Built-in queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

The input directory is never modified. Queries that write tables accept an optional ``target`` store
location and default to a new store in the shared directory. Rerunning a load or stream with the same
``target`` resumes from the stored state.

Each ``*_sql`` module independently reimplements the corresponding query module in DuckDB SQL. The
tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketframe.queries import (
    backtests,
    feed,
    loads,
    market,
    models,
    streams,
    studies,
    web,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: value
        for module in (loads, feed, web, backtests, studies, market, models, streams)
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and inspect.getmodule(value) is module
        and name[0] != "_"
    }
