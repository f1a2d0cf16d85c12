"""Shared test helpers for building inputs, running DuckDB queries and comparing tables."""

import math
import os
from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.operators import correlation, panel, pruning, skew
from marketframe.schemas import INPUT_SCHEMAS
from marketframe.sources.inputs import input_path

# All other floating-point columns are rounded percentages and must match exactly, including the sign of zero.
UNROUNDED_COLUMNS = {
    "alpha_pct",
    "beta",
    "correlation",
    "growth",
    "index_level",
    "intercept",
    "r_squared",
    "sharpe",
    "slope",
    "tracking_error_pct",
    "volatility_pct",
}


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input schema, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(folder, **tables: list[dict]) -> str:
    """Write the given input tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), input_path(str(folder), name))
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.collect()))


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def shrunken_limits(spark: SparkSession):
    """Lower thresholds so small tables exercise the large-scale code paths, and set an unusual time zone."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with (
        settings(spark, overrides),
        patch.multiple(
            skew,
            ROWS_PER_SALT=4,
            SERIES_PER_SALT=4,
            MAX_HOT_KEYS=5,
            MAX_BROADCAST_BYTES=0,
        ),
        patch.multiple(pruning, MAX_BROADCAST_HASHES=0, MAX_PUSHED_CODES=0),
        patch.multiple(panel, ENTRIES_PER_SHARD=2),
        patch.multiple(correlation, CODES_PER_TILE=2, CODES_PER_BLOCK=3),
    ):
        yield


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        for name in INPUT_SCHEMAS:
            path = input_path(data_dir, name)
            if os.path.exists(path):
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(column: str, actual, expected) -> bool:
    if not isinstance(actual, float) or expected is None:
        return actual == expected
    if column in UNROUNDED_COLUMNS:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return repr(actual) == repr(float(expected))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns in the same order, and the same rows in any order."""
    names = actual.column_names
    assert names == expected.column_names, f"{names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, names, actual_row, expected_row)
        ), f"{names}: {actual_row} != {expected_row}"
