"""Test JDBC reads and writes against the embedded Derby database that ships with Spark."""

from datetime import date

import pytest

from marketframe.operators.legacy import normalize_legacy_prices
from marketframe.sources import database
from marketframe.sources.inputs import read_input, read_inputs
from tests.support import to_multiset, get_data_dir, make_df, values


@pytest.fixture
def connection(spark):
    return database.get_jdbc_options(spark, allow_embedded=True)


def test_export_master_overwrites_table_with_different_schema(spark, connection):
    database.write_table(spark.range(3), connection, "master")
    row = {
        "market": "kospi",
        "code": "007 ",
        "symbol_name": "'한' ",
        "first_date": date(2020, 1, 2),
    }
    symbols = make_df(spark, "symbols", [row, row | {"code": ""}, row | {"code": "Z9"}])
    for _ in range(2):
        exported = database.export_master(symbols, connection, "master")
    assert values(exported) == [
        ("kospi", code, "'한' ", 20200102, -1) for code in ("", "007 ", "Z9")
    ]
    assert values(database.import_master(spark, connection, "master")) == values(
        symbols
    )


def test_single_market_round_trips_through_application_tables(spark, connection):
    symbols, bars = read_inputs(spark, get_data_dir("sf0.001"), "symbols", "bars")
    database.export_master(symbols, connection, "codes.kosdaq", "kosdaq")
    database.export_bars(bars, connection, "kosdaq.prices", "kosdaq")
    assert (
        database.read_table(spark, connection, "codes.kosdaq").columns
        == "code name odate rdate".split()
    )
    columns = database.read_table(spark, connection, "kosdaq.prices").columns
    assert columns == "code date open low high close count money".split()

    master = database.import_master(spark, connection, "codes.kosdaq", "kosdaq")
    dump = database.read_price_dump(
        spark, connection, "kosdaq.prices", "kosdaq", n_slices=3
    )
    assert to_multiset(master) == to_multiset(symbols.filter("market = 'kosdaq'"))
    normalized = normalize_legacy_prices(dump, swap_high_low=False).select(bars.columns)
    assert (
        to_multiset(normalized) == to_multiset(bars.filter("market = 'kosdaq'")) != {}
    )


@pytest.mark.parametrize("n_slices", [1, 4, 16])
def test_partitioned_read_is_balanced_and_returns_each_row_once(
    spark, connection, n_slices
):
    symbols = read_input(spark, get_data_dir("sf0.1"), "symbols")
    database.export_master(symbols, connection, "master")
    master = database.import_master(spark, connection, "master", n_slices=n_slices)
    partition_sizes = to_multiset(master.selectExpr("spark_partition_id()")).values()
    assert (
        len(partition_sizes) == n_slices
        and max(partition_sizes) < 1.5 * symbols.count() / n_slices
    )
    assert to_multiset(master) == to_multiset(symbols)


def test_export_rewrites_table_when_task_retry_duplicates_rows(
    spark, connection, monkeypatch
):
    write_table = database.write_table
    copy_counts = iter([2, 1])

    def write_with_duplicates(df, *args, **kwargs):
        write_table(df.union(df) if next(copy_counts) == 2 else df, *args, **kwargs)

    monkeypatch.setattr(database, "write_table", write_with_duplicates)
    symbols = make_df(
        spark, "symbols", [{"market": "kospi", "code": "1", "symbol_name": "a"}]
    )
    assert database.export_master(symbols, connection, "master").count() == 1


def test_append_rows_and_read_query(spark, connection):
    database.write_table(spark.range(3), connection, "numbers")
    database.write_table(spark.range(2), connection, "numbers", replace=False)
    count_df = database.read_query(
        spark, connection, "SELECT count(*) AS n FROM numbers"
    )
    assert values(count_df) == [(5,)]


def test_jdbc_options_are_read_from_session_config(spark):
    with pytest.raises(ValueError, match="url"):
        database.get_jdbc_options(spark)
    # Dummy URL and user; no connection is opened.
    options = {"url": "jdbc:postgresql://db.example/prices", "user": "loader"}
    for name, value in options.items():
        spark.conf.set(database.SETTING_PREFIX + name, value)
    try:
        assert database.get_jdbc_options(spark, allow_embedded=True) == options
    finally:
        for name in options:
            spark.conf.unset(database.SETTING_PREFIX + name)
