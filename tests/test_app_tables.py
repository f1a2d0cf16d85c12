"""Test import and export of the web application's tables for compatibility with other tools. All prices are synthetic."""

from datetime import date

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from marketframe import cli
from marketframe.plans import loads
from marketframe.plans.app_tables import export_app_tables, import_app_tables
from marketframe.schemas import LONG, STRING, struct_of
from marketframe.sources import database
from marketframe.sources.foreign import SchemaError, TableDatabase, TableFolder
from marketframe.sources.store import Store
from tests.faults import stopped_after_moves
from tests.support import to_multiset, make_df, settings, values

PRICE_COLUMNS = ["code", "date", "open", "low", "high", "close", "count", "money"]
CODE_SCHEMA = struct_of(code=STRING, n=LONG)


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


@pytest.fixture
def symbols(spark):
    rows = [
        ("kospi", "007", "seven"),
        ("kosdaq", "007", "idle"),
        ("kospi", "TOOLONG", "n"),
    ]
    rows += [
        ("kospi", "8", "n" * 41),
        ("konex", "9", "n"),
        ("kospi", "007", "twice"),
        ("kospi", None, "n"),
    ]
    return make_df(
        spark,
        "symbols",
        [dict(zip(("market", "code", "symbol_name"), row)) for row in rows],
    )


@pytest.fixture
def bars(spark):
    base_bar = {
        "market": "kospi",
        "code": "007",
        "trade_date": day(1),
        "high_price": 9,
        "low_price": 1,
    }
    overrides = [
        {},
        {},
        {"trade_date": day(2)},
        {"trade_date": day(3), "turnover": 2**31},
        {"code": "TOOLONG"},
    ]
    return make_df(
        spark,
        "bars",
        [base_bar | override for override in [*overrides, {"trade_date": None}]],
    )


@pytest.fixture
def installation(tmp_path):
    """Write the four app tables with PyArrow, each with a different naming convention and file layout."""
    folder = tmp_path / "installation"
    (folder / "stock_code").mkdir(parents=True)
    dates = {"odate": [20240101, -1], "rdate": [20240109, -1]}
    symbol_master = {"CODE": ["007", ""], "Name": ["seven", "none"], **dates}
    pq.write_table(pa.table(symbol_master), folder / "stock_code.kospi.parquet")
    pq.write_table(
        pa.table({"index": [0, 1], **symbol_master})[:1],
        folder / "stock_code" / "kosdaq.parquet",
    )

    def make_price_table(*keys):
        measures = {
            "open": 5,
            "low": 9,
            "high": 1,
            "close": 2**40,
            "count": float("nan"),
            "money": 3.0,
        }
        return pa.Table.from_pylist(
            [{"code": code, "date": date_ymd, **measures} for code, date_ymd in keys]
        )

    valid_keys = [("007", 20240101), ("007", 20240102)]
    invalid_keys = [
        ("007", 20240102),
        ("007", 20240231),
        ("007", None),
        ("404", 20240101),
    ]
    pq.write_to_dataset(
        make_price_table(*valid_keys, *invalid_keys),
        folder / "stock_kospi.db" / "daily_price",
    )
    pq.write_to_dataset(
        make_price_table(valid_keys[0]),
        folder / "stock_kosdaq.daily_price",
        partition_cols=["code"],
    )
    return folder


def test_export_is_idempotent_and_writes_expected_schema(
    spark, store, tmp_path, symbols, bars
):
    for _ in range(2):
        exported = export_app_tables(
            store, TableFolder(spark, tmp_path / "app"), symbols, bars
        )
    assert values(exported, "outcome", "date_ymd", "high_price", "rdate") == [
        *(
            (reason, None, None, None)
            for reason in ("duplicate", "key_missing", "overflow")
        ),
        ("unknown_symbol", None, None, None),
        ("written", 20240101, 9, 20240102),
        ("written", 20240102, 9, 20240102),
    ]
    for market, dates in {"kospi": [20240101, 20240102], "kosdaq": []}.items():
        prices = pq.read_table(tmp_path / "app" / f"stock_{market}.daily_price")
        assert prices.column_names == PRICE_COLUMNS and set(
            prices.schema.types[1:]
        ) == {pa.int32()}
        assert sorted(prices["date"].to_pylist()) == dates
    symbol_without_bars = {"code": "007", "name": "idle", "odate": -1, "rdate": -1}
    assert pq.read_table(tmp_path / "app" / "stock_code.kosdaq").to_pylist() == [
        symbol_without_bars
    ]
    reasons = [
        "code_too_long",
        "duplicate",
        "key_missing",
        "name_too_long",
        "other_market",
    ]
    assert values(store.published("unexported_symbols"), "reason") == [
        (reason,) for reason in reasons
    ]
    assert store.published("unexported_bars").count() == 4


def test_write_failure_in_last_table_leaves_all_tables_unchanged(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    folder.replace({"a.first": spark.range(1), "a.last": spark.range(1)})
    failing_df = spark.range(2).selectExpr(
        "if(id = 1, raise_error('broken'), id) AS id"
    )
    with pytest.raises(Exception, match="broken"):
        folder.replace({"a.first": spark.range(5), "a.last": failing_df})
    assert [
        pq.read_table(tmp_path / name).num_rows for name in ("a.first", "a.last")
    ] == [1, 1]


def test_tables_are_swapped_in_order_and_stay_intact_when_interrupted(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    folder.replace({"a.first": spark.range(1), "a.last": spark.range(1)})
    with stopped_after_moves(2):
        folder.replace({"a.first": spark.range(5), "a.last": spark.range(5)})
    assert [
        pq.read_table(tmp_path / name).num_rows for name in ("a.first", "a.last")
    ] == [5, 1]


@pytest.mark.parametrize(
    ("has_old", "n_moves"), [(True, 0), (True, 1), (True, 2), (True, 3), (False, 1)]
)
def test_reader_sees_consistent_versions_after_interrupted_replace(
    spark, tmp_path, has_old, n_moves
):
    folder = TableFolder(spark, tmp_path)
    names = ("a.first", "a.last")
    if has_old:
        folder.replace(dict.fromkeys(names, spark.range(1)))
    with stopped_after_moves(n_moves):
        folder.replace(dict.fromkeys(names, spark.range(5)))
    assert [folder.read(name, struct_of(id=LONG)).count() for name in names] == [5, 5]
    assert not list(tmp_path.glob("_staged-*"))


def test_import_of_external_tables_is_idempotent_and_swaps_high_and_low(
    spark, store, installation
):
    for _ in range(2):
        totals = import_app_tables(store, TableFolder(spark, installation))
        assert values(totals) == [
            (
                "kosdaq",
                "007",
                "seven",
                day(1),
                day(9),
                day(1),
                day(1),
                1,
                0,
                5,
                9,
                1,
                2**40,
                0,
                3,
            ),
            ("kospi", "", "none", None, None, None, None, 0, 0, 0, 0, 0, 0, 0, 0),
            (
                "kospi",
                "007",
                "seven",
                day(1),
                day(9),
                day(1),
                day(2),
                2,
                3,
                10,
                18,
                2,
                2**41,
                0,
                6,
            ),
        ]
    rejected_df = store.table(loads.REJECTED_LEGACY_PRICES).read()
    assert values(rejected_df, "reason") == [("bad_date",), ("unknown_symbol",)]
    assert values(store.published("unimported_prices"), "reason") == [
        ("duplicate",),
        ("key_missing",),
    ]


def test_cli_imports_and_reexports_app_tables(store, installation, tmp_path, capsys):
    cli.main(
        [
            "import-app-tables",
            "--store",
            store.root,
            "--folder",
            str(installation),
            "--true-high-low",
        ]
    )
    assert "seven" in capsys.readouterr().out
    assert values(store.bars.read(), "high_price", "low_price") == [(1, 9)] * 3
    cli.main(
        [
            "export-app-tables",
            "--store",
            store.root,
            "--folder",
            str(tmp_path / "again"),
        ]
    )
    assert pq.read_table(tmp_path / "again" / "stock_code.kospi").num_rows == 2


def test_missing_source_table_or_column_raises_without_writing(
    spark, store, installation
):
    with pytest.raises(FileNotFoundError, match="stock_code.kospi"):
        import_app_tables(store, TableFolder(spark, installation / "nowhere"))
    (file,) = (installation / "stock_kospi.db" / "daily_price").iterdir()
    pq.write_table(pq.read_table(file).drop_columns(["low", "money"]), file)
    with pytest.raises(SchemaError, match="lacks low, money"):
        import_app_tables(store, TableFolder(spark, installation))
    assert not store.folder.exists()


def test_read_raises_on_empty_ambiguous_or_mistyped_tables(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    (tmp_path / "a.empty").mkdir()
    with pytest.raises(FileNotFoundError, match="no files"):
        folder.read("a.empty", CODE_SCHEMA)
    (tmp_path / "a" / "empty").mkdir(parents=True)
    with pytest.raises(ValueError, match="is both"):
        folder.read("a.empty", CODE_SCHEMA)
    pq.write_table(pa.table({"code": [7], "n": [1]}), tmp_path / "numbered.parquet")
    with pytest.raises(SchemaError, match="code as bigint"):
        folder.read("numbered", CODE_SCHEMA)
    pq.write_table(pa.table({"code": ["7"], "n": [1.5]}), tmp_path / "halves.parquet")
    with pytest.raises(Exception, match="no whole number in n: 1.5"):
        folder.read("halves", CODE_SCHEMA).collect()


@pytest.mark.parametrize("file_name", ["coded.csv", "coded.csv.gz"])
@pytest.mark.parametrize("breaks", [[], ["two\nlines", "\n"]])
def test_csv_round_trip_preserves_all_values(spark, tmp_path, file_name, breaks):
    codes = [
        "007",
        "",
        None,
        " padded\t",
        'say "a,b"',
        '"',
        "back\\",
        "\\N",
        "null",
        "#1",
        "한글",
        *breaks,
    ]
    numbers = [None, -(2**63), 2**63 - 1, *range(len(codes) - 3)]
    duckdb.from_arrow(pa.table({"N": numbers, "code": codes})).write_csv(
        str(tmp_path / file_name)
    )
    folder = TableFolder(spark, tmp_path, "csv")
    expected = dict.fromkeys(zip(codes, numbers), 1)
    df = folder.read("coded", CODE_SCHEMA)
    assert to_multiset(df) == expected

    folder.replace({"again": df})
    options = "header = true, allow_quoted_nulls = false, columns = {code: 'VARCHAR', n: 'BIGINT'}"
    written_rows = duckdb.sql(
        f"FROM read_csv('{tmp_path}/again/*.csv', {options})"
    ).fetchall()
    assert sorted(written_rows, key=repr) == sorted(expected, key=repr)


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "coded.csv").write_text(
        "code,n\r\n" + "".join(f'"0,{n}",{n}.0\r\n' for n in range(1000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = TableFolder(spark, tmp_path, "csv").read("coded", CODE_SCHEMA)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert values(df, "n", "code") == [(n, f"0,{n}") for n in range(1000)]


# Each case supplies deliberately malformed contents for the table's second file.
@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("code,n\n008", "MALFORMED"),
        ("code,n\n008,1,2\n", "MALFORMED"),
        ('code,n\n008,"1,5"\n', "no whole number in n: 1,5"),
        ("n,code\n1,008\n", "header"),
    ],
)
def test_malformed_csv_raises_instead_of_dropping_or_corrupting_values(
    spark, tmp_path, text, error
):
    (tmp_path / "coded").mkdir()
    (tmp_path / "coded" / "1.csv").write_text("code,n\n" + "007,1\n" * 9)
    (tmp_path / "coded" / "2.csv").write_text(text)
    with pytest.raises(Exception, match=error):
        TableFolder(spark, tmp_path, "csv").read("coded", CODE_SCHEMA).select(
            "n"
        ).collect()


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_app_tables_round_trip_through_other_file_formats(
    spark, store, tmp_path, symbols, bars, file_format
):
    folder = TableFolder(spark, str(tmp_path / "app"), file_format)
    export_app_tables(store, folder, symbols, bars)
    prices = ds.dataset(
        tmp_path / "app" / "stock_kospi.daily_price", format=file_format
    )
    assert (prices.schema.names, prices.count_rows()) == (PRICE_COLUMNS, 2)
    source_args = [
        "--folder",
        folder.path,
        "--file-format",
        file_format,
        "--true-high-low",
    ]
    cli.main(["import-app-tables", "--store", str(tmp_path / "new"), *source_args])
    valid_bars = bars.filter("code = '007' AND day(trade_date) < 3").distinct()
    assert to_multiset(Store(spark, tmp_path / "new").bars.read()) == to_multiset(
        valid_bars
    )


def test_app_tables_round_trip_through_database(spark, store, tmp_path, symbols, bars):
    tables = TableDatabase(
        spark, database.get_jdbc_options(spark, allow_embedded=True), n_slices=2
    )
    assert (
        export_app_tables(store, tables, symbols, bars)
        .filter("high_price = 9 AND odate > 0")
        .count()
        == 2
    )
    target_store = Store(spark, tmp_path / "new")
    import_app_tables(target_store, tables, swap_high_low=False)
    assert to_multiset(target_store.bars.read()) == to_multiset(
        bars.filter("code = '007' AND day(trade_date) < 3").distinct()
    )
