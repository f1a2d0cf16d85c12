"""Tests for store tables: replace, append, upsert, catalog registration, and crash recovery."""

import shutil
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators.catalog import filter_by_market
from marketframe.plans import loads, refresh
from marketframe.sources.store import Store
from marketframe.sources.tables import BUCKETS_SETTING, TableSpec
from tests.faults import stopped_after_moves
from tests.support import make_df, values

UNNAMED = TableSpec("names", schemas.SYMBOLS, schemas.SYMBOL_KEY, ["market"])


@pytest.fixture
def named(spark):
    def build(market="kospi", **names_by_code):
        rows = [
            {"market": market, "code": code, "symbol_name": name}
            for code, name in names_by_code.items()
        ]
        return make_df(spark, "symbols", rows)

    return build


@pytest.fixture
def bars_in(spark):
    def build(*years, close=1):
        bar = {"market": "kospi", "code": "007", "close_price": close}
        return make_df(
            spark, "bars", [bar | {"trade_date": date(year, 5, 2)} for year in years]
        )

    return build


@pytest.fixture(params=["in the catalog", "folder only"])
def table(request, store):
    return store.symbols if request.param == "in the catalog" else store.table(UNNAMED)


def names(df) -> list[tuple]:
    return values(df, "code", "symbol_name")


def files(table, partition: str = "") -> set[Path]:
    return set(Path(table.path, partition).rglob("*.parquet"))


def test_create_keeps_existing_tables_unless_reset(spark, store, named):
    store.symbols.append(named(a="kept"))
    assert not store.bars.exists()
    store.create()
    assert store.bars.exists()
    for bars_df in (store.bars.read(), spark.table(f"{store.namespace}.bars")):
        assert (
            bars_df.schema.simpleString() == schemas.BARS.simpleString()
            and bars_df.isEmpty()
        )
    assert (
        names(store.symbols.read())
        == names(spark.table(store.symbols.name))
        == [("a", "kept")]
    )
    store.create(reset=True)
    assert store.symbols.read().isEmpty() and spark.table(store.symbols.name).isEmpty()


def test_append_allows_missing_coverage_columns_but_requires_symbol_name(store, named):
    store.symbols.append(named(a="x").drop("first_date", "last_date"))
    assert values(store.symbols.read()) == [("kospi", "a", "x", None, None)]
    with pytest.raises(Exception, match="symbol_name"):
        store.symbols.append(named(b="x").drop("symbol_name"))


def test_insert_new_keeps_existing_rows_and_drops_duplicates(table, named):
    table.insert_new(named(a="first"))
    table.insert_new(named(a="second", b="new").union(named(b="new")))
    assert names(table.read()) == [("a", "first"), ("b", "new")]


def test_upsert_keeps_latest_row_and_tracks_load_id(store, named):
    table = store.symbols
    table.replace(named(a="1", b="1", c="1"))
    table.upsert(named(a="2", b="2", d="2"), "night-1")
    table.upsert(named(a="3"), "night-2")
    table.compact(max_writes=0)
    assert names(table.read()) == [("a", "3"), ("b", "2"), ("c", "1"), ("d", "2")]
    assert names(table.read_load("night-2")) == [("a", "3")]
    assert names(table.read_without("night-1")) == [("a", "3"), ("c", "1")]


def test_upsert_rewrites_only_affected_partitions(store, bars_in):
    store.bars.replace(
        bars_in(2022, 2023).union(bars_in(2023).withColumn("market", F.lit("kosdaq")))
    )
    files_before = files(store.bars)
    affected_files = files(store.bars, "market=kospi/trade_year=2023")
    store.bars.upsert(bars_in(2023, close=2))
    assert files_before - files(store.bars) == affected_files
    duckdb_result = duckdb.sql(
        f"SELECT market, trade_year, close_price FROM '{store.bars.path}/**/*.parquet'"
    )
    assert sorted(duckdb_result.fetchall()) == [
        ("kosdaq", 2023, 1),
        ("kospi", 2022, 1),
        ("kospi", 2023, 2),
    ]


def test_compaction_rewrites_only_fragmented_partitions(table, named):
    table.replace(named("kosdaq", z="quiet"))
    for code in "abc":
        table.append(named(**{code: "busy"}))
    kosdaq_files = files(table, "market=kosdaq")
    table.compact(max_writes=2)
    assert (
        len(files(table, "market=kospi")) == 1
        and files(table, "market=kosdaq") == kosdaq_files
    )
    assert sorted(pq.read_table(table.path)["code"].to_pylist()) == ["a", "b", "c", "z"]


def test_replace_accepts_input_derived_from_same_table(table, named):
    table.replace(named(a="old"))
    table.replace(table.read().withColumn("symbol_name", F.lit("new")))
    assert names(table.read()) == [("a", "new")]


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_task_failure_during_write_leaves_table_unchanged(
    spark, store, table, named, write
):
    table.replace(named(a="whole"))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "'kospi' AS market",
        "string(id) AS code",
        "if(id = 3, raise_error('broken'), 'partial') AS symbol_name",
    )
    with pytest.raises(Exception, match="broken"):
        getattr(table, write)(failing_df.unionByName(named(), allowMissingColumns=True))
    assert names(table.read()) == [("a", "whole")]
    assert store.obsolete_folders() == []


@pytest.mark.parametrize(("n_moves", "shown"), [(0, "old"), (1, "new")])
def test_interrupted_table_swap_is_atomic(table, named, n_moves, shown):
    table.replace(named(a="old"))
    with stopped_after_moves(n_moves):
        table.replace(named(a="new"))
    assert names(table.read()) == [("a", shown)]


@pytest.mark.parametrize(
    ("taken_out", "shown"),
    [("nothing", "old"), ("market=kospi/*.parquet", "new"), ("market=kospi", "new")],
)
def test_interrupted_overwrite_is_atomic_per_partition(
    spark, store, table, named, taken_out, shown
):
    table.replace(named(a="old").union(named("kosdaq", b="y")))
    staged_df = (
        table.scan().filter("market = 'kospi'").withColumn("symbol_name", F.lit("new"))
    )
    staged_df.write.parquet(f"{table.path}/.spark-staging-killed", partitionBy="market")
    for path in list(Path(table.path).glob(taken_out)):
        shutil.move(path, store.root)

    reopened = Store(spark, store.root).table(table.spec)
    assert names(reopened.read()) == [("a", shown), ("b", "y")]
    reopened.append(named(c="later"))
    assert names(reopened.read()) == [("a", shown), ("b", "y"), ("c", "later")]


def test_retry_does_not_commit_task_output_from_interrupted_append(table, named):
    table.replace(named(a="x"))
    uncommitted_df = table.scan().withColumn("code", F.lit("b"))
    uncommitted_df.write.parquet(
        f"{table.path}/_temporary/0/task_2024_0001_m_000000", partitionBy="market"
    )
    table.insert_new(named(b="x"))
    assert names(table.read()) == [("a", "x"), ("b", "x")]


def test_replaced_table_is_retained_as_obsolete_folder(store, named):
    store.symbols.replace(named(a="x"))
    store.create(reset=True)
    (obsolete_dir,) = store.obsolete_folders()
    assert names(store.spark.read.parquet(obsolete_dir)) == [("a", "x")]


@pytest.mark.parametrize("market", ["", "007", "a/b=c %"])
def test_special_partition_values_round_trip(table, named, market):
    table.replace(named(market, a="w", c="z").union(named(b="y")))
    table.upsert(named(market, a="x"))
    table.compact(max_writes=0)
    assert names(filter_by_market(table.read(), market)) == [("a", "x"), ("c", "z")]
    assert table.read().count() == 3


def test_files_are_sorted_by_key_for_data_skipping(table, named):
    table.replace(named(c="x", a="x", d="x", b="x").union(named("kosdaq", e="x")))
    (file,) = files(table, "market=kospi")
    assert pq.read_table(file)["code"].to_pylist() == ["a", "b", "c", "d"]


def test_republish_overwrites_with_plain_parquet_table(store, named):
    store.publish("report", named(a="old"), ["market"])
    store.publish("report", named("kosdaq", b="new"), ["market"])
    assert values(store.published("report"), "market", "code") == [("kosdaq", "b")]
    arrow_table = pq.read_table(f"{store.root}/report")
    assert set(arrow_table.column_names) == set(schemas.SYMBOLS.names) and arrow_table[
        "code"
    ].to_pylist() == ["b"]
    with pytest.raises(FileNotFoundError):
        store.published("another")


@pytest.mark.parametrize("table_of", [loads.worklist_table, refresh.replaced_results])
def test_load_id_rejects_path_traversal(table_of):
    with pytest.raises(ValueError, match="load id"):
        table_of("../elsewhere")


def test_multi_task_append_writes_one_file_per_year_and_bucket(spark, store):
    bars_df = spark.range(730, numPartitions=4).selectExpr(
        "'kospi' AS market",
        "string(id % 5) AS code",
        "date_add(DATE '2021-01-01', int(id * 7 % 730)) AS trade_date",
        *(f"id AS {name}" for name in schemas.BAR_NUMERIC_COLUMNS),
    )
    setup_session = spark.newSession()
    setup_session.conf.set(BUCKETS_SETTING, "3")
    Store(setup_session, store.root).create()
    store.bars.append(bars_df)
    assert len(files(store.bars)) == 2 * 3
    assert store.bars.read().count() == 730


def test_spark_sql_sees_writes_immediately_without_internal_columns(
    spark, tmp_path, bars_in
):
    store = Store(spark, tmp_path / "it's here", namespace="prices")
    query = "SELECT year(trade_date), close_price FROM prices.bars"
    store.bars.replace(bars_in(2022))
    assert spark.sql(query).collect() == [(2022, 1)]
    store.bars.append(bars_in(2023))
    store.bars.upsert(bars_in(2022, close=5))
    assert sorted(spark.sql(query).collect()) == [(2022, 5), (2023, 1)]
    assert spark.sql("SELECT * FROM prices.bars").columns == schemas.BARS.names


def test_store_reopens_from_path_and_sees_external_writes(
    spark, store, tmp_path, bars_in
):
    store.bars.replace(bars_in(2022))
    copied_root = shutil.copytree(store.root, tmp_path / "copy")
    reader = Store(spark.newSession(), copied_root, namespace="reopened")
    assert reader.spark.table("reopened.bars").count() == 1
    Store(spark, copied_root).bars.upsert(bars_in(2022, 2024, close=7))
    assert reader.sql("SELECT sum(close_price) FROM {store}.bars").first()[0] == 14


def test_namespace_can_be_reassigned_without_overwriting_unrelated_tables(
    spark, tmp_path, named
):
    for name in ("first", "second"):
        Store(spark, tmp_path / name, namespace="moving").symbols.replace(named(a=name))
        assert names(spark.table("moving.symbols")) == [("a", name)]
    spark.range(3).write.saveAsTable(
        "moving.bars_files", path=str(tmp_path / "foreign")
    )
    with pytest.raises(ValueError, match="belongs to no store"):
        Store(spark, tmp_path / "second", namespace="moving").create()
    assert spark.table("moving.bars_files").count() == 3


def test_store_rejects_numbered_write_folder_layout(spark, tmp_path):
    (tmp_path / "bars" / "write=00000001-replace-a").mkdir(parents=True)
    with pytest.raises(ValueError, match="numbered write folders"):
        Store(spark, tmp_path)
