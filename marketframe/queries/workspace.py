"""Helpers to open and seed the store that the built-in queries write to."""

from pyspark.sql import SparkSession

from marketframe.session import run_concurrently, new_scratch_path
from marketframe.sources.inputs import read_input
from marketframe.sources.store import Store
from marketframe.sources.tables import Table


def open_store(
    spark: SparkSession, target: str | None, namespace: str | None = None
) -> Store:
    """Open the store at ``target``, defaulting to a new store in the shared directory."""
    return Store(spark, target or new_scratch_path(spark, "store"), namespace)


def open_store_with_master(
    spark: SparkSession, data_dir: str, target: str | None
) -> Store:
    """Open the store, seeding the symbol master from the ``symbols`` input if it does not exist."""
    store = open_store(spark, target)
    _seed_if_missing(store.symbols, data_dir)
    return store


def open_store_with_prices(
    spark: SparkSession, data_dir: str, target: str | None
) -> Store:
    """Like ``open_store_with_master``, but also seed a missing bar table from the ``bars`` input."""
    store = open_store(spark, target)
    run_concurrently(
        spark,
        lambda: _seed_if_missing(store.symbols, data_dir),
        lambda: _seed_if_missing(store.bars, data_dir),
    )
    return store


def _seed_if_missing(table: Table, data_dir: str) -> None:
    if not table.exists():
        table.replace(read_input(table.spark, data_dir, table.spec.name))
