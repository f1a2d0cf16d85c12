"""Check that exiting a scope deletes only its own intermediate results from the shared directory."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from marketframe.session import (
    materialize,
    passing_results,
    run_concurrently,
    get_shared_dir,
    write_scratch,
)


def list_shared_paths(spark) -> set[Path]:
    return set(Path(get_shared_dir(spark).removeprefix("file:")).rglob("*"))


def test_scope_cleans_up_its_results_including_concurrent_writes(spark):
    existing_df = materialize(spark.range(3))
    df = spark.range(5)
    paths_before = list_shared_paths(spark)
    with passing_results(spark):
        results = run_concurrently(
            spark, lambda: materialize(df), lambda: write_scratch(df, "numbers")
        )
        results += [materialize(df.limit(0)), materialize(existing_df)]
        assert [result.count() for result in results] == [
            5,
            5,
            0,
            3,
        ] and list_shared_paths(spark) - paths_before
    assert list_shared_paths(spark) <= paths_before and existing_df.count() == 3


def test_scope_cleans_up_on_exception(spark):
    paths_before = list_shared_paths(spark)
    with pytest.raises(InterruptedError), passing_results(spark):
        write_scratch(materialize(spark.range(5)), "numbers")
        raise InterruptedError
    assert list_shared_paths(spark) <= paths_before


def test_cleanup_preserves_results_of_outer_scopes_and_other_threads(spark):
    with passing_results(spark), ThreadPoolExecutor(1) as pool:
        outer_df = materialize(spark.range(2))
        with passing_results(spark):
            other_thread_df = pool.submit(materialize, spark.range(4)).result()
        assert outer_df.count() == 2
    assert other_thread_df.count() == 4
