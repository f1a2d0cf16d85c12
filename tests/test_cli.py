"""End-to-end CLI tests, from an empty store to published results."""

import inspect
import re
from datetime import date

import pytest

from marketframe import cli
from marketframe.queries import all_queries
from tests.support import get_data_dir, make_df


def test_every_query_is_listed_with_a_description(capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_lists_all_options(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    usage = capsys.readouterr().out
    assert all(
        f"--{name.replace('_', '-')}" in usage
        for name in inspect.signature(job).parameters
    )


def test_jobs_run_in_sequence_on_shared_store(store, capsys):
    store_args = ["--store", store.root]
    data_args = ["--data", get_data_dir("sf0.001")]
    cli.main(["init", *store_args])
    cli.main(["init", *store_args, "--reset"])
    cli.main(["nightly", *store_args, *data_args, "--load-id", "2024-06-28"])
    n_bars = store.bars.read().count()
    cli.main(["compact", *store_args])
    cli.main(
        [
            "run-backtests",
            *store_args,
            *data_args,
            "--trigger",
            "any",
            "--sale-charge-bps",
            "30",
        ]
    )
    assert store.bars.read().count() == n_bars > 0
    assert capsys.readouterr().out.splitlines() == store.obsolete_folders() != []
    cli.main(["sql", *store_args, "--statement", "SELECT count(*) FROM {store}.bars"])
    assert f"| {n_bars} |" in capsys.readouterr().out
    assert not store.published("backtest_summary").dropna().isEmpty()


def test_show_prices_and_try_run_output_results(spark, store, capsys, tmp_path):
    days = [date(2024, 5, day) for day in (1, 2, 3)]
    bars = [
        {"market": "kospi", "code": "007", "trade_date": d, "close_price": 100 * d.day}
        for d in days
    ]
    store.bars.replace(make_df(spark, "bars", bars))
    common_args = [
        "--store",
        store.root,
        "--start",
        "2024-05-01",
        "--end",
        "2024-05-03",
    ]
    cli.main(["show-prices", *common_args, "--code", "007"])
    cli.main(
        [
            "try-run",
            *common_args,
            "--codes",
            "007",
            "--money",
            "1000",
            "--top-k",
            "1",
            "--period",
            "1",
        ]
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|2024-05-03|300|" in output
    assert "|1|2024-05-02|007|buy|200|5|1000|" in output
    assert "|1500|50.0|" in output
    cli.main(
        [
            "show-prices",
            *common_args,
            "--code",
            "007",
            "--output",
            str(tmp_path / "closes"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "closes")).count() == 3
