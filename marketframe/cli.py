"""Command-line interface for scheduled jobs on a store and built-in queries on a data folder."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame

from marketframe.operators.metrics import METRIC_COLUMNS
from marketframe.operators.portfolio import trade_ledger
from marketframe.operators.prices import get_symbol_closes
from marketframe.operators.requests import DEFAULT_MARKET
from marketframe.operators.rules import Rule, parse_rules
from marketframe.operators.signals import Trigger
from marketframe.plans import (
    app_tables,
    backtest,
    checks,
    exports,
    intake,
    loads,
    refresh,
    repair,
)
from marketframe.queries import all_queries
from marketframe.queries.workspace import open_store_with_prices
from marketframe.schemas import RUNS
from marketframe.session import build_session, materialize
from marketframe.sources import database, json_lines
from marketframe.sources.foreign import (
    FILE_FORMATS,
    ForeignTables,
    TableDatabase,
    TableFolder,
)
from marketframe.sources.inputs import read_input, read_inputs, stream_input
from marketframe.sources.store import BARS, SYMBOLS, Store
from marketframe.streaming import activity, boards, ingest, serving, valuation

# Tables that batch loads and streams append to. All other tables are overwritten on every change.
APPEND_TABLES = [
    SYMBOLS,
    BARS,
    loads.REJECTED_CODES,
    loads.REJECTED_LINES,
    loads.REJECTED_PAGE_LINES,
    loads.REJECTED_LEGACY_PRICES,
    exports.REJECTED_REQUESTS,
    exports.REJECTED_SERIES_REQUESTS,
    exports.REQUESTED_RUNS,
    refresh.RUN_RESULTS,
    intake.PAGES,
    intake.REJECTED_PAGES,
    ingest.BAR_ORIGINS,
    boards.FEED_CLOSES,
    activity.HEALTH_LOG,
    activity.FETCH_LOG,
    serving.BACKTEST_ANSWERS,
]


def init(store: Store, reset: bool) -> None:
    """Create the symbol master and the bars table if they do not exist."""
    store.create(reset)


def adopt(store: Store, data: str) -> None:
    """Initialize a new store from existing symbols and bars tables."""
    open_store_with_prices(store.spark, data, store.root)


def rebuild(store: Store, data: str) -> None:
    """Truncate the store and reload it from the broker's code lists, names and feed lines."""
    inputs = read_inputs(store.spark, data, "code_lists", "code_names", "feed_rows")
    loads.rebuild_store(store, *inputs)


def load_symbols(store: Store, data: str) -> None:
    """Add newly listed symbols to the symbol master."""
    loads.load_symbols(
        store, *read_inputs(store.spark, data, "code_lists", "code_names")
    )


def load_bars(
    store: Store, data: str, market: str | None, line_rules: str | None
) -> None:
    """Insert missing bars from the feed, including backfills of historical gaps."""
    loads.load_bars(
        store,
        read_input(store.spark, data, "feed_rows"),
        market,
        rules=_read_rules(line_rules),
    )


def _read_rules(path: str | None) -> list[Rule]:
    return parse_rules(Path(path).read_text()) if path else []


def take_in_pages(store: Store, landing: str) -> None:
    """Parse landed JSON pages and quarantine malformed ones; load-pages can then use the store as --data."""
    intake.take_in_pages(store, json_lines.read_lines(store.spark, landing))


def check_table(store: Store, rows: str, rules: str) -> None:
    """Split a table by JSON validation rules, which may reference symbols and bars; print the counts."""
    name = Path(rows).name.removesuffix(".parquet")
    tables = {"symbols": store.symbols, "bars": store.bars}
    rows_and_rules = store.spark.read.parquet(rows), _read_rules(rules)
    reference_tables = {
        table_name: table.read() for table_name, table in tables.items()
    }
    _output_result(
        checks.check_table(store, name, *rows_and_rules, reference_tables).orderBy(
            "rule_no"
        ),
        None,
    )


def load_pages(store: Store, data: str, line_rules: str | None) -> None:
    """Load bars from landed pages that are newer than their symbol's latest stored bar."""
    loads.load_newer_bars(
        store, read_input(store.spark, data, "bar_pages"), rules=_read_rules(line_rules)
    )


def apply_corrections(store: Store, data: str, line_rules: str | None) -> None:
    """Replace stored bars with their latest versions from the feed."""
    loads.apply_corrections(
        store, read_input(store.spark, data, "feed_rows"), rules=_read_rules(line_rules)
    )


def import_legacy(store: Store, data: str) -> None:
    """Insert missing bars from a dump of the legacy price database."""
    loads.import_legacy_prices(store, read_input(store.spark, data, "legacy_prices"))


def repair_history(store: Store, data: str) -> None:
    """Repair gaps and invalid closes using the feed, the pages and the legacy database."""
    repair_sources = read_inputs(
        store.spark, data, "feed_rows", "bar_pages", "legacy_prices"
    )
    repair.repair_history(store, store.bars.read(), *repair_sources)


def nightly(store: Store, data: str, load_id: str | None, include_loaded: bool) -> None:
    """Load new symbols, load bars for the worklist, then update their coverage."""
    inputs = read_inputs(store.spark, data, "code_lists", "code_names", "feed_rows")
    loads.nightly_refresh(store, load_id, *inputs, include_loaded)


def roll_up(store: Store) -> None:
    """Rebuild the weekly and monthly bars."""
    loads.publish_period_bars(store, store.bars.read())


def run_backtests(
    store: Store, data: str, trigger: str, fill_delay: int, sale_charge_bps: int
) -> None:
    """Backtest the saved runs on the stored bars and write their result tables."""
    rules = backtest.Rules(Trigger(trigger), fill_delay, sale_charge_bps)
    backtest.run_backtests(
        store, read_input(store.spark, data, "runs"), store.bars.scan(), rules
    )


def refresh_results(store: Store, data: str, load_id: str | None) -> None:
    """Load the feed and recompute only the saved runs affected by the new bars."""
    refresh.load_and_refresh(
        store, *read_inputs(store.spark, data, "runs", "feed_rows"), load_id
    )


def export_catalog(store: Store) -> None:
    """Publish the symbol lists for the web client."""
    exports.export_catalog(store, store.symbols.read())


def export_series(store: Store, data: str) -> None:
    """Publish responses to the price-chart requests."""
    requests = read_input(store.spark, data, "series_requests")
    exports.export_series(store, requests, store.bars.scan())


def export_backtests(store: Store, data: str) -> None:
    """Publish responses to the backtest requests."""
    requests = read_input(store.spark, data, "raw_requests")
    exports.export_backtests(store, requests, store.bars.scan())


def export_master(store: Store, table: str, market: str | None) -> None:
    """Overwrite a table in the database at spark.marketframe.jdbc.url with the symbol master."""
    database.export_master(
        store.symbols.read(), database.get_jdbc_options(store.spark), table, market
    )


def export_prices(store: Store, table: str, market: str | None) -> None:
    """Overwrite a table in the database at spark.marketframe.jdbc.url with the bars."""
    database.export_bars(
        store.bars.read(), database.get_jdbc_options(store.spark), table, market
    )


def import_master(store: Store, table: str, market: str | None, slices: int) -> None:
    """Insert missing symbols from a table in the database at spark.marketframe.jdbc.url."""
    jdbc_options = database.get_jdbc_options(store.spark)
    symbols = database.import_master(store.spark, jdbc_options, table, market, slices)
    store.symbols.insert_new(materialize(symbols))


def import_prices(
    store: Store, table: str, market: str | None, slices: int, true_high_low: bool
) -> None:
    """Insert missing bars from a price table in the database at spark.marketframe.jdbc.url."""
    jdbc_options = database.get_jdbc_options(store.spark)
    legacy_prices = database.read_price_dump(
        store.spark, jdbc_options, table, market, slices
    )
    loads.import_legacy_prices(store, legacy_prices, swap_high_low=not true_high_low)


def export_app_tables(store: Store, folder: str | None, file_format: str) -> None:
    """Overwrite the web application's four tables with the symbol master and the bars."""
    target = _open_foreign_tables(store, folder, file_format)
    app_tables.export_app_tables(store, target, store.symbols.read(), store.bars.read())


def import_app_tables(
    store: Store,
    folder: str | None,
    file_format: str,
    true_high_low: bool,
    output: str | None,
) -> None:
    """Import the web application's four tables; print or write the control totals."""
    source = _open_foreign_tables(store, folder, file_format)
    _output_result(
        app_tables.import_app_tables(store, source, not true_high_low), output
    )


def _open_foreign_tables(
    store: Store, folder: str | None, file_format: str
) -> ForeignTables:
    if folder:
        return TableFolder(store.spark, folder, file_format)
    return TableDatabase(store.spark, database.get_jdbc_options(store.spark))


def sql(store: Store, statement: str, output: str | None) -> None:
    """Run a SQL statement against {store}.symbols and {store}.bars; print or write the result."""
    _output_result(store.sql(statement), output)


def show_prices(
    store: Store,
    market: str | None,
    code: str,
    start: date,
    end: date,
    output: str | None,
) -> None:
    """Print or write one symbol's closing prices."""
    bars = store.bars.scan().filter(f"trade_year BETWEEN {start.year} AND {end.year}")
    _output_result(
        get_symbol_closes(bars, market or DEFAULT_MARKET, code, start, end), output
    )


def try_run(
    store: Store,
    market: str | None,
    codes: list[str],
    start: date,
    end: date,
    money: int,
    top_k: int,
    period: int,
    output: str | None,
) -> None:
    """Backtest one watch list without saving it; print or write its trades, and print its metrics."""
    run = (0, market or DEFAULT_MARKET, start, end, money, top_k, period, codes)
    result = backtest.Backtest.of(
        store.spark.createDataFrame([run], RUNS), store.bars.scan()
    )
    _output_result(trade_ledger(result.epochs).drop("run_id").orderBy("seq"), output)
    _output_result(result.figures.select(*METRIC_COLUMNS), None)


def stream_symbols(store: Store, data: str, every: str | None) -> None:
    """Ingest symbols from a stream of code lists."""
    code_lists = stream_input(store.spark, data, "code_lists")
    code_names = read_input(store.spark, data, "code_names")
    ingest.stream_symbols(store, code_lists, code_names, every).awaitTermination()


def stream_bars(
    store: Store, data: str, every: str | None, line_rules: str | None
) -> None:
    """Ingest bars from a stream of feed pages."""
    pages = stream_input(store.spark, data, "bar_pages")
    ingest.stream_bars(store, pages, every, _read_rules(line_rules)).awaitTermination()


def stream_json_pages(
    store: Store, landing: str, every: str | None, line_rules: str | None
) -> None:
    """Ingest bars from a stream of feed pages in JSON Lines format."""
    lines = json_lines.stream_lines(store.spark, landing)
    ingest.stream_json_pages(
        store, lines, every, _read_rules(line_rules)
    ).awaitTermination()


def stream_latest_closes(store: Store, data: str, every: str | None) -> None:
    """Update the latest closing prices from the feed stream."""
    lines = stream_input(store.spark, data, "feed_rows")
    boards.stream_latest_closes(store, lines, store.symbols, every).awaitTermination()


def stream_drawdowns(store: Store, data: str, every: str | None) -> None:
    """Update each symbol's drawdown from the feed stream."""
    lines = stream_input(store.spark, data, "feed_rows")
    boards.stream_drawdowns(
        store, lines, store.symbols, store.bars, every
    ).awaitTermination()


def stream_feed_health(store: Store, data: str, every: str | None) -> None:
    """Update the hourly health counts from the feed stream."""
    lines = stream_input(store.spark, data, "feed_rows")
    activity.stream_feed_health(store, lines, every).awaitTermination()


def stream_fetch_sessions(store: Store, data: str, every: str | None) -> None:
    """Update each symbol's fetch sessions from the feed stream."""
    lines = stream_input(store.spark, data, "feed_rows")
    activity.stream_fetch_sessions(store, lines, every).awaitTermination()


def stream_backtests(store: Store, data: str, every: str | None) -> None:
    """Serve backtest requests as they arrive."""
    requests = stream_input(store.spark, data, "raw_requests")
    serving.stream_backtests(store, requests, store.bars, every).awaitTermination()


def stream_portfolio_values(store: Store, data: str, every: str | None) -> None:
    """Update the value of each saved run's final portfolio from the feed stream."""
    lines = stream_input(store.spark, data, "feed_rows")
    positions = valuation.get_final_positions(
        read_input(store.spark, data, "runs"), store.bars.scan()
    )
    valuation.stream_portfolio_values(
        store, lines, store.symbols, positions, every
    ).awaitTermination()


def compact(store: Store) -> None:
    """Compact partitions with appended files, and list obsolete table folders that can be deleted."""
    for spec in APPEND_TABLES:
        store.table(spec).compact()
    for folder in store.obsolete_folders():
        print(folder)


JOBS = [
    init,
    adopt,
    rebuild,
    load_symbols,
    load_bars,
    take_in_pages,
    check_table,
    load_pages,
    apply_corrections,
    import_legacy,
    repair_history,
    nightly,
    roll_up,
    run_backtests,
    refresh_results,
    export_catalog,
    export_series,
    export_backtests,
    export_master,
    export_prices,
    import_master,
    import_prices,
    export_app_tables,
    import_app_tables,
    sql,
    show_prices,
    try_run,
    stream_symbols,
    stream_bars,
    stream_json_pages,
    stream_latest_closes,
    stream_drawdowns,
    stream_feed_health,
    stream_fetch_sessions,
    stream_backtests,
    stream_portfolio_values,
    compact,
]

# Each job's CLI options are looked up by its function's parameter names.
OPTIONS = {
    "store": {"required": True, "help": "folder of the store"},
    "data": {"required": True, "help": "folder that holds the input tables"},
    "landing": {
        "required": True,
        "help": "folder of text files with one JSON page per line",
    },
    "folder": {
        "help": "folder of the tables; else the database in spark.marketframe.jdbc.url"
    },
    "file_format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "of the tables in that folder",
    },
    "rows": {"required": True, "help": "Parquet file or folder to check"},
    "rules": {"required": True, "help": "JSON file with the list of rules"},
    "line_rules": {
        "help": "JSON file with further rules; lines that fail one are quarantined"
    },
    "statement": {"required": True, "help": "Spark SQL"},
    "reset": {"action": "store_true", "help": "empty the tables even if they exist"},
    "market": {
        "help": f"by default all markets for a load or a database table, otherwise {DEFAULT_MARKET}"
    },
    "code": {"required": True},
    "codes": {"required": True, "nargs": "+", "help": "the watch list, in order"},
    "start": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first date, as YYYY-MM-DD",
    },
    "end": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last date, as YYYY-MM-DD",
    },
    "money": {"required": True, "type": int, "help": "money to start with"},
    "top_k": {"required": True, "type": int, "help": "how many symbols to hold"},
    "period": {
        "required": True,
        "type": int,
        "help": "trading days between rebalances",
    },
    "load_id": {
        "help": "name of this load; without one, an unfinished load is resumed"
    },
    "include_loaded": {
        "action": "store_true",
        "help": "do not wait for never-loaded symbols",
    },
    "trigger": {
        "choices": ["lead", "any"],
        "default": "lead",
        "help": "whose signal rebalances",
    },
    "fill_delay": {
        "type": int,
        "default": 0,
        "help": "trading days from signal to trade",
    },
    "sale_charge_bps": {
        "type": int,
        "default": 0,
        "help": "charge on sales, in basis points",
    },
    "table": {"required": True, "help": "name of the database table"},
    "slices": {
        "type": int,
        "default": database.DEFAULT_CONNECTIONS,
        "help": "tasks that read it",
    },
    "true_high_low": {
        "action": "store_true",
        "help": "its high and low are not exchanged",
    },
    "output": {
        "help": "new Parquet folder for the result; else all its rows are printed"
    },
    "every": {"help": "keep running at this interval, such as '1 minute'"},
}


def _build_parser(queries: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("--data", **OPTIONS["data"])
    query_parser.add_argument("--output", **OPTIONS["output"])
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--namespace", help="under which the catalog knows the store's tables"
        )
        for option in inspect.signature(job).parameters:
            job_parser.add_argument("--" + option.replace("_", "-"), **OPTIONS[option])
    return parser


def _output_result(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        for row in chain([result.columns], result.toLocalIterator()):
            print("|", " | ".join(map(str, row)), "|")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    queries = all_queries()
    options = vars(_build_parser(queries).parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        for name, query in queries.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    elif command == "query":
        _output_result(
            queries[options["name"]](build_session(), options["data"]),
            options["output"],
        )
    else:
        job, root, namespace = map(options.pop, ["job", "store", "namespace"])
        job(Store(build_session(), root, namespace), **options)
