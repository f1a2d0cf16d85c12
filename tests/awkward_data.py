"""A small synthetic market dataset with far more edge cases and bad records than real data.

Prices come from a narrow range so that ties are common, series have gaps and uneven lengths, and text
is deliberately corrupted. One hot code accounts for about a third of the feed and is on most watch lists.
"""

import random
from datetime import UTC, date, datetime, timedelta

from marketframe.schemas import BAR_NUMERIC_COLUMNS, LINE_TEXT_COLUMNS

HOT_SYMBOL = ("kospi", "000001")
CODES = [f"{number:06d}" for number in range(1, 9)] + [
    "12A",
    "",
    " ",
    "가나",
    "\U00020000",
    "Ａ",
]
SYMBOLS = [("kospi", code) for code in CODES] + [
    ("kosdaq", code) for code in CODES[5:9]
]
UNKNOWN_SYMBOLS = [
    ("kospi", "999999"),
    ("kosdaq", "000001"),
    ("kospi", " 000001"),
    ("KOSPI", "000002"),
]
NAMES = ['a "b" \\ 100% + *~', "삼성 ", "한", "", "\U0001f4c8" * 40, "x\ny"]
DAYS = [date(2022, 7, 1) + timedelta(3 * step) for step in range(130)]
START = datetime(2024, 5, 30, 22, tzinfo=UTC)

PADDING = [""] * 6 + [" ", "\t", "\r\n", "　", " ", "\u0085"]
BAD_NUMBERS = [
    "",
    " ",
    "1,250",
    "12.5",
    "12.",
    "1e3",
    "１２",
    "-",
    "+-1",
    "7L",
    "\x005",
    "1 2",
    "9" * 19,
]
BAD_DATES = [
    "20230229",
    "2023011",
    "2023-01-05",
    "00000101",
    "20231301",
    "-2023010",
    "２０２３０１０５",
]
BAD_RANGES = [
    None,
    "",
    "1/2/2023 - 3/4/2023",
    "02/30/2023 - 03/01/2023",
    "01/01/2023\t- 02/01/2023",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables."""
    rng = random.Random(seed)
    history = {
        symbol: _make_price_history(rng, symbol) for symbol in SYMBOLS + UNKNOWN_SYMBOLS
    }
    for tied_symbol in (("kospi", "000003"), ("kosdaq", "000006")):
        history[tied_symbol] = [
            {**bar, "market": tied_symbol[0], "code": tied_symbol[1]}
            for bar in history[HOT_SYMBOL]
        ]
    runs = [_make_run(rng, run_id) for run_id in range(60)]
    return {
        "symbols": [_make_symbol(rng, *symbol) for symbol in SYMBOLS],
        "bars": [
            bar
            for symbol in SYMBOLS[:-1]
            for bar in _sample_stored_bars(rng, history[symbol])
        ],
        "legacy_prices": [
            row
            for symbol in history
            for row in _make_legacy_prices(rng, history[symbol])
        ],
        "code_lists": _shuffle_with_duplicates(
            rng, [_make_code_list(rng, list_id) for list_id in range(20)]
        ),
        "code_names": _shuffle_with_duplicates(rng, _make_code_names(rng)),
        "feed_rows": _shuffle_with_duplicates(rng, _make_feed_rows(rng, history)),
        "bar_pages": _shuffle_with_duplicates(
            rng, [_make_page(rng, history, page_id) for page_id in range(150)]
        ),
        "runs": runs,
        "raw_requests": _shuffle_with_duplicates(
            rng, [_make_raw_request(rng, run) for run in runs]
        ),
        "series_requests": _shuffle_with_duplicates(
            rng, [_make_series_request(rng, run) for run in runs]
        ),
    }


def _maybe_edge_case(rng, default, *edge_cases, chance=0.06):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    return START + timedelta(
        minutes=15 * rng.randrange(40), microseconds=rng.choice([0, 0, 0, 1])
    )


def _make_price_history(rng, symbol):
    close = rng.choice([8, 40, 40_000])
    max_step = rng.choice([0, 2, 2, 6])
    bars = []
    for day in DAYS:
        close = max(1, close + rng.randint(-max_step, max_step))
        values = [close - 1, close + 1, close - 2, close, rng.randrange(3), close * 7]
        dirty_values = [
            _maybe_edge_case(rng, value, None, 0, -value, chance=0.04)
            for value in values
        ]
        key = {"market": symbol[0], "code": symbol[1], "trade_date": day}
        bars.append(key | dict(zip(BAR_NUMERIC_COLUMNS, dirty_values, strict=True)))
    return bars


def _sample_stored_bars(rng, bars):
    start, end = rng.choice(
        [(0, 120), (0, 120), (0, 120), (30, 120), (0, 70), (50, 51)]
    )
    sample_rate = rng.choice([1, 0.9, 0.7, 0.3])
    return [bar for bar in bars[start:end] if rng.random() < sample_rate]


def _make_symbol(rng, market, code):
    return {
        "market": market,
        "code": code,
        "symbol_name": rng.choice(NAMES),
        "first_date": rng.choice(
            [DAYS[0], DAYS[5], None if market == "kospi" else DAYS[9]]
        ),
        "last_date": rng.choice([DAYS[119], DAYS[100], None]),
    }


def _make_legacy_prices(rng, bars):
    for index, bar in enumerate(rng.sample(bars, 8)):
        ymd = int(f"{bar['trade_date']:%Y%m%d}")
        bad_dates = (-ymd, ymd % 10**6, 20230230 + index, index)
        legacy_fields = {"trade_count": bar["volume"], "trade_money": bar["turnover"]}
        yield bar | legacy_fields | {
            "date_ymd": _maybe_edge_case(rng, ymd, *bad_dates, chance=0.3)
        }


def _make_code_list(rng, list_id):
    tokens = rng.choices(
        [*CODES[2:], "999999", " 000001", "777", "888", "555"], k=rng.randrange(9)
    )
    return {
        "list_id": list_id,
        "market_id": rng.choice(["0", "0", "10", "10", "8", "00"]),
        "codes": _maybe_edge_case(rng, ";".join(tokens) + rng.choice(["", ";"]), None),
        "received_at": _random_timestamp(rng),
    }


def _make_code_names(rng):
    names = {code: rng.choice(NAMES) for code in [*CODES[:-1], "999999", " 000001"]}
    names |= {"777": "n" * 41, "888": None}
    return [{"code": code, "symbol_name": name} for code, name in names.items()]


def _make_line(rng, bar):
    fields = [
        _maybe_edge_case(
            rng, f"{bar['trade_date']:%Y%m%d}", *BAD_DATES, None, " ", chance=0.04
        )
    ]
    for name in BAR_NUMERIC_COLUMNS:
        number = _maybe_edge_case(rng, bar[name], 5, None, chance=0.03)
        text = (
            None
            if number is None
            else format(number, rng.choice(["d", "d", "+d", "024d"]))
        )
        fields.append(_maybe_edge_case(rng, text, *BAD_NUMBERS, chance=0.02))
    padded = [
        text and rng.choice(PADDING) + text + rng.choice(PADDING) for text in fields
    ]
    return dict(zip(LINE_TEXT_COLUMNS, padded, strict=True))


def _make_response(rng, history):
    """Return the header and lines of one response. The lines sometimes belong to a different symbol."""
    market, code = symbol = _maybe_edge_case(
        rng, rng.choice(list(history)), HOT_SYMBOL, chance=0.3
    )
    end = rng.choice([60, 124, 130])
    header = {
        "market": market,
        "code": code,
        "as_of": rng.choice([DAYS[end - 2], date(2024, 5, 31), date(2024, 6, 1)]),
        "adjusted": rng.choice([0, 0, 0, 0, 1, 1, 2]),
        "received_at": _random_timestamp(rng),
    }
    source_symbol = _maybe_edge_case(rng, symbol, *SYMBOLS, chance=0.25)
    return header, [
        _make_line(rng, bar)
        for bar in history[source_symbol][end - rng.randrange(16) : end][::-1]
    ]


def _make_feed_rows(rng, history):
    responses = [_make_response(rng, history) for _ in range(200)]
    rows = [header | line for header, lines in responses for line in lines]
    return [
        row | {"line_id": line_id}
        for line_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _make_page(rng, history, page_id):
    header, lines = _make_response(rng, history)
    return header | {
        "page_id": page_id,
        "page_no": rng.choice([1, 1, 1, 2, 2, 3, 0, -1]),
        "next_flag": rng.choice(["2", "2", "0", "", " 2", None]),
        "page_lines": _maybe_edge_case(
            rng, lines, None, lines * 2, [*lines[:2], None, *lines], chance=0.2
        ),
    }


def _make_run(rng, run_id):
    start, end = sorted(rng.sample(DAYS, 2))
    codes = rng.choices([*CODES, None, "999999"], k=rng.choice([0, 1, 3, 3, 6, 6, 20]))
    codes.insert(
        rng.randint(0, len(codes)),
        _maybe_edge_case(rng, HOT_SYMBOL[1], "000007", chance=0.3),
    )
    return {
        "run_id": run_id,
        "market": _maybe_edge_case(
            rng, "kospi", "kosdaq", "kosdaq", "KOSPI", chance=0.2
        ),
        "start_date": _maybe_edge_case(rng, start, end, end + timedelta(1), date.min),
        "end_date": _maybe_edge_case(rng, end, date.max),
        "initial_money": _maybe_edge_case(
            rng, rng.choice([30, 1000, 10**5, 10**15]), 0, -5
        ),
        "top_k": _maybe_edge_case(rng, rng.choice([1, 2, 3, 9]), 0, -1, 2**31 - 1),
        "timing_period": _maybe_edge_case(
            rng, rng.choice([1, 2, 3, 10]), 0, -1, 2**31 - 1
        ),
        "codes": _maybe_edge_case(rng, codes, []),
    }


def _make_date_range_text(rng, run):
    bounds = [
        f"{day:%m/%d}/{day.year:04d}" for day in (run["start_date"], run["end_date"])
    ]
    return _maybe_edge_case(
        rng, rng.choice([" - ", "-"]).join(bounds), *BAD_RANGES, "-".join(bounds) + "\n"
    )


def _make_raw_request(rng, run):
    def make_number_text(value, format_spec="d"):
        text = (
            rng.choice(PADDING)
            + rng.choice(["", "+", "00"])
            + format(value, format_spec)
        )
        return _maybe_edge_case(rng, text, *BAD_NUMBERS, None, str(2**31))

    return {
        "request_id": run["run_id"],
        "market": _maybe_edge_case(rng, run["market"], None, chance=0.2),
        "startenddate": _make_date_range_text(rng, run),
        "initial_money": make_number_text(run["initial_money"], ","),
        "number_keep": make_number_text(run["top_k"]),
        "timing_period": make_number_text(run["timing_period"]),
        "consider_item__list": _maybe_edge_case(
            rng, ",".join(code or "" for code in run["codes"]), None
        ),
        "requested_at": _random_timestamp(rng),
    }


def _make_series_request(rng, run):
    return {
        "request_id": run["run_id"],
        "code": rng.choice([*CODES, None, "999999", *[HOT_SYMBOL[1]] * 6]),
        "startenddate": _make_date_range_text(rng, run),
        "headername": rng.choice([*NAMES, None]),
        "requested_at": _random_timestamp(rng),
    }
