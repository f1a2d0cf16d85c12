"""Simulate portfolios from picks to produce holdings, cash, trades and daily equity.

A *portfolio* is a run with one combination of ``timing_period`` and ``top_k``. Its calendar is split
into *epochs*: epoch 0 lasts until the first rebalance, and each rebalance starts a new one.

Buying whole shares makes each epoch's wealth depend on the previous epoch, so that step alone is a
sequential fold over a portfolio's epochs. It uses only the picks' entry and exit prices. A
portfolio whose value overflows a bigint on any day has no epochs and is excluded from all results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.exact import BASIS_POINTS
from marketframe.operators.panel import with_forward_filled_marks
from marketframe.operators.skew import series_join

PORTFOLIO_KEY = ["run_id", "timing_period", "top_k"]
BY_PORTFOLIO = f"PARTITION BY {', '.join(PORTFOLIO_KEY)}"


def repartition_by_portfolio(df: DataFrame) -> DataFrame:
    """Repartition by portfolio. A fixed count prevents AQE coalescing, as rows later explode into days."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *PORTFOLIO_KEY
    )


def attach_pick_prices(
    picks: DataFrame, panel: DataFrame, fill_delay: int = 0
) -> DataFrame:
    """Add each pick's entry ``price``, daily ``marks`` over its holding period and ``exit_price``.

    Trades fill ``fill_delay`` trading days after the signal and are dropped if that is past the end
    of the calendar. Buys require a close on the fill date, so ``price`` may be null; valuations and
    sales use the last known close. The final picks are never sold and have no ``exit_price``.
    """
    later_days_frame = (
        "ORDER BY day_idx DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    scheduled_picks = picks.selectExpr(
        *PORTFOLIO_KEY,
        "pos",
        "pick_rank",
        f"day_idx + {fill_delay} AS buy_idx",
        f"min(day_idx) OVER ({BY_PORTFOLIO} {later_days_frame}) + {fill_delay} AS sell_idx",
    )
    price_series = panel.select("run_id", "pos", "code", "closes").hint("merge")
    holding_periods = (
        scheduled_picks.join(price_series, ["run_id", "pos"])
        .filter("buy_idx < size(closes)")
        .selectExpr("*", "coalesce(sell_idx, size(closes)) - buy_idx AS n_days")
        .withColumn("closes", F.expr("slice(closes, buy_idx + 1, n_days + 1)"))
    )
    return with_forward_filled_marks(holding_periods).selectExpr(
        *PORTFOLIO_KEY,
        "buy_idx",
        "pick_rank",
        "pos",
        "code",
        "closes[0] AS price",
        "get(marks, n_days) AS exit_price",
        "slice(marks, 1, n_days) AS marks",
    )


def _sale_fee_sql(amount: str, fee_bps: int) -> str:
    """Return SQL for the fee on a sale of ``amount``, rounded down. The decimal rate avoids overflow."""
    return f"({amount} * {fee_bps}BD div {BASIS_POINTS})" if fee_bps else "0"


def _wealth_after_sale_sql(wealth: str, picks: str, fee_bps: int) -> str:
    """Return SQL for the value of ``wealth`` after buying and then selling ``picks``, net of fees."""
    budget = f"({wealth} div top_k)"
    unallocated_cash = f"{wealth} - {budget} * size({picks})"
    residual_cash = f"{budget} % pick.price"
    proceeds = f"try_multiply({budget} div pick.price, pick.exit_price)"
    slot_value = (
        f"try_add({residual_cash}, {proceeds} - {_sale_fee_sql(proceeds, fee_bps)})"
    )
    return f"aggregate({picks}, {unallocated_cash}, (total, pick) -> try_add(total, {slot_value}))"


def simulate_portfolios(
    portfolios: DataFrame, priced_picks: DataFrame, fee_bps: int = 0
) -> DataFrame:
    """Compute ``days``, ``wealth``, ``holdings``, ``cash`` and daily ``equities`` per portfolio and epoch.

    ``portfolios`` supplies ``initial_money`` and the calendar ``days``. Each pick is allocated
    ``wealth / top_k``, even when there are fewer than ``top_k`` picks. Any amount too small to buy a
    whole share stays in cash and is not reallocated to the next-ranked symbol.
    """
    # Both sides of the join use all the rebalance columns, so Spark reuses a single shuffle.
    rebalances = _group_picks_by_rebalance(portfolios, priced_picks)
    funded_epochs = (
        rebalances.join(
            _compound_wealth(rebalances, fee_bps).hint("merge"), PORTFOLIO_KEY
        )
        .selectExpr("*", "int(array_position(starts, buy_idx)) AS place")
        .selectExpr("*", "element_at(starts, place + 1) AS sell_idx")
        .selectExpr(
            *PORTFOLIO_KEY,
            "place - 1 AS epoch",
            "element_at(days, buy_idx + 1) AS bought_on",
            "try_element_at(days, sell_idx + 1) AS sold_on",
            "slice(days, buy_idx + 1, sell_idx - buy_idx) AS days",
            "coalesce(opening.initial_money, element_at(wealths, place)) AS wealth",
            "picks",
        )
    )
    no_overflow = (
        f"min(forall(equities, equity -> equity IS NOT NULL)) OVER ({BY_PORTFOLIO})"
    )
    return (
        _allocate_holdings(funded_epochs)
        .selectExpr("*", f"{no_overflow} AS fits")
        .filter("fits")
        .drop("fits")
    )


def _group_picks_by_rebalance(
    portfolios: DataFrame, priced_picks: DataFrame
) -> DataFrame:
    """Collect picks with an entry price into one row per rebalance. Later steps need no further shuffle."""
    # Model epoch 0 as a day-0 rebalance with no picks that carries the initial capital and the calendar.
    initial_epochs = portfolios.selectExpr(
        *PORTFOLIO_KEY, "0 AS buy_idx", "struct(initial_money, days) AS opening"
    )
    pick_struct = "struct(pick_rank, pos, code, price, exit_price, marks)"
    return (
        repartition_by_portfolio(
            priced_picks.unionByName(initial_epochs, allowMissingColumns=True)
        )
        .groupBy(*PORTFOLIO_KEY, "buy_idx")
        .agg(
            F.expr(
                f"sort_array(collect_list({pick_struct}) FILTER (WHERE price IS NOT NULL)) AS picks"
            ),
            F.expr("any_value(opening, true) AS opening"),
        )
    )


def _compound_wealth(rebalances: DataFrame, fee_bps: int) -> DataFrame:
    """Return each portfolio's ``days``, epoch ``starts`` (plus the end index) and compounded ``wealths``."""
    prices = "transform(picks, pick -> struct(pick.price, pick.exit_price))"
    next_wealth = _wealth_after_sale_sql("element_at(so_far, -1)", "picks", fee_bps)
    wealth_by_epoch = f"""aggregate(
        slice(epochs.prices, 1, size(epochs) - 1),
        array(opening.initial_money),
        (so_far, picks) -> concat(so_far, array({next_wealth})))"""
    return (
        rebalances.groupBy(*PORTFOLIO_KEY)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(buy_idx, {prices} AS prices))) AS epochs"
            ),
            F.expr("any_value(opening, true) AS opening"),
        )
        .selectExpr(
            *PORTFOLIO_KEY,
            "opening.days",
            "array_append(epochs.buy_idx, size(opening.days)) AS starts",
            f"{wealth_by_epoch} AS wealths",
        )
    )


def _allocate_holdings(funded_epochs: DataFrame) -> DataFrame:
    """Derive ``holdings``, ``cash`` and daily ``equities`` from each epoch's ``wealth`` and ``picks``."""
    shares = "(wealth div top_k div pick.price)"
    holding_struct = f"""struct(
        pick.pick_rank, pick.pos, pick.code, pick.price, pick.exit_price, pick.marks,
        {shares} AS shares)"""
    daily_equity = """aggregate(holdings, array_repeat(cash, size(days)), (totals, held) -> zip_with(
        totals, held.marks, (total, mark) -> try_add(total, try_multiply(held.shares, mark))))"""
    return funded_epochs.selectExpr(
        "* EXCEPT (picks)",
        f"transform(filter(picks, pick -> {shares} > 0), pick -> {holding_struct}) AS holdings",
        f"aggregate(picks, wealth, (rest, pick) -> rest - {shares} * pick.price) AS cash",
    ).selectExpr("*", f"{daily_equity} AS equities")


def compute_rebalance_cash(epochs: DataFrame) -> DataFrame:
    """Return the wealth after selling, amount reinvested and remaining cash for each rebalance."""
    return epochs.filter("epoch > 0").selectExpr(
        "run_id",
        "epoch",
        "bought_on AS trade_date",
        "wealth",
        "size(holdings) AS n_positions",
        "wealth - cash AS invested",
        "cash",
    )


def explode_holdings(epochs: DataFrame) -> DataFrame:
    """Return one row per holding; ``sold_on`` and ``exit_price`` are null for positions left open."""
    holdings = epochs.selectExpr(
        "* EXCEPT (holdings, wealth, cash, equities)", "inline_outer(holdings)"
    )
    return holdings.filter("shares IS NOT NULL")


def build_buy_orders(epochs: DataFrame) -> DataFrame:
    """Return one row per buy order, with its rebalance epoch and pick rank."""
    return explode_holdings(epochs).selectExpr(
        "run_id",
        "epoch",
        "bought_on AS trade_date",
        "pos",
        "code",
        "pick_rank",
        "price",
        "shares",
        "price * shares AS amount",
    )


def build_sell_orders(epochs: DataFrame) -> DataFrame:
    """Return one row per sell order, with its purchase date and realized gain before fees."""
    closed_positions = explode_holdings(epochs).filter("sold_on IS NOT NULL")
    return closed_positions.withColumn(
        "gain", F.expr("try_multiply(exit_price - price, shares)")
    ).selectExpr(
        "run_id",
        "epoch + 1 AS epoch",
        "sold_on AS trade_date",
        "pos",
        "code",
        "bought_on",
        "exit_price AS price",
        "shares",
        "try_multiply(exit_price, shares) AS amount",
        "gain",
    )


def trade_ledger(epochs: DataFrame) -> DataFrame:
    """Return all trades, numbered per portfolio by date, then sells in purchase order, then buys by rank."""
    legs = """array(
        struct('buy' AS side, bought_on AS trade_date, price AS fill_price),
        struct('sell' AS side, sold_on AS trade_date, exit_price AS fill_price))"""
    trade_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy(
        "trade_date", "epoch", "pick_rank"
    )
    return (
        explode_holdings(epochs)
        .selectExpr("*", f"inline({legs})")
        .filter("trade_date IS NOT NULL")
        .withColumn("seq", F.row_number().over(trade_window))
        .selectExpr(
            "run_id",
            "seq",
            "trade_date",
            "code",
            "side",
            "fill_price AS price",
            "shares",
            "try_multiply(fill_price, shares) AS amount",
        )
    )


def compute_daily_positions(epochs: DataFrame) -> DataFrame:
    """Return one row per holding and day held, marked to market at the last known close."""
    return (
        explode_holdings(epochs)
        .selectExpr("*", "inline(arrays_zip(days, marks)) AS (trade_date, mark)")
        .selectExpr(
            "run_id",
            "trade_date",
            "pos",
            "code",
            "bought_on",
            "shares",
            "mark",
            "try_multiply(shares, mark) AS market_value",
        )
    )


def equity_curve(epochs: DataFrame) -> DataFrame:
    """Return each portfolio's daily equity: cash plus the value of holdings after that day's trades."""
    return epochs.selectExpr(
        *PORTFOLIO_KEY,
        "cash",
        "size(holdings) AS n_positions",
        "array_join(holdings.code, ',') AS held_codes",
        "days",
        "equities",
    ).selectExpr(
        "* EXCEPT (days, equities)",
        "inline(arrays_zip(days, equities)) AS (trade_date, equity)",
    )


def compute_profit_by_symbol(epochs: DataFrame) -> DataFrame:
    """Compute each run's profit or loss per symbol bought, valuing open positions at their last mark."""

    def sum_notional_sql(price: str, condition: str) -> str:
        return f"try_sum(if({condition}, try_multiply(shares, {price}), 0))"

    return (
        explode_holdings(epochs)
        .groupBy(*PORTFOLIO_KEY, "code")
        .agg(
            F.expr("count(*) AS n_buys"),
            F.expr("count_if(exit_price > price) AS n_wins"),
            F.expr(f"{sum_notional_sql('price', 'true')} AS bought"),
            F.expr(f"{sum_notional_sql('exit_price', 'sold_on IS NOT NULL')} AS sold"),
            F.expr(
                f"{sum_notional_sql('element_at(marks, -1)', 'sold_on IS NULL')} AS open_value"
            ),
        )
        .selectExpr(
            "* EXCEPT (timing_period, top_k)",
            "try_add(sold - bought, open_value) AS profit",
        )
    )


def sum_sale_fees(epochs: DataFrame, fee_bps: int) -> DataFrame:
    """Sum each run's sale fees as ``total_cost``."""
    fee = _sale_fee_sql("try_multiply(held.shares, held.exit_price)", fee_bps)
    epoch_fees = f"aggregate(holdings, 0L, (total, held) -> try_add(total, {fee}))"
    total_cost = F.expr(f"try_sum({epoch_fees}) AS total_cost")
    return epochs.groupBy(*PORTFOLIO_KEY).agg(total_cost).select("run_id", "total_cost")


def compute_buy_and_hold_curve(panel: DataFrame) -> DataFrame:
    """Compute daily ``equity`` for an equal-weight buy-and-hold of the ``n_held`` members priced on day 0.

    Runs with no such member produce no rows.
    """
    priced_members = panel.filter("closes[0] IS NOT NULL")
    member_counts = priced_members.groupBy("run_id").agg(
        F.expr("int(count(*)) AS n_held")
    )
    gain = "try_sum(try_multiply(initial_money div n_held div price, mark - price))"
    return (
        with_forward_filled_marks(
            series_join(priced_members, member_counts, ["run_id"], ["pos"])
        )
        .selectExpr(
            "run_id", "initial_money", "n_held", "closes[0] AS price", "days", "marks"
        )
        .selectExpr("*", "inline(arrays_zip(days, marks)) AS (trade_date, mark)")
        .groupBy("run_id", "initial_money", "n_held", "trade_date")
        .agg(F.expr(f"try_add(initial_money, {gain}) AS equity"))
    )
