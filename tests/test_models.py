"""Model tests: holdout accuracy, mathematical properties, and absence of look-ahead bias."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.models import (
    direction,
    recommendations,
    return_forecast,
    risk_classes,
    risk_parity,
)
from marketframe.queries import backtests_sql, models, models_sql, studies, studies_sql
from marketframe.session import materialize
from marketframe.sources.inputs import read_input
from tests.support import assert_same_table, get_data_dir, make_df, run_sql, values


def merged(result_df, data_dir: str, sql: str, join_keys: list[str]) -> pd.DataFrame:
    """Join the result to the SQL output, asserting a 1:1 key match. Overlapping SQL columns end in ``_sql``."""
    actual = result_df.toArrow().to_pandas()
    expected = run_sql(data_dir, sql).to_pandas()
    merged_pdf = actual.merge(
        expected, on=join_keys, suffixes=("", "_sql"), validate="one_to_one"
    )
    assert len(merged_pdf) == len(actual) == len(expected) > 0
    return merged_pdf


def make_bars_df(spark, closes: dict[str, list[int]]):
    start_date = date(2022, 1, 1)
    rows = [
        {
            "market": "kospi",
            "code": code,
            "trade_date": start_date + timedelta(n),
            "close_price": int(close),
        }
        for code, series in closes.items()
        for n, close in enumerate(series)
    ]
    return make_df(spark, "bars", rows)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


SAMPLE_KEY = ["market", "code", "month_start"]


def test_direction_labels(spark, data_dir):
    result_df = models.direction_classifier(spark, data_dir)
    pdf = merged(result_df, data_dir, models_sql.DIRECTION_LABELS, SAMPLE_KEY)
    assert (pdf.label == pdf.label_sql).all()
    assert pdf.probability.between(0, 1, inclusive="neither").all()


def test_direction_model_is_comparable_to_momentum_baseline_on_holdout(spark):
    data_dir = get_data_dir("sf0.1")
    result_df = models.direction_classifier(spark, data_dir)
    pdf = merged(result_df, data_dir, models_sql.DIRECTION_LABELS, SAMPLE_KEY)
    likelihood = np.where(pdf.label == 1, pdf.probability, 1 - pdf.probability)
    assert -np.log(likelihood).mean() < np.log(2)
    baseline_auc = area_under_roc(pdf.signal_pct, pdf.label)
    assert area_under_roc(pdf.probability, pdf.label) >= baseline_auc - 0.02


def test_direction_probabilities_ignore_future_prices(spark):
    bars_df = read_input(spark, get_data_dir("sf0.01"), "bars")
    altered_df = bars_df.withColumn(
        "close_price", F.expr("if(trade_date >= '2023-02-01', 7, close_price)")
    )

    def predict_january(prices_df):
        scored_df = direction.predict_direction(prices_df, date(2023, 1, 1))
        rows = values(
            scored_df.where("month_start = '2023-01-01'"),
            "market",
            "code",
            "probability",
        )
        return [probability for *_, probability in rows]

    assert predict_january(altered_df) == pytest.approx(predict_january(bars_df))


def test_direction_probability_is_half_without_training_samples(spark):
    bars_df = make_bars_df(spark, {"A": range(100, 250)})
    scored_df = direction.predict_direction(bars_df, date(2020, 1, 1))
    assert set(values(scored_df, "probability")) == {(0.5,)}


def test_direction_probability_is_clipped_for_single_class_training_data(spark):
    scored_df = direction.predict_direction(
        make_bars_df(spark, {"A": range(100, 400)}), date(2022, 7, 1)
    )
    assert set(values(scored_df, "probability")) == {(direction.MIN_PROBABILITY,)}


def test_risk_clusters_are_compact_and_ordered(spark):
    data_dir = get_data_dir("sf0.1")
    result_df = models.symbol_risk_clusters(spark, data_dir)
    pdf = merged(result_df, data_dir, models_sql.RISK_FEATURES, ["market", "code"])
    features = pdf[risk_classes.FEATURES]
    np.testing.assert_allclose(
        features, pdf[[f"{name}_sql" for name in features]], atol=1e-9
    )

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.risk_class).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.mean_move_pct.is_monotonic_increasing
    nearest = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest + 1 == pdf.risk_class).mean() >= 0.98

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(pdf.risk_class) <= compute_inertia(
        pd.qcut(pdf.mean_move_pct, 4, labels=False)
    )


@pytest.mark.parametrize(
    ("swings", "classes"), [([], []), ([3, 3], [1, 1]), ([9, 1, 9, 4], [3, 1, 3, 2])]
)
def test_risk_class_count_is_capped_by_distinct_feature_vectors(spark, swings, classes):
    bars_df = make_bars_df(
        spark, {str(n): [100, 100 + swing] * 40 for n, swing in enumerate(swings)}
    )
    assert [
        row[1]
        for row in values(risk_classes.risk_classes(bars_df), "code", "risk_class")
    ] == classes


def test_risk_parity_weights_equalize_risk(spark, data_dir):
    result_df = models.risk_parity_weights(spark, data_dir)
    pdf = merged(result_df, data_dir, models_sql.PANEL_RETURNS, ["run_id", "code"])
    for _, run in pdf.groupby("run_id"):
        covariance = np.atleast_2d(np.cov(np.stack(run.returns)))
        shrunk_covariance = 0.9 * covariance + 0.1 * np.diag(covariance.diagonal())
        weights = run.weight.to_numpy()
        risk_contributions = weights * (shrunk_covariance @ weights)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-7
        )
        np.testing.assert_allclose(run.volatility**2, covariance.diagonal())
        assert (weights > 0).all() and weights.sum() == pytest.approx(1)


def make_runs_df(spark, *watchlists: list[str]):
    run = {"market": "kospi", "start_date": date.min, "end_date": date.max}
    run |= {"initial_money": 1, "top_k": 1, "timing_period": 1}
    return make_df(
        spark,
        "runs",
        [run | {"run_id": n, "codes": codes} for n, codes in enumerate(watchlists)],
    )


@pytest.mark.parametrize("market_swing", [0, 0.02])
def test_risk_parity_converges_for_thousands_of_codes(spark, market_swing):
    rng = np.random.default_rng(1)
    log_returns = rng.normal(0, market_swing, 40) + rng.normal(
        0, 0.02, (2500, 40)
    ) * rng.uniform(0.2, 2, (2500, 1))
    closes = (10_000 * np.exp(log_returns.cumsum(axis=1))).astype(int)
    codes = [f"{i:06d}" for i in range(len(closes))]
    result_df = risk_parity.risk_parity_weights(
        make_runs_df(spark, codes), make_bars_df(spark, dict(zip(codes, closes)))
    )
    weights = np.array([weight for _, weight in values(result_df, "code", "weight")])
    covariance = np.cov(closes[:, 1:] / closes[:, :-1] - 1)
    risk_contributions = weights * (
        0.9 * covariance @ weights + 0.1 * covariance.diagonal() * weights
    )
    np.testing.assert_allclose(
        risk_contributions, risk_contributions.mean(), rtol=2 * risk_parity.TOLERANCE
    )


def test_unconverged_run_does_not_affect_other_runs(spark):
    closes = dict(
        zip("ABC", np.random.default_rng(1).integers(100, 200, (3, 30)), strict=True)
    )
    result_df = risk_parity.risk_parity_weights(
        make_runs_df(spark, ["A"], list("ABC")), make_bars_df(spark, closes), 1
    )
    assert values(result_df, "run_id", "weight") == [(0, 1.0), *[(1, None)] * 3]


def split_train_holdout(data_dir: str) -> tuple[dict, dict]:
    known_symbols = {
        tuple(row.values())
        for row in run_sql(data_dir, "SELECT market, code FROM symbols").to_pylist()
    }
    train, holdout = {}, {}
    for run in run_sql(data_dir, "FROM runs").to_pylist():
        watchlist = dict.fromkeys(
            (run["market"], code) for code in run["codes"] if code
        )
        symbols = [symbol for symbol in watchlist if symbol in known_symbols]
        if len(symbols) >= 3:
            holdout[run["run_id"]] = symbols.pop()
        train[run["run_id"]] = symbols
    return train, holdout


def count_hits(spark, data_dir: str) -> tuple[int, int]:
    """Validate the recommendations and return hit counts for the model and a popularity baseline."""
    train, holdout = split_train_holdout(data_dir)
    popularity = Counter(symbol for symbols in train.values() for symbol in symbols)
    by_popularity = sorted(popularity, key=lambda symbol: (-popularity[symbol], symbol))
    recommendations_by_run = defaultdict(list)
    for row in (
        models.watchlist_recommendations(spark, data_dir).orderBy("place").collect()
    ):
        recommendations_by_run[row.run_id].append(row)
    assert recommendations_by_run.keys() <= holdout.keys()
    hits = baseline_hits = 0
    for run_id, (market, code) in holdout.items():
        rows = recommendations_by_run[run_id]
        candidates = [
            s[1] for s in by_popularity if s[0] == market and s not in train[run_id]
        ]
        assert [row.place for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.code for row in rows} & set(candidates)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(row.is_hidden == (row.code == code) for row in rows)
        hits += any(row.is_hidden for row in rows)
        baseline_hits += code in candidates[:5]
    return hits, baseline_hits


def test_recommendations_are_new_distinct_and_complete(spark, data_dir):
    assert count_hits(spark, data_dir)[0] > 0


def test_recommendations_outperform_popularity_baseline(spark):
    hits, baseline_hits = count_hits(spark, get_data_dir("sf0.1"))
    assert hits > 2 * baseline_hits


def test_recommendations_do_not_depend_on_holdout_codes(spark):
    symbols_df = make_df(
        spark, "symbols", [{"market": "kospi", "code": code} for code in "ABCDEFG"]
    )

    def recommend(*watchlists):
        rows = [
            {"run_id": n, "market": "kospi", "codes": list(c)}
            for n, c in enumerate(watchlists)
        ]
        result_df = recommendations.held_out_suggestions(
            make_df(spark, "runs", rows), symbols_df
        )
        return values(result_df.drop("is_hidden"))

    assert (
        recommend("ABC", "ACDE", "EF", "BDA")
        == recommend("ABG", "ACDB", "EF", "BDF")
        != []
    )


def test_cooccurring_code_is_recommended_regardless_of_watchlist_position(spark):
    watchlists = [
        ["A", *(f"{run_id}-{i}" for i in range(9)), "Z", "hidden"]
        for run_id in range(150)
    ]
    symbols_df = make_df(
        spark,
        "symbols",
        [{"market": "kospi", "code": c} for c in {"B"}.union(*watchlists)],
    )
    result_df = recommendations.held_out_suggestions(
        make_runs_df(spark, ["A", "B", "Z"], *watchlists), symbols_df
    )
    best, second, *_ = values(
        result_df.where("run_id = 0"), "place", "code", "score", "is_hidden"
    )
    assert best == (1, "Z", 150 / 151, True) and second == (2, "0-0", 1 / 151, False)


def test_forecast_model_is_fitted_once_first_label_is_available(spark):
    models_df = return_forecast.monthly_models(
        make_bars_df(spark, {"A": [0] * 10 + list(range(100, 122))})
    )
    assert values(models_df, "month_start", "n_samples") == [(date(2022, 2, 1), 1)]


def test_forecast_weights_match_ridge_fit_on_labels_known_before_month_start(spark):
    rng = np.random.default_rng(2)
    closes = (10_000 * np.exp(rng.normal(0, 0.03, (4, 200)).cumsum(axis=1))).astype(int)
    models_df = return_forecast.monthly_models(
        make_bars_df(spark, dict(zip("ABCD", closes, strict=True)))
    )
    model = models_df.where("month_start = '2022-07-01'").first()

    log_prices = pd.DataFrame(
        np.log(closes.T[: (date(2022, 7, 1) - date(2022, 1, 1)).days])
    )
    lag_windows = [*return_forecast.FEATURES.values(), (0, -return_forecast.HORIZON)]
    log_returns = [
        (log_prices.shift(end) - log_prices.shift(start)).fillna(0)
        for start, end in lag_windows
    ]
    columns = [
        returns[: -return_forecast.HORIZON].to_numpy().ravel()
        for returns in log_returns
    ]
    *features, labels = np.clip(
        columns, -return_forecast.MAX_MOVE, return_forecast.MAX_MOVE
    )
    features = np.array(features)
    penalty = return_forecast.RIDGE_PER_SAMPLE * len(labels) * np.eye(len(features))
    expected = np.linalg.solve(features @ features.T + penalty, features @ labels)
    assert model.n_samples == len(labels)
    assert [
        model[f"{name}_weight"] for name in return_forecast.FEATURES
    ] == pytest.approx(expected)


def test_forecasts_ignore_future_bars(spark):
    bars_df = read_input(spark, get_data_dir("sf0.001"), "bars")
    before_cutoff = "trade_date < '2022-06-15'"
    with_future = values(return_forecast.forecast_returns(bars_df).where(before_cutoff))
    without_future = values(
        return_forecast.forecast_returns(bars_df.where(before_cutoff))
    )
    assert [row[:3] for row in with_future] == [row[:3] for row in without_future] != []
    assert [row[3] for row in with_future] == pytest.approx(
        [row[3] for row in without_future]
    )


def test_learned_signal_backtest_uses_forecasts_and_reports_momentum_baseline(
    spark, data_dir
):
    result_df = materialize(studies.backtest_learned_signal(spark, data_dir))
    forecasts = return_forecast.forecast_returns(
        read_input(spark, data_dir, "bars")
    ).toArrow()
    expected = run_sql(data_dir, studies_sql.METRICS_BY_FORECAST, forecasts=forecasts)
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)

    pdf = merged(result_df, data_dir, backtests_sql.BACKTEST_SUMMARY, ["run_id"])
    assert pdf.momentum_final_money.equals(pdf.final_money_sql)
    assert (pdf.excess_money[pdf.n_model_rebalances == 0] == 0).all()
    assert (pdf.excess_money[pdf.n_model_rebalances > 0] != 0).any()
