from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import create_bars_df, data_folder, day, values
from tickloom.functions.smoothing import (
    initial_ema_state,
    compute_ema,
    compute_single_ema,
)
from tickloom.operators.bars import bar_series
from tickloom.operators.dataset import training_rows_from_bars
from tickloom.operators.features import feature_table, with_features
from tickloom.operators.indicators import IndicatorConfig, with_indicators
from tickloom.sources.inputs import read_input

SPANS = (10, 20, 50)
PRICE_LISTS = st.lists(st.floats(-1e4, 1e4) | st.just(nan), min_size=1, max_size=60)


def pandas_indicators(closes: list, config: IndicatorConfig) -> pd.DataFrame:
    prices = pd.Series(closes, dtype=float).replace([inf, -inf], nan)
    returns = (prices.ffill() / prices.ffill().shift() - 1).replace([inf, -inf], nan)
    columns = [prices.rolling(n).apply(np.mean, raw=True) for n in config.sma_windows]
    columns += [
        prices.ewm(alpha=2 / (n + 1), adjust=False).mean() for n in config.ema_spans
    ]
    columns += [returns]
    columns += [
        returns.rolling(n).apply(lambda r: r.std(ddof=1), raw=True)
        for n in config.volatility_windows
    ]
    return pd.concat(columns, axis=1, keys=config.names)


def test_linear_prices_match_closed_form_indicators(any_spark):
    rows = (
        with_features(create_bars_df(any_spark, {"A": range(1, 61)}))
        .orderBy("date")
        .collect()
    )
    for i, row in enumerate(rows, 1):
        for n in SPANS:
            assert row[f"sma_{n}"] == (
                pytest.approx(i - (n - 1) / 2) if i >= n else None
            )
            assert row[f"ema_{n}"] == pytest.approx(
                i - (n - 1) / 2 * (1 - ((n - 1) / (n + 1)) ** (i - 1))
            )
        assert row.daily_return == (pytest.approx(1 / (i - 1)) if i > 1 else None)
    assert [rows[i].volatility_20 for i in (19, 20, 59)] == pytest.approx(
        [None, 0.223486337, 0.002488732]
    )


def test_constant_close_yields_exactly_constant_features(any_spark):
    features = feature_table(create_bars_df(any_spark, {"A": [0.1] * 200}))
    assert set(
        values(features, "ema_10", "ema_50", "daily_return", "volatility_20")
    ) == {(0.1, 0.1, 0.0, 0.0)}


def test_null_close_forward_fills_ema_and_decays_its_weight(spark):
    features = with_features(create_bars_df(spark, {"A": [10, None, 20, 10]}))
    assert values(features, "daily_return", order=["date"]) == [None, 0, 1, -0.5]
    assert values(features, "ema_10", order=["date"])[:3] == pytest.approx(
        [10, 10, 1250 / 103]
    )


def test_null_close_restarts_warm_up_period(any_spark):
    closes = [None if n == 60 else n for n in range(1, 121)]
    feature_dates = values(
        feature_table(create_bars_df(any_spark, {"A": closes})), "date"
    )
    assert feature_dates == [day(n) for n in (*range(50, 60), *range(110, 121))]


@pytest.mark.parametrize(
    "wanted", [IndicatorConfig(), IndicatorConfig((3, 7), (2, 200), (2, 70), "move")]
)
def test_indicators_match_pandas_on_dirty_data(any_spark, wanted):
    rng = np.random.default_rng(3)
    closes = {
        f"T{length}": rng.uniform(1, 100, length) for length in (1, 2, 30, 75, 900)
    }
    for series in closes.values():
        invalid_mask = rng.random(len(series)) < 0.01
        series[invalid_mask] = rng.choice([nan, inf, 0, -5], invalid_mask.sum())
    closes["T900"][:40] = closes["T900"][300:520] = nan
    bars = create_bars_df(
        any_spark, {ticker: series.tolist() for ticker, series in closes.items()}
    ).repartition(5, "date")

    actual = (
        with_indicators(bars, bar_series(bars), wanted=wanted)
        .orderBy("bar_id")
        .toPandas()
    )
    assert list(actual) == bars.columns + wanted.names
    expected = pd.concat(
        [pandas_indicators(series, wanted) for series in closes.values()]
    )
    np.testing.assert_allclose(actual[wanted.names], expected, rtol=1e-9)


@settings(deadline=None, database=None)
@given(st.lists(PRICE_LISTS, min_size=1, max_size=5))
def test_concatenated_series_have_independent_emas(series):
    offsets = np.cumsum([0, *map(len, series)])[:-1]
    actual = compute_ema(
        SPANS,
        np.concatenate(series),
        offsets,
        np.tile(initial_ema_state(SPANS)[:, None], len(series)),
    )
    expected = pd.concat(
        [pandas_indicators(prices, IndicatorConfig((), SPANS, ())) for prices in series]
    )
    np.testing.assert_allclose(actual.T, expected.iloc[:, :3], atol=1e-9)


def test_extreme_prices_do_not_affect_next_series():
    prices = np.array([1.7e308, -1.7e308] * 4 + [5.0] * 8)
    emas = compute_ema(
        SPANS, prices, np.array([0, 8]), np.tile(initial_ema_state(SPANS)[:, None], 2)
    )
    assert emas[0, 1] == pytest.approx(1.7e308 / 11 * 7)
    assert (emas[:, 8:] == 5).all()


@settings(deadline=None, database=None)
@given(PRICE_LISTS, PRICE_LISTS)
def test_ema_resumes_from_previous_state(history, new_prices):
    full_ema = compute_single_ema(
        SPANS, np.array(history + new_prices), initial_ema_state(SPANS)
    )
    trailing_nans = np.cumprod(np.isnan(history[::-1])).sum()
    resumed = compute_single_ema(
        SPANS,
        np.array(new_prices),
        np.array([trailing_nans, *full_ema[:, len(history) - 1]]),
    )
    np.testing.assert_allclose(resumed, full_ema[:, len(history) :], atol=1e-9)


@pytest.mark.parametrize("build", [feature_table, training_rows_from_bars])
def test_plan_uses_single_shuffle_predicate_pushdown_and_column_pruning(
    spark, capsys, build
):
    build(read_input(spark, data_folder("sf0.001"), "ohlcv"), ["ZUMQ"]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == plan.count(") Sort") == 1
    assert "EqualTo(ticker,ZUMQ)" in plan
    assert (
        "ReadSchema: struct<bar_id:bigint,ticker:string,date:date,close:double>" in plan
    )
