"""Check that approximate queries stay within their stated error bounds, measured against exact results."""

import numpy as np
import pandas as pd
import pytest

from tests.support import data_folder, expected_result, run_sql
from tickloom.plans import feed, indicators


@pytest.fixture(params=["sample", "odd"])
def market(request, odd_market) -> str:
    return odd_market if request.param == "odd" else data_folder("sf0.1")


def is_approx_quantile(
    values: pd.Series, estimate: float, q: float, rank_error: float
) -> bool:
    tolerance = 1e-9 * abs(estimate)
    n_below = (values < estimate - tolerance).sum()
    n_at_or_below = (values <= estimate + tolerance).sum()
    return (
        n_below <= (q + rank_error) * len(values) + 1
        and n_at_or_below >= (q - rank_error) * len(values) - 1
    )


def valid_trades(folder: str) -> pd.DataFrame:
    trades_pdf = expected_result(folder, "valid_trades").to_pandas()
    freq_by_grain = {"day": "D", "month": "M", "year": "Y"}
    period_starts = {
        grain: trades_pdf.ts.dt.to_period(freq).dt.start_time.dt.date
        for grain, freq in freq_by_grain.items()
    }
    return trades_pdf.assign(**period_starts)


def test_approx_price_bands_are_within_rank_error(spark, market):
    prices = {
        key: group.to_numpy()
        for key, group in valid_trades(market).groupby(["ticker", "month"]).price
    }
    bands = feed.approx_trade_price_bands(spark, market).collect()
    assert len(bands) == len(prices)
    for ticker, month, n_trades, *estimates in bands:
        assert n_trades == len(prices[ticker, month])
        assert all(
            is_approx_quantile(prices[ticker, month], e, q, 0.01)
            for e, q in zip(estimates, (0.05, 0.5, 0.95))
        )


def test_approx_active_ticker_counts_are_within_tolerance(spark, market):
    ticker_days_pdf = valid_trades(market).drop_duplicates(["ticker", "day"])
    periods = feed.approx_active_tickers(spark, market).collect()
    assert (
        len(periods) == ticker_days_pdf.month.nunique() + ticker_days_pdf.year.nunique()
    )
    for grain, period_start, *estimates in periods:
        tickers = ticker_days_pdf.ticker[ticker_days_pdf[grain] == period_start]
        assert estimates == pytest.approx(
            [tickers.nunique(), len(tickers)], rel=0.05, abs=2
        )


def test_approx_busiest_tickers_match_exact_ranking(spark, market):
    exact_counts = run_sql(
        market,
        """SELECT ticker, count(*) AS n, coalesce(any_value(tracked), false) AS tracked
        FROM trades LEFT JOIN symbols USING (ticker) WHERE ticker IS NOT NULL
        GROUP BY 1 ORDER BY n DESC, ticker LIMIT 20""",
    )
    expected = [
        (rank, *row.values()) for rank, row in enumerate(exact_counts.to_pylist(), 1)
    ]
    assert (
        sorted(map(tuple, feed.approx_busiest_tickers(spark, market).collect()))
        == expected
    )


def test_approx_latest_ema_is_within_tolerance(any_spark, market):
    exact_pdf = (
        expected_result(market, "exact_latest_ema")
        .to_pandas()
        .set_index("ticker")
        .sort_index()
    )
    approx_pdf = (
        indicators.approx_latest_ema(any_spark, market)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    assert approx_pdf.last_date.equals(exact_pdf.last_date)
    for column in ("ema_10", "ema_20", "ema_50"):
        assert np.all(
            abs(approx_pdf[column] - exact_pdf[column])
            <= 1e-4 * exact_pdf.largest_close
        )
