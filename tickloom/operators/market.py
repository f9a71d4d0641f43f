"""Market screens and summaries over bars deduplicated by ticker and date."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickloom.functions.values import double, exprs
from tickloom.operators.bars import (
    DAILY_SERIES,
    apply_per_ticker,
    deduplicate_bars,
    positive_close_bars,
)
from tickloom.operators.features import IS_WARMED_UP
from tickloom.operators.indicators import IndicatorConfig, with_rolling
from tickloom.operators.rows import filter_to_universe, tracked_tickers, with_sector
from tickloom.operators.series import exact_medians, over
from tickloom.sources.scratch import materialize

# Tolerance for price comparisons, so that floating-point error in equal averages does not trigger a signal.
PRICE_TOLERANCE = 1e-6

DRAWDOWN_SCHEMA = "peak_date DATE, trough_date DATE, recovery_date DATE, depth DOUBLE"


def _is_above(price: str, level: str) -> str:
    return f"({price} - {level} > {double(PRICE_TOLERANCE)})"


def detect_crossovers(bars: DataFrame, fast: int = 10, slow: int = 50) -> DataFrame:
    """Return the days on which the `fast` SMA crosses above the `slow` SMA (`up`) or stops being above it (`down`)."""
    config = IndicatorConfig(
        sma_windows=(fast, slow), ema_spans=(), volatility_windows=(), return_name=None
    )
    is_above = _is_above(f"sma_{fast}", f"sma_{slow}")
    with_smas = with_rolling(deduplicate_bars(bars), DAILY_SERIES, wanted=config)
    flagged = with_smas.selectExpr(
        "*", f"{is_above} <> lag({is_above}) {DAILY_SERIES.over()} AS flipped"
    )
    return flagged.where("flipped").selectExpr(
        "ticker",
        "date",
        f"IF({is_above}, 'up', 'down') AS direction",
        "close",
        f"sma_{fast}",
        f"sma_{slow}",
    )


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Spark applies the `top_n` limit per partition before the shuffle."""
    returns = positive_close_bars(bars).selectExpr(
        "date",
        "ticker",
        "close",
        f"close / lag(close) {DAILY_SERIES.over()} - 1 AS daily_return",
    )
    movers = returns.where("daily_return <> 0").selectExpr(
        "*", "IF(daily_return > 0, 'gainer', 'loser') AS side"
    )
    rank_expr = f"row_number() {over(['date', 'side'], ['abs(daily_return) DESC', 'ticker'])} AS place"
    return movers.selectExpr(
        "date", "side", rank_expr, "ticker", "close", "daily_return"
    ).where(f"place <= {top_n}")


def sector_breadth(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count the tracked tickers that advance, decline or close above their 50-bar SMA, per sector and day."""
    tracked_bars = filter_to_universe(deduplicate_bars(bars), tracked_tickers(symbols))
    warmed_up = with_sector(
        with_rolling(tracked_bars, DAILY_SERIES).where(IS_WARMED_UP), symbols
    )
    sector_day = "concat_ws(' ', date, sector) AS sector_day"
    is_above = f"{_is_above('close', 'sma_50')} AS is_above"
    metrics = warmed_up.selectExpr(
        "sector", "date", sector_day, "daily_return", "volatility_20", is_above
    )
    metrics = materialize(metrics, "breadth")
    counts = metrics.groupBy("sector_day", "sector", "date").agg(
        *exprs(
            "count(*) AS n_tickers",
            "count_if(daily_return > 0) AS n_advancing",
            "count_if(daily_return < 0) AS n_declining",
            "count_if(is_above) AS n_above_sma_50",
        )
    )
    medians = exact_medians(metrics, "sector_day", "volatility_20", "median_volatility")
    return counts.join(medians, "sector_day", "left").drop("sector_day")


def compute_drawdowns(bars: DataFrame) -> DataFrame:
    """Return every drawdown with its depth and its peak, trough and recovery dates."""
    return apply_per_ticker(
        positive_close_bars(bars).select("ticker", "date", "close"),
        drawdown_episodes,
        DRAWDOWN_SCHEMA,
    )


def drawdown_episodes(bars: pd.DataFrame) -> pd.DataFrame:
    """Compute the drawdowns of one ticker. Also serves as an example function for `apply_per_ticker`."""
    closes = bars["close"].to_numpy()
    dates = np.append(bars["date"].to_numpy(), None)
    peaks = np.flatnonzero(closes >= np.maximum.accumulate(closes))
    ends = np.append(peaks[1:], len(closes))
    has_drawdown = ends - peaks > 1
    peaks, ends = peaks[has_drawdown], ends[has_drawdown]
    troughs = [peak + closes[peak:end].argmin() for peak, end in zip(peaks, ends)]
    return pd.DataFrame(
        {
            "peak_date": dates[peaks],
            "trough_date": dates[troughs],
            "recovery_date": dates[ends],
            "depth": closes[troughs] / closes[peaks] - 1,
        }
    )
