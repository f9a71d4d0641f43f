"""Queries for technical indicators over bars and trades, and the market screens built on them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.features import publish_snapshot
from tickloom.operators import market
from tickloom.operators.bars import bar_series, select_closes
from tickloom.operators.ema import latest_emas
from tickloom.operators.features import feature_table, with_features
from tickloom.operators.indicators import (
    EMA_ONLY,
    RETURNS_ONLY,
    ROLLING_ONLY,
    SMA_ONLY,
    DEFAULT_INDICATORS,
    IndicatorConfig,
    with_indicators,
)
from tickloom.operators.trades import trade_indicators, with_prior_features
from tickloom.sources.inputs import read_input, read_tracked_tickers
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.table import Table

# Maximum error of an approximate EMA, as a fraction of the ticker's highest close.
EMA_TOLERANCE = 1e-4


def _bar_indicators(
    spark: SparkSession, data_dir: str, wanted: IndicatorConfig
) -> DataFrame:
    closes = select_closes(read_input(spark, data_dir, "ohlcv"))
    return with_indicators(closes, bar_series(closes), wanted=wanted).drop("close")


def simple_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-, 20- and 50-bar simple moving averages of the close for each bar."""
    return _bar_indicators(spark, data_dir, SMA_ONLY)


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs with spans 10, 20 and 50 for each bar, using the ticker's full history."""
    return _bar_indicators(spark, data_dir, EMA_ONLY)


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return and the rolling standard deviation of the last 20 returns."""
    return _bar_indicators(spark, data_dir, RETURNS_ONLY)


def bars_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored bar with all eight features for charting, including warm-up rows."""
    return with_features(read_input(spark, data_dir, "ohlcv").drop("loaded_at"))


def approx_latest_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's latest EMAs, using only enough closes to meet `EMA_TOLERANCE`."""
    bars = read_input(spark, data_dir, "ohlcv")
    return latest_emas(
        bars,
        "ticker",
        ("date", "bar_id"),
        "close",
        DEFAULT_INDICATORS.ema_spans,
        EMA_TOLERANCE,
    )


def trade_level_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs after each trade."""
    return trade_indicators(read_input(spark, data_dir, "trades"), EMA_ONLY).drop(
        "price"
    )


def trade_level_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, return and volatility after each trade."""
    config = replace(ROLLING_ONLY, return_name="trade_return")
    return trade_indicators(read_input(spark, data_dir, "trades"), config).drop("price")


def latest_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a snapshot of each tracked ticker's latest feature row and its age."""
    table = Table(spark, create_scratch_folder(spark, "snapshot"))
    publish_snapshot(
        read_input(spark, data_dir, "ohlcv"),
        read_tracked_tickers(spark, data_dir),
        table,
    )
    return table.read()


def features_as_of_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest daily features from before its trade date."""
    features = feature_table(
        read_input(spark, data_dir, "ohlcv"), read_tracked_tickers(spark, data_dir)
    )
    return with_prior_features(
        read_input(spark, data_dir, "trades"),
        features,
        ("sma_50", "ema_20", "volatility_20"),
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a ticker's 10-bar moving average crosses its 50-bar moving average."""
    return market.detect_crossovers(read_input(spark, data_dir, "ohlcv"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.top_movers(read_input(spark, data_dir, "ohlcv"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancers, decliners and median volatility per sector and day."""
    return market.sector_breadth(
        read_input(spark, data_dir, "ohlcv"), read_input(spark, data_dir, "symbols")
    )


def per_ticker_custom_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drawdowns and recoveries by applying a pandas function to each ticker."""
    return market.compute_drawdowns(read_input(spark, data_dir, "ohlcv"))
