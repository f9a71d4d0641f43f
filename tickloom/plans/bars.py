"""Queries that build, read, repair and audit bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.load import compact_bars
from tickloom.operators import actions, bars, quality, trades
from tickloom.sources.inputs import read_input
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.table import Table

# Default ticker for `ticker_history`.
BENCHMARK_FUND = "ZUMQ"


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unadjusted daily bars for every ticker in the trade feed."""
    return trades.daily_bars(read_input(spark, data_dir, "trades"))


def intraday_bars(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Build intraday bars (30 minutes by default) for every ticker in the trade feed."""
    return trades.intraday_bars(read_input(spark, data_dir, "trades"), minutes)


def adjusted_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars adjusted for subsequent splits and dividends, so prices are comparable over time."""
    return actions.adjust_prices(
        daily_bars(spark, data_dir), read_input(spark, data_dir, "corporate_actions")
    )


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored daily bars to weekly and monthly bars."""
    return bars.resample(read_input(spark, data_dir, "ohlcv"))


def ticker_history(
    spark: SparkSession, data_dir: str, ticker: str = BENCHMARK_FUND
) -> DataFrame:
    """Return one ticker's stored bars in date order."""
    return bars.ticker_history(read_input(spark, data_dir, "ohlcv"), ticker)


def compact_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bar table to one row per ticker and date, with details of the rows each one replaced."""
    table = Table(spark, create_scratch_folder(spark, "ohlcv"))
    compact_bars(read_input(spark, data_dir, "ohlcv"), table)
    return table.read().drop("loaded_at")


def ohlcv_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or non-positive closes, invalid price ranges, invalid volumes and late-arriving bars per ticker."""
    return quality.count_quality_violations(read_input(spark, data_dir, "ohlcv"))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive trading days with no close, which row-based windows would silently span."""
    return quality.find_session_gaps(
        *(
            read_input(spark, data_dir, name)
            for name in ("ohlcv", "symbols", "trading_days")
        )
    )
