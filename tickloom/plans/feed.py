"""Queries that profile the trade feed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import profiles
from tickloom.sources.inputs import read_input


def approx_trade_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier-resistant price bands (median and tail percentiles) per ticker and month."""
    return profiles.monthly_price_bands(read_input(spark, data_dir, "trades"))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active tickers and resulting daily bars per month and year."""
    return profiles.feed_coverage(read_input(spark, data_dir, "trades"))


def approx_busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tickers by feed row count and whether each is tracked."""
    return profiles.most_active_tickers(
        read_input(spark, data_dir, "trades"), read_input(spark, data_dir, "symbols")
    )
