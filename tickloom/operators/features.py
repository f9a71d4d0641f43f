"""Build the feature table and select the latest feature row per ticker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from tickloom.functions.values import exprs
from tickloom.operators.bars import bar_series, select_closes
from tickloom.operators.ema import with_emas
from tickloom.operators.indicators import (
    DEFAULT_INDICATORS,
    with_indicators,
    with_rolling,
)
from tickloom.operators.rows import Universe, filter_and_plan_series
from tickloom.operators.series import with_row_number
from tickloom.schemas import FEATURES

FEATURE_TABLE_COLUMNS = ("bar_id", "ticker", "date", *FEATURES)

# The longest window determines the warm-up period, both at the start of a series and after a missing close.
IS_WARMED_UP = "sma_50 IS NOT NULL"


def with_features(bars: DataFrame, universe: Universe = None) -> DataFrame:
    """Add the eight features to every stored bar in the universe, including warm-up rows."""
    return with_indicators(*filter_and_plan_series(bars, universe, bar_series))


def feature_table(bars: DataFrame, universe: Universe = None) -> DataFrame:
    """Compute features from each ticker's full history and drop the warm-up rows."""
    return (
        with_features(select_closes(bars), universe)
        .filter(IS_WARMED_UP)
        .select(*FEATURE_TABLE_COLUMNS)
    )


def latest_features(features: DataFrame) -> DataFrame:
    """Return the latest feature row for each ticker."""
    row_struct = (
        f"struct({', '.join(name for name in features.columns if name != 'ticker')})"
    )
    latest = features.groupBy("ticker").agg(
        expr(f"max_by({row_struct}, struct(date, bar_id)) AS latest")
    )
    return latest.select("ticker", "latest.*")


def feature_snapshot(bars: DataFrame, universe: Universe = None) -> DataFrame:
    """Return each ticker's latest feature row with its close and staleness.

    `bars_behind` counts the ticker's later bars, and `days_behind` counts the days to the table's latest date.
    """
    closes, series = filter_and_plan_series(select_closes(bars), universe, bar_series)
    rolling = with_rolling(closes, series)
    numbered = with_emas(
        with_row_number(rolling, series, "position"),
        series,
        "close",
        DEFAULT_INDICATORS.ema_spans,
    )
    valid_position = f"IF({IS_WARMED_UP}, position, NULL)"
    latest_exprs = (
        f"max_by({name}, {valid_position}) AS {name}"
        for name in ("bar_id", "date", "close", *FEATURES)
    )
    bars_behind = f"max(position) - max({valid_position}) AS bars_behind"
    latest = numbered.groupBy("ticker").agg(*exprs(*latest_exprs, bars_behind))
    latest_date = bars.selectExpr("max(date)").scalar()
    return latest.filter(IS_WARMED_UP).withColumn(
        "days_behind", datediff(latest_date, "date")
    )
