"""Moving averages, returns and volatility over any ordered price series."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.functions.values import finite_or_null
from tickloom.operators.ema import with_emas
from tickloom.operators.series import (
    PRECEDING_FRAME,
    Series,
    block_overlap_rows,
    trailing_frame,
)


@dataclass(frozen=True)
class IndicatorConfig:
    """Which indicators to compute. Windows and spans count rows, not calendar days."""

    sma_windows: tuple[int, ...] = (10, 20, 50)
    ema_spans: tuple[int, ...] = (10, 20, 50)
    volatility_windows: tuple[int, ...] = (20,)
    return_name: str | None = "daily_return"

    @property
    def names(self) -> list[str]:
        return [
            *(f"sma_{n}" for n in self.sma_windows),
            *(f"ema_{n}" for n in self.ema_spans),
            *([self.return_name] if self.return_name else []),
            *(f"volatility_{n}" for n in self.volatility_windows),
        ]

    @property
    def rows_needed(self) -> int:
        """Number of lookback rows required by the rolling indicators."""
        return max(
            *self.sma_windows, *self.volatility_windows, 1 if self.return_name else 0, 0
        )


DEFAULT_INDICATORS = IndicatorConfig()
SMA_ONLY = IndicatorConfig(ema_spans=(), volatility_windows=(), return_name=None)
EMA_ONLY = IndicatorConfig(sma_windows=(), volatility_windows=(), return_name=None)
RETURNS_ONLY = IndicatorConfig(sma_windows=(), ema_spans=())
ROLLING_ONLY = IndicatorConfig(ema_spans=())


def with_indicators(
    df: DataFrame,
    series: Series,
    price_col: str = "close",
    wanted: IndicatorConfig = DEFAULT_INDICATORS,
) -> DataFrame:
    """Add the `wanted` indicators to every row, in one shuffle and one sort.

    Null, NaN and infinite prices are treated as missing. See `with_rolling` and `with_emas` for how they are handled.
    """
    if wanted.rows_needed:
        result = with_rolling(df, series, price_col, wanted)
        result = with_emas(result, series.without_copies(), price_col, wanted.ema_spans)
    else:
        result = with_emas(df, series, price_col, wanted.ema_spans)
    return result.select(*(f"`{name}`" for name in df.columns), *wanted.names)


def with_rolling(
    df: DataFrame,
    series: Series,
    price_col: str = "close",
    wanted: IndicatorConfig = DEFAULT_INDICATORS,
) -> DataFrame:
    """Add the fixed-lookback indicators, using only built-in window functions.

    - `sma_<n>`: mean of the last n prices, null unless all are present.
    - the return: price divided by previous price, minus 1, with missing prices forward-filled.
      Null where the divisor is 0 or unknown.
    - `volatility_<n>`: sample standard deviation of the last n returns, null unless all are present.
    """
    prices = df.selectExpr(
        "*", f"{finite_or_null(price_col)} AS _price", "false AS _borrowed"
    )
    if series.is_cut:
        projected = prices.select(*series.keys, *series.order, "_price")
        overlap = block_overlap_rows(
            projected, series, "_price", wanted.rows_needed
        ).selectExpr("*", "true AS _borrowed")
        prices = series.with_block(prices).unionByName(
            overlap, allowMissingColumns=True
        )

    # Spark recomputes a sliding-frame sum for every row, so build all SMAs from lags of one short rolling sum.
    chunk_size = math.gcd(*wanted.sma_windows) or 1
    windowed = series.arrange(prices).selectExpr(
        "*",
        f"row_number() {series.over()} AS _position",
        f"last(_price, true) {series.over(PRECEDING_FRAME)} AS _previous",
        f"sum({_null_as_nan('_price')}) {series.over(trailing_frame(chunk_size))} AS _chunk",
    )
    columns = []
    for n in wanted.sma_windows:
        chunk_sums = [
            "_chunk",
            *(
                f"lag(_chunk, {offset}) {series.over()}"
                for offset in range(chunk_size, n, chunk_size)
            ),
        ]
        columns.append(
            f"IF(_position >= {n}, nanvl(({' + '.join(chunk_sums)}) / {n}, NULL), NULL) AS sma_{n}"
        )
    return_expr = "try_divide(coalesce(_price, _previous), _previous) - 1"
    if wanted.return_name:
        columns.append(f"{return_expr} AS {wanted.return_name}")
    for n in wanted.volatility_windows:
        columns.append(
            f"nanvl(stddev_samp({_null_as_nan(return_expr)}) {series.over(trailing_frame(n))}, NULL) AS volatility_{n}"
        )
    result = windowed.selectExpr("*", *columns).filter("NOT _borrowed")
    return result.drop("_price", "_borrowed", "_position", "_previous", "_chunk")


def _null_as_nan(value: str) -> str:
    """Replace null with NaN. Aggregates skip nulls, whereas NaN propagates to every window frame containing it."""
    return f"coalesce({value}, double('nan'))"
