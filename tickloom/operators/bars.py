"""Query, clean and resample the stored daily bars.

The bar table may contain any number of duplicates per ticker and date, so series over it must use `plan_series`.
After `deduplicate_bars` a ticker has at most one row per calendar day, so windows partitioned by ticker are safe.
"""

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickloom.functions.values import exprs, finite_or_null, is_finite_positive
from tickloom.operators.rows import latest_per_key
from tickloom.operators.series import Series, plan_series, with_row_number
from tickloom.schemas import BAR_KEY, BAR_VALUES, PRICES

# Series with one bar per ticker and date. Size is bounded by the number of calendar days, so no row count is needed.
DAILY_SERIES = Series(("ticker",), ("date",))


def bar_series(bars: DataFrame, most_rows: float = math.inf) -> Series:
    """Plan a per-ticker series ordered by date. Duplicate dates are kept in load order."""
    return plan_series(bars, "ticker", ("date", "bar_id"), most_rows=most_rows)


def select_closes(bars: DataFrame) -> DataFrame:
    """Select the columns needed to compute indicators and labels."""
    return bars.select("bar_id", *BAR_KEY, "close")


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if name in PRICES else name
            for name in bars.columns
        )
    )


def deduplicate_bars(bars: DataFrame, *aggregates: str) -> DataFrame:
    """Return the latest row for each ticker and date, with non-finite prices replaced by null."""
    return latest_per_key(with_finite_prices(bars), BAR_KEY, "bar_id", *aggregates)


def deduplicate_bars_with_stats(bars: DataFrame) -> DataFrame:
    """Deduplicate bars, adding each key's row count (`n_versions`) and whether its values differ (`conflicting`)."""
    conflict_exprs = (
        f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in BAR_VALUES
    )
    return deduplicate_bars(
        bars,
        "count(*) AS n_versions",
        f"({' OR '.join(conflict_exprs)}) IS TRUE AS conflicting",
    )


def positive_close_bars(bars: DataFrame) -> DataFrame:
    """Return deduplicated bars with a positive close, so that returns between them are defined."""
    return deduplicate_bars(bars).where(is_finite_positive("close"))


def ticker_history(bars: DataFrame, ticker: str) -> DataFrame:
    """Return one ticker's raw bars, numbered and sorted by date."""
    ticker_bars = bars.where(col("ticker") == ticker)
    numbered = with_row_number(ticker_bars, bar_series(ticker_bars), "row_no")
    return numbered.select("row_no", "date", *BAR_VALUES).orderBy("row_no")


def resample(bars: DataFrame, grains: Sequence[str] = ("week", "month")) -> DataFrame:
    """Aggregate bars by ticker, `grain` (week, month, quarter or year) and `period_start`. Weeks start on Monday."""
    stack_args = ", ".join(f"'{grain}', trunc(date, '{grain}')" for grain in grains)
    daily_bars = deduplicate_bars(bars).selectExpr(
        "*", f"stack({len(grains)}, {stack_args}) AS (grain, period_start)"
    )
    return daily_bars.groupBy("ticker", "grain", "period_start").agg(
        *exprs(
            "min_by(open, date) FILTER (WHERE open IS NOT NULL) AS open",
            "max(high) AS high",
            "min(low) AS low",
            "max_by(close, date) FILTER (WHERE close IS NOT NULL) AS close",
            "sum(greatest(volume, 0)) AS volume",
            "count(*) AS n_days",
        )
    )


def apply_per_ticker(
    daily_bars: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each ticker's bars in date order and prepend a `ticker` column to the result.

    Each ticker's bars are loaded into memory, so pass one row per ticker and date, as `deduplicate_bars` returns.
    """
    result_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    result_cols = result_schema.fieldNames()

    def apply_to_group(key: tuple, bars: pd.DataFrame) -> pd.DataFrame:
        result = func(bars.sort_values("date", ignore_index=True))
        return (
            result[result_cols].assign(ticker=key[0]) if len(result) else pd.DataFrame()
        )

    return daily_bars.groupBy("ticker").applyInPandas(
        apply_to_group, StructType([daily_bars.schema["ticker"], *result_schema])
    )
