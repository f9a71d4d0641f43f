"""Row selection helpers: filter to a ticker universe and deduplicate to the latest record per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickloom.functions.values import exprs
from tickloom.operators.series import Series

# The tickers a job processes: a list, a DataFrame with a `ticker` column, or None for all tickers.
type Universe = Sequence[str] | DataFrame | None

UNPLANNED_SERIES = Series(("ticker",), ())


def tracked_tickers(symbols: DataFrame) -> DataFrame:
    return symbols.filter("tracked").select("ticker")


def filter_to_universe(
    df: DataFrame, universe: Universe, series: Series = UNPLANNED_SERIES
) -> DataFrame:
    """Filter to the tickers in `universe`. Pass a planned `series` to keep skewed tickers spread across tasks.

    A DataFrame universe grows with the data, so Spark is left to choose the join strategy by size.
    """
    if universe is None:
        return df
    if isinstance(universe, DataFrame):
        return series.join(df, universe.select("ticker"), "left_semi")
    return df.filter(col("ticker").isin(list(universe)))


def filter_and_plan_series(
    df: DataFrame, universe: Universe, planner: Callable[[DataFrame], Series]
) -> tuple[DataFrame, Series]:
    """Return the rows in `universe` and their series plan.

    A ticker list is applied first, so it also filters the planning scan. A ticker DataFrame is joined after
    planning, so planning needs no join and the join can use the plan to handle skew.
    """
    if not isinstance(universe, DataFrame):
        df = filter_to_universe(df, universe)
        universe = None
    series = planner(df)
    return filter_to_universe(df, universe, series), series


def with_sector(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add each ticker's sector from `symbols`, defaulting to `unknown`."""
    return df.join(symbols.select("ticker", "sector"), "ticker", "left").fillna(
        {"sector": "unknown"}
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_expr: str, *aggregates: str
) -> DataFrame:
    """Return the row with the highest `version_expr` for each key, plus any additional `aggregates`.

    Using an aggregation lets Spark reduce hot keys map-side, before the shuffle.
    """
    latest_exprs = (
        f"max_by(`{name}`, {version_expr}) AS `{name}`"
        for name in df.columns
        if name not in key
    )
    return df.groupBy(*key).agg(*exprs(*latest_exprs, *aggregates))


def rows_per_ticker(df: DataFrame) -> DataFrame:
    return df.groupBy("ticker").agg(expr("count(*) AS n_rows"))
