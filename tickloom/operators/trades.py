"""Aggregate trades into OHLCV bars and compute trade-level features."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.values import exprs, is_finite_positive
from tickloom.operators.indicators import IndicatorConfig, with_indicators
from tickloom.operators.rows import (
    Universe,
    latest_per_key,
    filter_to_universe,
    filter_and_plan_series,
)
from tickloom.operators.series import Series, plan_series, with_last_known
from tickloom.session import get_shuffle_partitions
from tickloom.sources.scratch import materialize

IS_VALID = f"ticker IS NOT NULL AND ts IS NOT NULL AND {is_finite_positive('price')}"

# The feed can deliver a trade more than once. Rows with the same sequence number are duplicates.
TRADE_ORDER = ("ts", "seq")

BAR_AGGREGATES = (
    "min_by(price, struct(ts, seq)) AS open",
    "max(price) AS high",
    "min(price) AS low",
    "max_by(price, struct(ts, seq)) AS close",
    "sum(greatest(size, 0)) AS volume",
    "count(*) AS n_trades",
)

DAY_EXPR = "to_date(ts)"

# Period sizes are estimated by hash bucket. Use enough buckets that only a skewed period exceeds the per-task limit.
BUCKETS_PER_TASK = 8
MIN_BUCKETS = 1024


def valid_trades(trades: DataFrame) -> DataFrame:
    """Filter to trades with a ticker, a timestamp and a finite, positive price. Does not deduplicate."""
    return trades.filter(IS_VALID)


def filter_trailing_years(trades: DataFrame, as_of: dt.date, years: int) -> DataFrame:
    """Filter to trades dated from `years` years before `as_of` (exclusive) through `as_of` (inclusive)."""
    as_of_expr = f"DATE '{as_of.isoformat()}'"
    start = f"date_add(add_months({as_of_expr}, {-12 * years}), 1)"
    end = f"date_add({as_of_expr}, 1)"
    return trades.filter(
        f"ts >= CAST({start} AS TIMESTAMP_NTZ) AND ts < CAST({end} AS TIMESTAMP_NTZ)"
    )


def interval_start(minutes: int, timestamp_col: str = "ts") -> str:
    """Build SQL that floors `timestamp_col` to the start of its interval, aligned to midnight in market local time."""
    if not 0 < minutes <= 24 * 60:
        raise ValueError(
            f"an interval lasts from a minute to a day, not {minutes} minutes"
        )
    offset_minutes = f"(hour({timestamp_col}) * 60 + minute({timestamp_col})) DIV {minutes} * {minutes}"
    return f"CAST(to_date({timestamp_col}) AS TIMESTAMP_NTZ) + INTERVAL 1 MINUTE * ({offset_minutes})"


def summarize_periods(
    trades: DataFrame,
    period_expr: str,
    period_col: str,
    aggregates: Sequence[str],
    universe: Universe = None,
    by_period: bool = False,
) -> DataFrame:
    """Deduplicate valid trades and aggregate them by ticker and `period_expr`.

    A single shuffle and sort handles both deduplication and grouping, whereas `distinct` followed by
    `groupBy` would shuffle nearly every trade twice. Only tickers that are split into blocks need a
    second shuffle, to merge their partial aggregates.

    `by_period` partitions by period as well as ticker. This avoids the two extra scans needed to split a skewed
    ticker, unless a single period is too large. Leave it disabled if the next step partitions by ticker.
    """

    def aggregate_periods(df: DataFrame, series: Series) -> DataFrame:
        return (
            series.arrange(filter_to_universe(df, universe, series))
            .groupBy("ticker", period_col)
            .agg(*exprs(*aggregates))
        )

    def aggregate_unsplit(df: DataFrame, series: Series) -> DataFrame:
        if by_period:
            # Recompute the period after repartitioning to keep the column out of the shuffle.
            partition_args = [series.n_tasks] if series.n_tasks else []
            df = df.repartition(
                *partition_args, "ticker", expr(period_expr)
            ).withColumn(period_col, expr(period_expr))
            series = replace(series, keys=("ticker", period_col), order=("seq",))
        return aggregate_periods(df, series.without_cuts())

    df = (
        valid_trades(trades)
        .selectExpr("*", f"{period_expr} AS {period_col}")
        .drop("reported_at")
    )
    key, order = "ticker", (period_col, "seq")
    if by_period:
        # A bucket's row count is an upper bound on its largest period and avoids shuffling one row per period.
        n_buckets = max(
            MIN_BUCKETS, BUCKETS_PER_TASK * get_shuffle_partitions(trades.sparkSession)
        )
        df = filter_to_universe(df, universe).selectExpr(
            "*", f"pmod(xxhash64(ticker, {period_col}), {n_buckets}) AS _bucket"
        )
        key, order, universe = "_bucket", ("ticker", period_col, "seq"), None
    series = filter_and_plan_series(
        df, universe, partial(plan_series, key=key, order=order, copies=True)
    )[1]
    if not series.is_cut:
        return aggregate_unsplit(df, series)
    unsplit_result = aggregate_unsplit(df.filter(~series.is_long), series)
    return unsplit_result.unionByName(
        aggregate_periods(df.filter(series.is_long), series)
    )


def daily_bars(trades: DataFrame, universe: Universe = None) -> DataFrame:
    """Open, high, low, close, volume and number of trades per ticker and calendar date."""
    return summarize_periods(trades, DAY_EXPR, "date", BAR_AGGREGATES, universe)


def intraday_bars(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """Compute OHLCV bars and trade counts per ticker and intraday interval, identified by `bar_start`."""
    return summarize_periods(
        trades, interval_start(minutes), "bar_start", BAR_AGGREGATES, by_period=True
    )


def trade_indicators(trades: DataFrame, config: IndicatorConfig) -> DataFrame:
    """Compute indicators for each valid trade. A ticker's series does not reset between days."""
    df = valid_trades(trades).select("seq", "ticker", "ts", "price")
    return with_indicators(
        df, plan_series(df, "ticker", TRADE_ORDER, copies=True), "price", config
    )


def with_prior_features(
    trades: DataFrame, features: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """As-of join each valid trade to `columns` from its ticker's latest feature row before the trade date.

    Each feature row is inserted into the ticker's series at the midnight after its date, ahead of any trade with
    the same timestamp, and then forward-filled. No trade is compared with more than one feature row.
    """
    df = valid_trades(trades).select("seq", "ticker", "ts", "price")
    series = plan_series(df, "ticker", TRADE_ORDER, copies=True)
    daily_features = latest_per_key(
        features.select("ticker", "date", "bar_id", *columns),
        ("ticker", "date"),
        "bar_id",
    )
    feature_events = daily_features.selectExpr(
        "ticker",
        "CAST(date_add(date, 1) AS TIMESTAMP_NTZ) AS ts",
        f"struct(date AS feature_date, {', '.join(columns)}) AS released",
    )
    # Materialize the features because forward-filling across blocks reads them a second time.
    timeline = df.unionByName(
        materialize(feature_events, "released-features"), allowMissingColumns=True
    )
    forward_filled = with_last_known(timeline, series, "released", "known")
    return forward_filled.filter("seq IS NOT NULL").select(*df.columns, "known.*")
