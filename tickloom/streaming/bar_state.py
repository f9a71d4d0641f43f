"""Incremental features for streaming bars, using a small per-ticker state in Spark's state store.

Duplicate and out-of-order bars are dropped, so emitted rows are never updated.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.functions.smoothing import compute_single_ema
from tickloom.functions.values import is_finite_positive
from tickloom.operators.indicators import DEFAULT_INDICATORS
from tickloom.schemas import FEATURES

SMA_WINDOWS = DEFAULT_INDICATORS.sma_windows
EMA_SPANS = DEFAULT_INDICATORS.ema_spans
VOLATILITY_WINDOWS = DEFAULT_INDICATORS.volatility_windows
CLOSE_BUFFER_SIZE = DEFAULT_INDICATORS.rows_needed

# Columns emitted for each bar, and as `prior_<name>` for the previous accepted bar.
BAR_NUMERIC_COLUMNS = ("day", "close", *FEATURES)
OUTPUT_NUMERIC_COLUMNS = [
    *BAR_NUMERIC_COLUMNS,
    *(f"prior_{name}" for name in BAR_NUMERIC_COLUMNS),
]

STATE_SCHEMA = "closes ARRAY<DOUBLE>, last_bar ARRAY<DOUBLE>"


def accepted_bars(bars: DataFrame) -> DataFrame:
    """Return accepted bars with their features, plus the previous accepted bar's date, close and features.

    Bars are processed in `bar_id` order. A bar is accepted if its close is finite and positive, and its date
    is later than that of every previously accepted bar for its ticker.
    """
    valid_df = bars.where(is_finite_positive("close")).selectExpr(
        "ticker", "bar_id", "unix_date(date) AS day", "close"
    )
    # Deduplicate each chunk before the shuffle to reduce skew from tickers with many duplicates.
    deduplicated_df = valid_df.mapInPandas(
        lambda chunks: map(_keep_first_bar_per_day, chunks), valid_df.schema
    )
    schema = ", ".join(
        [
            *(f"{name} DOUBLE" for name in OUTPUT_NUMERIC_COLUMNS),
            "ticker STRING",
            "bar_id BIGINT",
        ]
    )
    features_df = deduplicated_df.groupBy("ticker").applyInPandasWithState(
        _update_state, schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    output_df = features_df.selectExpr(
        "*",
        "date_from_unix_date(int(day)) AS date",
        "date_from_unix_date(int(prior_day)) AS prior_date",
    )
    return output_df.drop("day", "prior_day")


def _keep_first_bar_per_day(bars: pd.DataFrame) -> pd.DataFrame:
    """Deduplicate by ticker and day, keeping the lowest `bar_id`, since later duplicates are never accepted."""
    return bars.sort_values("bar_id").drop_duplicates(["ticker", "day"])


def _update_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    new_bars = reduce(
        lambda acc, chunk: _keep_first_bar_per_day(pd.concat([acc, chunk])), chunks
    )
    sort_order = new_bars["bar_id"].to_numpy().argsort()
    bar_ids, days, closes = (
        new_bars[name].to_numpy()[sort_order] for name in ("bar_id", "day", "close")
    )
    prior_closes, last_bar = (
        state.get if state.exists else ([], [np.nan] * len(BAR_NUMERIC_COLUMNS))
    )
    last_values = dict(zip(BAR_NUMERIC_COLUMNS, last_bar))

    max_prior_days = np.fmax.accumulate(
        np.concatenate([[-np.inf, last_values["day"]], days])
    )[1:-1]
    is_accepted = days > max_prior_days
    if not is_accepted.any():
        return
    closes = closes[is_accepted]
    prior_emas = [last_values[f"ema_{span}"] for span in EMA_SPANS]
    values = np.column_stack(
        [
            days[is_accepted],
            closes,
            *_compute_incremental_features(prior_closes, prior_emas, closes),
        ]
    )
    state.update(
        (
            np.concatenate([prior_closes, closes])[-CLOSE_BUFFER_SIZE:].tolist(),
            values[-1].tolist(),
        )
    )

    output_pdf = pd.DataFrame(
        np.hstack([values, np.vstack([last_bar, values[:-1]])]),
        columns=OUTPUT_NUMERIC_COLUMNS,
    )
    output_pdf["ticker"], output_pdf["bar_id"] = key[0], bar_ids[is_accepted]
    yield output_pdf


def _compute_incremental_features(
    prior_closes: list[float], prior_emas: list[float], closes: np.ndarray
) -> list[np.ndarray]:
    """Compute features for `closes`, continuing from `prior_closes` and `prior_emas`. Warm-up values are NaN."""
    history = np.concatenate(
        [np.full(CLOSE_BUFFER_SIZE - len(prior_closes), np.nan), prior_closes, closes]
    )
    returns = history[1:] / history[:-1] - 1
    new_rows = slice(-len(closes), None)
    return [
        *(sliding_window_view(history, n)[new_rows].mean(axis=1) for n in SMA_WINDOWS),
        *compute_single_ema(EMA_SPANS, closes, np.array([0, *prior_emas])),
        returns[new_rows],
        *(
            sliding_window_view(returns, n)[new_rows].std(axis=1, ddof=1)
            for n in VOLATILITY_WINDOWS
        ),
    ]
