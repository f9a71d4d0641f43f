"""Exponential moving averages (EMAs) over full histories, including series that span many tasks.

Sorted rows stream through Python one Arrow batch at a time, so no series is ever held in memory.

A contiguous segment of rows updates the EMA by a linear map. The blocks of a long series are reduced to such maps
in parallel, and a prefix scan over the maps gives each block its exact initial state (Blelloch, "Prefix Sums and
Their Applications", 1990).
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, desc, expr, product

from tickloom.functions.smoothing import (
    alpha,
    initial_ema_state,
    decay_factors,
    decay_factor_sql,
    compute_ema,
    compute_single_ema,
)
from tickloom.functions.values import exprs, finite_or_null
from tickloom.operators.series import (
    BLOCK_COLUMN,
    Series,
    over,
    plan_series,
    with_row_number,
)


def with_emas(
    df: DataFrame,
    series: Series,
    price_col: str,
    spans: Sequence[int],
    seed_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `ema_<span>` columns, seeded with each series' first price and forward-filled over missing prices.

    To resume from an earlier row that had a price, pass one column per span in `seed_cols`. Each must hold that
    row's EMA on every row of the series, or null for a series with no prior state.

    Spark cannot prune columns or preserve partitioning across this step, so select first and call it last.
    """
    if not spans:
        return df
    partition_cols = list(series.partition)
    sorted_df = _sort_within_blocks(df, series)
    schema = ", ".join(
        [sorted_df.schema.toDDL(), *(f"ema_{span} DOUBLE" for span in spans)]
    )
    input_cols, state_cols = sorted_df.columns, []
    if series.is_cut:
        block_states = _block_initial_states(df, series, price_col, spans, seed_cols)
        state_cols = block_states.columns[len(partition_cols) :]
        sorted_df = sorted_df.join(broadcast(block_states), partition_cols, "left")

    def append_emas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_key, previous_state = None, None
        for batch in batches:
            prices, starts = _to_price_array(batch[price_col]), _series_starts(
                batch.select(partition_cols)
            )
            states = np.tile(initial_ema_state(spans)[:, None], len(starts))
            if seed_cols:
                states[1:] = [
                    _to_price_array(batch[name].take(starts)) for name in seed_cols
                ]
            if state_cols:
                precomputed_states = np.array(
                    [np.asarray(batch[name].take(starts)) for name in state_cols]
                )
                states = np.where(
                    np.isnan(precomputed_states), states, precomputed_states
                )
            first_key, last_key = (
                batch.select(partition_cols).take([0, len(batch) - 1]).to_pylist()
            )
            if first_key == previous_key:
                states[:, 0] = previous_state

            emas = compute_ema(spans, prices, starts, states)
            previous_key = last_key
            previous_state = [
                _count_rows_since_price(prices[starts[-1] :], states[0, -1]),
                *emas[:, -1],
            ]
            result = batch.select(input_cols)
            for span, ema in zip(spans, emas):
                result = result.append_column(
                    f"ema_{span}", pa.array(ema, from_pandas=True)
                )
            yield result

    return sorted_df.sortWithinPartitions(*partition_cols, *series.order).mapInArrow(
        append_emas, schema
    )


def _sort_within_blocks(df: DataFrame, series: Series) -> DataFrame:
    """Co-locate and sort the rows of each block. Spark skips both steps after a window over the same series."""
    return series.arrange(df).sortWithinPartitions(*series.partition, *series.order)


def _to_price_array(column: pa.Array) -> np.ndarray:
    values = np.asarray(column, dtype=float)
    return np.where(np.isfinite(values), values, np.nan)


def _series_starts(keys: pa.RecordBatch) -> np.ndarray:
    key_changes = [np.asarray(pc.not_equal(column[1:], column[:-1])) for column in keys]
    return np.flatnonzero(np.concatenate([[True], np.any(key_changes, axis=0)]))


def _count_rows_since_price(prices: np.ndarray, initial_count: float) -> float:
    valid_idx = np.flatnonzero(~np.isnan(prices))
    return (
        len(prices) - 1 - valid_idx[-1]
        if len(valid_idx)
        else initial_count + len(prices)
    )


def _block_initial_states(
    df: DataFrame,
    series: Series,
    price_col: str,
    spans: Sequence[int],
    seed_cols: Sequence[str],
) -> DataFrame:
    """Compute the initial EMA state of each block of a long series from the preceding blocks."""
    partition_cols = list(series.partition)
    state_cols = ["_rows_since_price", *(f"_past_{span}" for span in spans)]

    def summarize_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Compute each segment's EMAs without prior state, and the decay that would apply to that state."""
        for batch_no, batch in enumerate(batches):
            starts = _series_starts(batch.select(partition_cols))
            summaries = [
                _summarize_block(spans, prices)
                for prices in np.split(_to_price_array(batch[price_col]), starts[1:])
            ]
            segments = (
                batch.drop_columns(price_col)
                .take(starts)
                .append_column("batch_no", [batch_no] * len(starts))
            )
            yield segments.append_column("summary", pa.array(summaries))

    def accumulate_states(segments: pd.DataFrame) -> pd.DataFrame:
        segments = segments.sort_values([BLOCK_COLUMN, "batch_no"])
        seed_state = (
            np.append(0, segments[list(seed_cols)].to_numpy(float)[0])
            if seed_cols
            else initial_ema_state(spans)
        )
        states = accumulate(
            segments["summary"], partial(_advance_state, spans), initial=seed_state
        )
        segments[state_cols] = list(states)[:-1]
        return segments.drop_duplicates(BLOCK_COLUMN)[partition_cols + state_cols]

    prices = _sort_within_blocks(series.long_rows(df), series).select(
        *partition_cols, *seed_cols, price_col
    )
    key_ddl = prices.select(*partition_cols).schema.toDDL()
    passthrough_ddl = prices.drop(price_col).schema.toDDL()
    segments = prices.mapInArrow(
        summarize_segments, f"{passthrough_ddl}, batch_no BIGINT, summary ARRAY<DOUBLE>"
    )
    schema = ", ".join([key_ddl, *(f"{name} DOUBLE" for name in state_cols)])
    return segments.groupBy(*series.keys).applyInPandas(accumulate_states, schema)


def _summarize_block(spans: Sequence[int], prices: np.ndarray) -> list[float]:
    """Return `[leading gap, first price, trailing gap, *emas, *decays]`, or `[row count]` if no price is present."""
    valid_idx = np.flatnonzero(~np.isnan(prices))
    if len(valid_idx) == 0:
        return [float(len(prices))]
    emas = compute_single_ema(spans, prices, initial_ema_state(spans))[:, -1]
    decays = decay_factors(spans, np.diff(valid_idx)).prod(axis=1)
    return np.concatenate(
        [
            [valid_idx[0], prices[valid_idx[0]], _count_rows_since_price(prices, 0)],
            emas,
            decays,
        ]
    ).tolist()


def _advance_state(
    spans: Sequence[int], past: np.ndarray, summary: np.ndarray
) -> np.ndarray:
    if len(summary) == 1:
        return np.concatenate([past[:1] + summary, past[1:]])
    (leading_gap, first_price, trailing_gap), emas, decays = np.split(
        summary, [3, 3 + len(spans)]
    )
    carryover = decay_factors(spans, past[0] + leading_gap + 1)[:, 0] * np.nan_to_num(
        past[1:] - first_price
    )
    return np.concatenate([[trailing_gap], emas + decays * carryover])


def required_lookback(span: int, tolerance: float) -> int:
    """Return how many recent prices are needed to estimate the EMA within `tolerance` times the largest price."""
    return (
        1 + math.ceil(math.log(tolerance / 2) / math.log(1 - alpha(span)))
        if span > 1
        else 1
    )


def latest_emas(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    price_col: str,
    spans: Sequence[int],
    tolerance: float,
) -> DataFrame:
    """Estimate each series' EMAs as of its last price (`last_<order[0]>`), using only recent prices.

    Each price scales the weight of all earlier history by `1 - alpha` or less, so the error is at most
    `tolerance` times the series' largest absolute price. The estimate is a weighted sum and needs no Python UDF.
    Spark limits each partition to the recent prices before the shuffle. Only those rows and the rows with a
    missing price, which count as gaps between them, are shuffled.
    """
    prices = df.selectExpr(key, *order, f"{finite_or_null(price_col)} AS {price_col}")
    gaps = prices.where(f"{price_col} IS NULL")
    series = plan_series(gaps, key, order)
    rank = expr(f"row_number() {over(series.keys, series.backwards)}")
    ranked = prices.where(f"{price_col} IS NOT NULL").withColumn("_rank", rank)
    recent = ranked.where(f"_rank <= {required_lookback(max(spans), tolerance)}").drop(
        "_rank"
    )
    numbered = with_row_number(recent.union(gaps), series, "_position").where(
        f"{price_col} IS NOT NULL"
    )
    time_col = order[0]
    newest_first = over(series.keys, ["_position DESC"])

    # The oldest price in the lookback seeds the EMA, so its decay factor is 0.
    with_steps = numbered.selectExpr(
        "*", f"_position - lead(_position) {newest_first} AS _steps"
    )
    decays = {
        span: f"coalesce({decay_factor_sql(span, '_steps')}, 0D)" for span in spans
    }
    newer_rows = (
        Window.partitionBy(*series.keys)
        .orderBy(desc("_position"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weighted = with_steps.withColumns(
        {
            f"_left_{span}": product(expr(decays[span])).over(newer_rows)
            for span in spans
        }
    )
    return weighted.groupBy(*series.keys).agg(
        *exprs(
            f"max({time_col}) AS last_{time_col}",
            *(
                f"sum((1 - {decays[n]}) * coalesce(_left_{n}, 1D) * {price_col}) AS ema_{n}"
                for n in spans
            ),
        )
    )
