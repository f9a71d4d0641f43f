"""Exponential moving average (EMA), the only indicator that Spark window functions cannot express.

With `a = 2 / (span + 1)`, a price that comes `steps` rows after the previous one updates the average `y` to
`r * y + (1 - r) * price`, where `r = d / (d + a)` and `d = (1 - a) ** steps`. Without missing prices
`steps` is 1 and `r` is `1 - a`.

A series can be resumed from its *state* alone: the number of rows since its last price, followed by its
EMAs, which are NaN before the first price.
"""

from collections.abc import Sequence

import numpy as np

from tickloom.functions.values import double

# Scale prices down so extreme values cannot overflow and corrupt the next series. Dividing by a power of two is exact.
HEADROOM = 8


def alpha(span):
    """Return the smoothing factor, the weight of the latest price."""
    return 2 / (span + 1)


def decay_factors(spans: Sequence[int], steps) -> np.ndarray:
    """Return the weight `r` of the previous EMA in each update, one row per span."""
    a = alpha(np.asarray(spans))[:, None]
    d = (1 - a) ** steps
    return d / (d + a)


def decay_factor_sql(span: int, steps: str) -> str:
    """Build the SQL equivalent of `decay_factors` for one span."""
    a = alpha(span)
    d = f"pow({double(1 - a)}, {steps})"
    return f"IF({steps} = 1, {double(1 - a)}, {d} / ({d} + {double(a)}))"


def compute_ema(
    spans: Sequence[int], prices: np.ndarray, offsets: np.ndarray, states: np.ndarray
) -> np.ndarray:
    """Compute the EMAs at every position of the series concatenated in `prices`, one output row per span.

    NaN marks a missing price. Each series has a start index in `offsets` and an initial state column in `states`.

    The recurrence is vectorized with a doubling prefix scan (Hillis and Steele, 1986). The scan runs on
    the EMA's deviation from the price, so that a constant price yields exactly that constant.
    """
    series_ids = np.repeat(
        np.arange(len(offsets)), np.diff(offsets, append=len(prices))
    )
    rows_since_price = states[0]
    initial_emas = states[1:, series_ids]
    is_valid = ~np.isnan(prices)
    valid_idx = np.flatnonzero(is_valid)
    if len(valid_idx) == 0:
        return initial_emas

    scaled_prices = prices[valid_idx] / HEADROOM
    valid_series_ids = series_ids[valid_idx]
    is_first = np.diff(valid_series_ids, prepend=-1) != 0
    decay = decay_factors(
        spans,
        valid_idx
        - np.where(
            is_first,
            (offsets - rows_since_price - 1)[valid_series_ids],
            np.roll(valid_idx, 1),
        ),
    )
    deviation = np.nan_to_num(
        decay
        * (
            np.where(
                is_first,
                initial_emas[:, valid_idx] / HEADROOM,
                np.roll(scaled_prices, 1),
            )
            - scaled_prices
        )
    )
    decay[:, is_first] = 0
    stride = 1
    while decay[:, stride:].any():
        deviation[:, stride:] += decay[:, stride:] * deviation[:, :-stride]
        decay[:, stride:] *= decay[:, :-stride]
        stride *= 2

    ffill_idx = np.cumsum(is_valid) - 1
    has_price = (ffill_idx >= 0) & (valid_series_ids[ffill_idx] == series_ids)
    return np.where(
        has_price, HEADROOM * (scaled_prices + deviation)[:, ffill_idx], initial_emas
    )


def initial_ema_state(spans: Sequence[int]) -> np.ndarray:
    """Return the EMA state for a series with no history."""
    return np.array([0, *[np.nan] * len(spans)])


def compute_single_ema(
    spans: Sequence[int], prices: np.ndarray, state: np.ndarray
) -> np.ndarray:
    """Run `compute_ema` on a single series."""
    return compute_ema(spans, prices, np.array([0]), state[:, None])
