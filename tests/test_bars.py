import datetime as dt

import pandas as pd
import pytest

from tests.support import create_bars_df, day, create_input_df, values
from tickloom.operators import trades
from tickloom.operators.actions import adjust_prices
from tickloom.operators.bars import apply_per_ticker, ticker_history
from tickloom.sources.table import Table

NOON = dt.datetime(2024, 1, 1, 12)


def create_trades_df(spark, timestamps: list[str]):
    rows = [
        (seq, "A", dt.datetime.fromisoformat(ts), 1.0, 1, NOON)
        for seq, ts in enumerate(timestamps)
    ]
    return create_input_df(spark, "trades", rows)


def test_intraday_intervals_reset_at_midnight(spark):
    trades_df = create_trades_df(
        spark, ["2024-03-10 02:05:59", "2024-03-10 02:06", "2024-03-11 00:06"]
    )
    bar_starts = values(trades.intraday_bars(trades_df, minutes=7), "bar_start")
    assert [f"{start:%d %H:%M}" for start in bar_starts] == [
        "10 01:59",
        "10 02:06",
        "11 00:00",
    ]
    with pytest.raises(ValueError, match="interval"):
        trades.intraday_bars(trades_df, minutes=0)


def test_trailing_window_excludes_start_date_and_includes_end_date(spark):
    trades_df = create_trades_df(
        spark,
        [
            "2019-02-28 23:59:59",
            "2019-03-01",
            "2024-02-29 23:59:59.999999",
            "2024-03-01",
        ],
    )
    assert values(
        trades.filter_trailing_years(trades_df, dt.date(2024, 2, 29), 5), "seq"
    ) == [1, 2]


def test_splits_and_dividends_adjust_only_earlier_bars(spark):
    actions = [
        (1, "A", day(2), "split", 4.0),
        (2, "A", day(2), "split", 2.0),
        (3, "A", day(3), "dividend", 5.0),
    ]
    actions_df = create_input_df(
        spark, "corporate_actions", [(*action, NOON) for action in actions]
    )
    adjusted_df = adjust_prices(create_bars_df(spark, {"A": [100, 50, 45]}), actions_df)
    assert values(adjusted_df, "close", order=["date"]) == pytest.approx([45, 45, 45])


def test_ticker_history_treats_ticker_as_case_sensitive_literal(spark):
    bars_df = create_bars_df(spark, {"A": [1], "A' OR '1'='1": [2, 3]})
    assert values(ticker_history(bars_df, "A' OR '1'='1"), "row_no", "close") == [
        (1, 2),
        (2, 3),
    ]
    assert ticker_history(bars_df, "a").count() == 0


def test_apply_per_ticker_passes_each_group_in_date_order(spark):
    def add_close_diff(bars_pdf: pd.DataFrame) -> pd.DataFrame:
        return bars_pdf.assign(step=bars_pdf["close"].diff()).iloc[1:]

    bars_df = create_bars_df(spark, {"A": [1, 2, 4], "B": [9], "C": [5, 1]}).orderBy(
        "date", ascending=False
    )
    result_df = apply_per_ticker(bars_df, add_close_diff, "date DATE, step DOUBLE")
    assert values(result_df, *result_df.columns) == [
        ("A", day(2), 1),
        ("A", day(3), 2),
        ("C", day(2), -4),
    ]
