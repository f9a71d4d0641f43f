"""Tests that batch jobs are idempotent and can be rerun after an interruption."""

import datetime as dt

import pytest

from tests.support import (
    assert_same_rows,
    create_bars_df,
    make_bar_row,
    make_bar_rows,
    day,
    create_input_df,
    stopping_at_commit,
    values,
)
from tickloom.jobs.features import compute_features, refresh_features
from tickloom.jobs.fetch import fetch_raw_bars
from tickloom.operators.dataset import training_rows
from tickloom.operators.features import feature_table
from tickloom.sources.table import Table


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def delivery(tmp_path) -> str:
    folder = tmp_path / "clean"
    folder.mkdir()
    (folder / "A.clean.csv").write_text(
        "index,date,close\n0,2024-01-02,5\n1,2024-01-02,6\n2,never,7\n"
    )
    (folder / "B.clean.csv").write_text("close,date,index\n8,2024-01-01,0\n")
    return str(folder)


def test_fetch_overwrites_only_requested_ticker_files(spark, tmp_path):
    (tmp_path / "A.csv").write_text("stale")
    (tmp_path / "B.csv").write_text("kept")
    ts = dt.datetime(2024, 1, 1, 10)
    trades = create_input_df(
        spark,
        "trades",
        [(1, "A", ts, 2.5, 10, ts), (2, "A", ts, 3.0, 5, ts), (3, "B", ts, 1.0, 1, ts)],
    )
    actions = create_input_df(
        spark, "corporate_actions", [(1, "A", day(1), "split", 2.0, ts)]
    )
    fetch_raw_bars(trades, actions, ["A"], day(1), str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "A.csv": "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits\n2024-01-01,2.5,3.0,2.5,3.0,15,0.0,2.0\n",
        "B.csv": "kept",
    }


def test_compute_features_is_idempotent(spark, table):
    bars = create_bars_df(spark, {"A": range(1, 53), "B": range(1, 51)})
    written = [
        values(
            compute_features(bars, None, table)["rows_per_ticker"], "ticker", "n_rows"
        )
        for _ in range(2)
    ]
    assert table.read().count() == 4
    assert written == [[("A", 3), ("B", 1)], []]


def test_compute_features_appends_one_row_per_new_bar(spark, table):
    for length in (100, 101):
        bars = create_bars_df(spark, {"A": range(1, length + 1)})
        compute_features(bars, None, table)
    assert table.read().count() == 52
    assert values(training_rows(table.read(), bars), "target") == [1] * 51


def test_refresh_processes_remainder_of_partially_visible_load(spark, table):
    bars = create_bars_df(spark, {"A": range(1, 61), "B": range(1, 61)})
    refresh_features(bars.filter("ticker = 'A'"), None, table)
    refresh_features(bars, None, table)
    assert table.read().count() == 22


def test_refresh_matches_full_recompute_with_gaps_and_duplicate_dates(
    any_spark, tmp_path
):
    table = Table(any_spark, str(tmp_path))
    closes = [100 + n * 37 % 23 for n in range(400)]
    history = {
        "steady": closes,
        "gap": closes[:295] + [None] * 8 + closes[303:],
        "young": [None] * 230 + closes[230:],
    }
    initial_rows = make_bar_rows(
        {ticker: series[:300] for ticker, series in history.items()}
    )
    initial_rows.append(make_bar_row(2000, "steady", day(279), 7))
    new_rows = [
        make_bar_row(3000 + bar[0], *bar[1:4])
        for bar in make_bar_rows(history)
        if bar[2] > day(300)
    ]
    refresh_features(create_input_df(any_spark, "ohlcv", initial_rows), None, table)
    bars = create_input_df(
        any_spark,
        "ohlcv",
        [*initial_rows, *new_rows, make_bar_row(9000, "steady", day(280), 300)],
    )
    refresh_features(bars, None, table)
    assert_same_rows(table.read(), feature_table(bars))


def test_refresh_rewrites_only_rows_affected_by_new_bars(spark, table):
    initial_rows = make_bar_rows({"A": range(1, 121), "B": range(1, 61)})
    refresh_features(create_input_df(spark, "ohlcv", initial_rows), None, table)
    late_rows = [
        make_bar_row(900, "A", day(60), None, loaded_on=day(200)),
        make_bar_row(901, "A", day(121), 5, loaded_on=day(200)),
    ]
    bars = create_input_df(spark, "ohlcv", initial_rows + late_rows)

    with stopping_at_commit():
        refresh_features(bars, None, table)
    assert values(
        refresh_features(bars, None, table)["revised_tickers"], "ticker", "since"
    ) == [("A", day(60))]
    assert set(values(table.last_written(), "ticker")) == {"A"}
    assert refresh_features(bars, None, table)["revised_tickers"].count() == 0
    assert_same_rows(table.read(), feature_table(bars))
