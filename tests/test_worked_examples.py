"""Query tests on small synthetic datasets with hand-calculated expected results."""

import datetime as dt
import math

import pytest

from tests.odd_market import write_table
from tests.support import make_bar_row, make_bar_rows, day, values
from tickloom.plans.catalog import QUERIES

NAN = float("nan")
NOON = dt.datetime(2024, 1, 1, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return sorted rows with floats rounded, optionally selecting `columns`."""

    def run_query(name: str, columns: str = "", **tables: list[tuple]) -> list[tuple]:
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        result = QUERIES[name](spark, str(tmp_path))
        rows = values(result, *(columns.split() or result.columns))
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def symbols(*tickers: str, sector: str | None = None) -> list[tuple]:
    return [(ticker, None, "stock", "WEST", sector, None, True) for ticker in tickers]


def make_raw_file_rows(*bodies: str) -> list[tuple]:
    return [(file_id, "A.csv", NOON, body) for file_id, body in enumerate(bodies)]


def make_trade_row(
    seq: int, price: float, timestamp: dt.datetime = NOON, ticker: str = "A"
) -> tuple:
    return seq, ticker, timestamp, price, 1, timestamp


def calls(*records: tuple) -> list[tuple]:
    """Build prediction log rows from (model, ticker, day number, prediction, probability) tuples."""
    return [
        (row_id, model, ticker, day(n), *output, NOON)
        for row_id, (model, ticker, n, *output) in enumerate(records)
    ]


def test_weekly_bars_end_on_sunday_and_skip_missing_prices(run):
    bars = [
        make_bar_row(n, "A", day(n), close)
        for n, close in ((3, None), (4, 5), (6, 2), (7, NAN), (8, -1))
    ]
    assert run(
        "weekly_monthly_bars", ohlcv=[*bars, make_bar_row(9, "A", day(4), 7)]
    ) == [
        ("A", "month", day(1), 7, 7, -1, -1, 500, 5),
        ("A", "week", day(1), 7, 7, 2, 2, 400, 4),
        ("A", "week", day(8), -1, -1, -1, -1, 100, 1),
    ]


def test_quality_report_counts_multiple_issues_per_bar_and_allows_seven_day_delay(run):
    bars = [
        make_bar_row(1, "A", day(1), 0, loaded_on=day(8)),
        make_bar_row(2, "A", day(1), -math.inf, loaded_on=day(9)),
        (3, "A", day(2), 5, 4, 3, -1, None, NOON),
    ]
    assert run("ohlcv_quality_report", ohlcv=bars) == [
        ("A", 3, 2, day(1), day(2), 1, 2, 1, 1, 1)
    ]


def test_gap_detection_ignores_non_trading_days(run):
    bars = [
        make_bar_row(n, "A", day(n), close)
        for n, close in ((4, 1), (6, 1), (9, 1), (10, NAN))
    ]
    sessions = [("WEST", day(n)) for n in (3, 4, 5, 8, 9, 10, 11)]
    gaps = run(
        "missing_sessions", ohlcv=bars, symbols=symbols("A"), trading_days=sessions
    )
    assert gaps == [("A", day(5), day(8), 2), ("A", day(10), day(10), 1)]


def test_header_check_treats_padded_name_as_different_column(run):
    raw_files = make_raw_file_rows(
        "",
        " Date,Close\n1,2",
        "DATE,Close,X,x\r\n\r\n",
        "\ufeffDate,Open,High,Low,Close,Volume,Dividends",
    )
    assert run(
        "raw_header_check",
        "file_id status missing_columns extra_columns n_lines",
        raw_files=raw_files,
    ) == [
        (0, "empty", "date,open,high,low,close,volume", "", 0),
        (1, "no_date", "date,open,high,low,volume", "_date", 1),
        (2, "incomplete", "open,high,low,volume", "x,x", 0),
        (3, "ok", "", "", 0),
    ]


def test_integer_column_with_missing_value_is_inferred_as_double(run):
    assert run(
        "raw_column_types",
        raw_files=make_raw_file_rows('a,b,c,d,E f\n+1,1,inf,1,N/A\n" 2",NaN,1e3,12K'),
    ) == [
        (0, 1, "a", "bigint", 2, 0),
        (0, 2, "b", "double", 1, 1),
        (0, 3, "c", "double", 2, 0),
        (0, 4, "d", "string", 2, 0),
        (0, 5, "e_f", "empty", 0, 2),
    ]


def test_restated_bars_compares_parsed_values_of_latest_two_downloads(run):
    old = "Date,Close\n2024-01-01,1\n2024-01-02,2\n2024-01-03,3"
    new = "Close,Date\n2.0,2024-01-02 00:00:00+09:00\n3,2024-01-03\n,2024-01-03\n4,2024-01-04"
    downloads = make_raw_file_rows("Date\n2020-01-01", old, new)
    assert run(
        "restated_bars", "date difference old_close new_close", raw_files=downloads
    ) == [
        (day(1), "removed", 1, None),
        (day(3), "changed", 3, None),
        (day(4), "added", None, 4),
    ]


def test_trade_ema_orders_by_time_and_skips_duplicates_and_invalid_prices(run):
    trades = [
        make_trade_row(1, 35, NOON.replace(day=9)),
        make_trade_row(2, 11),
        make_trade_row(3, 22),
        make_trade_row(3, 22),
        make_trade_row(4, 0),
    ]
    assert run("trade_level_ema", "seq ema_10", trades=trades) == [
        (1, 17),
        (2, 11),
        (3, 13),
    ]


def test_rolling_features_require_full_window_and_constant_price_has_zero_volatility(
    run,
):
    trades = [make_trade_row(seq, 10 if seq < 22 else 20) for seq in range(1, 23)]
    rows = run(
        "trade_level_rolling_features",
        "seq sma_10 trade_return volatility_20",
        trades=trades,
    )
    assert [rows[seq - 1] for seq in (1, 9, 10, 20, 21, 22)] == [
        (1, None, None, None),
        (9, None, 0, None),
        (10, 10, 0, None),
        (20, 10, 0, None),
        (21, 10, 0, 0),
        (22, 11, 1, 0.223607),
    ]


def test_as_of_join_excludes_same_day_features(run):
    trades = [
        make_trade_row(n, 1, dt.datetime.combine(day(n), dt.time.min))
        for n in (50, 51, 300)
    ]
    tables = {
        "trades": trades,
        "ohlcv": make_bar_rows({"A": range(1, 52)}),
        "symbols": symbols("A"),
    }
    rows = run("features_as_of_trades", "seq feature_date sma_50", **tables)
    assert rows == [(50, None, None), (51, day(50), 25.5), (300, day(51), 26.5)]


def test_crossovers_use_strict_comparison_and_ignore_warm_up(run):
    crossovers = run(
        "moving_average_crossovers",
        ohlcv=make_bar_rows({"A": [10] * 50 + [15, 5], "B": range(1, 60)}),
    )
    assert crossovers == [
        ("A", day(51), "up", 15, 10.5, 10.1),
        ("A", day(52), "down", 5, 10, 10),
    ]


def test_top_movers_break_ties_by_code_point_and_skip_invalid_prices(run):
    bars = make_bar_rows(
        {"a": [2, 2, 3], "B": [4, 0, 6], "C": [8, 8, 2], "D": [1, 1, 1]}
    )
    assert run("daily_top_movers", ohlcv=bars) == [
        (day(3), "gainer", 1, "B", 6, 0.5),
        (day(3), "gainer", 2, "a", 3, 0.5),
        (day(3), "loser", 1, "C", 2, -0.75),
    ]


def test_median_of_even_count_averages_middle_two_values(run):
    # One return r among nineteen zeros has volatility |r| / sqrt(20). The middle two values of |r| are 0.1 and 0.3.
    bars = make_bar_rows(
        {
            ticker: [10] * 49 + [last_close]
            for ticker, last_close in zip("ABCD", (10, 11, 7, 19))
        }
    )
    assert run("market_breadth", ohlcv=bars, symbols=symbols(*"ABCD")) == [
        ("unknown", day(50), 4, 2, 1, 2, 0.044721)
    ]


def test_drawdown_recovers_at_previous_peak_and_reports_earliest_trough(run):
    drawdowns = run(
        "per_ticker_custom_drawdowns",
        ohlcv=make_bar_rows({"A": [10, 10, 5, 0, 5, 10, 9], "B": [1, 2]}),
    )
    assert drawdowns == [
        ("A", day(2), day(3), day(6), -0.5),
        ("A", day(6), day(7), None, -0.1),
    ]


def test_leakage_report_only_considers_training_dates_of_other_tickers(run):
    # Of the ten labelled rows, the training set has A's four (days 50 to 53) and B's first four (days 49 to 52).
    bars = [
        *make_bar_rows({"A": range(1, 55)}),
        *(make_bar_row(100 + n, "B", day(n), 1) for n in range(56)),
    ]
    report = run("split_leakage_report", ohlcv=bars, symbols=symbols("A", "B"))
    assert report == [("A", 4, 0, 0, 0, None), ("B", 4, 2, 1, 1, 0.5)]


def test_duplicate_date_fans_out_rows_in_downstream_stages(run):
    bars = [
        *make_bar_rows({"A": range(1, 50), "B": range(1, 52), "C": range(1, 51)}),
        make_bar_row(999, "C", day(50), 60),
    ]
    assert run("rows_per_stage", ohlcv=bars, symbols=symbols(*"ABCD")) == [
        ("A", 49, 0, 0, 0, 0, 0),
        ("B", 51, 2, 2, 1, 1, 1),
        ("C", 51, 2, 4, 3, 3, 2),
        ("D", 0, 0, 0, 0, 0, 0),
    ]


def test_stddev_is_null_for_single_row(run):
    rows = run(
        "feature_summary_by_subset",
        ohlcv=make_bar_rows({"A": range(1, 55)}),
        symbols=symbols("A"),
    )
    assert len(rows) == 16
    assert [row for row in rows if row[2] == "sma_10"] == [
        ("test", 1, "sma_10", 1, 48.5, None, 48.5, 48.5),
        ("train", 1, "sma_10", 3, 46.5, 1, 45.5, 47.5),
    ]


def test_outcomes_handle_superseded_retracted_and_unresolved_predictions(run):
    bars = [
        make_bar_row(n, "A", day(n), close)
        for n, close in ((1, 5), (2, 5), (9, 6), (10, 7))
    ]
    records = [
        (1, 0, 0.1),
        (1, 1, NAN),
        (2, 0, 1.5),
        (3, 1, 0.7),
        (9, 1, 0.7),
        (9, -1, 0.7),
        (10, 1, 1),
    ]
    predictions = calls(*(("m", "A", *record) for record in records))
    assert run(
        "prediction_outcomes",
        "date prediction probability next_date target",
        predictions=predictions,
        ohlcv=bars,
    ) == [
        (day(1), 1, None, day(2), 0),
        (day(2), 0, None, day(9), 1),
        (day(3), 1, 0.7, None, None),
        (day(10), 1, 1, None, None),
    ]


def test_confusion_matrix_has_all_four_cells_for_prediction_month(run):
    predictions = calls(("m", "A", 31, 0, 0.2))
    bars = make_bar_rows({"A": range(1, 33)})
    cells = run(
        "confusion_by_sector_month",
        predictions=predictions,
        ohlcv=bars,
        symbols=symbols("B", sector="Energy"),
    )
    assert cells == [
        ("m", "unknown", day(1), *cell)
        for cell in ((0, 0, 0), (0, 1, 0), (1, 0, 1), (1, 1, 0))
    ]


def test_rolling_accuracy_spans_prediction_days_and_weights_by_prediction_count(run):
    predictions = calls(
        *(("m", "A", 2 * n, 1, 0.9) for n in range(1, 22)), ("m", "B", 2, 1, 0.9)
    )
    rows = run(
        "rolling_model_accuracy",
        predictions=predictions,
        ohlcv=make_bar_rows({"A": range(1, 50), "B": [3, 2, 1]}),
    )
    assert [row[1:] for row in rows[:1] + rows[18:]] == [
        (day(2), 2, 1, None, None),
        (day(38), 1, 1, None, None),
        (day(40), 1, 1, 0.952381, 0.952381),
        (day(42), 1, 1, 1, 1),
    ]


def test_probability_equal_to_threshold_is_classified_as_negative(run):
    predictions = calls(
        ("m", "A", 1, 0, 0.55), ("m", "A", 2, 1, 0.6), ("m", "A", 3, 1, None)
    )
    rows = run(
        "threshold_sweep",
        predictions=predictions,
        ohlcv=make_bar_rows({"A": [1, 2, 1, 2]}),
    )
    assert len(rows) == 19
    assert rows[9:12] == [
        ("m", 50, 0, 1, 0, 1, 0.5, 0.5, 1),
        ("m", 55, 0, 1, 1, 0, 0, 0, 0),
        ("m", 60, 1, 0, 1, 0, 0.5, 0, 0),
    ]


def test_head_to_head_only_compares_dates_predicted_by_both_models(run):
    labels_by_model = {"a": [1, 1, 1, 0, 1], "B": [1, 0, 0, 0]}
    predictions = calls(
        *(
            (model, "A", n, label, 0.5)
            for model, labels in labels_by_model.items()
            for n, label in enumerate(labels, 1)
        )
    )
    assert run(
        "model_head_to_head",
        predictions=predictions,
        ohlcv=make_bar_rows({"A": range(1, 9)}),
    ) == [("B", "a", 4, 1, 0, 2, 1, -0.5)]


def test_growth_compounds_returns_and_is_flat_without_positive_predictions(run):
    predictions = calls(
        *(
            ("m", *record, 0.5)
            for record in (
                ("A", 1, 1),
                ("B", 1, 0),
                ("A", 2, 0),
                ("B", 2, 1),
                ("A", 3, 1),
            )
        )
    )
    assert run(
        "prediction_returns",
        predictions=predictions,
        ohlcv=make_bar_rows({"A": [10, 20, 40, 10], "B": [4, 2, 0]}),
    ) == [
        ("m", day(1), 2, 1, 0.25, 1, 2),
        ("m", day(2), 1, 0, 1, 0, 2),
        ("m", day(3), 1, 1, -0.75, -0.75, 0.5),
    ]
