"""Tests that streaming output is unaffected by micro-batch boundaries and mid-batch restarts."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from tests.odd_market import write_table
from tests.support import (
    make_bar_row,
    make_bar_rows,
    day,
    create_input_df,
    stopping_at_commit,
    values,
)
from tickloom.models.logistic import fit_logistic
from tickloom.operators.dataset import training_rows_from_bars
from tickloom.sources.table import Run
from tickloom.streaming.feeds import read_download_stream, read_parquet_stream
from tickloom.streaming.online import OnlineTrainingStream
from tickloom.streaming.revisions import (
    FeatureStream,
    ModelMetricsStream,
    RawFileStream,
)
from tickloom.streaming.signals import PriceAlertStream
from tickloom.streaming.trades import (
    DailyBarStream,
    FinalBarStream,
    TradeIndicatorStream,
)

# Per job: its reference SQL, each input's arrival order, and the table whose commit is interrupted in the second batch.
# Order-independent inputs arrive in pseudo-random order, with duplicate trades spread across batches.
RESTART_CASES = [
    (
        DailyBarStream,
        "stream_daily_bars",
        ["xxhash64(_metadata.row_index)"],
        "seen_trades",
    ),
    (FinalBarStream, "stream_intraday_bars_on_time", ["reported_at"], "waiting_trades"),
    (TradeIndicatorStream, "stream_trade_indicators", ["seq"], "live_indicators"),
    (RawFileStream, "stream_ingest_raw_files", ["-file_id"], "rejected_lines"),
    (FeatureStream, "stream_features", ["xxhash64(bar_id)"], "technical_features"),
    (
        ModelMetricsStream,
        "stream_model_metrics",
        ["xxhash64(prediction_id)", "xxhash64(bar_id)"],
        "metrics",
    ),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one list of rows to each of a job's input directories and runs the job."""

    def write_and_process(job, *batches: list[tuple]) -> None:
        for name, rows in zip(job.inputs, batches, strict=True):
            write_table(
                tmp_path / name,
                name,
                rows,
                file_name=str(len(list(tmp_path.glob(f"{name}/*")))),
            )
        job.drain(
            *(
                read_parquet_stream(spark, str(tmp_path / name), name)
                for name in job.inputs
            )
        )

    return write_and_process


def make_trade_row(
    seq: int, event_time: str, report_time: str, price: float = 1.0
) -> tuple:
    ts, reported_at = (
        dt.datetime.fromisoformat(f"2024-01-02 {time}")
        for time in (event_time, report_time)
    )
    return seq, "A", ts, price, 1, reported_at


def test_daily_bars_include_late_trades_and_skip_duplicate_and_invalid_rows(
    spark, tmp_path, deliver
):
    job = DailyBarStream(spark, str(tmp_path / "job"))
    trade = make_trade_row(1, "10:00", "10:00", price=5.0)
    late_trade = make_trade_row(2, "09:00", "11:00", price=3.0)
    deliver(job, [trade, trade, make_trade_row(None, "09:30", "09:30", price=4.0)])
    deliver(job, [])
    deliver(job, [trade, late_trade, (3, None, *trade[2:]), (4, "A", None, *trade[3:])])
    assert values(job.result(), "open", "close", "volume", "n_trades") == [(3, 5, 3, 3)]


def test_bar_is_emitted_after_allowed_lateness_expires(spark, tmp_path, deliver):
    job = FinalBarStream(spark, str(tmp_path / "job"))
    deliver(
        job,
        [
            make_trade_row(1, "10:00", "10:01"),
            make_trade_row(2, "23:00", "10:43"),
            make_trade_row(3, "10:01", "10:43"),
        ],
    )
    assert job.result().count() == 0
    deliver(
        job,
        [
            make_trade_row(4, "10:29", "10:44"),
            make_trade_row(5, "10:44", "10:45", price=0.0),
        ],
    )
    deliver(job, [make_trade_row(1, "10:00", "10:01")])
    assert values(job.result(), "n_trades") == [2]
    assert values(job.set_aside.read(), "seq", "reason") == [
        (1, "bar_already_final"),
        (3, "late"),
        (5, "invalid"),
    ]
    for _ in range(2):
        job.finish()
    assert values(job.result(), "n_trades", order=["bar_start"]) == [2, 1]


def test_empty_and_invalid_batches_keep_bars_open_until_watermark_passes(
    spark, tmp_path, deliver
):
    job = FinalBarStream(spark, str(tmp_path / "job"))
    deliver(job, [])
    deliver(
        job, [make_trade_row(1, "10:00", "10:01"), make_trade_row(1, "10:00", "10:01")]
    )
    deliver(job, [])
    assert job.result().count() == 0
    deliver(job, [(2, None, None, None, None, dt.datetime(2024, 1, 2, 10, 45))])
    assert values(job.result(), "ticker", "n_trades") == [("A", 1)]
    assert values(job.set_aside.read(), "seq", "reason") == [(2, "invalid")]


def test_redelivered_trade_does_not_change_indicators(spark, tmp_path, deliver):
    job = TradeIndicatorStream(spark, str(tmp_path / "job"))
    deliver(job, [make_trade_row(1, "10:00", "10:00", price=11.0)])
    deliver(
        job,
        [
            make_trade_row(1, "10:00", "10:00", price=11.0),
            make_trade_row(2, "09:00", "10:01", price=22.0),
        ],
    )
    assert values(job.result(), "n_trades", "last_price", "ema_10", "sma_50") == [
        (2, 22, pytest.approx(13), None)
    ]


@pytest.mark.parametrize("copies", [0, 300])
def test_indicators_skip_duplicate_and_invalid_rows_in_any_block(
    any_spark, tmp_path, copies
):
    prices = pd.Series(np.random.default_rng(3).uniform(10, 20, 400))
    trades = [
        make_trade_row(seq, "10:00", "10:00", price) for seq, price in enumerate(prices)
    ]
    invalid = [
        make_trade_row(None, "10:00", "10:00"),
        make_trade_row(400, "10:00", "10:00", None),
        (401, None, *trades[0][2:]),
    ]
    job = TradeIndicatorStream(any_spark, str(tmp_path))
    for batch_id, rows in enumerate(
        [
            trades[:215],
            [],
            trades[50:] + invalid + trades[390:391] * copies,
            trades[300:],
        ]
    ):
        job.process(
            job.prepare(create_input_df(any_spark, "trades", rows)),
            Run("stream", batch_id),
        )

    emas = [prices.ewm(span=span, adjust=False).mean().iloc[-1] for span in job.SPANS]
    expected = [
        400,
        399,
        prices.iloc[-1],
        prices.tail(50).mean(),
        *emas,
        prices.pct_change().tail(20).std(),
    ]
    assert [list(row) for row in job.result().drop("ticker").collect()] == [
        pytest.approx(expected, rel=1e-12)
    ]


def test_late_bar_and_retracted_prediction_update_metrics(spark, tmp_path, deliver):
    job = ModelMetricsStream(spark, str(tmp_path / "job"))
    scored_at = dt.datetime(2024, 1, 1)
    deliver(
        job,
        [(1, "m", "A", day(1), 1, 0.9, scored_at)],
        [make_bar_row(1, "A", day(1), 5), make_bar_row(2, "A", day(3), 6)],
    )
    assert values(job.result(), "tp", "fp") == [(1, 0)]
    deliver(job, [], [make_bar_row(3, "A", day(2), 4)])
    assert values(job.result(), "tp", "fp") == [(0, 1)]
    deliver(job, [(2, "m", "A", day(1), -1, None, scored_at)], [])
    assert job.result().count() == 0


def test_emitted_alerts_are_immutable(spark, tmp_path, deliver):
    job = PriceAlertStream(spark, str(tmp_path / "job"))
    bars = make_bar_rows({"A": [100 + n % 2 for n in range(21)] + [150]})
    deliver(job, bars[:15])
    deliver(job, bars[15:])
    deliver(job, [make_bar_row(99, "A", day(22), 100)])
    assert values(job.result(), "date", "daily_return") == [(day(22), 0.5)]


def test_online_training_approximates_batch_training(spark, tmp_path, deliver):
    rng = np.random.default_rng(2)
    bars = make_bar_rows(
        {ticker: (50 + rng.normal(0, 2, 400)).tolist() for ticker in "ABC"}
    )
    job = OnlineTrainingStream(spark, str(tmp_path / "job"))
    deliver(job, [bar for bar in bars if bar[2] <= day(200)])
    with stopping_at_commit(path_ending="model"):
        deliver(job, [bar for bar in bars if day(200) < bar[2] <= day(300)])
    deliver(job, [bar for bar in bars if bar[2] > day(300)])

    labelled = training_rows_from_bars(spark.read.parquet(str(tmp_path / "ohlcv")))
    online_scores = values(job.model().score(labelled), "probability", order=["bar_id"])
    batch_scores = values(
        fit_logistic(labelled).score(labelled), "probability", order=["bar_id"]
    )
    assert job.model().n_train == len(online_scores) == job.result().count() - 3
    assert np.abs(np.subtract(online_scores, batch_scores)).mean() < 0.01
    assert (
        job.result()
        .where("n_learned > 0")
        .selectExpr("avg(int(prediction = target))")
        .first()[0]
        > 0.6
    )


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    job = RawFileStream(spark, str(tmp_path / "job"))
    csv_contents = [
        "Date,Close\n2024-01-01,1\n2024-01-02,2\n",
        "Close,Date\n3,2024-01-02\n4,soon\n",
        "Close\n5\n",
    ]
    for index, csv_text in enumerate(csv_contents):
        csv_path = tmp_path / "inbox" / str(index) / "^A+B.csv"
        csv_path.parent.mkdir(parents=True)
        csv_path.write_text(csv_text)
        os.utime(csv_path, (1000 + index, 1000 + index))
        job.drain(read_download_stream(spark, str(tmp_path / "inbox")))
    assert values(job.result(), "ticker", "close") == [("^A+B", 1), ("^A+B", 3)]
    assert values(job.rejected_lines.read(), "reason") == ["bad_date", "no_date_column"]
    assert values(job.refused_files.read(), "column_names") == ["close"]
