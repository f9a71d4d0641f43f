"""Queries that replay stored tables through a streaming job in batches and return the job's final output."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.models.logistic import fit_logistic
from tickloom.models.suite import LOGISTIC, save_models
from tickloom.plans.datasets import training_set
from tickloom.session import with_shuffle_partitions
from tickloom.sources.inputs import read_input, read_tracked_tickers
from tickloom.sources.scratch import create_scratch_folder
from tickloom.streaming.feeds import DEFAULT_REPLAY_BATCHES, ReplayFeed, replay
from tickloom.streaming.job import StreamJob
from tickloom.streaming.online import OnlineTrainingStream
from tickloom.streaming.revisions import (
    FeatureStream,
    ModelMetricsStream,
    RawFileStream,
)
from tickloom.streaming.signals import LivePredictionStream, PriceAlertStream
from tickloom.streaming.trades import (
    DailyBarStream,
    FinalBarStream,
    TradeIndicatorStream,
)

# The live model is trained on labels before this date and scores bars on or after it.
GO_LIVE_DATE = dt.date(2025, 1, 1)

# Each batch is scored by a model trained only on earlier batches, so more batches give a finer-grained evaluation.
ONLINE_REPLAY_BATCHES = 4


def _run_replay[J: StreamJob](
    job: J,
    data_dir: str,
    *arrival_columns: str,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> J:
    """Replay the job's input tables, each ordered by the corresponding column in `arrival_columns`.

    `state_partitions` sets the number of state store partitions and defaults to the session's shuffle partitions.
    """
    spark = (
        with_shuffle_partitions(job.spark, state_partitions)
        if state_partitions
        else job.spark
    )
    tables = zip(job.inputs, arrival_columns, strict=True)
    replay(
        job,
        *(
            ReplayFeed(read_input(spark, data_dir, name), name, order_by, deliveries)
            for name, order_by in tables
        ),
    )
    return job


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into daily bars, updating them when late trades arrive."""
    job = DailyBarStream(spark, create_scratch_folder(spark, "stream"))
    return _run_replay(job, data_dir, "reported_at").result()


def stream_intraday_bars_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build finalized 30-minute bars from trades reported within 15 minutes."""
    job = _run_replay(
        FinalBarStream(spark, create_scratch_folder(spark, "stream")),
        data_dir,
        "reported_at",
    )
    job.finish()
    return job.result()


def stream_trade_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's moving averages and volatility as of its latest trade."""
    job = TradeIndicatorStream(spark, create_scratch_folder(spark, "stream"))
    return _run_replay(job, data_dir, "seq").result()


def stream_ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tracked tickers' raw files into a single bar table as they arrive."""
    job = RawFileStream(
        spark,
        create_scratch_folder(spark, "stream"),
        read_tracked_tickers(spark, data_dir),
    )
    return _run_replay(job, data_dir, "fetched_at").result()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the feature table incrementally as bars arrive, including late bars and corrections."""
    job = FeatureStream(
        spark,
        create_scratch_folder(spark, "stream"),
        read_tracked_tickers(spark, data_dir),
    )
    return _run_replay(job, data_dir, "bar_id").result()


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly metrics per model from the prediction and bar streams."""
    job = ModelMetricsStream(spark, create_scratch_folder(spark, "stream"))
    return _run_replay(job, data_dir, "prediction_id", "bar_id").result()


def stream_price_move_alerts(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Return alerts for incoming bars whose price move exceeds three times the ticker's recent volatility."""
    job = PriceAlertStream(spark, create_scratch_folder(spark, "stream"))
    return _run_replay(
        job, data_dir, "bar_id", state_partitions=state_partitions
    ).result()


def stream_live_predictions(
    spark: SparkSession,
    data_dir: str,
    go_live: dt.date = GO_LIVE_DATE,
    state_partitions: int | None = None,
) -> DataFrame:
    """Score incoming bars from `go_live` onward with a saved logistic regression."""
    model_folder = create_scratch_folder(spark, "models")
    train_df = training_set(spark, data_dir).filter(col("label_date") < go_live)
    save_models(spark, {LOGISTIC: fit_logistic(train_df)}, model_folder)
    tracked_tickers = read_tracked_tickers(spark, data_dir)
    job = LivePredictionStream(
        spark,
        create_scratch_folder(spark, "stream"),
        model_folder,
        tracked_tickers,
        go_live,
    )
    return _run_replay(
        job, data_dir, "bar_id", state_partitions=state_partitions
    ).result()


def stream_online_training(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = ONLINE_REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Train a classifier online and return its predictions, each made before its label was known."""
    job = OnlineTrainingStream(
        spark,
        create_scratch_folder(spark, "stream"),
        read_tracked_tickers(spark, data_dir),
    )
    return _run_replay(
        job,
        data_dir,
        "bar_id",
        deliveries=deliveries,
        state_partitions=state_partitions,
    ).result()
