"""Append-only streams of alerts and predictions for incoming bars. Each signal is written exactly once."""

import datetime as dt
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickloom.functions.values import double
from tickloom.models.suite import LOGISTIC, load_models
from tickloom.operators.dataset import IS_COMPLETE
from tickloom.operators.rows import Universe, filter_to_universe
from tickloom.schemas import FEATURES
from tickloom.sources.folder import Folder
from tickloom.streaming.bar_state import accepted_bars
from tickloom.streaming.job import StreamJob

# Below this volatility a series is effectively flat, so any price change would trigger an alert.
MIN_VOLATILITY = 1e-6


class SignalStream(StreamJob):
    """Appends signals through Spark's file sink, whose metadata log guarantees exactly-once output."""

    inputs = ("ohlcv",)
    SCHEMA: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = f"{folder}/signals"
        Folder(spark, self.output).create()

    def sink(self, bars: DataFrame) -> DataStreamWriter:
        signals = self.signals(bars).select(*StructType.fromDDL(self.SCHEMA).names)
        return signals.writeStream.format("parquet").option("path", self.output)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.output)

    @abstractmethod
    def signals(self, bars: DataFrame) -> DataFrame: ...


class PriceAlertStream(SignalStream):
    """Alerts when a bar's absolute return exceeds `multiple` times the volatility of the previous 20 returns."""

    SCHEMA = "ticker STRING, date DATE, bar_id BIGINT, close DOUBLE, daily_return DOUBLE, prior_volatility DOUBLE"

    def __init__(self, spark: SparkSession, folder: str, multiple: float = 3.0):
        super().__init__(spark, folder)
        self.multiple = multiple

    def signals(self, bars: DataFrame) -> DataFrame:
        returns = accepted_bars(bars).withColumnRenamed(
            "prior_volatility_20", "prior_volatility"
        )
        exceeds_threshold = (
            f"abs(daily_return) > {double(self.multiple)} * prior_volatility"
        )
        return returns.filter(
            f"prior_volatility > {double(MIN_VOLATILITY)} AND {exceeds_threshold}"
        )


class LivePredictionStream(SignalStream):
    """Scores each bar dated `since` or later with a saved model. Earlier bars are only used for feature warm-up."""

    SCHEMA = (
        f"ticker STRING, date DATE, bar_id BIGINT, {', '.join(f'{name} DOUBLE' for name in FEATURES)}, "
        "probability DOUBLE, prediction INT"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_folder: str,
        universe: Universe = None,
        since: dt.date | None = None,
        model_name: str = LOGISTIC,
    ):
        super().__init__(spark, folder)
        self.model = load_models(spark, model_folder, only=model_name)[model_name]
        self.universe = universe
        self.since = since

    def signals(self, bars: DataFrame) -> DataFrame:
        complete_rows = filter_to_universe(accepted_bars(bars), self.universe).filter(
            IS_COMPLETE
        )
        return self.model.score(
            complete_rows.filter(col("date") >= self.since)
            if self.since
            else complete_rows
        )
