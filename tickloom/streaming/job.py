"""Base classes for streaming jobs. Each job stores its checkpoint and tables in one folder."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickloom.sources.table import Run, Table


class StreamJob(ABC):
    """Base class for streaming jobs. A new instance with the same `folder` resumes from the checkpoint."""

    # Input tables that the job reads as streams, in the order `writer` expects them.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Return the stream writer with its checkpoint location set, ready for a trigger and `start`."""
        return self.sink(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def drain(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.writer(*streams).trigger(availableNow=True).start().awaitTermination()

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    @abstractmethod
    def sink(self, *streams: DataFrame) -> DataStreamWriter: ...

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""


class TableStreamJob(StreamJob):
    """A streaming job that updates tables after each micro-batch.

    Spark may reprocess the last batch after a restart. Each write uses the batch's `Run` as an idempotency key.
    `process` must write a table only after writing every table derived from that table's previous contents.
    """

    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        df = self.prepare(*streams)
        return df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.process(batch_df, Run("stream", batch_id))
        )

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the single stream whose micro-batches are passed to `process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, run: Run) -> None: ...
