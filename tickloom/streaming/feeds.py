"""File-based streaming sources, and utilities for replaying a stored table into a landing folder."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, percentile_approx

from tickloom.schemas import INPUT_SCHEMAS
from tickloom.session import run_concurrently
from tickloom.sources.csv_zone import RAW_SUFFIX, scanned_ticker
from tickloom.sources.folder import Folder
from tickloom.sources.scratch import create_scratch_folder
from tickloom.streaming.job import StreamJob

DEFAULT_REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    bytes_per_batch: str | None = None,
) -> DataFrame:
    """Stream the input table `table_name` from Parquet files arriving in `folder` or its subfolders."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    ).parquet(folder)


def read_download_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream vendor `<ticker>.csv` files from `folder` or its subfolders as `raw_files`-style rows.

    Spark reads each path only once, so put each delivery in a new subfolder. Modification time determines recency.
    """
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    reader = spark.readStream.format("binaryFile").schema(schema)
    files = reader.load(
        folder, recursiveFileLookup=True, pathGlobFilter=f"*{RAW_SUFFIX}"
    )
    return files.select(
        expr("unix_micros(modificationTime) AS file_id"),
        concat(scanned_ticker(RAW_SUFFIX), lit(RAW_SUFFIX)).alias("file_name"),
        expr("string(content) AS body"),
    )


class ReplayFeed:
    """Replays rows of the input table `table_name` as a stream, in `deliveries` batches of roughly equal size.

    Batches are ordered by `order_by`, a non-null column or expression, and may contain any number of files.
    Use a replay for backfills or to test a job on historical data.
    """

    def __init__(
        self,
        df: DataFrame,
        table_name: str,
        order_by: str,
        deliveries: int = DEFAULT_REPLAY_BATCHES,
    ):
        spark = df.sparkSession
        self.deliveries = deliveries
        self._folder = Folder(
            spark, create_scratch_folder(spark, f"replay-{table_name}")
        )
        self._folder.create("landed")
        self.stream = read_parquet_stream(
            spark, f"{self._folder.uri}/landed", table_name
        )

        order_col = expr(order_by)
        fractions = [i / deliveries for i in range(1, deliveries + 1)]
        quantiles = df.select(
            percentile_approx(order_col, fractions, 100).alias("ends")
        )
        # Collect the bounds as strings so that timestamps round-trip in any time zone.
        upper_bounds = (
            quantiles.selectExpr("CAST(ends AS ARRAY<STRING>)").first()[0]
            or [None] * deliveries
        )
        cumulative_filters = [
            lit(False),
            *(
                order_col <= lit(bound).cast(quantiles.schema[0].dataType.elementType)
                for bound in upper_bounds
            ),
        ]
        batches = (
            df.filter(current & ~previous)
            for previous, current in pairwise(cumulative_filters)
        )
        staging_path = f"{self._folder.uri}/waiting"
        run_concurrently(
            spark,
            *(
                partial(batch.write.parquet, f"{staging_path}/{i}")
                for i, batch in enumerate(batches)
            ),
        )

    def deliver(self, batch_index: int) -> None:
        """Move all files of a staged batch into the landing folder with a single rename."""
        if batch_index < self.deliveries:
            self._folder.move(f"waiting/{batch_index}", f"landed/{batch_index}")


def replay(job: StreamJob, *feeds: ReplayFeed) -> None:
    """Run the job over all batches of its feeds, restarting it from its checkpoint for each batch."""
    for batch_index in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(batch_index)
        job.drain(*(feed.stream for feed in feeds))
