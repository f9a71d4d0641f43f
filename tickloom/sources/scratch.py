"""Scratch storage that lets intermediate results survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the cluster's shared checkpoint folder. It is deleted when the application exits."""
    return _shared_folder(spark).new_temporary(f"tickloom-{label}")


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Like `create_scratch_folder`, but the folder is deleted when the `with` block exits."""
    return _shared_folder(spark).temporary(f"tickloom-{label}")


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def materialize(df: DataFrame, label: str, work_folder: str | None = None) -> DataFrame:
    """Write `df` to Parquet under `work_folder` or a new scratch folder, and read it back to avoid recomputation.

    Unlike a cache, the Parquet copy survives executor loss and allows column pruning for each reader.
    """
    path = f"{work_folder or create_scratch_folder(df.sparkSession, label)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> Folder:
    shared_path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_path:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_path = f"file:{tempfile.gettempdir()}"
    return Folder(spark, shared_path)
