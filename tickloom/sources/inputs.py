"""Readers for the input tables, stored as `<name>.parquet` in a single folder."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.rows import tracked_tickers
from tickloom.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_tracked_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the jobs' ticker universe: the tickers marked as tracked in the `symbols` table."""
    return tracked_tickers(read_input(spark, folder, "symbols"))
