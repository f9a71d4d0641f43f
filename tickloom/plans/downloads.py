"""Queries that audit the archive of vendor downloads."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import cleaning, downloads
from tickloom.operators.rows import filter_to_universe
from tickloom.sources.inputs import read_input, read_tracked_tickers
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.table import Table


def raw_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each download's header contains the columns required for cleaning."""
    return downloads.check_headers(
        downloads.select_downloads(read_input(spark, data_dir, "raw_files"))
    )


def raw_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each download's column types to detect schema drift."""
    return downloads.infer_column_types(
        downloads.select_downloads(read_input(spark, data_dir, "raw_files"))
    )


def raw_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of the lines rejected during cleaning, with their rejection reasons."""
    files = downloads.latest_downloads(read_input(spark, data_dir, "raw_files"))
    lines = cleaning.data_lines(
        filter_to_universe(files, read_tracked_tickers(spark, data_dir))
    )
    rejected = cleaning.rejects_of(cleaning.parsed_lines(lines))
    quarantine = Table(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.overwrite(
        rejected.select("file_id", "ticker", "index", "reason", "line")
    )
    return quarantine.read()


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that the vendor added, removed or changed between each ticker's two latest downloads."""
    return downloads.detect_restatements(read_input(spark, data_dir, "raw_files"))
