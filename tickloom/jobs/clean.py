"""Job 2: clean the files in the raw CSV zone and write them to the clean zone."""

from pyspark.sql import SparkSession

from tickloom.jobs.reports import Reports
from tickloom.operators import cleaning
from tickloom.operators.rows import Universe, filter_to_universe
from tickloom.sources.csv_zone import CLEAN_SUFFIX, RAW_SUFFIX, CsvZone
from tickloom.sources.scratch import materialize


def clean_raw_files(
    spark: SparkSession,
    universe: Universe,
    raw_folder: str,
    clean_folder: str,
    date_pattern: str | None = None,
    strict: bool = False,
) -> Reports:
    """Convert each `<ticker>.csv` to `<ticker>.clean.csv`, keeping rows with a valid date, sorted by date.

    A file without a date column, such as an empty file, is reported as rejected. Its clean file is overwritten
    with only a header, so that stale data from an earlier download is not loaded. With `strict`, such a file
    raises a `ValueError` before any output is written. Each file is parsed once, in a single task.
    """
    raw_df = filter_to_universe(CsvZone(spark, raw_folder, RAW_SUFFIX).read(), universe)
    cleaned_df = materialize(cleaning.clean_files(raw_df, date_pattern), "clean-files")
    rejected_files = cleaned_df.filter("column_names IS NOT NULL").select(
        "ticker", "column_names"
    )
    if strict and (first_rejected := rejected_files.orderBy("ticker").first()):
        raise ValueError(
            f"the file of {first_rejected.ticker} has no date column, only: {first_rejected.column_names}"
        )
    CsvZone(spark, clean_folder, CLEAN_SUFFIX).write(cleaned_df)
    return {
        "refused_files": rejected_files,
        "rejected_lines": cleaned_df.selectExpr("ticker", "inline(rejected)"),
        "rows_per_ticker": cleaned_df.select("ticker", "n_rows"),
    }
