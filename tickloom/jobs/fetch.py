"""Job 1: aggregate the trade feed into daily bars and write them to the raw CSV zone."""

import datetime as dt

from pyspark.sql import DataFrame

from tickloom.jobs.reports import Reports
from tickloom.operators.actions import with_actions
from tickloom.operators.cleaning import raw_files
from tickloom.operators.rows import Universe
from tickloom.operators.trades import daily_bars, filter_trailing_years
from tickloom.sources.csv_zone import RAW_SUFFIX, CsvZone
from tickloom.sources.scratch import materialize

HISTORY_YEARS = 5


def fetch_raw_bars(
    trades: DataFrame,
    actions: DataFrame,
    universe: Universe,
    as_of: dt.date,
    raw_folder: str,
    years: int = HISTORY_YEARS,
) -> Reports:
    """Write `<ticker>.csv` with unadjusted bars, dividends and splits for the trailing `years` up to `as_of`.

    The file of each ticker with at least one bar is replaced atomically. Other files are left unchanged.
    """
    bars = daily_bars(filter_trailing_years(trades, as_of, years), universe)
    files = materialize(
        raw_files(with_actions(bars, actions).repartition("ticker")), "raw-files"
    )
    CsvZone(trades.sparkSession, raw_folder, RAW_SUFFIX).write(files)
    return {"rows_per_ticker": files.select("ticker", "n_rows")}
