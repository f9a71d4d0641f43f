"""Prune a large table to the tickers and date ranges affected by a small batch of bars."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import broadcast_if_small
from tickloom.sources.scratch import materialize


def earliest_affected_dates(df: DataFrame) -> DataFrame:
    """Return the earliest date in `df` for each ticker, as `since`."""
    return df.groupBy("ticker").agg(F.min("date").alias("since"))


@dataclass(frozen=True)
class Reach:
    """The scope of an incremental update: `tickers`, each with a start date `since`, or null for full history."""

    tickers: DataFrame
    count: int
    # The earliest `since` in epoch days, or None if there is no lower bound.
    first_day: int | None

    @classmethod
    def of(cls, tickers: DataFrame, work_folder: str | None = None) -> "Reach":
        """Materialize `tickers`, in `work_folder` if given, and compute their count and earliest start date."""
        materialized_df = materialize(tickers, "reach", work_folder)
        first_day_expr = "IF(count(since) = count(*), unix_date(min(since)), NULL)"
        return cls(
            materialized_df,
            *materialized_df.selectExpr("count(*)", first_day_expr).first(),
        )

    def join(self, df: DataFrame, lookback_days: int = 0) -> DataFrame:
        """Join the in-scope rows of `df` to `tickers`. Other rows are filtered at the scan to avoid shuffling them."""
        if self.first_day is not None:
            df = df.filter(
                f"date >= date_from_unix_date({self.first_day - lookback_days})"
            )
        joined_df = df.join(broadcast_if_small(self.tickers, self.count), "ticker")
        return joined_df.filter(
            f"since IS NULL OR date >= date_sub(since, {lookback_days})"
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the in-scope rows, keeping only its original columns."""
        return self.join(df).select(*df.columns)
