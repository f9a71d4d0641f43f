"""Train/test splits for labelled rows.

Finding the split boundary takes multiple passes, so materialize the input first (see `sources.scratch.materialize`).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, struct, when

from tickloom.functions.values import exprs
from tickloom.operators.series import (
    BLOCK_COLUMN,
    plan_series,
    get_row_at,
    with_row_number,
)

TRAIN_RATIO = 0.8
POSITION_ORDER = ("ticker", "date", "feature_id", "bar_id")


@dataclass(frozen=True)
class Split:
    """Labelled rows with a `subset` column."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("subset = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("subset = 'test'")


def train_count(n_rows: int, ratio: float) -> int:
    """Return `floor(ratio * n_rows)` using exact arithmetic, so that 0.29 of 100 rows gives 29."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"the training ratio must lie between 0 and 1, not {ratio}")
    return math.floor(Fraction(str(ratio)) * n_rows)


def split_by_position(labelled: DataFrame, ratio: float = TRAIN_RATIO) -> Split:
    """Assign the first `ratio` of rows, ordered by ticker and date, to training. A date can appear in both subsets.

    Only the first test row is looked up. The split itself compares each row against it and needs no shuffle.
    """
    sort_keys = labelled.select(*POSITION_ORDER)
    series = plan_series(sort_keys, None, POSITION_ORDER)
    first_test_row = get_row_at(
        sort_keys, series, train_count(series.n_rows, ratio) + 1
    ).first()
    if first_test_row is None:
        return Split(labelled.selectExpr("*", "'train' AS subset"))
    boundary = struct(
        *(lit(first_test_row[name]).alias(name) for name in POSITION_ORDER)
    )
    is_train = struct(*POSITION_ORDER) < boundary
    return Split(
        labelled.withColumn("subset", when(is_train, "train").otherwise("test"))
    )


def number_by_position(labelled: DataFrame, ratio: float = TRAIN_RATIO) -> Split:
    """Split like `split_by_position` and add a global row number, `row_no`, which requires a shuffle."""
    series = plan_series(labelled, None, POSITION_ORDER)
    numbered = with_row_number(labelled, series, "row_no").drop(BLOCK_COLUMN)
    subset_expr = (
        f"IF(row_no <= {train_count(series.n_rows, ratio)}, 'train', 'test') AS subset"
    )
    return Split(numbered.selectExpr("*", subset_expr))


def split_by_date(labelled: DataFrame, ratio: float = TRAIN_RATIO) -> Split:
    """Split all tickers at one `cutoff` date. Earlier rows with a label date on or after it are marked `purged`."""
    # Safe to collect: at most one row per calendar day, regardless of input size.
    daily_counts = labelled.groupBy("date").count().toArrow().sort_by("date")
    running_counts = daily_counts["count"].to_numpy().cumsum()
    cutoff_index = running_counts.searchsorted(
        train_count(int(running_counts.max(initial=0)), ratio), side="right"
    )
    cutoff = (
        daily_counts["date"][cutoff_index].as_py()
        if cutoff_index < len(running_counts)
        else None
    )
    subset_expr = "CASE WHEN date >= cutoff THEN 'test' WHEN label_date >= cutoff THEN 'purged' ELSE 'train' END"
    return Split(
        labelled.withColumn("cutoff", lit(cutoff).cast("date")).selectExpr(
            "*", f"{subset_expr} AS subset"
        )
    )


SPLITTERS = {"positional": split_by_position, "chronological": split_by_date}


def leakage_by_ticker(split: Split) -> DataFrame:
    """Count each ticker's test rows on another ticker's training dates, and those up to the last training date."""
    # Another ticker has training rows on a date if and only if that date's min or max ticker differs from this one.
    # The aggregate has one row per calendar day, so it is safe to broadcast.
    train_dates = split.train.groupBy("date").agg(
        *exprs("min(ticker) AS least", "max(ticker) AS greatest")
    )
    joined = split.rows.select("ticker", "date", "subset").join(
        broadcast(train_dates), "date", "left"
    )
    joined = joined.withColumn(
        "last_train_date", split.train.selectExpr("max(date)").scalar()
    )
    counts = joined.groupBy("ticker").agg(
        *exprs(
            "count_if(subset = 'train') AS n_train",
            "count_if(subset = 'test') AS n_test",
            "count_if(subset = 'test' AND (least <> ticker OR greatest <> ticker)) AS n_same_date",
            "count_if(subset = 'test' AND date <= last_train_date) AS n_not_later",
        )
    )
    return counts.selectExpr("*", "try_divide(n_same_date, n_test) AS leaked_share")
