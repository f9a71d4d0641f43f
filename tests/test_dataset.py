from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    create_bars_df,
    make_bar_row,
    make_bar_rows,
    day,
    create_input_df,
    values,
)
from tickloom.operators.dataset import join_bars, training_rows, training_rows_from_bars
from tickloom.operators.features import feature_table
from tickloom.operators.splits import (
    number_by_position,
    split_by_date,
    split_by_position,
    train_count,
)
from tickloom.schemas import FEATURES
from tickloom.sources.inputs import read_input
from tickloom.sources.scratch import materialize


def with_constant_features(bars_df):
    return bars_df.selectExpr(
        "bar_id", "ticker", "date", *(f"1D AS {name}" for name in FEATURES)
    )


@pytest.fixture
def three_tickers(any_spark):
    """Return labelled rows for tickers A, B and C on the same ten dates."""
    bars_df = create_bars_df(any_spark, {ticker: [1] * 10 for ticker in "CAB"})
    return bars_df.selectExpr(
        "bar_id AS feature_id", "bar_id", "ticker", "date", "date + 1 AS label_date"
    )


def test_labels_are_per_ticker_and_zero_for_unchanged_or_missing_closes(spark):
    bars_df = create_bars_df(
        spark, {"A": [10, 11, 11, 9, float("nan"), 12, 13], "B": [100, 50]}
    )
    labelled_df = training_rows(with_constant_features(bars_df), bars_df)
    assert values(labelled_df, "target", order=["bar_id"]) == [1, 0, 0, 0, 0, 1, 0]


def test_drops_rows_affected_by_warm_up_or_null_or_zero_closes(any_spark):
    closes = {f"{length} bars": range(1, length + 1) for length in (49, 50, 51)}
    closes["hole"] = [None if n == 60 else n for n in range(1, 121)]
    closes["zero"] = [0 if n == 60 else n for n in range(1, 101)]
    labelled_df = training_rows_from_bars(create_bars_df(any_spark, closes))
    assert values(labelled_df.groupBy("ticker").count(), "ticker", "count") == [
        ("51 bars", 1),
        ("hole", 20),
        ("zero", 30),
    ]
    assert (day(59), day(110), 1) in values(
        labelled_df.filter("ticker = 'hole'"), "date", "label_date", "target"
    )


def test_duplicate_dates_fan_out_in_join(spark):
    bars_df = create_input_df(
        spark, "ohlcv", [*make_bar_rows({"A": [1]}), make_bar_row(7, "A", day(1), 2)]
    )
    assert values(
        join_bars(with_constant_features(bars_df), bars_df), "feature_id", "bar_id"
    ) == [(0, 0), (0, 7), (7, 0), (7, 7)]


def test_skewed_join_key_is_spread_across_partitions(spark, cutting_spark):
    rows = [
        *make_bar_rows({"A": [1, 2, 3], "B": [1, 2]}),
        *(make_bar_row(10 + n, "A", day(2), n % 7) for n in range(199)),
    ]
    chunked_df, unchunked_df = (
        create_input_df(session, "ohlcv", rows) for session in (cutting_spark, spark)
    )
    joined = (
        join_bars(with_constant_features(chunked_df), chunked_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    assert len(joined) == 200**2 + 4
    assert max(Counter(joined["task"].to_pylist()).values()) < len(joined) / 3
    assert_same_rows(
        joined,
        join_bars(with_constant_features(unchunked_df), unchunked_df),
        ignore=["task"],
    )
    assert_same_rows(
        *(
            training_rows(with_constant_features(bars_df), bars_df)
            for bars_df in (chunked_df, unchunked_df)
        )
    )


def test_training_rows_from_bars_matches_join_based_result(any_spark, odd_market):
    bars_df = read_input(any_spark, odd_market, "ohlcv")
    features_df = materialize(feature_table(bars_df), "features")
    assert_same_rows(
        training_rows_from_bars(bars_df), training_rows(features_df, bars_df)
    )


@pytest.mark.parametrize("split", [split_by_position, number_by_position])
def test_positional_split_puts_only_last_ticker_in_test_set(three_tickers, split):
    assert values(split(three_tickers).test, "ticker", "date") == [
        ("C", day(n)) for n in range(5, 11)
    ]


def test_chronological_split_purges_labels_past_cutoff(three_tickers):
    subsets = values(
        split_by_date(three_tickers).rows.filter("ticker = 'B'"),
        "subset",
        order=["date"],
    )
    assert subsets == ["train"] * 7 + ["purged", "test", "test"]


@pytest.mark.parametrize("split", [split_by_position, split_by_date])
def test_train_ratio_of_zero_or_one_puts_all_rows_in_one_subset(three_tickers, split):
    assert (
        split(three_tickers, 1).train.count(),
        split(three_tickers, 0).test.count(),
    ) == (30, 30)


def test_train_count_rounds_down_without_floating_point_error():
    assert (train_count(7, 0.8), train_count(100, 0.29)) == (5, 29)
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_count(10, 80)
