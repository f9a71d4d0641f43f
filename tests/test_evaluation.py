from itertools import product

import numpy as np
import pytest

from tests.support import day, values
from tickloom.operators import evaluation, profiles
from tickloom.session import create_small_dataframe

CALLS = "model STRING, ticker STRING, date DATE, target INT, prediction INT, probability DOUBLE"


def make_prediction_rows(
    model: str, tn: int = 0, fp: int = 0, fn: int = 0, tp: int = 0, ticker: str = "A"
) -> list[tuple]:
    pairs = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return [(model, ticker, day(n), *pair, None) for n, pair in enumerate(pairs)]


def test_metrics_for_known_confusion_matrices(spark):
    rows = (
        make_prediction_rows("usual", 4, 1, 2, 3)
        + make_prediction_rows("never", tn=3, fn=2)
        + make_prediction_rows("half", fp=31, tp=1)
    )
    models_df = create_small_dataframe(
        spark, [("usual",), ("never",), ("half",), ("silent",)], "model STRING"
    )
    metrics_df = evaluation.model_metrics(
        create_small_dataframe(spark, rows, CALLS), models_df
    )
    assert values(metrics_df, "model", "accuracy", "precision", "recall") == [
        ("half", 0.0312, 0.0312, 1),
        ("never", 0.6, 0, 0),
        ("silent", 0, 0, 0),
        ("usual", 0.7, 0.75, 0.6),
    ]


def test_auc_matches_brute_force_pairwise_comparison(any_spark):
    rng = np.random.default_rng(5)
    probabilities = rng.random(600).round(2)
    targets = rng.random(600) < probabilities
    rows = [
        ("m", "A", day(n), int(targets[n]), 0, float(probabilities[n]))
        for n in range(600)
    ]
    pairwise_diffs = probabilities[targets][:, None] - probabilities[~targets]
    auc = (
        evaluation.auc_and_brier_scores(create_small_dataframe(any_spark, rows, CALLS))
        .first()
        .auc
    )
    assert auc == pytest.approx((np.sign(pairwise_diffs).mean() + 1) / 2)


def test_bootstrap_interval_matches_exact_resampling_distribution(spark):
    ticker_counts = [(1, 9), (8, 2), (8, 2), (30, 25), (3, 0), (4, 7)]
    rows = [
        row
        for n, (n_correct, n_incorrect) in enumerate(ticker_counts)
        for row in make_prediction_rows("m", n_correct, n_incorrect, ticker=str(n))
    ]
    intervals_df = evaluation.accuracy_confidence_interval(
        create_small_dataframe(
            spark, rows + make_prediction_rows("single", 3, 1), CALLS
        )
    )
    multi_ticker_row, single_ticker_row = values(intervals_df, *intervals_df.columns)

    totals = np.array(list(product(ticker_counts, repeat=len(ticker_counts)))).sum(
        axis=1
    )
    q01, q05, q95, q99 = np.quantile(
        totals[:, 0] / totals.sum(axis=1), [0.01, 0.05, 0.95, 0.99]
    )
    assert multi_ticker_row[:4] == ("m", 6, 99, pytest.approx(54 / 99))
    assert q01 <= multi_ticker_row[4] <= q05 and q95 <= multi_ticker_row[5] <= q99
    assert single_ticker_row == ("single", 1, 4, 0.75, 0.75, 0.75)


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "id AS a", "-id AS b", "0.1D AS c", "id * 2 AS d"
    )
    correlations = values(
        profiles.pairwise_correlations(df, "abcd"),
        "correlation",
        order=["name_a", "name_b"],
    )
    assert correlations == pytest.approx([-1, None, 1, None, -1, None])
