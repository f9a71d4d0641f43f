"""Tests that validate fitted models against a reference solver and by their accuracy on held-out rows.

Prices in the `odd_market` dataset are mean-reverting, so a trained model should clearly outperform chance.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tests.plain_models import (
    ReferenceLogisticRegression,
    UnbinnedForest,
    FEATURE_COLUMNS,
    objective,
)
from tests.support import create_bars_df, data_folder, expected_result, values
from tickloom.jobs.train import train_and_compare
from tickloom.models.experiments import evaluate_param_grid
from tickloom.models.logistic import fit_logistic
from tickloom.models.suite import (
    FOREST,
    LOGISTIC,
    fit_models,
    load_models,
    save_models,
    score_models,
)
from tickloom.operators.features import feature_table
from tickloom.operators.splits import Split
from tickloom.plans import models, streams
from tickloom.plans.catalog import QUERIES
from tickloom.schemas import FEATURES

MODEL_QUERIES = (
    "model_selection",
    "score_latest_bars",
    "random_forest_predictions",
    "random_forest_importances",
    "logistic_regression_predictions",
    "walk_forward_evaluation",
    "prediction_contributions",
    "stream_live_predictions",
    "stream_online_training",
)


@pytest.fixture(scope="module")
def result(spark, odd_market):
    """Yield a lookup for query results on `odd_market`. Queries run concurrently because forest training is slow."""

    def run_query(name: str) -> pd.DataFrame:
        return QUERIES[name](spark, odd_market).toPandas()

    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_query, name) for name in MODEL_QUERIES}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def labelled(odd_market) -> pd.DataFrame:
    return (
        expected_result(odd_market, "training_set_by_position")
        .to_pandas()
        .sort_values("row_no")
    )


@pytest.fixture(scope="module")
def latest(odd_market) -> pd.DataFrame:
    return (
        expected_result(odd_market, "latest_feature_snapshot")
        .to_pandas()
        .dropna()
        .set_index("ticker")
        .sort_index()
    )


def reference_forest_accuracy(train: pd.DataFrame, test: pd.DataFrame, depth: int = 6):
    """Return the expected random forest accuracy, with a tolerance for model randomness and test sampling error."""
    accuracy = np.mean(
        (UnbinnedForest(train, test, depth).probability > 0.5) == test.target
    )
    return pytest.approx(accuracy, abs=0.03 + len(test) ** -0.5)


def create_noisy_df(spark):
    features = (
        f"double(hash(id, {index}) % 1000) AS {name}"
        for index, name in enumerate(FEATURES)
    )
    return spark.range(500).selectExpr(
        "id", *features, "int(sma_10 + hash(id) % 900 > 0) AS target"
    )


def test_larger_param_grid_does_not_increase_rows_read(spark):
    def count_rows_read(penalties: list[float], depths: list[int]) -> int:
        row_count = spark.sparkContext.accumulator(0)

        def count_batch_rows(batches):
            for batch in batches:
                row_count.add(len(batch))
                yield batch

        df = create_noisy_df(spark).selectExpr(
            "*", "IF(id < 400, 'train', 'test') AS subset"
        )
        candidates = evaluate_param_grid(
            Split(df.mapInArrow(count_batch_rows, df.schema)), penalties, depths
        )
        assert candidates.count() == len(penalties) + len(depths)
        return row_count.value

    assert count_rows_read([1.0, 100.0], [1, 2]) == count_rows_read([1.0], [1]) > 0


def test_scorecard_rounds_metrics_to_four_decimals(spark):
    bars = create_bars_df(spark, {"A": [10 + n**3 % 101 for n in range(165)]})
    reports = train_and_compare(feature_table(bars), bars)
    columns = ("accuracy", "precision", "recall", "tn", "fp", "fn", "tp")
    metrics, scorecard = (
        values(reports[name], *columns, order=["model"])
        for name in ("metrics", "scorecard")
    )
    assert (
        scorecard
        == [tuple(round(value, 4) for value in row) for row in metrics]
        != metrics
    )


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.01"])
def test_pooled_logistic_regression_converges_to_optimum(spark, odd_market, size):
    folder = odd_market if size == "odd" else data_folder(size)
    train = (
        expected_result(folder, "training_set_by_position")
        .to_pandas()
        .query("subset == 'train'")
    )
    terms = models.logistic_regression_fit(spark, folder).toPandas().set_index("term")
    loss = objective(
        train,
        terms.coefficient[FEATURE_COLUMNS].to_numpy(),
        terms.coefficient["intercept"],
    )
    assert set(terms.n_train) == {len(train)}
    assert list(terms.objective) == pytest.approx([loss] * 9, rel=1e-10)
    assert loss == pytest.approx(ReferenceLogisticRegression(train).objective, rel=1e-8)


def test_per_ticker_models_match_reference(any_spark, odd_market, labelled):
    actual = (
        models.per_ticker_models(any_spark, odd_market).toPandas().set_index("ticker")
    )
    assert sorted(actual.index) == sorted(labelled.ticker.unique())
    assert set(actual.fitted) == {True, False}
    for ticker, group in labelled.groupby("ticker"):
        train = group[: len(group) * 4 // 5]
        test = group[len(group) * 4 // 5 :]
        row = actual.loc[ticker]
        assert list(row[:4]) == [
            len(train),
            len(test),
            test.target.sum(),
            train.target.nunique() == 2,
        ]
        if row.fitted:
            reference = ReferenceLogisticRegression(train)
            assert (row.objective, row.accuracy) == pytest.approx(
                (reference.objective, reference.accuracy(test)), rel=1e-7
            )
        else:
            assert row[["objective", "accuracy"]].isna().all()


def test_single_class_data_yields_serializable_constant_models(spark, tmp_path):
    df = spark.range(20).selectExpr(
        *(f"double(id) AS {name}" for name in FEATURES), "0 AS target"
    )
    assert not fit_logistic(df).is_fitted
    save_models(spark, fit_models(df), str(tmp_path))
    loaded = load_models(spark, str(tmp_path))
    assert [model.features for model in loaded.values()] == [
        FEATURE_COLUMNS,
        FEATURE_COLUMNS,
    ]
    assert (
        score_models(loaded, df).where("prediction = 0 AND probability < 1e-9").count()
        == 40
    )


def test_fit_logistic_rejects_null_features(spark):
    df = spark.range(4).selectExpr(
        *(f"double(NULL) AS {name}" for name in FEATURES), "int(id > 1) AS target"
    )
    with pytest.raises(ValueError, match="finite features"):
        fit_logistic(df)


def test_logistic_predictions_match_reference(result, labelled):
    test = result("logistic_regression_predictions").merge(labelled, validate="1:1")
    assert sorted(test.row_no) == list(labelled.query("subset == 'test'").row_no)
    reference = ReferenceLogisticRegression(labelled.query("subset == 'train'"))
    np.testing.assert_allclose(test.probability, reference.probability(test), atol=1e-4)
    assert (test.prediction == (test.probability > 0.5)).all()


def test_walk_forward_evaluation_trains_on_prior_years(result, labelled):
    folds = result("walk_forward_evaluation")
    assert sorted(folds.test_year) == [2024, 2025]
    for row in folds.itertuples(index=False):
        train = labelled[labelled.label_date < dt.date(row.test_year, 1, 1)]
        test = labelled[pd.to_datetime(labelled.date).dt.year == row.test_year]
        reference = ReferenceLogisticRegression(train)
        baseline = np.mean(test.target == (train.target.mean() > 0.5))
        expected = (
            len(train),
            len(test),
            test.target.sum(),
            reference.objective,
            reference.accuracy(test),
            baseline,
        )
        assert row[1:] == pytest.approx(expected, rel=1e-7)


def test_feature_contributions_sum_to_prediction(result, labelled, latest):
    pdf = result("prediction_contributions")
    assert len(pdf) == 8 * len(latest)
    by_ticker = pdf.groupby("ticker").agg(
        {"contribution": "sum", "base_logit": "first", "probability": "first"}
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(-by_ticker.contribution - by_ticker.base_logit)),
        by_ticker.probability,
    )
    np.testing.assert_allclose(
        by_ticker.probability,
        ReferenceLogisticRegression(labelled).probability(latest),
        atol=1e-4,
    )
    np.testing.assert_allclose(
        pdf.train_mean, labelled[FEATURE_COLUMNS].mean()[pdf.feature]
    )


def test_live_predictions_use_model_trained_on_labels_before_go_live(
    result, odd_market, labelled
):
    go_live = dt.date(2025, 1, 1)
    accepted = expected_result(odd_market, "accepted_bar_features").to_pandas().dropna()
    accepted = accepted[accepted.date >= go_live].merge(
        expected_result(odd_market, "tracked_tickers").to_pandas()
    )
    expected, actual = (
        pdf.sort_values("bar_id")
        for pdf in (accepted, result("stream_live_predictions"))
    )
    assert list(actual.bar_id) == list(expected.bar_id)
    np.testing.assert_allclose(
        actual[FEATURE_COLUMNS], expected[FEATURE_COLUMNS], atol=1e-12
    )
    reference = ReferenceLogisticRegression(labelled[labelled.label_date < go_live])
    np.testing.assert_allclose(
        actual.probability, reference.probability(actual), atol=1e-3
    )


def test_online_training_improves_from_cold_start(result):
    predictions = result("stream_online_training")
    assert not predictions.duplicated(["ticker", "date"]).any()
    assert set(predictions.query("n_learned == 0").probability) == {0.5}
    final_predictions = predictions[
        predictions.n_learned == predictions.n_learned.max()
    ].dropna()
    assert (
        np.corrcoef(final_predictions.probability, final_predictions.target)[0, 1] > 0
    )


def test_online_training_updates_once_per_micro_batch(spark, odd_market):
    predictions = streams.stream_online_training(
        spark, odd_market, deliveries=2, state_partitions=1
    )
    assert values(predictions.select("batch_no").distinct(), "batch_no") == [0, 1]


def test_random_forest_beats_chance_on_test_set(result, labelled):
    predictions = result("random_forest_predictions").merge(labelled, validate="1:1")
    assert len(predictions) == len(labelled)
    train = predictions.query("subset == 'train'")
    test = predictions.query("subset == 'test' and ticker != '_FLAT.B'")
    assert np.mean((train.probability - train.target) ** 2) < train.target.var(ddof=0)
    assert np.mean(test.prediction == test.target) > 0.55


def test_random_forest_approximates_unbinned_reference(result, labelled):
    test = result("random_forest_predictions").merge(labelled).query("subset == 'test'")
    reference = UnbinnedForest(labelled.query("subset == 'train'"), test)
    assert np.abs(test.probability - reference.probability).mean() < 0.1
    importances = result("random_forest_importances").set_index("feature").importance
    assert (importances - reference.importance).abs().max() < 0.2


def test_random_forest_ranks_daily_return_most_important(result):
    ranked = result("random_forest_importances").sort_values("place")
    assert ranked.feature.iloc[0] == "daily_return"
    assert sorted(ranked.feature) == sorted(FEATURES)
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )


def test_saved_models_score_latest_bars(result, labelled, latest):
    scored = result("score_latest_bars").set_index(["model", "ticker"]).sort_index()
    assert list(scored.bar_id) == list(latest.bar_id) * 2
    assert set(scored.n_train) == {len(labelled)}
    np.testing.assert_allclose(
        scored.probability[LOGISTIC],
        ReferenceLogisticRegression(labelled).probability(latest),
        atol=1e-4,
    )
    assert (
        np.abs(
            scored.probability[FOREST] - UnbinnedForest(labelled, latest).probability
        ).mean()
        < 0.1
    )


def test_model_selection_picks_most_accurate_candidate(result, odd_market, labelled):
    candidates = result("model_selection").set_index(["model", "setting"]).sort_index()
    assert list(candidates.index) == [(LOGISTIC, c) for c in (0.01, 1, 100)] + [
        (FOREST, d) for d in (3, 6, 9)
    ]
    assert list(candidates.index[candidates.is_best]) == [candidates.accuracy.idxmax()]
    dataset = labelled.drop(columns="subset").merge(
        expected_result(odd_market, "chronological_split").to_pandas()
    )
    train, test = (dataset[dataset.subset == subset] for subset in ("train", "test"))
    for c in (0.01, 1, 100):
        expected = [
            len(train),
            len(test),
            ReferenceLogisticRegression(train, c).accuracy(test),
        ]
        assert list(candidates.loc[LOGISTIC, c][:3]) == pytest.approx(expected)
    for depth in (3, 6, 9):
        assert candidates.accuracy[FOREST, depth] == reference_forest_accuracy(
            train, test, depth
        )
