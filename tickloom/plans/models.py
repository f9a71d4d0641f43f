"""Queries that train classifiers on the labelled dataset and report their predictions, metrics and explanations."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.features import compute_features
from tickloom.jobs.train import score_latest, train_and_save
from tickloom.jobs.workflow import Workspace
from tickloom.models import experiments, explain
from tickloom.models.forest import fit_forest
from tickloom.models.logistic import fit_logistic
from tickloom.models.per_ticker import evaluate_per_ticker
from tickloom.models.suite import FOREST, score_models
from tickloom.operators.dataset import IS_COMPLETE, ROW_KEY, training_rows
from tickloom.operators.features import feature_table, latest_features
from tickloom.operators.splits import split_by_date, split_by_position
from tickloom.plans.datasets import training_set
from tickloom.sources.inputs import read_input, read_tracked_tickers
from tickloom.sources.scratch import materialize, create_scratch_folder


def _materialize_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(training_set(spark, data_dir), "labelled")


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled logistic regression on the training split and return its coefficients."""
    return explain.coefficient_table(
        spark,
        fit_logistic(
            split_by_position(_materialize_training_set(spark, data_dir)).train
        ),
    )


def logistic_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression prediction for each test row."""
    split = split_by_position(_materialize_training_set(spark, data_dir))
    return (
        fit_logistic(split.train)
        .score(split.test)
        .select(*ROW_KEY, "target", "probability", "prediction")
    )


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for both training and test rows, to help detect overfitting."""
    split = split_by_position(_materialize_training_set(spark, data_dir))
    models = {} if split.train.isEmpty() else {FOREST: fit_forest(split.train)}
    return score_models(models, split.rows).select(
        *ROW_KEY, "subset", "target", "probability", "prediction"
    )


def random_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by random forest feature importance."""
    train_df = split_by_position(_materialize_training_set(spark, data_dir)).train
    n_train = train_df.count()
    return explain.importance_table(
        spark, fit_forest(train_df) if n_train else None, n_train
    )


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic regression on each year, training only on data available before that year."""
    return experiments.evaluate_walk_forward(_materialize_training_set(spark, data_dir))


def per_ticker_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a separate logistic regression for each ticker."""
    return evaluate_per_ticker(_materialize_training_set(spark, data_dir))


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regularization strengths and tree depths on the chronological split."""
    return experiments.evaluate_param_grid(
        split_by_date(_materialize_training_set(spark, data_dir))
    )


def score_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the full history, save and reload them, and score each ticker's latest bar."""
    workspace = Workspace(spark, create_scratch_folder(spark, "workspace"))
    bars = read_input(spark, data_dir, "ohlcv")
    compute_features(
        bars, read_tracked_tickers(spark, data_dir), workspace.features, "overwrite"
    )
    train_and_save(
        training_rows(workspace.features.read(), bars), workspace.model_folder
    )
    predictions = workspace.table("latest_predictions")
    score_latest(workspace.features.read(), workspace.model_folder, predictions)
    return predictions.read()


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions to each ticker's latest logistic prediction, relative to the training mean."""
    bars = read_input(spark, data_dir, "ohlcv")
    features = materialize(
        feature_table(bars, read_tracked_tickers(spark, data_dir)), "features"
    )
    labelled_df = materialize(training_rows(features, bars), "labelled")
    return explain.feature_contributions(
        fit_logistic(labelled_df),
        labelled_df,
        latest_features(features).filter(IS_COMPLETE),
    )
