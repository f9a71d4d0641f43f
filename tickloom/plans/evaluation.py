"""Queries that evaluate the models in the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import evaluation, outcomes
from tickloom.sources.inputs import read_input


def _load_resolved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.resolved_predictions(
        read_input(spark, data_dir, "predictions"), read_input(spark, data_dir, "ohlcv")
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current prediction with its actual outcome. Unresolved predictions have a null target."""
    predictions = outcomes.call_outcomes(
        read_input(spark, data_dir, "predictions"), read_input(spark, data_dir, "ohlcv")
    )
    return predictions.select(
        *outcomes.PREDICTION_KEY, "prediction", "probability", "next_date", "target"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision and recall."""
    return evaluation.model_metrics(
        _load_resolved_predictions(spark, data_dir),
        read_input(spark, data_dir, "predictions"),
    )


def confusion_by_sector_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices by sector and month to show where each model underperforms."""
    return evaluation.confusion_by_sector_month(
        _load_resolved_predictions(spark, data_dir),
        read_input(spark, data_dir, "symbols"),
    )


def rolling_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily and 20-day rolling accuracy to detect model decay."""
    return evaluation.rolling_accuracy(_load_resolved_predictions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at probability thresholds from 5% to 95%."""
    return evaluation.threshold_sweep(_load_resolved_predictions(spark, data_dir))


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's threshold-independent metrics: AUC and Brier score."""
    return evaluation.auc_and_brier_scores(_load_resolved_predictions(spark, data_dir))


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the tickers and dates for which both made a prediction."""
    return evaluation.compare_model_pairs(_load_resolved_predictions(spark, data_dir))


def prediction_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily returns from trading on each model's predictions."""
    return evaluation.strategy_returns(_load_resolved_predictions(spark, data_dir))


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's accuracy, to assess whether it beats chance."""
    return evaluation.accuracy_confidence_interval(
        _load_resolved_predictions(spark, data_dir)
    )
