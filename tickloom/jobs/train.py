"""Job 5: train and compare the classifiers, and score the latest bars."""

from pyspark.sql import DataFrame

from tickloom.functions.metrics import (
    CONFUSION_CELLS,
    REPORT_DECIMALS,
    classification_metric_exprs,
)
from tickloom.jobs.reports import Reports
from tickloom.models.suite import (
    LOGISTIC,
    compare_models,
    fit_models,
    load_models,
    save_models,
    score_models,
)
from tickloom.operators.dataset import IS_COMPLETE, training_rows
from tickloom.operators.features import latest_features
from tickloom.operators.splits import SPLITTERS, TRAIN_RATIO
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Table


def train_and_compare(
    features: DataFrame,
    bars: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    split_strategy: str = "positional",
    require_both_classes: bool = False,
) -> Reports:
    """Join, label and split the data, then fit both classifiers on the training set and evaluate on the test set.

    `metrics` holds the unrounded values. `scorecard` holds the confusion matrix and the metrics to four decimals.
    """
    labelled_df = materialize(training_rows(features, bars), "labelled")
    metrics = materialize(
        compare_models(
            SPLITTERS[split_strategy](labelled_df, train_ratio), require_both_classes
        ),
        "metrics",
    )
    return {
        "scorecard": metrics.selectExpr(
            "model", *classification_metric_exprs(REPORT_DECIMALS), *CONFUSION_CELLS
        ),
        "metrics": metrics,
    }


def train_and_save(labelled_df: DataFrame, model_folder: str) -> None:
    """Fit both classifiers on all of `labelled_df` and save them as the latest version."""
    save_models(
        labelled_df.sparkSession,
        fit_models(materialize(labelled_df, "labelled")),
        model_folder,
    )


def score_latest(features: DataFrame, model_folder: str, table: Table) -> None:
    """Overwrite the table with each saved model's prediction for each ticker's latest feature row, if complete."""
    models = load_models(features.sparkSession, model_folder)
    n_train = models[LOGISTIC].n_train if models else 0
    predictions = score_models(models, latest_features(features).filter(IS_COMPLETE))
    table.overwrite(
        predictions.selectExpr(
            "model",
            "ticker",
            "bar_id",
            "date",
            f"{n_train}L AS n_train",
            "probability",
            "prediction",
        )
    )
