"""Train, score, save and load the logistic regression and random forest classifiers together."""

import json
import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.functions.metrics import (
    confusion_count_exprs,
    classification_metric_exprs,
)
from tickloom.functions.values import exprs
from tickloom.models.forest import ForestModel, fit_forest
from tickloom.models.logistic import LogisticModel, fit_logistic
from tickloom.operators.splits import Split
from tickloom.session import run_concurrently
from tickloom.sources.folder import Folder

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"

MODEL_CLASSES = {LOGISTIC: LogisticModel, FOREST: ForestModel}

type Model = LogisticModel | ForestModel


def fit_models(labelled: DataFrame) -> dict[str, Model]:
    """Fit both classifiers on the same data. Return an empty dict if the input is empty."""
    if labelled.isEmpty():
        return {}
    models = run_concurrently(
        labelled.sparkSession,
        partial(fit_logistic, labelled),
        partial(fit_forest, labelled),
    )
    return dict(zip((LOGISTIC, FOREST), models))


def score_models(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Score `df` with each model and union the results, adding `probability`, `prediction` and the `model` name."""
    empty_df = df.limit(0).selectExpr(
        "*",
        "double(NULL) AS probability",
        "int(NULL) AS prediction",
        "string(NULL) AS model",
    )
    scored_dfs = (
        model.score(df).withColumn("model", lit(name)) for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, scored_dfs, empty_df)


def compare_models(split: Split, require_both_classes: bool = False) -> DataFrame:
    """Fit both classifiers on the training set and return one row of test metrics per model.

    Single-class training data produces constant models, or an empty result if `require_both_classes` is set.
    """
    models = fit_models(split.train)
    if require_both_classes and models and not models[LOGISTIC].is_fitted:
        models = {}
    n_train = models[LOGISTIC].n_train if models else 0
    count_exprs = exprs(
        f"{n_train}L AS n_train",
        "count(*) AS n_test",
        "sum(target) AS n_up",
        *confusion_count_exprs(),
    )
    return (
        score_models(models, split.test)
        .groupBy("model")
        .agg(*count_exprs)
        .selectExpr("*", *classification_metric_exprs())
    )


def save_models(spark: SparkSession, models: Mapping[str, Model], path: str) -> None:
    """Save the models as a new version, which is committed only after all of them are written."""
    store = Folder(spark, path)
    folders = {name: f"models/{uuid.uuid4().hex}" for name in models}
    for name, model in models.items():
        model.save(spark, f"{store.uri}/{folders[name]}")
    store.add_version(json.dumps(folders))


def load_models(
    spark: SparkSession, path: str, only: str | None = None
) -> dict[str, Model]:
    """Load the latest version of the saved models. If `only` is set, load just the model with that name."""
    store = Folder(spark, path)
    manifest = store.last_version()
    if manifest is None:
        raise FileNotFoundError(f"no models have been saved to {store.uri}")
    return {
        name: MODEL_CLASSES[name].load(spark, f"{store.uri}/{folder}")
        for name, folder in json.loads(manifest).items()
        if only in (None, name)
    }
