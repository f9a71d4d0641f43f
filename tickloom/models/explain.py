"""Model explainability: coefficients, feature importances and feature contributions as DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.values import double
from tickloom.models.forest import ForestModel
from tickloom.models.logistic import LogisticModel
from tickloom.session import create_small_dataframe


def coefficient_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Return one row per feature plus one for the intercept, or no rows if the model could not be fitted."""
    terms = zip([*model.features, "intercept"], [*model.weights, model.intercept])
    rows = [
        (term, value, model.n_train, model.objective)
        for term, value in terms
        if model.is_fitted
    ]
    return create_small_dataframe(
        spark, rows, "term STRING, coefficient DOUBLE, n_train BIGINT, objective DOUBLE"
    )


def importance_table(
    spark: SparkSession, model: ForestModel | None, n_train: int
) -> DataFrame:
    """Rank features by descending importance. If no tree has a split, all features get equal importance."""
    importances = model.importances if model else {}
    if not any(importances.values()):
        importances = {name: 1 / len(importances) for name in importances}
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, n_train, importances[name], rank) for rank, name in enumerate(ranked, 1)
    ]
    return create_small_dataframe(
        spark, rows, "feature STRING, n_train BIGINT, importance DOUBLE, place INT"
    )


def feature_contributions(
    model: LogisticModel, train_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Return each feature's log-odds contribution for each row of `df`, relative to its mean in `train_df`."""
    means = train_df.selectExpr(
        *(f"coalesce(avg({name}), 0D)" for name in model.features)
    ).first()
    base_logit = model.intercept + sum(
        weight * mean for weight, mean in zip(model.weights, means)
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {double(mean)}, {double(weight)}"
        for name, mean, weight in zip(model.features, means, model.weights)
    )
    unpivoted = model.score(df).selectExpr(
        "*",
        f"stack({len(means)}, {stack_args}) AS (feature, feature_value, train_mean, weight)",
    )
    return unpivoted.selectExpr(
        "ticker",
        "feature",
        "date",
        "feature_value",
        "train_mean",
        "weight",
        "weight * (feature_value - train_mean) AS contribution",
        f"{double(base_logit)} AS base_logit",
        "probability",
    )
