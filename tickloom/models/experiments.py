"""Model evaluation using yearly walk-forward validation and hyperparameter grid search."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg

from tickloom.functions.values import exprs
from tickloom.models.forest import fit_forests
from tickloom.models.logistic import FitSpec, fit_logistic_models, predict_by_key
from tickloom.models.newton import Penalty
from tickloom.models.suite import FOREST, LOGISTIC, Model
from tickloom.operators.splits import Split
from tickloom.schemas import FEATURES
from tickloom.session import run_concurrently, create_small_dataframe

PENALTY_GRID = (0.01, 1.0, 100.0)
DEPTH_GRID = (3, 6, 9)


def evaluate_walk_forward(labelled: DataFrame) -> DataFrame:
    """Evaluate a logistic regression on each calendar year, training on the labels known before that year.

    The baseline always predicts the majority class of the training set. All years share the same training
    passes and are evaluated in one additional pass.
    """
    years = labelled.selectExpr("collect_set(year(date))").first()[0]
    specs = {year: FitSpec(segments=range(min(years), year)) for year in years}
    models = fit_logistic_models(labelled, specs, segment="year(label_date)")
    fitted_models = {year: model for year, model in models.items() if model.is_fitted}
    predictions = predict_by_key(
        labelled.selectExpr("*", "year(date) AS test_year"), "test_year", fitted_models
    )
    return predictions.groupBy("test_year").agg(
        *exprs(
            "first(model.n_train) AS n_train",
            "count(*) AS n_test",
            "sum(target) AS n_up",
            "first(model.objective) AS objective",
            "avg(int(prediction = target)) AS accuracy",
            "avg(int(int(2 * model.n_up > model.n_train) = target)) AS baseline_accuracy",
        )
    )


def evaluate_param_grid(
    split: Split,
    c_values: Sequence[float] = PENALTY_GRID,
    depths: Sequence[int] = DEPTH_GRID,
) -> DataFrame:
    """Return test accuracy for each logistic regression C (inverse regularization strength) and each forest depth."""
    spark = split.rows.sparkSession
    specs = {c: FitSpec(penalty=Penalty.ridge(len(FEATURES), c)) for c in c_values}
    split_sizes = split.rows.selectExpr(
        "count_if(subset = 'train')", "count_if(subset = 'test')"
    ).first()
    results = []
    if all(split_sizes):
        regressions, forests = run_concurrently(
            spark,
            partial(fit_logistic_models, split.train, specs),
            partial(fit_forests, split.train, depths),
        )
        candidates = [(LOGISTIC, float(c)) for c in regressions] + [
            (FOREST, float(depth)) for depth in depths
        ]
        accuracies = _compute_accuracies(
            [*regressions.values(), *(forests[depth] for depth in depths)], split.test
        )
        results = sorted(
            (*candidate, accuracy)
            for candidate, accuracy in zip(candidates, accuracies, strict=True)
        )
    best = max(results, key=lambda result: result[-1], default=None)
    return create_small_dataframe(
        spark,
        [(*result[:2], *split_sizes, result[2], result is best) for result in results],
        "model STRING, setting DOUBLE, n_train BIGINT, n_test BIGINT, accuracy DOUBLE, is_best BOOLEAN",
    )


def _compute_accuracies(models: Sequence[Model], labelled: DataFrame) -> list[float]:
    """Compute the accuracy of every model in a single pass over the data."""
    df = labelled.select(*FEATURES, "target")
    correct_cols = [f"_hit_{i}" for i in range(len(models))]
    for model, correct_col in zip(models, correct_cols):
        df = model.score(df).selectExpr(
            *df.columns, f"int(prediction = target) AS {correct_col}"
        )
    return df.agg(array(*map(avg, correct_cols))).first()[0]
