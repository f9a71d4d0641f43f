"""Per-ticker logistic regression, with a chronological train/test split for each ticker."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.functions.values import exprs
from tickloom.models.logistic import (
    FitSpec,
    build_example_matrix,
    fit_logistic_models,
    predict_by_key,
)
from tickloom.models.newton import NewtonOptimizer, Penalty, loss_sums
from tickloom.operators.series import Series, plan_series, with_row_number
from tickloom.operators.splits import TRAIN_RATIO, train_count
from tickloom.schemas import FEATURES
from tickloom.session import create_small_dataframe
from tickloom.sources.scratch import materialize

TIME_ORDER = ("date", "feature_id", "bar_id")

# Approximate number of rows one task can hold in memory. Larger tickers use distributed training.
MAX_ROWS_PER_TASK = 1_000_000

RESULT_SCHEMA = pa.schema(
    {
        "ticker": pa.string(),
        "n_train": pa.int64(),
        "n_test": pa.int64(),
        "n_up": pa.int64(),
        "fitted": pa.bool_(),
        "objective": pa.float64(),
        "accuracy": pa.float64(),
    }
)


def evaluate_per_ticker(
    labelled: DataFrame, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Train on the first `train_ratio` of each ticker's rows and test on the rest. The input should be materialized.

    If a ticker's training data is missing a class, `fitted` is false and its objective and accuracy are null.
    """
    df = labelled.select("ticker", *TIME_ORDER, *FEATURES, "target")
    series = plan_series(df, "ticker", TIME_ORDER, most_rows=MAX_ROWS_PER_TASK)
    if not series.is_cut:
        return _evaluate_grouped(df, train_ratio)
    distributed_results = _evaluate_distributed(
        df.where(series.is_long), series, train_ratio
    )
    return _evaluate_grouped(df.where(~series.is_long), train_ratio).unionByName(
        distributed_results
    )


def _evaluate_grouped(df: DataFrame, train_ratio: float) -> DataFrame:
    def evaluate_ticker(group: pa.Table) -> pa.Table:
        examples = build_example_matrix(
            group.sort_by([(name, "ascending") for name in TIME_ORDER]), FEATURES
        )
        train, test = np.split(examples, [train_count(len(examples), train_ratio)])
        result = {
            "ticker": group["ticker"][0].as_py(),
            "n_train": len(train),
            "n_test": len(test),
            "n_up": int(test[:, -1].sum()),
            "fitted": bool(0 < train[:, -1].sum() < len(train)),
        }
        if result["fitted"]:
            optimizer = NewtonOptimizer(Penalty.ridge(len(FEATURES)))
            while not optimizer.done:
                optimizer.observe(loss_sums(train, optimizer.trial))
            is_correct = (test[:, :-1] @ optimizer.coefficients > 0) == test[:, -1]
            result |= {
                "objective": optimizer.objective,
                "accuracy": is_correct.mean() if len(test) else None,
            }
        return pa.Table.from_pylist([result], RESULT_SCHEMA)

    return df.groupBy("ticker").applyInArrow(
        evaluate_ticker, from_arrow_schema(RESULT_SCHEMA)
    )


def _evaluate_distributed(
    df: DataFrame, series: Series, train_ratio: float
) -> DataFrame:
    """Evaluate tickers that are too large for a single task. `plan_series` bounds the number of such tickers."""
    n_train = {
        ticker: train_count(n, train_ratio)
        for ticker, n in df.groupBy("ticker").count().collect()
    }
    train_sizes = create_small_dataframe(
        df.sparkSession, list(n_train.items()), "ticker STRING, n_train BIGINT"
    )
    numbered = materialize(with_row_number(df, series, "row_no"), "long-tickers").join(
        broadcast(train_sizes), "ticker"
    )
    specs = {ticker: FitSpec(segments={ticker}) for ticker in n_train}
    models = fit_logistic_models(
        numbered.where("row_no <= n_train"), specs, segment="ticker"
    )
    predictions_by_ticker = predict_by_key(numbered, "ticker", models).groupBy(
        "ticker", "n_train"
    )
    return predictions_by_ticker.agg(
        *exprs(
            "count_if(row_no > n_train) AS n_test",
            "count_if(row_no > n_train AND target = 1) AS n_up",
            "first(model.objective) IS NOT NULL AS fitted",
            "first(model.objective) AS objective",
            "avg(int(prediction = target)) FILTER (WHERE model.objective IS NOT NULL AND row_no > n_train) AS accuracy",
        )
    )
