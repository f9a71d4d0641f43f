"""Evaluate models on resolved predictions: rows of `model`, `ticker`, `date`, `prediction`, `target`.

The `model` column has low cardinality and may be heavily skewed, so predictions are always aggregated before
any sorting or pairing within a model.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import explode, expr, lit, product

from tickloom.functions.metrics import (
    CONFUSION_CELLS,
    REPORT_DECIMALS,
    confusion_count_exprs,
    classification_metric_exprs,
)
from tickloom.functions.values import double, exprs, is_finite_positive
from tickloom.operators.rows import with_sector
from tickloom.operators.series import (
    Series,
    trailing_frame,
    plan_series,
    with_running_total,
)
from tickloom.sources.scratch import materialize

MODEL_DAILY_SERIES = Series(("model",), ("date",))

THRESHOLD_PERCENTS = tuple(range(5, 100, 5))

# Number of independent batches of bootstrap resamples, which run in parallel.
BOOTSTRAP_BATCHES = 8


def model_metrics(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Compute confusion counts and classification metrics for all `models`, including those with no predictions."""
    counts = predictions.groupBy("model").agg(
        *exprs("count(*) AS n_calls", *confusion_count_exprs())
    )
    all_model_counts = (
        models.select("model").distinct().join(counts, "model", "left").fillna(0)
    )
    return all_model_counts.selectExpr(
        "*", *classification_metric_exprs(REPORT_DECIMALS)
    )


def confusion_matrices(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return four rows of `target`, `prediction` and `n_calls` per group, including cells with a zero count."""
    cells = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    counts = predictions.groupBy(*group_cols).agg(*exprs(*confusion_count_exprs()))
    return counts.selectExpr(
        *group_cols,
        f"stack({len(CONFUSION_CELLS)}, {cells}) AS (target, prediction, n_calls)",
    )


def confusion_by_sector_month(predictions: DataFrame, symbols: DataFrame) -> DataFrame:
    enriched = with_sector(predictions, symbols).selectExpr(
        "*", "trunc(date, 'month') AS month_start"
    )
    return confusion_matrices(enriched, ("model", "sector", "month_start"))


def rolling_accuracy(predictions: DataFrame, days: int = 20) -> DataFrame:
    """Compute each model's accuracy and share of positive labels over its last `days` days with predictions."""
    daily = predictions.groupBy("model", "date").agg(
        *exprs(
            "count(*) AS n_calls",
            "count_if(prediction = target) AS n_right",
            "sum(target) AS n_up",
        )
    )
    window = MODEL_DAILY_SERIES.over(trailing_frame(days))
    ratio_template = f"IF(count(*) {window} = {days}, sum({{}}) {window} / sum(n_calls) {window}, NULL)"
    return daily.selectExpr(
        "model",
        "date",
        "n_calls",
        "n_right",
        f"{ratio_template.format('n_right')} AS accuracy_{days}",
        f"{ratio_template.format('n_up')} AS up_share_{days}",
    )


def threshold_sweep(
    predictions: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute metrics when predicting 1 above each threshold. Rows are binned first, so only bins are exploded."""
    when_clauses = " ".join(
        f"WHEN probability > {double(p / 100)} THEN {p}"
        for p in sorted(percents, reverse=True)
    )
    bins = (
        predictions.where("probability IS NOT NULL")
        .groupBy(
            "model",
            "target",
            expr(f"CASE {when_clauses} ELSE -1 END AS highest_passed"),
        )
        .count()
    )
    exploded = bins.withColumn("threshold_pct", explode(lit(list(percents))))
    counts = exploded.groupBy("model", "threshold_pct").agg(
        *exprs(
            *confusion_count_exprs(
                "int(highest_passed >= threshold_pct)", weight="count"
            )
        )
    )
    return counts.selectExpr("*", *classification_metric_exprs())


def auc_and_brier_scores(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and Brier score per model.

    AUC is the share of positive-negative pairs in which the positive has the higher probability, with ties
    counting half. A running total over the distinct probabilities avoids enumerating the pairs.
    """
    by_score = predictions.where("probability IS NOT NULL").groupBy(
        "model", "probability"
    )
    by_score = materialize(
        by_score.agg(*exprs("sum(target) AS ups", "sum(1 - target) AS downs")),
        "probabilities",
    )
    cumulative = with_running_total(
        by_score,
        plan_series(by_score, "model", ["probability"]),
        "downs",
        "downs_so_far",
    )
    return cumulative.groupBy("model").agg(
        *exprs(
            "sum(ups) AS n_up",
            "sum(downs) AS n_down",
            "try_divide(sum(ups * (downs_so_far - downs / 2)), double(sum(ups)) * sum(downs)) AS auc",
            "sum(ups * pow(1 - probability, 2) + downs * pow(probability, 2)) / sum(ups + downs) AS brier",
        )
    )


def compare_model_pairs(predictions: DataFrame) -> DataFrame:
    """Compare each pair of models on the ticker-days for which both have a prediction.

    Each ticker-day is reduced to an array of per-model correctness flags, and identical patterns are counted.
    Only the distinct patterns are exploded into model pairs.
    """
    correctness_expr = "sort_array(collect_list(struct(model, prediction = target AS is_right))) AS verdicts"
    patterns = (
        predictions.groupBy("ticker", "date")
        .agg(expr(correctness_expr))
        .groupBy("verdicts")
        .count()
    )
    pairs = patterns.selectExpr("*", "posexplode(verdicts) AS (i, a)").selectExpr(
        "count", "a", "explode(slice(verdicts, i + 2, size(verdicts))) AS b"
    )
    count_conditions = {
        "n_shared": "true",
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "NOT a.is_right AND b.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
    }
    counts = pairs.groupBy(*exprs("a.model AS model_a", "b.model AS model_b")).agg(
        *exprs(
            *(
                f"sum(IF({condition}, count, 0)) AS {name}"
                for name, condition in count_conditions.items()
            )
        )
    )
    return counts.selectExpr(
        "*", "(only_a_right - only_b_right) / n_shared AS accuracy_gap"
    )


def strategy_returns(predictions: DataFrame) -> DataFrame:
    """Compute mean next-bar returns per model and day, for predicted-up tickers and for all scored tickers.

    `growth` compounds the daily returns of the predicted-up tickers.
    """
    with_valid_prices = predictions.where(
        f"{is_finite_positive('close')} AND {is_finite_positive('next_close')}"
    )
    daily = with_valid_prices.groupBy("model", "date").agg(
        *exprs(
            "count(*) AS n_calls",
            "count_if(prediction = 1) AS n_picked",
            "avg(next_close / close - 1) AS all_return",
            "coalesce(avg(next_close / close - 1) FILTER (WHERE prediction = 1), 0D) AS picked_return",
        )
    )
    cumulative_window = Window.partitionBy("model").orderBy("date")
    return daily.withColumn(
        "growth", product(expr("1 + picked_return")).over(cumulative_window)
    )


def accuracy_confidence_interval(
    predictions: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each model's accuracy, clustered by ticker.

    Tickers with the same total and correct prediction counts are interchangeable, so a resample is one multinomial
    draw over a histogram of those counts. Its size is bounded by the number of dates, regardless of ticker count.
    """

    def resample(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        model, batch_no = key
        n_predictions, n_correct, n_tickers = (
            histogram.sort_values(["n_calls", "n_right"]).iloc[:, 1:4].to_numpy().T
        )
        rng = np.random.default_rng([seed, batch_no, zlib.crc32(model.encode())])
        draws = (
            rng.multinomial(n_tickers.sum(), n_tickers / n_tickers.sum())
            for _ in range(-(-n_resamples // BOOTSTRAP_BATCHES))
        )
        return pd.DataFrame(
            {
                "model": model,
                "n_tickers": n_tickers.sum(),
                "n_calls": n_tickers @ n_predictions,
                "accuracy": (n_tickers @ n_correct) / (n_tickers @ n_predictions),
                "resampled": [
                    (draw @ n_correct) / (draw @ n_predictions) for draw in draws
                ],
            }
        )

    per_ticker = predictions.groupBy("model", "ticker").agg(
        *exprs("count(*) AS n_calls", "count_if(prediction = target) AS n_right")
    )
    histogram = per_ticker.groupBy("model", "n_calls", "n_right").agg(
        expr("count(*) AS n_tickers")
    )
    batches = histogram.selectExpr(
        "*", f"explode(sequence(1, {BOOTSTRAP_BATCHES})) AS lot"
    ).groupBy("model", "lot")
    resampled = batches.applyInPandas(
        resample,
        "model STRING, n_tickers BIGINT, n_calls BIGINT, accuracy DOUBLE, resampled DOUBLE",
    )
    quantiles = {"ci_low": (1 - confidence) / 2, "ci_high": (1 + confidence) / 2}
    return resampled.groupBy("model", "n_tickers", "n_calls", "accuracy").agg(
        *exprs(
            *(
                f"percentile_disc({q}) WITHIN GROUP (ORDER BY resampled) AS {name}"
                for name, q in quantiles.items()
            )
        )
    )
