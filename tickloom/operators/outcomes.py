"""Join logged direction predictions to their next-bar outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.operators.bars import DAILY_SERIES, deduplicate_bars
from tickloom.operators.rows import latest_per_key
from tickloom.schemas import BAR_KEY

PREDICTION_KEY = ("model", *BAR_KEY)

IS_VALID_PREDICTION = "prediction IN (0, 1)"


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per model, ticker and date. Probabilities outside [0, 1] become null."""
    probability_expr = (
        "IF(probability BETWEEN 0 AND 1, probability, NULL) AS probability"
    )
    cleaned = predictions.selectExpr(
        *PREDICTION_KEY, "prediction_id", "prediction", probability_expr
    )
    return latest_per_key(cleaned, PREDICTION_KEY, "prediction_id")


def next_bar_outcomes(bars: DataFrame) -> DataFrame:
    """Return `next_date`, both closes and `target` (1 for a strict rise) for each deduplicated bar with a next bar."""
    with_lead = deduplicate_bars(bars).selectExpr(
        *BAR_KEY,
        "close",
        *(
            f"lead({name}) {DAILY_SERIES.over()} AS next_{name}"
            for name in ("date", "close")
        ),
    )
    return with_lead.filter("next_date IS NOT NULL").selectExpr(
        "*", "IF(next_close > close, 1, 0) AS target"
    )


def with_outcomes(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Left join `latest_predictions` to `next_bar_outcomes`. Outcome columns are null for unresolved predictions."""
    # Bars before the earliest prediction cannot affect any outcome, so the scan can skip them.
    relevant_bars = bars.filter(
        col("date") >= predictions.selectExpr("min(date)").scalar()
    )
    return latest_predictions(predictions).join(
        next_bar_outcomes(relevant_bars), list(BAR_KEY), "left"
    )


def call_outcomes(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Filter `with_outcomes` to predictions of 0 or 1. A later row with any other value retracts the prediction."""
    return with_outcomes(predictions, bars).filter(IS_VALID_PREDICTION)


def resolved_predictions(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    return call_outcomes(predictions, bars).filter("target IS NOT NULL")
