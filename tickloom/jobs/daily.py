"""Daily incremental update of existing tables: upsert bars, refresh features and log predictions for new bars."""

from pyspark.sql.functions import col

from tickloom.jobs.features import refresh_features
from tickloom.jobs.load import upsert_bars
from tickloom.jobs.reach import Reach, earliest_affected_dates
from tickloom.jobs.reports import Reports
from tickloom.models.suite import LOGISTIC, load_models
from tickloom.operators.dataset import IS_COMPLETE
from tickloom.operators.rows import Universe
from tickloom.schemas import BAR_KEY, FEATURE_TABLE_SCHEMA, FEATURES
from tickloom.sources.table import Table

# Key of the prediction log's watermark, the highest bar id processed so far.
SCORED_WATERMARK_KEY = "last scored bar_id"


def daily_update(
    universe: Universe,
    clean_folder: str,
    bars: Table,
    features: Table,
    model_folder: str,
    prediction_log: Table,
) -> Reports:
    """Upsert the clean files, refresh the features, and log the saved logistic model's predictions for inserted bars.

    Each step derives its pending work from table state alone and commits once. Rerunning after an interruption
    therefore completes the update, and reprocessing the same files is idempotent.
    """
    reports = upsert_bars(universe, clean_folder, bars)
    reports |= refresh_features(bars.read(), universe, features)
    log_new_predictions(bars, features, model_folder, prediction_log)
    return reports | {"new_calls": prediction_log.last_written()}


def log_new_predictions(
    bars: Table,
    features: Table,
    model_folder: str,
    prediction_log: Table,
    model_name: str = LOGISTIC,
) -> None:
    """Append a prediction for each bar inserted by a merge since the last run, if it has all eight features."""
    model = load_models(prediction_log.spark, model_folder, only=model_name)[model_name]
    watermark = prediction_log.marks().get(SCORED_WATERMARK_KEY, 0)
    inserted_bars = bars.read().filter(col("is_inserted") & (col("bar_id") > watermark))
    recent_features = features.read(
        FEATURE_TABLE_SCHEMA,
        only=Reach.of(earliest_affected_dates(inserted_bars)).narrow,
    )
    predictions = model.score(
        recent_features.join(inserted_bars, "bar_id", "left_semi").filter(IS_COMPLETE)
    )
    new_watermarks = {SCORED_WATERMARK_KEY: bars.highest("bar_id") or watermark}
    prediction_log.append(
        predictions.select(*BAR_KEY, *FEATURES, "probability", "prediction"),
        marks=new_watermarks,
    )
