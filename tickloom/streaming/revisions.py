"""Streaming jobs that upsert late and corrected data into the bar, feature and model metric tables.

These jobs accept arbitrarily late data, so they keep state in their tables instead of Spark's state store.
Each batch shuffles and writes only the rows it may affect, regardless of the size of the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.metrics import (
    CONFUSION_CELLS,
    confusion_count_exprs,
    classification_metric_exprs,
)
from tickloom.functions.values import exprs, is_in_epoch_days
from tickloom.jobs.features import upsert_features
from tickloom.jobs.reach import Reach, earliest_affected_dates
from tickloom.operators import cleaning
from tickloom.operators.bars import select_closes
from tickloom.operators.downloads import select_downloads
from tickloom.operators.outcomes import (
    PREDICTION_KEY,
    IS_VALID_PREDICTION,
    with_outcomes,
)
from tickloom.operators.rows import Universe, latest_per_key, filter_to_universe
from tickloom.schemas import BAR_KEY, BAR_VALUES, FEATURE_TABLE_SCHEMA, FEATURES
from tickloom.session import broadcast_if_small, run_concurrently
from tickloom.sources.scratch import materialize, temporary_folder
from tickloom.sources.table import Run
from tickloom.streaming.job import TableStreamJob


class RawFileStream(TableStreamJob):
    """Cleans incoming vendor files, keeping the last line of the latest download for each ticker and date."""

    inputs = ("raw_files",)
    BARS = (
        "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
        "file_id BIGINT, index BIGINT"
    )

    def __init__(self, spark: SparkSession, folder: str, universe: Universe = None):
        super().__init__(spark, folder)
        self.universe = universe
        self.bars = self.table("ohlcv")
        self.refused_files = self.table("refused_files")
        self.rejected_lines = self.table("rejected_lines")

    def prepare(self, raw_files: DataFrame) -> DataFrame:
        return raw_files.select("file_id", "file_name", "body")

    def process(self, batch: DataFrame, run: Run) -> None:
        lines = cleaning.data_lines(
            filter_to_universe(select_downloads(batch), self.universe), keep_empty=True
        )
        with temporary_folder(self.spark, "batch") as folder:
            parsed = materialize(cleaning.parsed_lines(lines), "lines", folder)
            run_concurrently(
                self.spark,
                lambda: self._merge_newer(
                    parsed.filter("date IS NOT NULL"), run, folder
                ),
                lambda: self.refused_files.append(cleaning.refusals_of(parsed), run),
                lambda: self.rejected_lines.append(cleaning.rejects_of(parsed), run),
            )

    def _merge_newer(self, bars: DataFrame, run: Run, folder: str) -> None:
        version_expr = "struct(file_id, index)"
        columns = (*BAR_KEY, *BAR_VALUES, "file_id", "index")
        existing_bars = self.bars.read(
            self.BARS, only=Reach.of(earliest_affected_dates(bars), folder).narrow
        )
        existing_versions = existing_bars.selectExpr(
            *BAR_KEY, f"{version_expr} AS stored_source"
        )
        incoming_bars = latest_per_key(
            bars.select(*columns), BAR_KEY, version_expr
        ).join(existing_versions, list(BAR_KEY), "left")
        newer_bars = incoming_bars.filter(
            f"stored_source IS NULL OR {version_expr} > stored_source"
        )
        self.bars.merge(newer_bars.select(*columns), BAR_KEY, run)

    def result(self) -> DataFrame:
        return self.bars.read(or_empty=self.BARS)


class FeatureStream(TableStreamJob):
    """Upserts features from the latest bar for each ticker and date, recomputing later dates after a correction."""

    inputs = ("ohlcv",)

    def __init__(self, spark: SparkSession, folder: str, universe: Universe = None):
        super().__init__(spark, folder)
        self.universe = universe
        self.closes = self.table("closes")
        self.features = self.table("technical_features")

    def prepare(self, bars: DataFrame) -> DataFrame:
        return select_closes(bars)

    def process(self, batch: DataFrame, run: Run) -> None:
        self.closes.append(batch, run)
        with temporary_folder(self.spark, "batch") as folder:
            affected_range = Reach.of(
                filter_to_universe(earliest_affected_dates(batch), self.universe),
                folder,
            )
            upsert_features(
                self.features,
                self.closes.read(),
                affected_range,
                run,
                newest_only=True,
                within=folder,
            )

    def result(self) -> DataFrame:
        return self.features.read(or_empty=FEATURE_TABLE_SCHEMA).select(
            *BAR_KEY, "bar_id", *FEATURES
        )


class ModelMetricsStream(TableStreamJob):
    """Maintains monthly metrics per model. A prediction and its outcome may arrive in either order."""

    inputs = ("predictions", "ohlcv")
    LOGGED = (*PREDICTION_KEY, "prediction_id", "prediction", "probability")
    CALLS = (
        "model STRING, ticker STRING, date DATE, prediction_id BIGINT, prediction INT, probability DOUBLE, "
        "next_date DATE, target INT"
    )
    METRICS = (
        "model STRING, month_start DATE, n_pending BIGINT, tn BIGINT, fp BIGINT, fn BIGINT, tp BIGINT, "
        "accuracy DOUBLE, precision DOUBLE, recall DOUBLE"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.closes = self.table("closes")
        self.calls = self.table("calls")
        self.metrics = self.table("metrics")

    def prepare(self, predictions: DataFrame, bars: DataFrame) -> DataFrame:
        # Union both streams into one query so they share a checkpoint and stay in sync across restarts.
        closes = select_closes(bars)
        return predictions.select(*self.LOGGED).unionByName(
            closes, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, run: Run) -> None:
        bars = select_closes(batch.filter("bar_id IS NOT NULL"))
        self.closes.append(bars, run)
        with temporary_folder(self.spark, "batch") as folder:
            self._resolve_calls(batch, run, folder)
        self._recount_months(run)

    def result(self) -> DataFrame:
        return self.metrics.read(or_empty=self.METRICS)

    def _resolve_calls(self, batch: DataFrame, run: Run, folder: str) -> None:
        """Recompute and upsert the outcomes of predictions that the batch may affect.

        For each ticker, this covers predictions from its earliest date in the batch onward, plus those on the
        preceding bar. An older prediction with no matching bar is not re-evaluated until that bar arrives.
        """
        batch_range = Reach.of(earliest_affected_dates(batch), folder)
        closes = self.closes.read()
        prior_closes = closes.join(
            broadcast_if_small(batch_range.tickers, batch_range.count), "ticker"
        ).filter("date < since")
        previous_bar_dates = prior_closes.groupBy("ticker").agg(
            F.max("date").alias("date")
        )
        affected_range = Reach.of(
            earliest_affected_dates(previous_bar_dates.union(batch_range.tickers)),
            folder,
        )
        existing_predictions = self.calls.read(
            self.CALLS, only=affected_range.narrow
        ).select(*self.LOGGED)
        predictions = existing_predictions.unionByName(
            batch.filter("prediction_id IS NOT NULL").select(*self.LOGGED)
        )
        resolved = with_outcomes(predictions, affected_range.narrow(closes))
        self.calls.merge(
            resolved.select(*self.LOGGED, "next_date", "target"), PREDICTION_KEY, run
        )

    def _recount_months(self, run: Run) -> None:
        month_expr = "trunc(date, 'month')"
        affected_months = (
            self.calls.last_written()
            .selectExpr(f"collect_set(unix_date({month_expr}))")
            .first()[0]
        )
        predictions = self.calls.read(
            only=lambda df: df.filter(is_in_epoch_days(month_expr, affected_months))
        )
        monthly_counts = predictions.groupBy(
            *exprs("model", f"{month_expr} AS month_start")
        ).agg(
            *exprs(
                f"count_if({IS_VALID_PREDICTION} AND target IS NULL) AS n_pending",
                *confusion_count_exprs(),
            )
        )
        delete_condition = f"n_pending + {' + '.join(CONFUSION_CELLS)} = 0"
        self.metrics.merge(
            monthly_counts.selectExpr("*", *classification_metric_exprs()),
            ("model", "month_start"),
            run,
            delete_condition,
        )
