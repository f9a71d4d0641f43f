"""Online training of a price direction classifier on the bar stream."""

import json
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickloom.models.logistic import LogisticModel, fit_logistic
from tickloom.models.newton import Penalty
from tickloom.operators.dataset import IS_COMPLETE
from tickloom.operators.rows import Universe, filter_to_universe
from tickloom.schemas import BAR_KEY, FEATURES
from tickloom.session import run_concurrently
from tickloom.sources.folder import Folder
from tickloom.sources.table import Run
from tickloom.streaming.bar_state import accepted_bars
from tickloom.streaming.job import TableStreamJob

# The untrained model always predicts 0.5. It uses the batch model's regularization, plus a small penalty
# on the intercept to keep it finite while all labels belong to one class.
INITIAL_MODEL = replace(
    LogisticModel.constant(FEATURES),
    hessian=np.diag([1.0] * len(FEATURES) + [1e-6]).tolist(),
)


class OnlineTrainingStream(TableStreamJob):
    """Scores each micro-batch of bars, then trains on the newly available labels (test-then-train).

    A bar's label is known once the ticker's next bar arrives. The model is a logistic regression that
    summarizes past batches by its coefficients and their Hessian (a recursive Laplace approximation).
    These form the prior for the next fit, so an update reads only new rows yet approximates a fit on
    the full history. `memory` is the forgetting factor: below 1, each batch discounts older ones by it.
    """

    inputs = ("ohlcv",)
    CALLS = (
        "ticker STRING, date DATE, bar_id BIGINT, batch_no BIGINT, n_learned BIGINT, probability DOUBLE, "
        "prediction INT"
    )
    LABELS = "ticker STRING, date DATE, label_date DATE, target INT"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        universe: Universe = None,
        memory: float = 1.0,
    ):
        super().__init__(spark, folder)
        self.universe = universe
        self.memory = memory
        self.calls = self.table("calls")
        self.labels = self.table("labels")
        self._models = Folder(spark, f"{folder}/model")

    def prepare(self, bars: DataFrame) -> DataFrame:
        return accepted_bars(bars)

    def process(self, batch_df: DataFrame, run: Run) -> None:
        # Spark commits state only after the batch is fully consumed, so read it even if the writes are skipped.
        batch_df.persist().count()
        try:
            last_trained_batch, model = self._latest()
            if last_trained_batch < run.position:
                self._score_and_learn(
                    filter_to_universe(batch_df, self.universe), model, run
                )
        finally:
            batch_df.unpersist()

    def model(self) -> LogisticModel:
        """Return the current model."""
        return self._latest()[1]

    def result(self) -> DataFrame:
        """Return each prediction with the model's training row count at scoring time and its label, if known."""
        return self.calls.read(or_empty=self.CALLS).join(
            self.labels.read(or_empty=self.LABELS), list(BAR_KEY), "left"
        )

    def _latest(self) -> tuple[int, LogisticModel]:
        snapshot = json.loads(self._models.last_version() or "null")
        return (
            (snapshot["batch_no"], LogisticModel(**snapshot["model"]))
            if snapshot
            else (-1, INITIAL_MODEL)
        )

    def _score_and_learn(self, bars: DataFrame, model: LogisticModel, run: Run) -> None:
        version_exprs = (
            f"{run.position}L AS batch_no",
            f"{model.n_train}L AS n_learned",
        )
        scored_df = model.score(bars.filter(IS_COMPLETE))
        predictions = scored_df.selectExpr(
            *BAR_KEY, "bar_id", *version_exprs, "probability", "prediction"
        )
        labelled_df = bars.selectExpr(
            "ticker",
            *(f"prior_{name} AS {name}" for name in ("date", *FEATURES)),
            "date AS label_date",
            "int(close > prior_close) AS target",
        ).filter(IS_COMPLETE)
        precision_matrix = self.memory * np.array(model.hessian) + (
            1 - self.memory
        ) * np.array(INITIAL_MODEL.hessian)
        prior = Penalty(np.array([*model.weights, model.intercept]), precision_matrix)
        new_model, *_ = run_concurrently(
            self.spark,
            lambda: fit_logistic(labelled_df, prior),
            lambda: self.calls.append(predictions, run),
            lambda: self.labels.append(labelled_df.drop(*FEATURES), run),
        )
        new_model = replace(
            new_model,
            n_train=model.n_train + new_model.n_train,
            n_up=model.n_up + new_model.n_up,
        )
        self._models.add_version(
            json.dumps({"batch_no": run.position, "model": asdict(new_model)})
        )
