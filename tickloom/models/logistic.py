"""Distributed logistic regression that trains multiple models in each pass over the data."""

import json
from collections.abc import Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tickloom.functions.values import double, exprs
from tickloom.models.newton import NewtonOptimizer, Penalty, loss_sums
from tickloom.schemas import FEATURES
from tickloom.session import create_small_dataframe
from tickloom.sources.folder import Folder

# Predict the positive class (price up) when its probability exceeds 0.5.
PREDICTION_EXPR = "int(probability > 0.5) AS prediction"

# Log-odds magnitude for a model trained on a single class, whose true optimum is at infinity.
SATURATED_LOGIT = 40.0


@dataclass(frozen=True)
class LogisticModel:
    features: list[str]
    weights: list[float]
    intercept: float
    n_train: int = 0
    n_up: int = 0
    objective: float | None = None
    hessian: list[list[float]] | None = None

    @property
    def is_fitted(self) -> bool:
        """False for a constant model, which is used when the training data is missing a class."""
        return self.objective is not None

    @property
    def logit(self) -> str:
        """SQL expression for the log-odds of the positive class."""
        terms = (
            f"{double(weight)} * {name}"
            for name, weight in zip(self.features, self.weights)
        )
        return f"({' + '.join([double(self.intercept), *terms])})"

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` columns to a batch or streaming DataFrame."""
        return df.selectExpr(
            "*", f"1 / (1 + exp(-{self.logit})) AS probability"
        ).selectExpr("*", PREDICTION_EXPR)

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).add_text("model.json", json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        return cls(**json.loads(Folder(spark, path).read_text("model.json")))

    @classmethod
    def constant(
        cls, features: Sequence[str], n_train: int = 0, n_up: int = 0
    ) -> "LogisticModel":
        """Create an intercept-only model for single-class or empty training data."""
        intercept = float(np.sign(2 * n_up - n_train)) * SATURATED_LOGIT
        return cls(list(features), [0.0] * len(features), intercept, n_train, n_up)


@dataclass(frozen=True)
class FitSpec:
    """Training configuration for one model: the data segments to train on (None for all) and the penalty."""

    segments: Collection[Hashable] | None = None
    penalty: Penalty | None = None

    def uses(self, segment: Hashable) -> bool:
        return self.segments is None or segment in self.segments


def build_example_matrix(
    batch: pa.RecordBatch | pa.Table, features: Sequence[str]
) -> np.ndarray:
    columns = [np.asarray(batch[name]) for name in features]
    return np.column_stack(
        [*columns, np.ones(batch.num_rows), np.asarray(batch["target"])]
    )


def fit_logistic(
    labelled: DataFrame,
    penalty: Penalty | None = None,
    features: Sequence[str] = FEATURES,
) -> LogisticModel:
    """Fit one model by minimizing total log loss plus `penalty` (default: half the squared L2 norm of the weights)."""
    return fit_logistic_models(
        labelled, {"pooled": FitSpec(penalty=penalty)}, features=features
    )["pooled"]


def fit_logistic_models[K: Hashable](
    labelled: DataFrame,
    fits: Mapping[K, FitSpec],
    segment: str = "0",
    features: Sequence[str] = FEATURES,
) -> dict[K, LogisticModel]:
    """Fit all models in `fits` in shared passes. `segment` is a low-cardinality SQL expression that groups the rows.

    With the default features, each pass returns 91 loss, gradient and Hessian sums per model, regardless of row count.
    """
    if not fits:
        return {}
    blocks = _pack_example_blocks(labelled, segment, features).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        optimizers = {
            name: NewtonOptimizer(spec.penalty or Penalty.ridge(len(features)))
            for name, spec in fits.items()
        }
        models = {}
        while optimizers:
            totals = _aggregate_loss_sums(
                blocks,
                [
                    (fits[name], optimizer.trial)
                    for name, optimizer in optimizers.items()
                ],
            )
            for (name, optimizer), (n_train, n_up, *sums) in zip(
                optimizers.items(), totals
            ):
                if model := _step_optimizer(
                    optimizer, np.array(sums), int(n_train), int(n_up), features
                ):
                    models[name] = model
            optimizers = {
                name: optimizer
                for name, optimizer in optimizers.items()
                if name not in models
            }
        return {name: models[name] for name in fits}
    finally:
        blocks.unpersist()


def predict_by_key(
    df: DataFrame, key: str, models: Mapping[Hashable, LogisticModel]
) -> DataFrame:
    """Inner join a small set of models trained on `FEATURES` to `df` on `key`, adding `model` and `prediction`."""
    models_df = create_small_dataframe(
        df.sparkSession,
        [(name, asdict(model)) for name, model in models.items()],
        f"{key} {dict(df.dtypes)[key]}, "
        "model STRUCT<weights: ARRAY<DOUBLE>, intercept: DOUBLE, n_train: BIGINT, n_up: BIGINT, objective: DOUBLE>",
    )
    logit = " + ".join(
        [
            "model.intercept",
            *(f"model.weights[{i}] * {name}" for i, name in enumerate(FEATURES)),
        ]
    )
    return df.join(broadcast(models_df), key).selectExpr(
        "*", f"int({logit} > 0) AS prediction"
    )


def _step_optimizer(
    optimizer: NewtonOptimizer,
    sums: np.ndarray,
    n_train: int,
    n_up: int,
    features: Sequence[str],
) -> LogisticModel | None:
    """Run one optimizer step. Return the model if training has finished, otherwise None."""
    has_unpenalized_intercept = optimizer.penalty.stiffness[-1, -1] == 0
    if n_up in (0, n_train) and has_unpenalized_intercept:
        return LogisticModel.constant(features, n_train, n_up)
    if not np.isfinite(sums).all() and np.isinf(optimizer.objective):
        raise ValueError("training rows must have a target and finite features")
    optimizer.observe(sums)
    if not optimizer.done:
        return None
    *weights, intercept = optimizer.coefficients.tolist()
    return LogisticModel(
        list(features),
        weights,
        intercept,
        n_train,
        n_up,
        float(optimizer.objective),
        optimizer.hessian.tolist(),
    )


def _pack_example_blocks(
    labelled: DataFrame, segment: str, features: Sequence[str]
) -> DataFrame:
    """Serialize rows into per-segment matrices once to avoid row-by-row conversion in later passes."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples, segments = (
                build_example_matrix(batch, features),
                batch["segment"].dictionary_encode(),
            )
            codes = np.asarray(segments.indices)
            packed = [
                examples[codes == code].tobytes()
                for code in range(len(segments.dictionary))
            ]
            yield pa.record_batch(
                {
                    "segment": segments.dictionary,
                    "examples": pa.array(packed, pa.binary()),
                }
            )

    df = labelled.selectExpr(f"{segment} AS segment", *features, "target")
    return df.mapInArrow(
        pack_partition, f"segment {dict(df.dtypes)['segment']}, examples BINARY"
    )


def _aggregate_loss_sums(
    blocks: DataFrame, trials: list[tuple[FitSpec, np.ndarray]]
) -> np.ndarray:
    """Compute each trial's row count, positive label count and `loss_sums` in a single pass."""
    n_coefficients = len(trials[0][1])
    shape = (len(trials), 3 + n_coefficients + n_coefficients * n_coefficients)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            for segment, packed in zip(batch["segment"].to_pylist(), batch["examples"]):
                examples = np.frombuffer(packed.as_buffer()).reshape(
                    -1, n_coefficients + 1
                )
                for total, (spec, coefficients) in zip(totals, trials):
                    if spec.uses(segment):
                        total += [
                            len(examples),
                            examples[:, -1].sum(),
                            *loss_sums(examples, coefficients),
                        ]
        yield pa.record_batch({"cell": np.arange(totals.size), "value": totals.ravel()})

    cell_sums = (
        blocks.mapInArrow(aggregate_partition, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .agg(*exprs("sum(value)"))
    )
    totals = np.zeros(shape)
    for cell, value in cell_sums.collect():
        totals.flat[cell] = value
    return totals
