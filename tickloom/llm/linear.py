"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tickloom.llm.arrays import (
    sliding_number_view,
    zero_pad,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from tickloom.llm.batches import iter_bounded_slices, stored
from tickloom.llm.words import TokenizedTexts
from tickloom.sources.scratch import temporary_folder

FAMILY_BITS = 16
# Scale factor for each feature family: words, word bigrams, repetition, byte trigrams and byte-shape trigrams.
FAMILY_GAINS = (4.0, 4.0, 4.0, 8.0, 4.0)
NUM_FEATURES = len(FAMILY_GAINS) << FAMILY_BITS
# Counts are divided by their family's total plus this term, so very short texts give only a weak signal.
SMOOTHING = 20

ROWS_PER_TASK = 1000
DESCENT_STEPS = 12_000
LEARNING_RATE = 0.1
CALIBRATION_FOLDS = 5

# Maps bytes to shapes: `a` for lowercase and non-ASCII, `A` for uppercase, `0` for digits; others are unchanged.
BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = BYTE_SHAPE_TABLE[128:] = ord("a")
BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class HashedScorer:
    """A logistic regression model on hashed features: P(label = 1) is `logistic(weights @ features + bias)`."""

    weights: np.ndarray
    bias: float

    def margins(self, tokenized: TokenizedTexts) -> np.ndarray:
        margins = np.full(len(tokenized.counts), self.bias)
        for weights, (indices, offsets, scale) in zip(
            np.split(self.weights, len(FAMILY_GAINS)), _extract_features(tokenized)
        ):
            margins += scale * row_sums(weights.take(indices), offsets, np.float64)
        return margins

    def probabilities(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts with no words score 0."""
        return np.where(tokenized.counts == 0, 0.0, logistic(self.margins(tokenized)))

    def score(self, text_col: Column) -> Column:
        """Apply `probabilities` to a non-null text column using an Arrow UDF."""

        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        self.probabilities(TokenizedTexts(texts[chunk]))
                        for chunk in iter_bounded_slices(texts)
                    ]
                )
            )

        return arrow_udf(probabilities, "double")(text_col)


def logistic(margins: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


def fit_scorer(sample_df: DataFrame) -> HashedScorer:
    """Fit a scorer on a bounded sample of distinct `text` with `label` in [0, 1]. An empty sample gives scores of 0.5.

    80% of the rows are hash-partitioned across tasks that each run stochastic gradient descent, and their weights
    are averaged (Zinkevich et al., 2010). The other 20% are held out to calibrate the margins with Platt scaling.
    """
    with temporary_folder(sample_df.sparkSession, "training") as folder:
        sample_df = stored(
            sample_df.select("text", "label", xxhash64("text").alias("hash")),
            "sample",
            folder,
        )
        is_held_out = pmod("hash", lit(CALIBRATION_FOLDS)) == 0
        train_df = sample_df.filter(~is_held_out)
        num_tasks = max(ceil(train_df.count() / ROWS_PER_TASK), 1)
        partitioned_df = train_df.repartitionById(
            num_tasks, pmod(xxhash64("hash"), lit(num_tasks)).cast("int")
        )
        task_weights = [
            np.frombuffer(row.fit, np.float32)
            for row in partitioned_df.mapInArrow(
                _run_gradient_descent, "fit binary"
            ).collect()
        ]
        mean_weights = np.mean(
            task_weights or np.zeros((1, NUM_FEATURES + 1), np.float32), axis=0
        )
        raw_scorer = HashedScorer(mean_weights[:-1], float(mean_weights[-1]))
        held_out = sample_df.filter(is_held_out).select(
            "hash", raw_scorer.score(col("text")).alias("score"), "label"
        )
        held_out = held_out.toArrow().sort_by("hash")
    scores, labels = (held_out[name].to_numpy() for name in ("score", "label"))
    scores, labels = np.clip(scores[scores > 0], 1e-12, 1 - 1e-12), labels[scores > 0]
    slope, intercept = platt_scaling(np.log(scores / (1 - scores)), labels)
    return HashedScorer(
        np.float32(slope) * raw_scorer.weights, slope * raw_scorer.bias + intercept
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate margins. Regularisation keeps them near 1 and 0 on small samples."""
    num_positives = labels.sum()
    num_negatives = (1 - labels).sum()
    if min(num_positives, num_negatives) < 1:
        return 1.0, 0.0
    targets = labels * (num_positives + 1) / (num_positives + 2) + (1 - labels) / (
        num_negatives + 2
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    params = np.zeros(2)
    for _ in range(50):
        predicted = logistic(inputs @ params)
        hessian = inputs.T @ (inputs * (predicted * (1 - predicted))[:, None]) + np.eye(
            2
        )
        params -= np.linalg.solve(
            hessian, inputs.T @ (predicted - targets) + params - prior
        )
    return float(params[0]), float(params[1])


def _extract_features(
    tokenized: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each family's feature indices (one per occurrence), per-text offsets and per-text scale factors."""
    bigrams, bigram_offsets = tokenized.ngrams(2)
    families = (
        (tokenized.hashes.astype(np.uint16), tokenized.offsets),
        (bigrams.astype(np.uint16), bigram_offsets),
        (tokenized.stutters + 2 * tokenized.in_repeated_trigram, tokenized.offsets),
        (
            _hash_byte_trigrams(tokenized.data, tokenized.byte_offsets),
            tokenized.byte_offsets,
        ),
        (
            _hash_byte_trigrams(
                BYTE_SHAPE_TABLE.take(tokenized.data), tokenized.byte_offsets
            ),
            tokenized.byte_offsets,
        ),
    )
    for gain, (indices, offsets) in zip(FAMILY_GAINS, families, strict=True):
        yield indices, offsets, gain / (np.diff(offsets) + SMOOTHING)


def _hash_byte_trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the byte trigram at each position to a feature index. Each text's last two are truncated at its end."""
    trigrams = sliding_number_view(zero_pad(data, after=4), "<u4")[:-1] & np.uint32(
        0xFFFFFF
    )
    for remaining_bytes, mask in ((2, 0xFFFF), (1, 0xFF)):
        trigrams[
            offsets[1:][np.diff(offsets) >= remaining_bytes] - remaining_bytes
        ] &= mask
    return trigrams * np.uint32(0x9E3779B1) >> np.uint32(32 - FAMILY_BITS)


def _build_sparse_rows(
    tokenized: TokenizedTexts,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a sparse vector for each text as its distinct feature indices and their values."""
    keys, scales = [], []
    for family, (indices, offsets, scale) in enumerate(_extract_features(tokenized)):
        keys.append(
            offsets_to_row_indices(offsets) * NUM_FEATURES
            + (family << FAMILY_BITS)
            + indices
        )
        scales.append(scale)
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    text_ids, feature_ids = np.divmod(keys[runs[:-1]], NUM_FEATURES)
    values = (
        np.diff(runs) * np.array(scales)[feature_ids >> FAMILY_BITS, text_ids]
    ).astype(np.float32)
    split_points = np.searchsorted(text_ids, np.arange(1, len(tokenized.counts)))
    return list(
        zip(
            np.split(feature_ids.astype(np.int32), split_points),
            np.split(values, split_points),
            strict=True,
        )
    )


def _run_gradient_descent(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run SGD on one partition, independently of input row order. The last weight is the bias."""
    examples = []
    for batch in (
        batch[chunk]
        for batch in batches
        for chunk in iter_bounded_slices(batch["text"])
    ):
        sparse_rows = _build_sparse_rows(TokenizedTexts(batch["text"]))
        examples += zip(
            batch["hash"].to_pylist(),
            batch["label"].to_pylist(),
            sparse_rows,
            strict=True,
        )
    if not examples:
        return
    examples.sort(key=lambda example: example[0])
    weights = np.zeros(NUM_FEATURES + 1, np.float32)
    for step, example_index in enumerate(
        np.random.default_rng(0).integers(len(examples), size=DESCENT_STEPS)
    ):
        _, label, (indices, values) = examples[example_index]
        active_weights = weights.take(indices)
        delta = np.float32(
            LEARNING_RATE
            * (1 - step / DESCENT_STEPS)
            * (label - logistic(active_weights @ values + weights[-1]))
        )
        weights.put(indices, active_weights + delta * values)
        weights[-1] += delta
    yield pa.record_batch({"fit": [weights.tobytes()]})
