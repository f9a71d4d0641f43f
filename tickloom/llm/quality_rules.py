"""Evaluate document quality with heuristic rules and a classifier trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.arrays import sorted_distinct
from tickloom.llm.batches import map_each_batch
from tickloom.llm.corpus import sample_labelled_texts, select_texts
from tickloom.llm.linear import HashedScorer, fit_scorer
from tickloom.llm.words import TokenizedTexts, byte_lookup_table

SYMBOLS = byte_lookup_table(b"#*$%&|<>")
METRICS_SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


@dataclass(frozen=True)
class QualityThresholds:
    least_words: int = 50
    most_repeated_percent: int = 50
    least_score: float = 0.5


def fit_quality_scorer(
    docs: DataFrame, labels: DataFrame, most_rows: int = 8000
) -> HashedScorer:
    """Fit a binary classifier for `labels.quality` on up to `most_rows` documents. See `sample_labelled_texts`."""
    return fit_scorer(sample_labelled_texts(docs, labels, "quality", most_rows))


def judge_quality(
    docs: DataFrame,
    scorer: HashedScorer,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute the `METRICS_SCHEMA` columns, `base_failed` and `kept` for each row, without a shuffle.

    `word_chars` counts code points in words, `n_symbols` the characters `#*$%&|<>`, `n_dup_lines` non-blank lines
    that duplicate an earlier line, and `n_repeat_words` words that belong to a repeated trigram.
    A text fails the base rules if it is too short or too repetitive. It is kept if it passes them and meets the
    score threshold. Null, empty and blank texts have all-zero counts and fail.
    """

    def compute_metrics(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        return [
            batch["doc_id"],
            words.counts,
            np.diff(words.byte_offsets)
            - words.count_bytes(~words.in_word | (words.data >> 6 == 0b10)),
            words.count_bytes(SYMBOLS.take(words.data)),
            count_duplicate_lines(batch["text"]),
            words.count_words(words.in_repeated_trigram),
            scorer.probabilities(words),
        ]

    is_repetitive = 100 * col(
        "n_repeat_words"
    ) > thresholds.most_repeated_percent * col("n_words")
    base_failed = (col("n_words") < thresholds.least_words) | is_repetitive
    metrics = map_each_batch(select_texts(docs), compute_metrics, METRICS_SCHEMA)
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("score") >= thresholds.least_score),
        }
    )


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts.cast(pa.large_binary()), "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(encoded.dictionary, r"[^\x20\x09-\x0D]").take(
        encoded.indices
    )
    text_indices, line_codes = (
        pc.filter(indices, has_word).to_numpy()
        for indices in (lines.value_parent_indices(), encoded.indices)
    )
    distinct_line_parents = sorted_distinct(text_indices << 32 | line_codes) >> 32
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        distinct_line_parents, minlength=len(texts)
    )
