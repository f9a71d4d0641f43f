"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation uses their agreement to
estimate each function's confusion matrix (Dawid and Skene, 1979). The resulting posterior labels train a hashed
linear scorer, which generalises to texts that the heuristics miss.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tickloom.llm.arrays import to_binary_array, concat_ranges, run_offsets
from tickloom.llm.batches import map_each_batch
from tickloom.llm.corpus import text_or_empty, select_texts, uniform
from tickloom.llm.linear import BYTE_SHAPE_TABLE, HashedScorer, fit_scorer, logistic
from tickloom.llm.quality_rules import SYMBOLS
from tickloom.llm.words import TokenizedTexts, byte_lookup_table

BAD, GOOD, ABSTAIN = range(3)
MAX_LABELLING_FUNCTIONS = 12
MIN_WORDS_TO_VOTE = 8
BYTES_PER_WORD = 8
EM_STEPS = 200

# Prior pseudo-counts for each labelling function, indexed by [true label, vote].
# They prevent label switching and provide a fallback when the corpus is too small to estimate from.
PRIOR_VOTES = np.array([[4.0, 4.0], [0.1, 7.9]])

PUNCTUATION = byte_lookup_table(
    bytes(byte for byte in range(33, 127) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good if `measure` is at most `good_up_to`, bad if it is at least `bad_from`, and abstains otherwise.

    Abstains on texts with fewer than `MIN_WORDS_TO_VOTE` words unless `by_characters` is set.
    """

    name: str
    measure: Callable[[TokenizedTexts], np.ndarray]
    good_up_to: float
    bad_from: float
    by_characters: bool = False

    def votes(self, words: TokenizedTexts) -> np.ndarray:
        metric = self.measure(words)
        min_words = 1 if self.by_characters else MIN_WORDS_TO_VOTE
        conditions = [
            words.counts < min_words,
            metric >= self.bad_from,
            metric <= self.good_up_to,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


def _per_word(words: TokenizedTexts, counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(words.counts, 1)


def _bytes_per_word(words: TokenizedTexts, byte_mask: np.ndarray) -> np.ndarray:
    """Return the ratio of bytes selected by `byte_mask` to words in each text.

    For short texts the word count is estimated from the byte length, with a lower bound so that a single full stop
    is not penalised.
    """
    estimated_word_counts = np.maximum(
        np.diff(words.byte_offsets) / BYTES_PER_WORD, MIN_WORDS_TO_VOTE
    )
    return words.count_bytes(byte_mask) / np.where(
        words.counts < MIN_WORDS_TO_VOTE, estimated_word_counts, words.counts
    )


def _symbol_ratio(words: TokenizedTexts) -> np.ndarray:
    return _bytes_per_word(words, SYMBOLS.take(words.data))


def _punctuation_ratio(words: TokenizedTexts) -> np.ndarray:
    """Return the number of punctuation marks per word.

    In short texts, marks next to a digit are ignored so that one date or phone number does not cause a bad vote.
    """
    is_punctuation = PUNCTUATION.take(words.data)
    short_text_lengths = np.diff(words.byte_offsets) * (
        words.counts < MIN_WORDS_TO_VOTE
    )
    offsets = concat_ranges(
        words.byte_offsets[:-1], np.maximum(short_text_lengths - 1, 0)
    )
    for current, neighbour in ((offsets, offsets + 1), (offsets + 1, offsets)):
        is_punctuation[current] &= BYTE_SHAPE_TABLE[words.data[neighbour]] != ord("0")
    return _bytes_per_word(words, is_punctuation)


def _uppercase_ratio(words: TokenizedTexts) -> np.ndarray:
    return _bytes_per_word(words, words.data - ord("A") < 26)


def _non_lowercase_ending_ratio(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of words that do not end in a lower-case letter."""
    return _per_word(
        words,
        words.count_words(BYTE_SHAPE_TABLE[words.data[words.ends - 1]] != ord("a")),
    )


def _repeated_trigram_ratio(words: TokenizedTexts) -> np.ndarray:
    return _per_word(words, words.count_words(words.in_repeated_trigram))


def _consecutive_repeat_ratio(words: TokenizedTexts) -> np.ndarray:
    return _per_word(words, words.count_words(words.stutters))


def _local_repeat_ratio(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of words that repeat an earlier word in the same 20-word block."""
    word_indices = np.arange(len(words.starts))
    block_starts = (
        word_indices - (word_indices - words.offsets[words.text_numbers]) % 20
    )
    keys = np.sort(block_starts << 32 | words.hashes.astype(np.uint32))
    distinct_counts = np.bincount(
        words.text_numbers[run_offsets(keys)[:-1]], minlength=len(words.counts)
    )
    return _per_word(words, words.counts - distinct_counts)


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", _symbol_ratio, 0.05, 0.25, by_characters=True),
    LabellingFunction("punctuation", _punctuation_ratio, 0.35, 0.5, by_characters=True),
    LabellingFunction("capitals", _uppercase_ratio, 0.6, 1.5, by_characters=True),
    LabellingFunction("odd endings", _non_lowercase_ending_ratio, 0.3, 0.45),
    LabellingFunction("repeated phrases", _repeated_trigram_ratio, 0.3, 0.7),
    LabellingFunction("stutters", _consecutive_repeat_ratio, 0.1, 0.3),
    LabellingFunction("monotony", _local_repeat_ratio, 0.25, 0.35),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model, where `vote_chances[labeller, label, vote]` is P(vote | label) for that labeller.

    Abstentions are ignored. Otherwise short texts, on which most labellers abstain, would form their own class.
    """

    good_share: float
    vote_chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, doc_counts: np.ndarray) -> "LabelModel":
        """Fit the model to the distinct vote patterns in `votes`, weighted by `doc_counts`."""
        one_hot_votes = votes[:, :, None] == [BAD, GOOD]
        prob_good = 1 - np.minimum((votes == BAD).sum(axis=1), 2) / 2
        for _ in range(EM_STEPS):
            class_counts = (
                np.column_stack([1 - prob_good, prob_good]) * doc_counts[:, None]
            )
            vote_counts = (
                np.einsum("pc,plv->lcv", class_counts, one_hot_votes) + PRIOR_VOTES
            )
            good_prior = (class_counts[:, GOOD].sum() + 3) / (doc_counts.sum() + 4)
            model = cls(
                good_prior, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            prob_good = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of votes."""
        return logistic(self.prior_margin + self.evidence(votes))

    def evidence(self, votes: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of good to bad for each row of votes."""
        log_ratios = np.log(self.vote_chances[:, GOOD] / self.vote_chances[:, BAD])
        return (log_ratios * (votes[:, :, None] == [BAD, GOOD])).sum(axis=(1, 2))

    @property
    def prior_margin(self) -> float:
        """Prior log odds that a document is good."""
        return np.log(self.good_share / (1 - self.good_share))

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.vote_chances * np.array([[1 - self.good_share], [self.good_share]])
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))


@dataclass(frozen=True)
class WeakScorer(HashedScorer):
    """A hashed scorer that adds label model evidence for short texts, whose features carry little signal.

    A short text with no votes falls back to the prior.
    """

    model: LabelModel
    labellers: Sequence[LabellingFunction]

    def margins(self, words: TokenizedTexts) -> np.ndarray:
        margins = super().margins(words)
        short_indices = np.flatnonzero(
            (words.counts > 0) & (words.counts < MIN_WORDS_TO_VOTE)
        )
        if len(short_indices):
            votes = _votes(
                to_binary_array(words.data, words.byte_offsets).take(short_indices),
                self.labellers,
            )
            adjusted_margins = margins[short_indices] + self.model.evidence(votes)
            margins[short_indices] = np.where(
                (votes != ABSTAIN).any(axis=1),
                adjusted_margins,
                self.model.prior_margin,
            )
        return margins


def fit_label_model(
    docs: DataFrame, labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> tuple[LabelModel, int]:
    """Return a label model fitted on all documents, and the document count. Only vote pattern counts are collected."""
    if not 1 <= len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    shape = (3,) * len(labellers)

    def count_patterns(batch: pa.RecordBatch) -> tuple:
        return np.unique(
            np.ravel_multi_index(_votes(batch["text"], labellers).T, shape),
            return_counts=True,
        )

    batch_counts = map_each_batch(
        select_texts(docs).select("text"),
        count_patterns,
        "pattern long, documents long",
    )
    pattern_counts = (
        batch_counts.groupBy("pattern")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
        .sort_by("pattern")
    )
    patterns, doc_counts = (column.to_numpy() for column in pattern_counts.columns)
    votes = np.column_stack(np.unravel_index(patterns, shape))
    return LabelModel.fit(votes, doc_counts), int(doc_counts.sum())


def fit_weak_scorer(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    most_rows: int = 8000,
) -> HashedScorer:
    """Train a scorer on the posterior labels of up to `most_rows` distinct texts, sampled by hash."""
    model, num_docs = fit_label_model(docs, labellers)

    def label_batch(batch: pa.RecordBatch) -> list:
        return [batch["text"], model.posterior(_votes(batch["text"], labellers))]

    candidates = (
        select_texts(docs)
        .select("text")
        .filter(uniform("text") < most_rows / max(num_docs, 1))
    )
    sample = candidates.distinct().orderBy(xxhash64("text")).limit(most_rows)
    scorer = fit_scorer(
        map_each_batch(sample, label_batch, "text string, label double")
    )
    return WeakScorer(scorer.weights, scorer.bias, model, labellers)


def classify_quality(
    docs: DataFrame, scorer: HashedScorer, min_score: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score` and `kept` for each row.

    Null, empty and blank texts score 0. A text is not penalised just for being short.
    """
    scored = docs.select(
        col("doc_id").cast("long"), scorer.score(text_or_empty()).alias("score")
    )
    return scored.withColumn("kept", col("score") >= min_score)


def filter_by_quality(
    docs: DataFrame, scorer: HashedScorer, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that `classify_quality` marks as `kept`."""
    return docs.filter(scorer.score(text_or_empty()) >= min_score)


def _votes(texts: pa.Array, labellers: Sequence[LabellingFunction]) -> np.ndarray:
    words = TokenizedTexts(texts)
    return np.column_stack([labeller.votes(words) for labeller in labellers])
