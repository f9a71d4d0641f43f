"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents.

Texts and terms get the same normalisation, so homoglyphs, leetspeak and invisible characters do not evade matching.
One Aho-Corasick automaton then matches all terms and exception phrases in a single scan.
"""

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import sqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    max_by,
    split,
    struct,
    substring,
    trim,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.arrays import flatten_lists, offsets_to_row_indices, combine_chunks
from tickloom.llm.batches import map_batches, to_python_strings, stored
from tickloom.llm.corpus import sample_labelled_texts, select_texts
from tickloom.llm.linear import logistic
from tickloom.sources.scratch import temporary_folder

# Digits, symbols, and Cyrillic and Greek letters that resemble each Latin letter.
# "1" can mean "i" or "l", so both letters normalise to "i".
HOMOGLYPHS = {
    "a": "4@аα",
    "b": "8вβ",
    "c": "с",
    "d": "ԁ",
    "e": "3еε",
    "g": "9",
    "h": "һн",
    "i": "l1!іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
}
# Standalone numbers, and symbols not followed by a letter, are not treated as letter substitutes.
NON_LETTER_PATTERN = re.compile(
    r"[0-9@$!](?:(?<=[@$!])(?![@$]?[^\W_])|(?<![\w@$].)(?<=[0-9])[0-9]*(?![\w@$]))"
)

# Harmless phrases that contain an insult.
ALLOWED_PHRASES = (
    "trash can",
    "trash bag",
    "clown fish",
    "pond scum",
    "soap scum",
    "idiot proof",
    "pathetic fallacy",
)

STEM_LENGTHS = range(3, 9)
MIN_LIKELIHOOD_RATIO_STAT = 12.0
SPARSITY, SHRINKAGE, FIT_STEPS = 0.2, 0.02, 300


@dataclass(frozen=True)
class Lexicon:
    """Weights for words, phrases and stems such as `idiot*`. Matches inside an `exceptions` phrase are ignored."""

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ALLOWED_PHRASES


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the distinct matched `terms` for each row, without a shuffle.

    The score is `logistic(bias + sum(match weights) / sqrt(1 + word count / 100))`. Null and empty texts score
    `logistic(bias)`.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        terms = list(lexicon.weights)
        weights = list(lexicon.weights.values())
        matcher = TermMatcher(terms, lexicon.exceptions)
        for batch in batches:
            texts = [matcher.fold(text) for text in to_python_strings(batch["text"])]
            matches = [matcher.find(text) for text in texts]
            weight_sums = [
                sum(weights[term_id] for term_id in term_ids) for term_ids in matches
            ]
            margins = lexicon.bias + np.multiply(
                weight_sums, [_length_factor(text) for text in texts]
            )
            yield [
                batch["doc_id"],
                logistic(margins),
                [
                    sorted({terms[term_id] for term_id in term_ids})
                    for term_ids in matches
                ],
            ]

    return map_batches(
        select_texts(docs),
        score_batches,
        "doc_id long, score double, terms array<string>",
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    most_rows: int = 20_000,
    max_terms: int = 5000,
) -> Lexicon:
    """Fit a lexicon to `labels.toxic` (0 or 1) on up to `most_rows` labelled documents. See `sample_labelled_texts`.

    Selects up to `max_terms` candidate words and stems that are significantly associated with toxic documents. A
    non-negative logistic regression then drops the redundant ones. If there are no candidates, the lexicon is
    empty and all texts get the same score.
    """

    def normalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        matcher = TermMatcher([], [])
        for batch in batches:
            yield [
                [matcher.fold(text) for text in to_python_strings(batch["text"])],
                batch["label"],
            ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        matcher = TermMatcher(terms, exceptions)
        for batch in batches:
            texts = to_python_strings(batch["text"])
            term_ids, counts = zip(
                *(
                    np.unique(np.int32(matcher.find(text)), return_counts=True)
                    for text in texts
                )
            )
            yield [
                batch["hash"],
                batch["label"],
                term_ids,
                [n * _length_factor(text) for n, text in zip(counts, texts)],
            ]

    with temporary_folder(docs.sparkSession, "lexicon") as temp_dir:
        sample = sample_labelled_texts(docs, labels, "toxic", most_rows)
        normalized_docs = stored(
            map_batches(sample, normalize_batches, "text string, label double"),
            "folded",
            temp_dir,
        )
        terms = _select_candidate_terms(normalized_docs, max_terms)
        schema = "hash long, label double, terms array<int>, values array<double>"
        features = map_batches(
            normalized_docs.withColumn("hash", xxhash64("text", "label")),
            count_terms,
            schema,
        )
        weights, bias = _fit_weights(features.toArrow().sort_by("hash"), len(terms))
    return Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        bias,
        exceptions,
    )


class TermMatcher:
    """Normalises texts and finds `terms` in them, reporting each match as an index into `terms`."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._letters = _LazyTranslationTable()
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = self.fold(term)[: -1 if term.endswith("*") else None]
            if not pattern.strip():
                raise ValueError(f"the term {term!r} has no letter")
            self._automaton.add_word(
                pattern, [*self._automaton.get(pattern, []), (term_id, len(pattern))]
            )
        self._automaton.make_automaton()

    def fold(self, text: str) -> str:
        """Normalise `text` to lower-case words with homoglyphs replaced, separated and padded by single spaces."""
        normalized_text = NON_LETTER_PATTERN.sub(
            " ", unicodedata.normalize("NFKC", text)
        ).translate(self._letters)
        return f" {' '.join(normalized_text.split())} "

    def find(self, normalized_text: str) -> list[int]:
        if not len(self._automaton):
            return []
        matches = [
            (term_id, end - length + 1, end)
            for end, entries in self._automaton.iter(normalized_text)
            for term_id, length in entries
        ]
        exception_offsets = {
            offset
            for term_id, start, end in matches
            if term_id is None
            for offset in range(start + 1, end)
        }
        return [
            term_id
            for term_id, start, end in matches
            if not exception_offsets
            or not exception_offsets.issuperset(range(start + 1, end))
        ]


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        lowered = chr(code_point).lower()[0]
        category = unicodedata.category(chr(code_point))
        letter = next(
            (
                letter
                for letter, homoglyphs in HOMOGLYPHS.items()
                if lowered in homoglyphs
            ),
            None,
        )
        is_invisible = category in ("Cf", "Mn")
        self[code_point] = letter or (
            None if is_invisible else lowered if category[0] in "LM" else " "
        )
        return self[code_point]


def _length_factor(normalized_text: str) -> float:
    return 1 / sqrt(1 + (normalized_text.count(" ") - 1) / 100)


def _select_candidate_terms(normalized_docs: DataFrame, max_terms: int) -> list[str]:
    """Return the top terms by likelihood-ratio statistic, among those with over twice the baseline odds of toxicity."""
    base_rate = normalized_docs.agg(
        try_divide(F.sum(col("label") * F.length("text")), F.sum(F.length("text")))
    ).first()[0]
    if not base_rate or base_rate == 1:
        return []
    words = normalized_docs.select(
        explode(array_distinct(split(trim("text"), " "))).alias("word"), "label"
    )
    words = (
        words.filter("word != ''")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("seen"))
    )
    stems = [
        when(F.length("word") >= n, concat(substring("word", 1, n), lit("*")))
        for n in STEM_LENGTHS
    ]
    terms = words.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    ).groupBy("term")
    terms = terms.agg(
        F.sum("toxic").alias("toxic"),
        F.sum("seen").alias("seen"),
        F.min("word").alias("word"),
    )
    # When terms match exactly the same words, the data supports only the most specific: `moron`, not `mor*`.
    most_specific_term = max_by(
        "term", struct(col("term") == col("word"), F.length("term"))
    ).alias("term")
    terms = terms.groupBy("word", "seen").agg(
        most_specific_term, F.max("toxic").alias("toxic")
    )

    toxic_count = col("toxic")
    total_count = col("seen")
    weighted_log_ratios = [
        count * log(count / (total_count * rate))
        for count, rate in (
            (toxic_count, base_rate),
            (total_count - toxic_count, 1 - base_rate),
        )
    ]
    g_statistic = 2 * (
        weighted_log_ratios[0] + coalesce(weighted_log_ratios[1], lit(0.0))
    )
    candidates = terms.filter(
        (toxic_count * (1 - base_rate) > 2 * (total_count - toxic_count) * base_rate)
        & (g_statistic >= MIN_LIKELIHOOD_RATIO_STAT)
    )
    return [
        row.term
        for row in candidates.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select("term")
        .collect()
    ]


def _fit_weights(features: pa.Table, num_terms: int) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with Rprop, whose per-weight step sizes make scaling unnecessary."""
    term_ids, offsets = flatten_lists(combine_chunks(features["terms"]))
    values = flatten_lists(combine_chunks(features["values"]))[0]
    row_indices = offsets_to_row_indices(offsets)
    labels = features["label"].to_numpy()
    weights = np.zeros(num_terms + 1)
    step_sizes = np.full(num_terms + 1, 0.1)
    prev_signs = np.zeros(num_terms + 1)
    for _ in range(FIT_STEPS):
        errors = (
            logistic(
                weights[-1]
                + np.bincount(row_indices, weights[term_ids] * values, len(labels))
            )
            - labels
        )
        gradients = (
            np.bincount(term_ids, errors[row_indices] * values, num_terms)
            + SPARSITY
            + SHRINKAGE * weights[:-1]
        )
        # The bias gradient includes one pseudo-observation with label 0.1, which keeps the bias finite.
        signs = np.sign(
            np.append(gradients, errors.sum() + logistic(weights[-1]) - 0.1)
        )
        sign_flipped = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_flipped, signs == prev_signs], [0.5, 1.2], 1.0),
            0.5,
        )
        prev_signs = np.where(sign_flipped, 0.0, signs)
        weights -= step_sizes * prev_signs
        weights[:-1] = np.maximum(weights[:-1], 0.0)
    return weights[:-1], float(weights[-1])
