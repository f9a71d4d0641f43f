"""Detection of short license notices, with fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. An Aho-Corasick
automaton finds all seeds, and the `regex` library's fuzzy matching verifies the few resulting candidate positions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickloom.llm.batches import map_batches, to_python_strings
from tickloom.llm.corpus import select_texts

# Words are runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NORMALISATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

SCAN_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<"
    "label: string, phrase: string, word: long, start: long, end: long, edits: int, score: double>>"
)


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license. Case, punctuation and spacing are ignored; numbers must match exactly."""

    phrase: str
    label: str
    most_edits: int = 0


# Common short notices, allowing about one edit per twelve characters.
LICENSE_NOTICES = (
    LicenseNotice("under the mit license", "mit", 1),
    LicenseNotice("permission is hereby granted free of charge", "mit", 3),
    LicenseNotice("apache license version 2", "apache-2", 2),
    LicenseNotice("cc by nc", "cc-by-nc"),
    LicenseNotice("creative commons attribution noncommercial", "cc-by-nc", 3),
    LicenseNotice("cc by sa", "cc-by-sa"),
    LicenseNotice("creative commons attribution sharealike", "cc-by-sa", 3),
    LicenseNotice("gnu general public license", "gpl", 2),
    LicenseNotice("gnu lesser general public license", "lgpl", 2),
    LicenseNotice("gnu affero general public license", "agpl", 2),
    LicenseNotice("mozilla public license", "mpl", 1),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", 4),
    LicenseNotice("released into the public domain", "public-domain", 2),
    LicenseNotice("all rights reserved", "all-rights-reserved", 1),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return `doc_id`, `n_words` and the matched `notices`, ordered by position, for each row without a shuffle.

    Matches cover whole words. Each has the zero-based index of its first `word`, the character span [`start`, `end`)
    in the original text, its edit distance to the phrase (`edits`), and `score`, the unedited fraction of the phrase.
    All exact matches are reported; a fuzzy match is dropped if it overlaps a better match of the same phrase. Null
    and empty texts have no words and no matches.
    """
    if not notices or any(
        not 0 <= notice.most_edits < len(normalise_text(notice.phrase))
        for notice in notices
    ):
        raise ValueError(
            "there must be notices, and each must have more characters than it allows edits"
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        scanner = LicenseScanner(notices)
        for batch in batches:
            yield [
                batch["doc_id"],
                *zip(*map(scanner.scan, to_python_strings(batch["text"])), strict=True),
            ]

    return map_batches(select_texts(docs), scan_batches, SCAN_SCHEMA)


def normalise_text(text: str) -> str:
    """Lowercase ASCII letters and join the words with single spaces."""
    return b" ".join(text.encode().translate(NORMALISATION_TABLE).split()).decode()


class LicenseScanner:
    """A reusable scanner that returns the word count and license notice matches for each text."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = [
            LicenseNotice(
                normalise_text(notice.phrase), notice.label, notice.most_edits
            )
            for notice in notices
        ]
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={k}}}")
                for k in range(notice.most_edits + 1)
            ]
            for notice in self._notices
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_id, notice in enumerate(self._notices):
            num_seeds = notice.most_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = notice.phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_id, end)]
                )
        self._seeds.make_automaton()

    def scan(self, raw_text: str) -> tuple[int, list[dict]]:
        text = normalise_text(raw_text)
        candidates = {
            (notice_id, last_pos + 1 - end)
            for last_pos, entries in self._seeds.iter(text)
            for notice_id, end in entries
        }
        matches = _resolve_overlapping_matches(
            {
                match
                for candidate in candidates
                for match in self._verify(text, *candidate)
            }
        )
        word_spans = (
            [match.span() for match in WORD_PATTERN.finditer(raw_text)]
            if matches
            else []
        )
        results, word_index, prev_start = [], 0, 0
        for start, end, notice_id, edits in matches:
            word_index = word_index + text.count(" ", prev_start, start)
            prev_start = start
            notice = self._notices[notice_id]
            span = {
                "start": word_spans[word_index][0],
                "end": word_spans[word_index + text.count(" ", start, end)][1],
            }
            similarity = {"edits": edits, "score": 1 - edits / len(notice.phrase)}
            results.append(
                {"label": notice.label, "phrase": notice.phrase, "word": word_index}
                | span
                | similarity
            )
        return text.count(" ") + bool(text), results

    def _verify(
        self, text: str, notice_id: int, candidate_start: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield matches at word boundaries within the allowed edit distance of the candidate's start and end."""
        notice = self._notices[notice_id]
        shifts = range(-notice.most_edits, notice.most_edits + 1)
        starts = [candidate_start + shift for shift in shifts]
        ends = [start + len(notice.phrase) for start in starts]
        for start in (
            pos
            for pos in starts
            if pos == 0 or 0 < pos < len(text) and text[pos - 1] == " "
        ):
            for end in (
                pos
                for pos in ends
                if pos == len(text) or start < pos < len(text) and text[pos] == " "
            ):
                span_text = text[start:end]
                edit_counts = (
                    edits
                    for edits, pattern in enumerate(self._patterns[notice_id])
                    if pattern.fullmatch(span_text)
                )
                if (
                    _extract_numbers(span_text) == _extract_numbers(notice.phrase)
                    and (edits := next(edit_counts, None)) is not None
                ):
                    yield start, end, notice_id, edits


def _extract_numbers(text: str) -> list[str]:
    return [word for word in text.split(" ") if word.isdigit()]


def _resolve_overlapping_matches(
    matches: set[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int]]:
    selected, covered_positions = [], set()
    for start, end, notice_id, edits in sorted(
        matches, key=lambda match: (match[3], match)
    ):
        positions = {(notice_id, pos) for pos in range(start, end)}
        if edits == 0 or covered_positions.isdisjoint(positions):
            selected.append((start, end, notice_id, edits))
            covered_positions |= positions
    return sorted(selected)
