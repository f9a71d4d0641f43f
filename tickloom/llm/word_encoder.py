"""Encoding of individual words as token ids, using a `tokenizers` definition that discards whitespace."""

import re

import pyarrow as pa
from tokenizers import Tokenizer

from tickloom.llm.batches import to_python_strings

# Latin, Greek and Cyrillic letters. None of them combines with adjacent characters.
LETTERS = [
    letter
    for letter in map(chr, range(0x530))
    if letter.isupper() or letter.islower() and letter.isalpha()
]
TRAILING_PUNCTUATION = ".,;:!?"
PROBE_TEXT = "One word, then\nanother:  it's ÉTÉ, ΟΔΟΣ McDonald! 2024."


class WordTokenizer:
    """Encodes each word to the ids it would have in context. Raises `ValueError` if tokenization crosses spaces.

    In the library, normalising and pre-tokenizing a word costs three times as much as encoding it. For a plain word
    (letters and at most one trailing punctuation mark), those steps reduce to a per-letter mapping, so a fast path
    uses a translation table instead. It is enabled only if it matches the library's ids on a probe of every letter.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        if self._in_full(PROBE_TEXT) != [
            token_id for word in PROBE_TEXT.split() for token_id in self._in_full(word)
        ]:
            raise ValueError(
                "the tokenizer must drop white space and encode each word by itself"
            )
        pieces_by_letter = {letter: self._pieces(f"a{letter}a") for letter in LETTERS}
        self._spellings = {
            ord(letter): pieces[0][1:-1]
            for letter, pieces in pieces_by_letter.items()
            if len(pieces) == 1
        }
        self._endings = {
            punctuation: self._in_full(punctuation)
            for punctuation in ["", *TRAILING_PUNCTUATION]
        }
        self._tokenize = tokenizer.model.tokenize
        letters = "".join(map(chr, self._spellings))
        self._as_plain = re.compile(
            f"([a{letters}]+)([{TRAILING_PUNCTUATION}]?)"
        ).fullmatch
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            self._ids(word) != self._in_full(word)
            for word in [letters, *PROBE_TEXT.split(), *added_tokens]
        ):
            self._as_plain = lambda word: None

    def __call__(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._ids, to_python_strings(words)),
            pa.list_(pa.int32()),
            size=len(words),
        )

    def _ids(self, word: str) -> list[int]:
        if not (match := self._as_plain(word)):
            return self._in_full(word)
        return [
            token.id for token in self._tokenize(match[1].translate(self._spellings))
        ] + self._endings[match[2]]

    def _in_full(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
