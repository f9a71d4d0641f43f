"""Vectorized word tokenization and n-gram hashing for a batch of texts, using flat arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    mix64,
    sliding_number_view,
    lengths_to_offsets,
    zero_pad,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


class TokenizedTexts:
    """Texts split into words on ASCII whitespace (space and U+0009 to U+000D). `fold_case` lowercases A to Z.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans words `offsets[t]:offsets[t + 1]` and
    bytes `byte_offsets[t]:byte_offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False):
        data, self.byte_offsets = flatten_bytes(texts)
        self.data = (
            data | (data - ord("A") < 26).view(np.uint8) << 5 if fold_case else data
        )
        self.in_word = (data != 32) & (data - 9 > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        chunk_starts = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        remaining_bytes = (np.repeat(self.ends, n_chunks) - chunk_starts).view(
            np.uint64
        )
        chunks = sliding_number_view(zero_pad(self.data), "<u8")[chunk_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return row_sums(
            mix64(mix64(chunks) + remaining_bytes),
            lengths_to_offsets(n_chunks),
            np.uint64,
        )

    def as_arrow(self) -> pa.Array:
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.byte_offsets))

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return row_sums(mask, self.offsets)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word n-gram hashes and per-text offsets. A non-empty text shorter than `n` words yields one n-gram."""
        counts = np.where(self.counts > 0, np.maximum(self.counts - n + 1, 1), 0)
        # Zero-pad each text so that a short text's only n-gram does not extend into the next text.
        padded = np.zeros(len(self.starts) + n * (len(counts) + 1), np.uint64)
        padded[np.arange(len(self.starts)) + n * self.text_numbers] = self.hashes
        combined = padded[:-n].copy()
        for shift in range(1, n):
            combined *= GOLDEN_GAMMA
            combined += padded[shift : shift - n]
        return mix64(
            combined[
                concat_ranges(self.offsets[:-1] + n * np.arange(len(counts)), counts)
            ]
        ), lengths_to_offsets(counts)

    @cached_property
    def stutters(self) -> np.ndarray:
        """Boolean mask of words that repeat the previous word in the same text."""
        mask = np.zeros(len(self.starts), bool)
        mask[1:] = (self.hashes[1:] == self.hashes[:-1]) & (
            self.text_numbers[1:] == self.text_numbers[:-1]
        )
        return mask

    @cached_property
    def in_repeated_trigram(self) -> np.ndarray:
        """Boolean mask of words in any trigram that occurs more than once in the same text."""
        hashes, offsets = self.ngrams(3)
        keys = hashes + offsets_to_row_indices(offsets).view(np.uint64)
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        trigram_starts = concat_ranges(self.offsets[:-1], np.diff(offsets))[
            order[np.append(duplicates, duplicates + 1)]
        ]
        mask = np.zeros(len(self.starts), bool)
        mask[trigram_starts[:, None] + np.arange(3)] = True
        return mask
