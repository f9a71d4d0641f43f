"""Byte-level BPE encoding and decoding using the ranks in a `.tiktoken` file.

Merges are applied to the distinct words of the corpus (see `merge_replay`), and each text is then encoded by
looking up its words. Words too rare for the shared lookup table are encoded together, once per batch. Token ids
match those of the tiktoken library without special tokens.
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
)
from tickloom.llm.batches import iter_bounded_slices, map_each_batch
from tickloom.llm.corpus import select_texts
from tickloom.llm.merge_replay import Merges
from tickloom.llm.vocabularies import read_ranks
from tickloom.llm.word_table import MAX_TABLE_WORDS, WordTable
from tickloom.llm.words import byte_lookup_table

# Pre-tokenization pattern for the rank files. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible lead bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = byte_lookup_table(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

# Each merge has a fixed overhead, so use large batches to amortize it over more rare words.
TEXT_AT_ONCE = 8 << 20


def encode(
    docs: DataFrame, ranks_file: Path | str, max_table_words: int = MAX_TABLE_WORDS
) -> DataFrame:
    """Return `doc_id` and token `ids` per row. Null or empty text yields no ids; special tokens are plain text."""
    texts = select_texts(docs)
    encoder = _make_text_encoder(
        texts, _broadcast_merges(docs, ranks_file), max_table_words
    )
    schema = "doc_id long, ids array<int>"
    return map_each_batch(
        texts,
        lambda batch: [batch["doc_id"], encoder(batch["text"])],
        schema,
        most=TEXT_AT_ONCE,
    )


def decode(encoded_df: DataFrame, ranks_file: Path | str) -> DataFrame:
    """Return `doc_id` and `decoded` bytes per row. A null `ids` list yields empty bytes; null or unknown ids raise."""
    merges = _broadcast_merges(encoded_df, ranks_file)
    df = encoded_df.selectExpr(
        "CAST(doc_id AS long)", "coalesce(CAST(ids AS array<int>), array()) AS ids"
    )
    schema = "doc_id long, decoded binary"
    return map_each_batch(
        df,
        lambda batch: [batch["doc_id"], _decode_ids(batch["ids"], merges)],
        schema,
        sized_by="ids",
    )


def encode_and_decode(
    docs: DataFrame, ranks_file: Path | str, max_table_words: int = MAX_TABLE_WORDS
) -> DataFrame:
    """Return the columns of `encode` and `decode` in one pass, for checking that the round trip is lossless."""
    texts = select_texts(docs)
    merges = _broadcast_merges(docs, ranks_file)
    encoder = _make_text_encoder(texts, merges, max_table_words)

    def round_trip(batch: pa.RecordBatch) -> list:
        ids = encoder(batch["text"])
        return [batch["doc_id"], ids, _decode_ids(ids, merges)]

    return map_each_batch(
        texts,
        round_trip,
        "doc_id long, ids array<int>, decoded binary",
        most=TEXT_AT_ONCE,
    )


def _broadcast_merges(df: DataFrame, ranks_file: Path | str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        vars(Merges.of(read_ranks(ranks_file)))
    )


def _make_text_encoder(
    texts: DataFrame, merges: Broadcast, max_table_words: int
) -> Callable[[pa.Array], pa.Array]:
    encode_words = partial(_encode_words, merges=merges)
    word_table = WordTable.of(
        texts,
        lambda column: _split_words(column)[0],
        lambda: encode_words,
        max_table_words,
    )

    def encode_texts(column: pa.Array) -> pa.Array:
        words, offsets = _split_words(column)
        words = words.dictionary_encode()
        return _concat_lists(
            word_table.lookup(words.dictionary, encode_words).take(words.indices),
            offsets,
        )

    return encode_texts


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the words with their per-text offsets.

    Splits before each space whose next byte cannot start whitespace, as a `SPLIT_PATTERN` match always starts there.
    """
    data, offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~WHITESPACE_LEAD_BYTES[data[spaces + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_words(words: pa.Array, merges: Broadcast) -> pa.Array:
    """Encode words as token ids. Invalid UTF-8 bytes are treated as punctuation, so they survive a round trip."""
    find_all = regex.compile(SPLIT_PATTERN).findall
    matches = [
        [
            match.encode(errors="surrogateescape")
            for match in find_all(word.decode(errors="surrogateescape"))
        ]
        for word in words.to_numpy(zero_copy_only=False)
    ]
    matches = pa.array(matches, pa.list_(pa.binary()))
    pieces = matches.flatten().dictionary_encode()
    ids = Merges(**merges.value).encode(pieces.dictionary).take(pieces.indices)
    return _concat_lists(ids, matches.offsets.to_numpy())


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    values, value_offsets = flatten_lists(lists)
    return to_list_array(values, value_offsets[offsets])


def _decode_ids(ids: pa.Array, merges: Broadcast) -> pa.ChunkedArray:
    decoded_chunks = []
    for chunk in iter_bounded_slices(ids):
        tokens = merges.value["tokens"].take(ids[chunk].flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, byte_offsets = flatten_bytes(tokens)
        decoded_chunks.append(
            to_binary_array(data, byte_offsets[flatten_lists(ids[chunk])[1]])
        )
    return pa.chunked_array(decoded_chunks, pa.large_binary())
