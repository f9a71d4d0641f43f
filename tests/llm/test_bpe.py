import hashlib
import random
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    docs_from_texts,
    generate_prose,
)
from tests.support import data_folder
from tickloom.llm import bpe, queries
from tickloom.llm.merge_replay import Merges
from tickloom.llm.vocabularies import read_ranks, tokenizer_file
from tickloom.session import create_small_dataframe

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


@cache
def library_encoding(name: str, pattern: str = bpe.SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name,
        pat_str=pattern,
        mergeable_ranks=read_ranks(tokenizer_file(name)),
        special_tokens={},
    )


@cache
def merges() -> Merges:
    return Merges.of(read_ranks(tokenizer_file(queries.BYTE_RANKS)))


@given(
    st.lists(
        st.text(st.sampled_from("aaeehlnost0-=. é漢"), min_size=1, max_size=70),
        max_size=20,
    )
)
@settings(deadline=None)
def test_merge_replay_matches_per_word_encoding(words):
    expected = [
        library_encoding(queries.BYTE_RANKS, ".+").encode_ordinary(word)
        for word in words
    ]
    assert merges().encode(pa.array(words, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "table_words"), [(queries.BYTE_RANKS, 100_000), (MULTILINGUAL_RANKS, 20)]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, table_words):
    rng = random.Random(4)
    fragments = [
        *"ab Z9'.,\n\t\r\v\f\x1c\x1f\x85\xa0   　﻿«€あ٣²",
        "  ",
        " ",
        "'s",
        "'ll",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 3000),
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    encoded = bpe.encode(
        docs_from_texts(spark, texts), tokenizer_file(name), table_words
    )
    encoded_by_id = collect_by_doc_id(encoded)
    decoded_by_id = collect_by_doc_id(bpe.decode(encoded, tokenizer_file(name)))
    for doc_id, text in enumerate(texts):
        assert encoded_by_id[doc_id].ids == library_encoding(name).encode_ordinary(
            text or ""
        ), repr(text)
        assert decoded_by_id[doc_id].decoded == (text or "").encode()


def test_invalid_utf8_round_trips(spark):
    # Synthetic text with deliberately invalid UTF-8.
    invalid_utf8 = b"caf\xc3 \xff\xfe ok"
    docs = create_small_dataframe(
        spark, [(1, invalid_utf8)], "doc_id long, text binary"
    )
    assert (
        bpe.encode_and_decode(docs, tokenizer_file(queries.BYTE_RANKS)).first().decoded
        == invalid_utf8
    )


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark):
    encoded = create_small_dataframe(
        spark, [(1, None), (2, [99_999])], "doc_id long, ids array<int>"
    )
    ranks_name = queries.BYTE_RANKS
    assert (
        bpe.decode(encoded.filter("doc_id = 1"), tokenizer_file(ranks_name))
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException):
        bpe.decode(encoded, tokenizer_file(ranks_name)).collect()


def test_query_matches_tiktoken_on_sample_data(spark):
    sf_dir = data_folder("sf0.001")
    actual = collect_by_doc_id(queries.byte_pair_digests(spark, sf_dir))
    for doc in queries.read_documents(spark, sf_dir).collect():
        ids = library_encoding(queries.BYTE_RANKS).encode_ordinary(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc.text)
        ]
        assert tuple(actual[doc.doc_id]) == (doc.doc_id, len(ids), *digests)
