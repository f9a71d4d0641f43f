import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    docs_from_texts,
    generate_prose,
)
from tests.support import assert_same_rows, data_folder
from tickloom.llm import queries
from tickloom.llm.packing import PackingConfig, find_optimal_cuts, pack
from tickloom.llm.vocabularies import tokenizer_file
from tickloom.llm.word_encoder import LETTERS, WordTokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(queries.PACKING_TOKENIZER)


def reference_token_ids(tokenizer_path, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def validate_sequence_lengths(segments: list, max_length: int) -> list[int]:
    """Assert that each sequence is contiguous, fits in `max_length` and reports correct padding. Return the lengths."""
    lengths = []
    for _, group in groupby(segments, lambda segment: segment.sequence_id):
        group = list(group)
        *offsets, length = accumulate((segment.length for segment in group), initial=0)
        assert [segment.offset for segment in group] == offsets and length <= max_length
        assert {segment.padding for segment in group} == {
            0 if length.bit_count() == 1 else max_length - length
        }
        lengths.append(length)
    return lengths


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=25)
)
def test_find_optimal_cuts_minimizes_cost(steps):
    positions = list(accumulate((step for step, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalties[end] + min(
            cost + 10 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 10
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert cuts[0] == 0 and cuts[-1] == positions[-1] and max(np.diff(cuts)) <= 10
    assert (
        sum(10 - np.diff(cuts)) + sum(penalties[cut] for cut in cuts)
        == min_cost[positions[-1]]
    )


@pytest.mark.parametrize(
    "packing",
    [PackingConfig(), PackingConfig(length=50, block_bytes=3000, table_words=10)],
)
def test_sequences_contain_every_token_once_in_order(spark, vocabulary, packing):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.choice([3, 40, 300, 3000])) for _ in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    expected = reference_token_ids(vocabulary, texts)
    segments = (
        pack(docs_from_texts(spark, texts), vocabulary, packing)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    validate_sequence_lengths(segments, packing.length)
    assert np.frombuffer(
        b"".join(segment.ids for segment in segments), "<u4"
    ).tolist() == sum(expected, [])
    for segment in segments:
        assert (
            np.frombuffer(segment.ids, "<u4").tolist()
            == expected[segment.doc_id][segment.start :][: segment.length]
        )
        assert segment.doc_tokens == len(expected[segment.doc_id])


def test_cuts_prefer_document_then_sentence_boundaries(spark, vocabulary):
    def pack_texts(texts: list[str]) -> list[tuple]:
        segments = pack(
            docs_from_texts(spark, texts),
            vocabulary,
            PackingConfig(length=8, sentence_penalty=1, forced_penalty=20),
        )
        return sorted(
            (segment.sequence_id, segment.doc_id, segment.length)
            for segment in segments.collect()
        )

    assert pack_texts(["a b c", "d . e f g"]) == [(0, 0, 4), (1, 1, 6)]
    assert pack_texts(["a b c", "d . e f g h i j"]) == [(0, 0, 4), (0, 1, 2), (1, 1, 7)]
    assert pack_texts(["a b c d e f g h i j"]) == [(0, 0, 8), (1, 0, 3)]


def test_result_is_independent_of_partitioning_and_batch_size(
    spark, cutting_spark, vocabulary
):
    rng = random.Random(2)
    config = PackingConfig(length=64, block_bytes=2000)
    rows = [
        (rng.choice([None, 5, -(2**62), n]), generate_prose(rng, 30)) for n in range(90)
    ] + [(7, "Again.")] * 900
    segments = pack(create_docs_df(spark, rows, 1), vocabulary, config)
    assert_same_rows(
        segments, pack(create_docs_df(cutting_spark, rows[::-1], 7), vocabulary, config)
    )
    assert segments.filter("start = 0").count() == len(rows)
    validate_sequence_lengths(segments.orderBy("sequence_id", "offset").collect(), 64)


def test_word_tokenizer_fast_path_matches_reference(vocabulary):
    rng = random.Random(3)
    alphabets = [LETTERS, "aeinstAÉéßΣ", [*LETTERS[:80], *"'1.\u0301"]]
    words = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 9)))
        for _ in range(9000)
    ]
    words = [word + rng.choice(["", "", ".", "?"]) for word in words]
    actual = WordTokenizer(vocabulary.read_text(encoding="utf-8"))(
        pa.array(words)
    ).to_pylist()
    assert actual == [ids[:-1] for ids in reference_token_ids(vocabulary, words)]


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="each word by itself"):
        pack(docs_from_texts(spark, ["a"]), tokenizer_file("byte_bpe_50k.json"))


def test_query_has_low_padding_and_matches_reference_token_ids(spark, vocabulary):
    sf_dir = data_folder("sf0.01")
    docs = queries.read_documents(spark, sf_dir).collect()
    expected = dict(
        zip(
            [doc.doc_id for doc in docs],
            reference_token_ids(vocabulary, [doc.text for doc in docs]),
        )
    )
    segments = (
        queries.packed_sequences(spark, sf_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    lengths = validate_sequence_lengths(segments, 4096)
    assert (
        sum(lengths) == sum(map(len, expected.values())) > 0.985 * 4096 * len(lengths)
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            np.array(expected[segment.doc_id][segment.start :][: segment.length], "<u4")
        )
