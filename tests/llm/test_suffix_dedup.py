import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    create_docs_df,
    docs_from_texts,
    generate_prose,
)
from tests.support import data_folder
from tickloom.llm import queries, suffix_dedup
from tickloom.llm.arrays import zero_pad
from tickloom.llm.multikey import multikey_ranks
from tickloom.llm.suffix_dedup import remove_repeats, deduplicate_substrings
from tickloom.llm.suffixes import POSITION_DTYPE, SuffixLayout, partition_suffixes
from tickloom.session import create_small_dataframe


def brute_force(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", removed_mask)], kept_bytes)
        )
    return results


def collect_sorted_results(df) -> list[tuple[list, bytes]]:
    return [
        ([tuple(span) for span in row.removed], bytes(row.kept_bytes))
        for row in df.orderBy("doc_id").collect()
    ]


def generate_overlapping_texts() -> list[str | None]:
    rng = random.Random(5)
    base_text = generate_prose(rng, 300)
    shared_line = generate_prose(rng, 11)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text] * 30,
        *(apply_random_edits(rng, base_text, 12) for _ in range(30)),
    ]
    texts += [
        f"{generate_prose(rng, 8)} {shared_line} {generate_prose(rng, 8)}"
        for _ in range(150)
    ]
    texts += ["".join(rng.choices("ab", weights=[30, 1], k=600)) for _ in range(10)]
    rng.shuffle(texts)
    return texts


@given(st.lists(st.sampled_from([0, 0, 0, 1, 200]), max_size=120), st.integers(1, 30))
@settings(deadline=None)
def test_multikey_quicksort_ranks_match_builtin_sort(values, length):
    starts = np.arange(max(len(values) - length + 1, 0))
    sort_keys = [(start % 2, values[start : start + length]) for start in starts]
    ranks = multikey_ranks(zero_pad(np.uint8(values)), starts, length, starts % 2)
    assert ranks.tolist() == [sorted(sort_keys).index(key) for key in sort_keys]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(100, 1 << 20), (100, 6000), (23, 20_000), (3, 50_000)]
)
def test_matches_brute_force_across_bucket_sizes(spark, length, bucket_bytes):
    texts = generate_overlapping_texts()
    assert collect_sorted_results(
        remove_repeats(docs_from_texts(spark, texts), length, bucket_bytes)
    ) == brute_force(texts, length)


def test_bucket_slicing_and_text_chunking_do_not_affect_results(spark, monkeypatch):
    for name, value in (
        ("MOST_BUCKETS", 4),
        ("TEXT_AT_ONCE", 777),
        ("ROWS_AT_ONCE", 50),
    ):
        monkeypatch.setattr(suffix_dedup, name, value)
    texts = generate_overlapping_texts()
    assert collect_sorted_results(
        remove_repeats(docs_from_texts(spark, texts), 100, 20_000)
    ) == brute_force(texts, 100)


def test_default_min_duplicate_length_is_100_bytes(spark):
    shared_text = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        f"<{shared_text}>",
        f"[{shared_text[:99]}]",
        f"({shared_text})",
        shared_text[:50],
        shared_text[50:],
    ]
    results = collect_sorted_results(remove_repeats(docs_from_texts(spark, texts)))
    assert [spans for spans, _ in results] == [[], [], [(1, 101)], [], []]


def test_identical_suffixes_are_balanced_across_buckets():
    layout, n_copies = SuffixLayout(100), 400
    doc_positions = np.zeros(n_copies, POSITION_DTYPE)
    doc_positions["ordinal"] = np.arange(n_copies)
    data = np.tile(np.arange(100, dtype=np.uint8), n_copies)
    (suffixes,) = layout.suffixes(
        data, np.arange(n_copies + 1) * 100, doc_positions, 9999
    )
    splitters = layout.sort_keys(suffixes, *suffixes.windows())[:3]
    bucket_sizes = np.bincount(
        np.concatenate(
            [
                bucket_ids
                for bucket_ids, _ in partition_suffixes(suffixes, layout, splitters)
            ]
        )
    )
    assert (
        len(bucket_sizes) == 4
        and bucket_sizes.sum() == n_copies
        and bucket_sizes.max() < n_copies / 3
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(random.Random(2), 40)
    rows = remove_repeats(
        create_docs_df(spark, [(7, text), (7, text), (None, text)])
    ).collect()
    assert sorted((row.doc_id or 0, len(row.removed)) for row in rows) == [
        (0, 1),
        (7, 0),
        (7, 0),
    ]


def test_deduplication_preserves_valid_utf8_and_recomputes_n_chars(spark):
    shared_text = generate_prose(random.Random(3), 40)
    rows = [
        (1, shared_text + "é!", -1),
        (2, "new " + shared_text + "è?", -1),
        (3, shared_text, -1),
        (4, None, None),
        (5, "", 0),
    ]
    deduplicated = collect_by_doc_id(
        deduplicate_substrings(
            create_small_dataframe(
                spark, rows, "doc_id long, text string, n_chars long"
            )
        )
    )
    assert sorted(map(tuple, deduplicated.values())) == [
        rows[0],
        (2, "new ?", 5),
        rows[3],
        rows[4],
    ]


def test_query_matches_brute_force_on_sample_table(spark):
    folder = data_folder("sf0.001")
    texts = [
        row.text
        for row in queries.read_documents(spark, folder).orderBy("doc_id").collect()
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(texts, brute_force(texts, 100))
    ]
    assert [
        row[1:]
        for row in queries.repeated_bytes(spark, folder).orderBy("doc_id").collect()
    ] == expected
