import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    create_docs_df,
    generate_low_quality_text,
    docs_from_texts,
    generate_prose,
    split_words,
)
from tests.support import data_folder, values
from tickloom.llm import passages, queries
from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.compact_windows import (
    PassageSearch,
    compact_windows,
    jaccard_similarities,
)
from tickloom.llm.passages import repeated_passages, without_passages


def near_duplicate_starts(texts: list[str | None]) -> list[set[int]]:
    """Return, per text, the start offsets of 50-word windows with Jaccard similarity >= 0.8 to one in an earlier text."""
    inverted_index = defaultdict(list)
    sequences = []
    results = []
    for doc_id, text in enumerate(texts):
        words = split_words(text, fold_case=True)
        sequences.append(
            shingles := [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        )
        results.append(
            {
                i
                for i in range(len(shingles) - 45)
                if has_similar_window(shingles[i : i + 46], inverted_index, sequences)
            }
        )
        for shingle in set(shingles):
            inverted_index[shingle].append(doc_id)
    return results


def has_similar_window(
    window: list[int], inverted_index: dict, sequences: list
) -> bool:
    """Return whether an indexed text has a window with Jaccard similarity >= 0.8 to `window`.

    Prefix filtering: a match can miss at most a fifth of the distinct shingles, so it must intersect any larger subset.
    """
    shingles = set(window)
    max_missing = len(shingles) // 5
    if sum(shingle not in inverted_index for shingle in shingles) > max_missing:
        return False
    candidate_ids = {
        doc_id
        for shingle in list(shingles)[: max_missing + 1]
        for doc_id in inverted_index.get(shingle, [])
    }
    candidates = (
        sequences[doc_id][i : i + 46]
        for doc_id in sorted(candidate_ids)
        for i in range(len(sequences[doc_id]) - 45)
    )
    return any(
        similarity(window, candidate) >= 0.8
        for candidate in candidates
        if len(shingles.intersection(candidate)) > len(shingles) / 2
    )


def similarity(left: list[int], right: list[int]) -> float:
    return len(set(left) & set(right)) / len(set(left) | set(right))


def unique_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=4), st.integers(1, 6)
)
def test_each_sequence_maps_to_one_compact_window_with_its_min_hash(rows, width):
    keys = np.uint64(sum(rows, [])) << np.uint64(40)
    offsets = lengths_to_offsets([len(row) for row in rows])
    windows = compact_windows(keys, offsets, width).T
    actual = sorted(
        (start, keys[centre])
        for centre, first, last in windows
        for start in range(first, last + 1)
    )
    starts = [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - width + 1)
    ]
    assert actual == [(start, keys[start : start + width].min()) for start in starts]


@given(
    *[st.lists(st.sampled_from([-(10**15), 10**9, 10**12]), min_size=6, max_size=6)] * 2
)
def test_jaccard_similarity_handles_duplicate_tokens(left, right):
    assert jaccard_similarities(np.array([left]), np.array([right])) == [
        similarity(left, right)
    ]


def test_removes_only_near_duplicates_and_leaves_none_intact(spark):
    rng = random.Random(9)
    shared_passages = [
        generate_prose(rng, num_words) for num_words in (30, 44, 52, 80, 150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab " * 300,
        *(generate_prose(rng, 100) for _ in range(20)),
    ]
    for _ in range(120):
        passage = apply_random_edits(
            rng, rng.choice(shared_passages), rng.choice([0, 0, 1, 2, 4])
        )
        texts.append(
            f"{generate_prose(rng, rng.choice([0, 30]))} {passage} {generate_prose(rng, rng.choice([0, 30]))}"
        )
    texts += [
        " ".join(word for word in rng.sample("pqrst", 3) for _ in range(30))
        for _ in range(25)
    ]
    texts += [
        f"{generate_prose(rng, 9)} {generate_low_quality_text(random.Random(kind), 100, kind)}"
        for kind in (0, 0, 3, 3)
    ]
    actual = collect_by_doc_id(
        repeated_passages(
            docs_from_texts(spark, texts), PassageSearch(hashes=16, shard_bytes=20_000)
        )
    )
    expected = near_duplicate_starts(texts)
    assert sum(map(bool, expected)) > 50
    for doc_id, starts in enumerate(expected):
        removed = {pos for span in actual[doc_id].removed for pos in range(*span)}
        assert removed <= {start + offset for start in starts for offset in range(50)}
        assert all(removed.intersection(range(start, start + 50)) for start in starts)
        assert all(
            passage.source_id < doc_id and passage.similarity >= 0.8
            for passage in actual[doc_id].passages
        )


def test_finds_source_despite_many_earlier_false_candidates(spark):
    words = unique_words("w", 60).split()
    # The swapped halves contain every shingle of the passage, but too far apart to match.
    scrambled = " ".join([*words[26:], unique_words("gap", 60), *words[:30]])
    texts = [f"{scrambled} {unique_words(f'n{n}x', 9)}" for n in range(20)] + [
        " ".join(words),
        "a b " + " ".join(words),
    ]
    actual = collect_by_doc_id(repeated_passages(docs_from_texts(spark, texts)))
    assert actual[20].passages == []
    assert [tuple(passage) for passage in actual[21].passages] == [(2, 62, 20, 0, 1.0)]


def test_fully_removes_exact_duplicates_adjacent_to_common_passage(spark):
    common = unique_words("p", 60)
    texts = [f"{common} {unique_words(f'n{n}x', 9)}" for n in range(12)]
    for count in (1, 2, 5, 10, 30, 45):
        extended = f"{unique_words(f'b{count}x', count)} {common} {unique_words(f'a{count}x', count)}"
        texts += [f"one {extended} two", f"three {extended} four"]
    # The source contains a near-duplicate before the exact duplicate.
    words = unique_words("w", 50).split()
    texts += [
        " ".join(["other", *words[1:], *words, *words[:-1], "word"]),
        " ".join(words),
    ]
    # The earliest documents with the last shingle contain too little of the preceding passage to match.
    suffix = " ".join([unique_words("q", 50), *common.split()[-4:], "last"])
    texts += [
        *(f"e{n} {suffix}" for n in range(12)),
        f"five {common} last",
        f"six {common} last",
    ]
    actual = collect_by_doc_id(repeated_passages(docs_from_texts(spark, texts)))
    seen = set()
    for doc_id, words in enumerate(map(str.split, texts)):
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        duplicated = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        assert duplicated <= {
            pos for span in actual[doc_id].removed for pos in range(*span)
        }, doc_id
        seen.update(windows)


def test_frequent_sequence_avoids_all_pairs_matching(spark):
    # The earliest documents with the shingle repeat it too few times to be a source.
    texts = [f"u{n} s{n // 2} {'of ' * 49} t{n // 2} v{n}" for n in range(24)]
    texts += [
        f"{unique_words(f'b{n}x', 9)} {'of ' * 60} {unique_words(f'a{n}x', 9)}"
        for n in range(40)
    ]
    actual = collect_by_doc_id(repeated_passages(docs_from_texts(spark, texts)))
    assert actual[24].passages == []
    assert [list(map(tuple, actual[n].passages)) for n in range(25, 64)] == [
        [(9, 69, 24, 9, 1.0)]
    ] * 39


def test_near_matches_avoid_all_pairs_verification(spark):
    def count_verified_candidates(num_docs: int) -> int:
        texts = [
            f"{unique_words('p', 60)} one{n} two{n} {unique_words('q', 8)}"
            for n in range(num_docs)
        ]
        texts += [f"two{n} {unique_words('q', 4)}" for n in range(num_docs)]
        original_verify, counts = passages._verified, []

        def verify_spy(matches, *args):
            counts.append(matches.count())
            return original_verify(matches, *args)

        with mock.patch.object(passages, "_verified", verify_spy):
            actual = collect_by_doc_id(repeated_passages(docs_from_texts(spark, texts)))
        assert [list(map(tuple, actual[n].removed)) for n in range(1, num_docs)] == [
            [(0, 60)]
        ] * (num_docs - 1)
        return sum(counts)

    assert count_verified_candidates(200) < 5 * count_verified_candidates(50)


@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 40), min_size=6, max_size=12),
        min_size=2,
        max_size=8,
    )
)
def test_candidate_pairs_include_earliest_source_of_every_sequence(rows):
    search = PassageSearch(words=6, shingle_words=1, percent=60)
    doc_frequencies = Counter(t for row in rows for t in set(row))
    records = [
        dict.fromkeys(["ordinal", "node", "stretch"], doc_id)
        | {
            "tokens": [(token + 1) << 8 for token in row],
            "frequencies": [doc_frequencies[token] for token in row],
        }
        | {"open": [{"start": 0, "end": len(row) - 5}], "removed": []}
        for doc_id, row in enumerate(rows)
    ]
    int_list_type = pa.list_(pa.int64())
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    schema = pa.schema(
        zip(
            records[0],
            [
                *[pa.int64()] * 3,
                int_list_type,
                int_list_type,
                span_list_type,
                span_list_type,
            ],
        )
    )
    batch = pa.RecordBatch.from_pylist(records, schema)
    join_sides = (search.needs(batch), search.offers(batch))
    probe_entries, index_entries = (
        set(zip(columns[0], columns[3].to_pylist())) for columns in join_sides
    )
    candidate_pairs = {
        (probe_id, index_id)
        for probe_key, probe_id in probe_entries
        for index_key, index_id in index_entries
        if probe_key == index_key
    }
    sequences = [
        (doc_id, row[i : i + 6])
        for doc_id, row in enumerate(rows)
        for i in range(len(row) - 5)
    ]
    for doc_id, sequence in sequences:
        source_id = next(
            candidate_id
            for candidate_id, candidate in sequences
            if similarity(sequence, candidate) >= 0.6
        )
        assert source_id == doc_id or (doc_id, source_id) in candidate_pairs


def test_similarity_ignores_shingle_multiplicity(spark):
    texts = ["a " * 10 + "b " * 40, "a " * 40 + "b " * 10]
    # The source has only 38 distinct shingles, a subset of the later text's 46.
    prefix = unique_words("w", 37) + " x" * 5
    texts += [prefix + " x" * 8, f"{prefix} {unique_words('z', 8)}"]
    actual = collect_by_doc_id(repeated_passages(docs_from_texts(spark, texts)))
    assert [tuple(passage) for passage in actual[1].passages] == [(0, 50, 0, 0, 1.0)]
    assert [tuple(passage) for passage in actual[3].passages] == [
        (0, 42, 2, 0, 38 / 46)
    ]


def test_removal_keeps_first_occurrence_and_drops_emptied_documents(spark):
    passage = unique_words("é", 55)
    rows = [
        (1, passage),
        (1, passage),
        (2, f"Before {passage}\nafter"),
        (3, f" {passage} "),
        (None, passage),
    ]
    remaining = values(
        without_passages(create_docs_df(spark, [*rows, (4, None)])), "doc_id", "text"
    )
    assert remaining == [(1, passage), (1, passage), (2, "Before after"), (4, None)]


def test_query_flags_same_documents_as_brute_force(spark):
    sf_dir = data_folder("sf0.001")
    texts = values(queries.read_documents(spark, sf_dir), "text", order=["doc_id"])
    flagged = values(
        queries.near_duplicate_passages(spark, sf_dir),
        "has_duplicate",
        order=["doc_id"],
    )
    assert flagged == [bool(starts) for starts in near_duplicate_starts(texts)] and any(
        flagged
    )
