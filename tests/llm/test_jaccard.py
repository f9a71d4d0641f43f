import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    create_docs_df,
    docs_from_texts,
    generate_prose,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, data_folder
from tickloom.llm import queries, sql
from tickloom.llm.components import connected_components
from tickloom.llm.jaccard import (
    JaccardJoin,
    PrefixIndexer,
    similar_groups,
    remove_near_duplicates,
)
from tickloom.llm.shingles import Shard
from tickloom.session import create_small_dataframe


def shingles(text: str | None, size: int) -> set:
    words = split_words(text, fold_case=True)
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def brute_force_edges(sets: list[set], threshold_pct: int) -> list[tuple[int, int]]:
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(sets) if shingle_set], 2
    )
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def expected_component_labels(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def generate_near_duplicate_clusters(seed: int) -> list[str | None]:
    """Generate near-duplicate texts of varying length that form star, chain and loosely connected clusters."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for num_words in (3, 6, 10, 14, 25, 60, 200):
        base = mutated = generate_prose(rng, num_words)
        for _ in range(14):
            mutated = apply_random_edits(rng, mutated, 1 + num_words // 70)
            texts += [
                mutated,
                apply_random_edits(rng, base, rng.randint(1, 2 + num_words // 25)),
            ]
    rng.shuffle(texts)
    return texts


JOIN_CONFIGS = [
    JaccardJoin(),
    JaccardJoin(class_limits=(2, 6), shard_bytes=6000),
    JaccardJoin(shingle_words=1, percent=50, class_limits=(1, 3, 9)),
]


@pytest.mark.parametrize("join", JOIN_CONFIGS)
def test_components_match_brute_force(spark, join):
    texts = generate_near_duplicate_clusters(0)
    sets = [shingles(text, join.shingle_words) for text in texts]
    actual = (
        similar_groups(docs_from_texts(spark, texts), join).orderBy("doc_id").collect()
    )
    assert [row.n_shingles for row in actual] == [
        len(shingle_set) for shingle_set in sets
    ]
    assert [row.component_id for row in actual] == expected_component_labels(
        len(sets), brute_force_edges(sets, join.percent)
    )


@pytest.mark.parametrize("join", JOIN_CONFIGS)
@pytest.mark.parametrize("seed", range(1, 4))
def test_similar_pairs_share_signature_with_valid_overlap_bound(join, seed):
    texts = sorted({text or "" for text in generate_near_duplicate_clusters(seed)})
    fake_hashes = [f"{i:05}" for i in range(len(texts))]
    table = pa.table(
        {
            "shard": [0] * len(texts),
            "text_sha256": fake_hashes,
            "ordinal": range(len(texts)),
            "text": texts,
        }
    )
    shard = Shard.of(table, join.shingle_words)
    *_, signatures = PrefixIndexer(join)(shard, np.bincount(shard.sets()[1]))
    bounds = [
        dict(sorted(tuple(entry.values()) for entry in entries))
        for entries in signatures.to_pylist()
    ]
    sets = [shingles(text, join.shingle_words) for text in texts]
    assert len(signatures.flatten()) < 5 * sum(map(len, sets))
    for a, b in brute_force_edges(sets, join.percent):
        assert max(
            min(bounds[a][key], bounds[b][key]) for key in bounds[a].keys() & bounds[b]
        ) >= len(sets[a] & sets[b])


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    nine_words = "a b c d e f g h i"
    eight_words = "k l m n o p q r"
    rows = [
        (5, nine_words),
        (3, nine_words[:-2].upper()),
        (3, nine_words[:-2].upper()),
        (None, nine_words),
        (6, eight_words),
        (7, eight_words[:-2]),
    ]
    docs = create_docs_df(spark, [*rows, (8, None), (9, "")])
    assert sorted(row.doc_id for row in remove_near_duplicates(docs).collect()) == [
        3,
        6,
        7,
        8,
        9,
    ]


def test_path_and_star_graphs_form_two_components(spark, tmp_path):
    edges = [(n, n + 1) for n in range(120)] + [(1000, n) for n in range(500, 700)]
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), str(tmp_path)
    ).collect()
    assert len(actual) == 322
    assert (
        len({(row.node < 500, row.component) for row in actual})
        == len({row.component for row in actual})
        == 2
    )


def test_query_matches_reference_sql_on_sample_data(spark):
    sf_dir = data_folder("sf0.01")
    actual = queries.jaccard_components(spark, sf_dir)
    assert_same_rows(
        actual, run_sql(queries.read_documents(spark, sf_dir), sql.JACCARD_COMPONENTS)
    )
    assert not all(row.kept for row in collect_by_doc_id(actual).values())
