import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import length

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, docs_from_texts, run_sql
from tests.support import assert_same_rows, data_folder, values
from tickloom.llm import exact_dedup, queries, sql
from tickloom.llm.exact_dedup import Snapshot, exact_duplicates, ingest, without_copies
from tickloom.llm.fuse import FuseFilter


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size + 300_000) * 7919
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert fuse_filter.contains(keys[:size]).all()
    assert fuse_filter.contains(keys[size:]).sum() < 20
    assert size < 200_000 or 8 * fuse_filter.slots.nbytes / size < 20


@pytest.mark.parametrize("batches", [1, 3])
def test_result_is_independent_of_batch_count(spark, batches):
    docs = docs_from_texts(spark, EDGE_CASE_TEXTS * 3 + ["hot"] * 60 + ["Hot", "hot "])
    assert_same_rows(
        exact_duplicates(docs, batches), run_sql(docs, sql.EXACT_DUPLICATES)
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(exact_dedup, "digest", lambda: length("text").cast("long"))
    old = Snapshot.write(
        create_docs_df(spark, [(1, "aa"), (2, "bb")]), f"{tmp_path}/old"
    )
    new = Snapshot.write(
        create_docs_df(spark, [(3, "aa"), (4, "cc"), (5, "longer")]), f"{tmp_path}/new"
    )
    assert values(old.screen(new.groups), "digest") == [2, 2]
    assert values(old.matches(new.groups, str(tmp_path)), "keep_id") == [1]


def test_ingest_checks_all_snapshots_without_modifying_them(
    spark, monkeypatch, tmp_path
):
    first, _ = ingest(create_docs_df(spark, [(9, "a"), (1, "b")]), f"{tmp_path}/0", [])
    second, _ = ingest(
        create_docs_df(spark, [(2, "b"), (3, "c")]), f"{tmp_path}/1", [first]
    )
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_TASK", 1)
    batch = create_docs_df(
        spark, [(4, "a"), (5, "b"), (6, "c"), (7, "d"), (8, "d"), (10, "e")]
    )
    _, report = ingest(batch, f"{tmp_path}/2", [Snapshot(spark, first.path), second])
    groups = values(report, "keep_id", "group_size", "first_batch")
    assert groups == [(5, 3, 0), (6, 2, 1), (8, 2, 2), (9, 2, 0), (10, 1, 2)]
    with pytest.raises(AnalysisException):
        Snapshot.write(batch, first.path)


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    docs = create_docs_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (None, "a"),
            (None, "b"),
            (None, "b"),
            (1, "c"),
            (2, None),
            (3, ""),
        ],
    )
    assert values(exact_duplicates(docs).filter("kept"), "keep_id", "group_size") == [
        (None, 2),
        (1, 1),
        (1, 3),
        (3, 2),
    ]
    assert values(without_copies(docs), "doc_id", "text") == [
        (None, "b"),
        (1, "a"),
        (1, "c"),
        (3, ""),
    ]


def test_query_matches_reference_sql_on_sample_data(spark):
    sf_dir = data_folder("sf0.01")
    expected = run_sql(queries.read_documents(spark, sf_dir), sql.EXACT_DUPLICATES)
    assert_same_rows(queries.exact_duplicates(spark, sf_dir), expected)
