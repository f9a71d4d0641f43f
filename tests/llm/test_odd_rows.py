"""Test every operator and pipeline stage on nulls, duplicate rows, very long text, column name conflicts and empty input."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_prose
from tickloom.llm import (
    bpe,
    exact_dedup,
    jaccard,
    licenses,
    passages,
    queries,
    suffix_dedup,
    toxicity,
    weak_quality,
)
from tickloom.llm.quality_rules import fit_quality_scorer, judge_quality
from tickloom.llm.vocabularies import tokenizer_file

CONFLICTING_COLUMNS = "row key copy score kept label removed ordinal fingerprint text_sha256 digest shard block own a.b".split()

SENTENCES = generate_prose(random.Random(1), 70)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[
        (100, SENTENCES),
        (100, SENTENCES),
        (100, "same id"),
        (None, SENTENCES),
        (None, None),
        (None, None),
    ],
    (-(2**63), "smallest id"),
    (200, generate_prose(random.Random(2), 200_000)),
]


def create_labels_df(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "doc_id",
        "nullif(pmod(doc_id, 3), 2) AS quality",
        "quality AS toxic",
        "'other' AS text",
    )


# Operators that return one row per input row.
REPORTS = {
    "exact_duplicates": exact_dedup.exact_duplicates,
    "similar_groups": jaccard.similar_groups,
    "encode": lambda docs: bpe.encode(docs, tokenizer_file(queries.BYTE_RANKS)),
    "remove_repeats": suffix_dedup.remove_repeats,
    "judge_quality": lambda docs: judge_quality(
        docs, fit_quality_scorer(docs, create_labels_df(docs))
    ),
    "classify_quality": lambda docs: weak_quality.classify_quality(
        docs, weak_quality.fit_weak_scorer(docs)
    ),
    "score_toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.learn_lexicon(docs, create_labels_df(docs))
    ),
    "repeated_passages": passages.repeated_passages,
    "scan_licenses": licenses.scan_licenses,
    "packing": lambda docs: STAGES[-1][1](docs.sparkSession, docs, "").filter(
        "start = 0"
    ),
}
# Operators that return filtered documents.
FILTERS = {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in STAGES[:-1]
}
FILTERS["without_passages"] = passages.without_passages


@pytest.fixture(scope="module")
def results(spark):
    """Run all cases concurrently, each in its own session, because small queries spend most of their time waiting."""

    def run_case(name: str, rows: list[tuple]):
        docs = create_docs_df(spark.newSession(), rows).select(
            "*", *(lit(column).alias(column) for column in CONFLICTING_COLUMNS)
        )
        return (REPORTS | FILTERS)[name](
            docs.withColumn("lang", lit(None).cast("string"))
        ).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        name: [pool.submit(run_case, name, rows) for rows in (ROWS, [])]
        for name in REPORTS | FILTERS
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_return_one_row_per_input_row(results, name):
    full, empty = (future.result() for future in results[name])
    assert Counter(full["doc_id"].to_pylist()) == Counter(doc_id for doc_id, _ in ROWS)
    assert (len(empty), empty.schema.types) == (0, full.schema.types)


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_columns_and_clean_text(results, name):
    full, empty = (future.result() for future in results[name])
    assert (
        full.column_names
        == empty.column_names
        == ["doc_id", "text", *CONFLICTING_COLUMNS, "lang"]
        and len(empty) == 0
    )
    assert all(
        set(full[column].to_pylist()) == {column} for column in CONFLICTING_COLUMNS
    )
    assert ROWS[-1] in zip(full["doc_id"].to_pylist(), full["text"].to_pylist())
