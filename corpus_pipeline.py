"""Turn raw documents into packed training sequences: quality filtering, deduplication and sequence packing.

Each stage consumes the previous stage's output. Every stage except the last preserves the input columns.

    python corpus_pipeline.py <directory with documents.parquet> <output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import exact_dedup, jaccard, queries, suffix_dedup, weak_quality
from tickloom.llm.batches import stored
from tickloom.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a weakly supervised classifier on `docs` and drop the rows it rejects, including null and blank texts."""
    return weak_quality.filter_by_quality(docs, weak_quality.fit_weak_scorer(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest ID. Null text is treated as empty."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per connected component at a Jaccard similarity threshold of 0.8."""
    return jaccard.remove_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur at an earlier offset, and drop documents left empty."""
    return suffix_dedup.deduplicate_substrings(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences of at most 4096 tokens and return the manifest of segments."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack a table of documents."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the list of packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
