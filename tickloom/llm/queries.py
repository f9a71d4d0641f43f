"""Predefined queries that run each operator with production settings on `documents.parquet` and `labels.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tickloom.llm import (
    bpe,
    exact_dedup,
    jaccard,
    licenses,
    packing,
    passages,
    quality_rules,
    suffix_dedup,
    toxicity,
    weak_quality,
)
from tickloom.llm.vocabularies import tokenizer_file

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

# Phrases whose exact matches are counted separately in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each document piece."""
    return packing_manifest(read_documents(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the output of `packing.pack` with the token ids replaced by a checksum."""
    pieces = packing.pack(docs, tokenizer_file(PACKING_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking texts with Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard.similar_groups(read_documents(spark, data_dir)).drop("text_sha256")


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), tokenizer_file(BYTE_RANKS)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of the remaining bytes."""
    return suffix_dedup.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the heuristic rules and supervised classifier."""
    docs = read_documents(spark, data_dir)
    evaluated = quality_rules.judge_quality(
        docs, quality_rules.fit_quality_scorer(docs, read_labels(spark, data_dir))
    )
    return evaluated.select(
        *(name for name in evaluated.columns if name != "score"), "score"
    )


def weak_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify document quality using weak supervision from heuristics instead of labels."""
    docs = read_documents(spark, data_dir)
    return weak_quality.classify_quality(docs, weak_quality.fit_weak_scorer(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the labels, excluding a 20% holdout set.

    Rows with a null id are also scored and have a null `held_out`.
    """
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    lexicon = toxicity.learn_lexicon(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removal counts and source ids for near-duplicates of earlier 50-word passages."""
    return passages.repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed, 0L, (words, span) -> words + span.end - span.start) AS n_removed_words",
        "CAST(size(removed) AS long) AS n_spans",
        "size(removed) > 0 AS has_duplicate",
        "array_sort(array_distinct(array_compact(passages.source_id))) AS source_doc_ids",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact `BASE_PHRASES` matches, plus the labels and best score of all license matches."""
    base_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES),
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.word).alias("first_word"),
        array_max(base_matches.word).alias("last_word"),
        _format_labels(base_matches.label).alias("base_labels"),
        _format_labels(col("notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def _format_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
