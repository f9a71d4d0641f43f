"""Helpers for keying, ordering, sampling and filtering document DataFrames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

MAX_ORDINAL = 2**63 - 1

# Sort keys produced by `select_with_order_keys`. Rows that match on both are treated as the same document.
DOC_ORDER_COLUMNS = ["ordinal", "fingerprint"]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_sha256() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def ordinal() -> Column:
    """Return `doc_id` as a sort key that orders null ids last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ORDINAL)).alias("ordinal")


def select_with_order_keys(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `DOC_ORDER_COLUMNS`, `text` and `extra_cols`. The fingerprint breaks ties between texts sharing an id."""
    text = text_or_empty()
    return docs.select(
        ordinal(), xxhash64(text).alias("fingerprint"), text.alias("text"), *extra_cols
    )


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int
) -> DataFrame:
    """Return `text` and `label` for a hash-based sample of at most `most_rows` distinct labelled texts.

    Labels other than 0 and 1 are ignored. Multiple labels for the same id or text are averaged. If different texts
    share an id, the one that sorts first is used.
    """
    typed = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("double").alias("label")
    )
    by_id = (
        typed.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = by_id.orderBy(xxhash64("doc_id")).limit(most_rows)
    joined = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    texts = joined.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return texts.groupBy("text").agg(avg("label").alias("label"))


def filter_documents(docs: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return the rows of `docs` that match `allowlist` on `doc_id` and `text_sha256`, deduplicated on that key."""
    tiebreaker = struct("*").dropFields("text").cast("string")
    keyed = docs.select(
        concat_ws(":", text_sha256(), "doc_id").alias("key"),
        tiebreaker.alias("others"),
        struct("*").alias("row"),
    )
    ranked = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("others"))
    )
    allowed_keys = allowlist.select(
        concat_ws(":", "text_sha256", "doc_id").alias("key")
    )
    return (
        ranked.filter("copy = 1").join(allowed_keys, "key", "left_semi").select("row.*")
    )
