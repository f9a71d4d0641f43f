"""Merge half-open `[start, end)` spans and remove them from documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    size,
    struct,
    when,
)

from tickloom.llm.corpus import DOC_ORDER_COLUMNS, select_with_order_keys


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_starts = spans.withColumn(
        "opens",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    runs = with_run_starts.select(
        *keys, F.max("opens").over(window).alias("start"), "end"
    )
    return runs.groupBy(*keys, "start").agg(F.max("end").alias("end"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join `spans` on the document order keys, returning a `row` struct and `removed` (empty if unmatched)."""
    joined = select_with_order_keys(docs, struct("*").alias("row")).join(
        spans, DOC_ORDER_COLUMNS, "left"
    )
    return joined.select("row", coalesce("removed", array()).alias("removed"))


def remove_spans(as_text: bool) -> Column:
    """Return the bytes of `row.text` outside the sorted, disjoint byte spans in `removed`.

    With `as_text`, return a string and also drop partial UTF-8 characters left at span boundaries.
    """

    def remove_byte_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for text, removed in zip(
            texts.cast(pa.large_binary()), span_lists.to_pylist(), strict=True
        ):
            data = text.as_py()
            if removed:
                boundaries = [
                    0,
                    *(span[field] for span in removed for field in ("start", "end")),
                    len(data),
                ]
                pieces = [
                    data[start:end]
                    for start, end in zip(
                        boundaries[::2], boundaries[1::2], strict=True
                    )
                ]
                data = b"".join(
                    piece.decode(errors="ignore").encode() if as_text else piece
                    for piece in pieces
                )
            results.append(data)
        return pa.array(results, pa.binary())

    remaining_bytes = arrow_udf(remove_byte_spans, "binary")(
        col("row.text").cast("string"), "removed"
    )
    return remaining_bytes.cast("string") if as_text else remaining_bytes


def remove_document_spans(rows: DataFrame) -> DataFrame:
    """Remove the byte spans attached by `with_spans`, dropping documents whose entire text is removed.

    If the documents have an `n_chars` column, it is recomputed for modified texts.
    """
    is_fully_removed = expr(
        "get(removed, 0).end - get(removed, 0).start = octet_length(row.text)"
    )
    cleaned = rows.filter(~coalesce(is_fully_removed, lit(False))).withColumn(
        "text", remove_spans(as_text=True)
    )
    row = col("row").withField("text", col("text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        n_chars = when(size("removed") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")
