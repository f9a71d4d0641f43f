"""Exact substring deduplication using a distributed sparse suffix array.

Sampled splitters range-partition the suffixes by prefix. Each bucket is sorted with multikey quicksort, which
makes equal substrings adjacent. Only a substring equal to a splitter can appear in multiple buckets, so each
bucket also emits its first occurrence of those, and they are deduplicated across bucket boundaries.

The result is exact because bytes are compared rather than hashes. See `suffixes` for why a subset of the suffixes
is sufficient.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    expr,
    floor,
    octet_length,
    rank,
    sort_array,
    struct,
)

from tickloom.llm.arrays import flatten_bytes, run_offsets
from tickloom.llm.batches import arrow_schema, to_arrow_table, map_batches, stored
from tickloom.llm.corpus import (
    DOC_ORDER_COLUMNS,
    select_with_order_keys,
    select_texts,
    total_bytes,
    uniform,
)
from tickloom.llm.spans import (
    remove_document_spans,
    remove_spans,
    merge_spans,
    with_spans,
)
from tickloom.llm.suffixes import (
    POSITION_DTYPE,
    SuffixLayout,
    Suffixes,
    map_side_combine,
    find_first_occurrence,
    find_duplicate_windows,
    partition_suffixes,
)
from tickloom.session import get_shuffle_partitions
from tickloom.sources.scratch import temporary_folder

# Caps the number of splitters and the sample size. Oversized buckets are then sorted one slice at a time.
MOST_BUCKETS = 32_768
SAMPLES_PER_BUCKET = 32
MAX_WINDOW_BYTES = 4096
BUCKET_BYTES = 6 << 20
TEXT_AT_ONCE = 3 << 19
ROWS_AT_ONCE = 3 << 14

BLOCKS_SCHEMA = "cell long, rows binary, places binary"
SPANS = "ordinal long, fingerprint long, start long, end long, splitter int"


def remove_repeats(
    docs: DataFrame, length: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs earlier in the corpus.

    Returns `doc_id`, `n_bytes`, `removed` (maximal spans, as `start` and exclusive `end`) and `kept_bytes` for each
    row. Substrings are matched against the original input, may overlap, and never cross document boundaries.
    Occurrences are ordered by document id, then start offset. Different texts that share an id are ordered by hash,
    and null ids sort last. Duplicate rows are treated as the same document and get the same result. Nothing is
    removed from null, empty or short texts.

    Each task sorts the suffixes of about `bucket_bytes` of text and needs roughly 15 times that much memory.
    """
    return with_spans(
        select_texts(docs), repeated_spans(docs, length, bucket_bytes)
    ).select(
        "row.doc_id",
        octet_length("row.text").cast("long").alias("n_bytes"),
        "removed",
        remove_spans(as_text=False).alias("kept_bytes"),
    )


def deduplicate_substrings(
    docs: DataFrame, length: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the documents with text deduplicated as in `remove_repeats`, dropping any partial characters.

    Documents whose text is removed entirely are dropped. Null and empty texts are left unchanged.
    """
    return remove_document_spans(
        with_spans(docs, repeated_spans(docs, length, bucket_bytes))
    )


def repeated_spans(
    docs: DataFrame, length: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the order keys and `removed` spans of each document that contains duplicate substrings."""
    if not 1 <= length <= MAX_WINDOW_BYTES:
        raise ValueError(f"length must be from 1 to {MAX_WINDOW_BYTES}, not {length}")
    texts = select_with_order_keys(docs)
    layout = SuffixLayout(length)
    corpus_bytes = max(total_bytes(docs), 1)
    num_buckets = min(
        max(
            ceil(corpus_bytes / bucket_bytes), get_shuffle_partitions(docs.sparkSession)
        ),
        MOST_BUCKETS,
    )
    splitters = _sample_splitters(
        texts, layout, num_buckets, SAMPLES_PER_BUCKET * num_buckets / corpus_bytes
    )
    with temporary_folder(docs.sparkSession, "suffixes") as temp_dir:
        bucket_spans = stored(
            _sort_buckets(
                texts,
                layout,
                splitters,
                ceil(corpus_bytes / num_buckets / bucket_bytes),
            ),
            "spans",
            temp_dir,
        )
        spans = merge_spans(_find_boundary_duplicates(bucket_spans), DOC_ORDER_COLUMNS)
        removed = sort_array(collect_list(struct("start", "end"))).alias("removed")
        return stored(spans.groupBy(*DOC_ORDER_COLUMNS).agg(removed), "repeated-spans")


def _iter_suffixes(batch: pa.RecordBatch, layout: SuffixLayout) -> Iterator[Suffixes]:
    data, offsets = flatten_bytes(batch["text"])
    doc_positions = np.zeros(len(batch), POSITION_DTYPE)
    for name in DOC_ORDER_COLUMNS:
        doc_positions[name] = batch[name].to_numpy()
    for start in range(0, len(data), TEXT_AT_ONCE):
        chunk = data[start : start + TEXT_AT_ONCE + layout.length - 1]
        yield from layout.suffixes(chunk, offsets - start, doc_positions, ROWS_AT_ONCE)


def _sample_splitters(
    texts: DataFrame, layout: SuffixLayout, num_buckets: int, sample_rate: float
) -> np.ndarray:
    """Return sort keys that evenly partition a sample of the windows. They affect load balance, never the result."""
    num_windows = octet_length("text") - layout.length + 1
    sampled_docs = texts.withColumn(
        "draws",
        floor(num_windows * min(sample_rate, 1.0) + uniform(*DOC_ORDER_COLUMNS)),
    ).filter("draws > 0")

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            sample = []
            for doc in batch.set_column(
                2, "text", batch["text"].cast(pa.binary())
            ).to_pylist():
                rng = np.random.default_rng(
                    [doc[name] % 2**64 for name in DOC_ORDER_COLUMNS]
                )
                starts = rng.integers(
                    len(doc["text"]) - layout.length + 1, size=doc["draws"]
                )
                sample += [
                    doc | {"text": doc["text"][start : start + layout.length]}
                    for start in starts
                ]
            for suffixes in _iter_suffixes(pa.RecordBatch.from_pylist(sample), layout):
                yield [[layout.sort_keys(suffixes, *suffixes.windows()).tobytes()]]

    keys = map_batches(
        sampled_docs.dropDuplicates(DOC_ORDER_COLUMNS), sample_keys, "keys binary"
    ).toArrow()["keys"]
    keys = np.sort(layout.as_sort_keys(flatten_bytes(keys)[0]))
    if not len(keys):
        return keys
    # Rows whose prefix fills more than one bucket are split into individual windows, which take more space.
    prefix_counts = np.diff(run_offsets(keys.astype(f"S{layout.lead}")))
    distinct_indices = run_offsets(keys)[:-1]
    weights = np.ones(len(keys))
    weights[distinct_indices] += (
        np.repeat(prefix_counts > len(keys) / num_buckets, prefix_counts)[
            distinct_indices
        ]
        * layout.spread
        / 4
    )
    cumulative_weights = np.cumsum(weights)
    return keys[
        np.searchsorted(
            cumulative_weights,
            np.arange(1, num_buckets) * cumulative_weights[-1] / num_buckets,
        )
    ]


def _sort_buckets(
    texts: DataFrame, layout: SuffixLayout, splitters: np.ndarray, num_slices: int
) -> DataFrame:
    """Return duplicate window spans, plus each bucket's first occurrence of its splitters, tagged with `splitter`."""
    spans_schema = arrow_schema(SPANS)
    num_buckets = len(splitters) + 1
    splitters_bc = texts.sparkSession.sparkContext.broadcast(splitters)

    def build_shuffle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for suffixes in (
            suffixes for batch in batches for suffixes in _iter_suffixes(batch, layout)
        ):
            distinct, duplicates = map_side_combine(suffixes)
            if len(duplicates):
                # A block with null rows holds the positions of known duplicates, so it can go to any bucket.
                yield [
                    [suffixes.places["fingerprint"].sum() % num_buckets * num_slices],
                    [None],
                    [compress(duplicates.tobytes())],
                ]
            for cells, chunk in partition_suffixes(
                distinct, layout, splitters_bc.value, num_slices
            ):
                order = np.argsort(cells, kind="stable")
                chunk, boundaries = chunk[order], run_offsets(cells[order])
                blocks = [slice(*bounds) for bounds in pairwise(boundaries.tolist())]
                compressed = (
                    [compress(values[block].tobytes()) for block in blocks]
                    for values in (chunk.rows, chunk.places)
                )
                yield [cells[order[boundaries[:-1]]], *compressed]

    def to_span_batches(
        positions: np.ndarray, splitter_index: int | None = None
    ) -> list[pa.RecordBatch]:
        origins = positions["origin"].astype(np.int64)
        spans = [
            origins + positions["first"],
            origins + positions["last"] + layout.length,
        ]
        splitter_column = pa.repeat(
            pa.scalar(splitter_index, pa.int32()), len(positions)
        )
        return to_arrow_table(
            [
                *(positions[name].copy() for name in DOC_ORDER_COLUMNS),
                *spans,
                splitter_column,
            ],
            spans_schema,
        ).to_batches()

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        blocks = (block for batch in batches for block in batch.to_pylist())
        for cell, cell_blocks in groupby(blocks, lambda block: block["cell"]):
            rows, positions = bytearray(), bytearray()
            for block in cell_blocks:
                if block["rows"] is None:
                    yield from to_span_batches(
                        np.frombuffer(decompress(block["places"]), POSITION_DTYPE)
                    )
                else:
                    rows += decompress(block["rows"])
                    positions += decompress(block["places"])
            yield from sort_cell(
                cell // num_slices,
                np.frombuffer(rows, np.uint8),
                np.frombuffer(positions, POSITION_DTYPE),
            )

    def sort_cell(
        bucket: int, rows: np.ndarray, positions: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        suffixes = Suffixes(rows.reshape(-1, layout.width), positions)
        for duplicates in find_duplicate_windows(suffixes, layout):
            yield from to_span_batches(duplicates)
        for splitter_index in np.unique(
            np.searchsorted(
                splitters_bc.value, splitters_bc.value[max(bucket - 1, 0) : bucket + 1]
            )
        ):
            yield from to_span_batches(
                find_first_occurrence(
                    splitters_bc.value[splitter_index : splitter_index + 1],
                    suffixes,
                    layout,
                ),
                int(splitter_index),
            )

    shuffle_blocks = map_batches(
        texts, build_shuffle_blocks, BLOCKS_SCHEMA, most=TEXT_AT_ONCE
    )
    partitioned = shuffle_blocks.repartitionById(
        num_buckets, expr(f"int(cell DIV {num_slices})")
    )
    return partitioned.sortWithinPartitions("cell").mapInArrow(sort_partition, SPANS)


def _find_boundary_duplicates(bucket_spans: DataFrame) -> DataFrame:
    """Return the within-bucket duplicates, plus every reported occurrence of a splitter except the first overall."""
    window_spec = Window.partitionBy("splitter").orderBy(*DOC_ORDER_COLUMNS, "start")
    ranked = bucket_spans.filter("splitter IS NOT NULL").withColumn(
        "rank", rank().over(window_spec)
    )
    return (
        bucket_spans.filter("splitter IS NULL")
        .union(ranked.filter("rank > 1").drop("rank"))
        .drop("splitter")
    )
