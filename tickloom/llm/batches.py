"""Helpers for processing size-bounded Arrow batches with NumPy and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import lengths_to_offsets, combine_chunks
from tickloom.sources.scratch import materialize

BATCH_BYTES = 1 << 20
STEP_SETTINGS = {
    # Delete shuffle files as soon as a query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if the downstream operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    sized_by: str = "text",
    most: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's batch iterator. It must yield sequences of columns matching `schema`.

    Each input batch has at most `most` bytes or list elements in the `sized_by` column, unless it is a single row.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bounded_batches = (
            batch[chunk]
            for batch in batches
            for chunk in iter_bounded_slices(batch[sized_by], most)
        )
        for columns in func(bounded_batches):
            yield from to_arrow_table(columns, output_schema).to_batches()
            del columns
            # Arrow's pool would otherwise retain freed memory, leaving it unavailable to NumPy.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_each_batch(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str, **kwargs
) -> DataFrame:
    """Apply `func` to each batch. Wraps `map_batches` for functions that need no per-partition setup."""
    return map_batches(df, lambda batches: map(func, batches), schema, **kwargs)


def iter_bounded_slices(column: pa.Array, most: int = BATCH_BYTES) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        )
        yield slice(start, end)
        start = end


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            combine_chunks(col).cast(dtype)
            if isinstance(col, pa.Array | pa.ChunkedArray)
            else pa.array(col, dtype)
        )
        for col, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.Table.from_arrays(arrays, schema=schema)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Spark strings may contain invalid UTF-8, which is replaced with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def stored(df: DataFrame, label: str, parent_dir: str | None = None) -> DataFrame:
    """Materialize `df` in shared scratch storage so it survives executor loss, and read it back."""
    with step_settings(df.sparkSession):
        return materialize(df, label, parent_dir)


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STEP_SETTINGS` while a step's output is written."""
    previous_conf = {key: spark.conf.get(key) for key in STEP_SETTINGS}
    try:
        for key, value in STEP_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)
