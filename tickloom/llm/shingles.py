"""Compute corpus-wide document frequencies of word shingles and join them back to the distinct texts.

Distinct texts are hash-partitioned into small shards. Each shard pre-aggregates its shingle counts and sends one
packed block to each aggregation bucket. Buckets sum the counts and return the totals in each block's original order,
and the responses are cogrouped with their shard. Each shingle is therefore shuffled once per shard regardless of its
frequency, and the same holds for duplicate texts.

Within a bucket, shingles are keyed by 32 hash bits. A collision can only inflate a count, equally for all texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, first, shiftright, substring

from tickloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    offsets_to_row_indices,
    run_offsets,
    scale_hashes,
    sorted_distinct,
)
from tickloom.llm.batches import arrow_schema, to_arrow_table, map_each_batch
from tickloom.llm.corpus import ordinal, text_or_empty, text_sha256, total_bytes
from tickloom.llm.words import TokenizedTexts
from tickloom.session import get_shuffle_partitions

SHARD_BYTES = 4 << 20
SHARDS_PER_BUCKET = 3
MAX_DOC_FREQUENCY = np.iinfo(np.uint16).max

FREQUENCY_REQUEST_SCHEMA = "bucket int, shard int, keys binary, counts binary"
FREQUENCY_RESPONSE_SCHEMA = "bucket int, shard int, counts binary"


@dataclass(frozen=True)
class Shard:
    """A partition of the distinct texts, with their shingles.

    `texts` has `text_sha256` and the `ordinal` of the earliest copy. `hashes` holds the distinct shingle hashes.
    The shingles of text `t` are `sequence[offsets[t]:offsets[t + 1]]`, as indices into `hashes`.
    """

    texts: pa.Table
    word_counts: np.ndarray
    hashes: np.ndarray
    sequence: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table, shingle_words: int) -> "Shard":
        texts = texts.sort_by("text_sha256")
        words = TokenizedTexts(texts["text"], fold_case=True)
        shingles, offsets = words.ngrams(shingle_words)
        return cls(
            texts, words.counts, *np.unique(shingles, return_inverse=True), offsets
        )

    def new_ids(self, count: int) -> np.ndarray:
        """Generate ids that are unique across shards and deterministic across task retries."""
        return (self.texts["shard"][0].as_py() << 32) + np.arange(count)

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, index into `hashes`) pairs as two arrays."""
        pairs = sorted_distinct(
            offsets_to_row_indices(self.offsets) << 32 | self.sequence
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


def map_with_frequencies(
    docs: DataFrame,
    func: Callable[[Shard, np.ndarray], Sequence],
    schema: str,
    shingle_words: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Call `func` with each shard and the document frequencies of its `hashes`, counted over all distinct texts.

    Case folding is ASCII-only, and frequencies are capped at `MAX_DOC_FREQUENCY`. Each task needs about 40 times
    `shard_bytes` of memory.
    """
    num_shards = max(
        ceil(total_bytes(docs) / shard_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    num_buckets = ceil(num_shards / SHARDS_PER_BUCKET)
    request_schema, response_schema, output_schema = map(
        arrow_schema, (FREQUENCY_REQUEST_SCHEMA, FREQUENCY_RESPONSE_SCHEMA, schema)
    )

    def build_requests(texts: pa.Table) -> pa.Table:
        shard = Shard.of(texts, shingle_words)
        counts = _clip_counts(np.bincount(shard.sets()[1]))
        bucket_ids = scale_hashes(shard.hashes, num_buckets)
        offsets = run_offsets(bucket_ids)
        blocks = [
            to_binary_array(values, offsets)
            for values in (shard.hashes.astype(np.uint32), counts)
        ]
        shard_ids = pa.repeat(texts["shard"][0], len(offsets) - 1)
        return to_arrow_table(
            [bucket_ids[offsets[:-1]], shard_ids, *blocks], request_schema
        )

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        key_indices = np.unique(
            flatten_bytes(requests["keys"])[0].view(np.uint32), return_inverse=True
        )[1]
        counts, offsets = flatten_bytes(requests["counts"])
        totals = _clip_counts(np.bincount(key_indices, counts.view(np.uint16)))[
            key_indices
        ]
        return to_arrow_table(
            [
                requests["bucket"],
                requests["shard"],
                to_binary_array(totals, offsets // 2),
            ],
            response_schema,
        )

    def process_shard(texts: pa.Table, responses: pa.Table) -> pa.Table:
        frequencies = flatten_bytes(responses.sort_by("bucket")["counts"])[0].view(
            np.uint16
        )
        return to_arrow_table(
            func(Shard.of(texts, shingle_words), frequencies), output_schema
        )

    # Both consumers of the shards reuse a single shuffle of the texts.
    sharded = _deduplicate_texts(docs, num_shards).groupBy("shard")
    frequency_responses = (
        sharded.applyInArrow(build_requests, FREQUENCY_REQUEST_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(aggregate_counts, FREQUENCY_RESPONSE_SCHEMA)
    )
    return sharded.cogroup(frequency_responses.groupBy("shard")).applyInArrow(
        process_shard, schema
    )


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, MAX_DOC_FREQUENCY).astype(np.uint16)


def _deduplicate_texts(docs: DataFrame, num_shards: int) -> DataFrame:
    def deduplicate_batch(batch: pa.RecordBatch) -> Sequence:
        order = pc.sort_indices(batch["ordinal"])
        codes = batch["text_sha256"].take(order).dictionary_encode().indices.to_numpy()
        return batch.take(order.take(np.unique(codes, return_index=True)[1])).columns

    rows = docs.select(text_sha256(), ordinal(), text_or_empty().alias("text"))
    locally_deduplicated = map_each_batch(
        rows,
        deduplicate_batch,
        "text_sha256 string, ordinal long, text string",
        most=64 << 20,
    )
    # Shards are digest ranges, so `new_ids` orders the texts the same way regardless of the shard count.
    leading_bits = conv(substring("text_sha256", 1, 8), 16, 10).cast("long")
    sharded = locally_deduplicated.withColumn(
        "shard", shiftright(leading_bits * num_shards, 32).cast("int")
    )
    duplicate_groups = sharded.repartition("shard").groupBy("shard", "text_sha256")
    return duplicate_groups.agg(
        F.min("ordinal").alias("ordinal"), first("text").alias("text")
    )
