"""Incremental exact deduplication of a corpus that arrives in batches.

Duplicates within a batch are grouped by byte equality. The distinct texts are then written to an immutable
snapshot, with one binary fuse filter per digest bucket. Later batches probe those filters using only their digests.
The few candidates are joined to the snapshot's texts, and only byte-identical texts count as duplicates.

Texts are compared without normalisation, and the row with the largest `doc_id` in each duplicate group is kept.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickloom.llm.batches import arrow_schema, to_arrow_table, step_settings, stored
from tickloom.llm.corpus import filter_documents, text_sha256, select_texts
from tickloom.llm.fuse import FuseFilter
from tickloom.session import get_shuffle_partitions
from tickloom.sources.folder import Folder
from tickloom.sources.scratch import temporary_folder

DIGESTS_PER_TASK = 1_000_000
MAX_BROADCAST_DIGESTS = 200_000

GROUPS_SCHEMA = (
    "digest long, text_sha256 string, keep_id long, group_size long, text string"
)
FILTERS_SCHEMA = "bucket long, seed int, segment_length int, slots binary"
MANIFEST_FILE = "buckets.txt"


@dataclass(frozen=True)
class Snapshot:
    """An immutable snapshot of one batch's distinct texts and their fuse filters, stored under `path`."""

    spark: SparkSession
    path: str

    @classmethod
    def write(cls, batch_df: DataFrame, path: str) -> "Snapshot":
        """Write a batch of documents to a new folder. The snapshot is committed once its manifest exists."""
        snapshot = cls(batch_df.sparkSession, path)
        filter_schema = arrow_schema(FILTERS_SCHEMA)

        def build_filter(bucket: pa.Table) -> pa.Table:
            fuse = FuseFilter.of(bucket["digest"].to_numpy())
            return to_arrow_table(
                [
                    bucket["bucket"][:1],
                    [fuse.seed],
                    [fuse.segment_length],
                    [fuse.slots.tobytes()],
                ],
                filter_schema,
            )

        with step_settings(snapshot.spark):
            group_duplicates(batch_df).write.option("compression", "zstd").parquet(
                f"{path}/texts"
            )
            num_buckets = max(
                ceil(snapshot.groups.count() / DIGESTS_PER_TASK),
                get_shuffle_partitions(snapshot.spark),
            )
            digests = snapshot.groups.select(_bucket(num_buckets), "digest")
            digests.groupBy("bucket").applyInArrow(
                build_filter, FILTERS_SCHEMA
            ).write.parquet(f"{path}/filters")
        Folder(snapshot.spark, path).add_text(MANIFEST_FILE, str(num_buckets))
        return snapshot

    @property
    def groups(self) -> DataFrame:
        """The stored output of `group_duplicates` for this batch."""
        return self.spark.read.schema(GROUPS_SCHEMA).parquet(f"{self.path}/texts")

    def screen(self, incoming_df: DataFrame) -> DataFrame:
        """Return the digests in the materialised `incoming_df` that pass the filters, including false positives."""

        def probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
            is_member = np.zeros(len(digests), bool)
            for row in filters.to_pylist():
                fuse = FuseFilter(
                    row["seed"],
                    row["segment_length"],
                    np.frombuffer(row["slots"], np.uint16),
                )
                is_member = fuse.contains(digests["digest"].to_numpy())
            return digests.select(["digest"]).filter(is_member)

        num_buckets = int(Folder(self.spark, self.path).read_text(MANIFEST_FILE))
        # If the batch is much larger than the snapshot, split each bucket into partitions and replicate its filter.
        num_partitions = num_buckets * max(
            ceil(incoming_df.count() / num_buckets / DIGESTS_PER_TASK), 1
        )
        filters = self.spark.read.schema(FILTERS_SCHEMA).parquet(f"{self.path}/filters")
        replicas = filters.withColumn(
            "bucket",
            explode(sequence("bucket", lit(num_partitions - 1), lit(num_buckets))),
        )
        grouped_digests = incoming_df.select(_bucket(num_partitions), "digest").groupBy(
            "bucket"
        )
        return grouped_digests.cogroup(replicas.groupBy("bucket")).applyInArrow(
            probe_filter, "digest long"
        )

    def matches(self, incoming_df: DataFrame, folder: str) -> DataFrame:
        """Return `text_sha256`, `keep_id` and `group_size` for snapshot texts in the materialised `incoming_df`."""
        candidates = stored(self.screen(incoming_df), "positives", folder)
        if candidates.count() <= MAX_BROADCAST_DIGESTS:
            candidates = broadcast(candidates)
        existing_df, new_df = (
            df.join(candidates, "digest", "left_semi")
            for df in (self.groups, incoming_df)
        )
        new_df = new_df.selectExpr("digest AS other_digest", "text AS other_text")
        matched_df = existing_df.join(
            new_df, expr("digest = other_digest AND text = other_text"), "left_semi"
        )
        return matched_df.select("text_sha256", "keep_id", "group_size")


def group_duplicates(batch_df: DataFrame) -> DataFrame:
    """Return one `GROUPS_SCHEMA` row per distinct text. Duplicates are partially aggregated before the shuffle."""
    groups = (
        select_texts(batch_df)
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return groups.select(
        digest().alias("digest"), text_sha256(), "keep_id", "group_size", "text"
    )


def digest() -> Column:
    return xxhash64("text")


def ingest(
    batch_df: DataFrame, path: str, prior_snapshots: Sequence[Snapshot]
) -> tuple[Snapshot, DataFrame]:
    """Write a batch as a snapshot at `path` and match it against `prior_snapshots`.

    Return the snapshot and one row per distinct text, with `text_sha256`, the `keep_id` and `group_size` across all
    batches so far, and `first_batch`, the index of the first snapshot containing it (`len(prior_snapshots)` if new).
    """
    snapshot = Snapshot.write(batch_df, path)
    with temporary_folder(snapshot.spark, "screening") as folder:
        matches = [
            prior.matches(snapshot.groups, folder) for prior in prior_snapshots
        ] + [snapshot.groups.drop("digest", "text")]
        all_matches = reduce(
            DataFrame.union,
            [df.withColumn("batch", lit(i)) for i, df in enumerate(matches)],
        )
        totals = all_matches.groupBy("text_sha256").agg(
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.min("batch").alias("first_batch"),
        )
        return snapshot, stored(totals, "ingested")


def exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    All rows are hash-partitioned by id into `batches` batches and ingested; the batch count does not affect the
    result. Null and empty texts are treated as equal. Exactly one row per group is kept, even if that row is repeated.
    A row with a null id is kept only if every id in its group is null, in which case `keep_id` is null.
    """
    batch_col = pmod(xxhash64(col("doc_id").cast("long")), lit(batches))
    with temporary_folder(docs.sparkSession, "snapshots") as folder:
        snapshots, batch_results = [], []
        for batch_id in range(batches):
            snapshot, batch_result = ingest(
                docs.filter(batch_col == batch_id), f"{folder}/{batch_id}", snapshots
            )
            snapshots.append(snapshot)
            batch_results.append(batch_result)
        # Counts are cumulative, so the last batch containing a text has its full group size.
        row_number = F.row_number().over(
            Window.partitionBy("text_sha256").orderBy(desc("group_size"))
        )
        groups = (
            reduce(DataFrame.union, batch_results)
            .withColumn("latest", row_number)
            .filter("latest = 1")
        )

        doc_hashes = docs.select(
            col("doc_id").cast("long"),
            text_sha256(),
            monotonically_increasing_id().alias("row"),
        )
        doc_hashes = stored(doc_hashes, "digests")
        keep_rows = doc_hashes.groupBy("text_sha256").agg(
            F.max(struct("doc_id", "row"))["row"].alias("keep_row")
        )
        groups = stored(groups.join(keep_rows, "text_sha256"), "copy-groups")
    return doc_hashes.join(groups, "text_sha256").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AND row = keep_row AS kept",
        "text_sha256",
    )


def without_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Deduplicate `docs`, returning the documents that `exact_duplicates` marks as kept."""
    return filter_documents(docs, exact_duplicates(docs, batches).filter("kept"))


def _bucket(num_buckets: int) -> Column:
    return pmod("digest", lit(num_buckets)).alias("bucket")
