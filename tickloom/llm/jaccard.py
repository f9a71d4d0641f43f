"""Jaccard similarity self-join on word shingles, using prefix filtering with token combinations (Wang et al., 2016).

Tokens (shingles) are ordered by document frequency. Two sets that meet the similarity threshold must overlap within
short prefixes of that order. Rare tokens are indexed individually. Frequent tokens would generate too many
candidates, so the prefix is extended and they are indexed only in pairs or triples.

To avoid an all-pairs comparison, texts that share a signature are first verified against a single hub. Only those
still outside the hub's connected component are compared with the rest, so no edge between components is missed.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    inline,
    least,
    lit,
    nullif,
    struct,
    when,
)

from tickloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_cumsums,
    run_offsets,
)
from tickloom.llm.batches import stored
from tickloom.llm.components import connected_components
from tickloom.llm.corpus import MAX_ORDINAL, filter_documents, text_sha256
from tickloom.llm.shingles import SHARD_BYTES, Shard, map_with_frequencies
from tickloom.sources.scratch import temporary_folder

# Upper bound on the mean number of prefix tokens that can be combined with each other.
MAX_TOKENS_PER_GROUP = 4

NODES_SCHEMA = (
    "node long, text_sha256 string, ordinal long, size long, shared array<long>,"
    " signatures array<struct<signature: long, reach: long>>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings: texts match when their `shingle_words`-word shingle sets are at least `percent`% similar.

    Tokens with a document frequency above the first or second of `class_limits` are indexed in pairs or triples,
    respectively. The limits and `shard_bytes` affect performance only, never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (32, 1024)
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )

    @property
    def usable_limits(self) -> tuple[int, ...]:
        """The class limits, excluding those that yield too many combinations when low thresholds make prefixes long."""
        group_size_factor = 100 * (100 - self.percent) / self.percent**2
        limits = enumerate(self.class_limits, 2)
        return tuple(
            limit
            for arity, limit in limits
            if arity * (arity - 1) * group_size_factor <= MAX_TOKENS_PER_GROUP
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each set needs for a match, which is also the smallest matching set size."""
        return -(-sizes * self.percent // 100)

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def similar_groups(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id`, `text_sha256` and `kept` per row.

    `component_id` is the smallest id in the row's connected component, including its own, or null if all those ids
    are null. `kept` flags that document; if different texts share the id, it flags one of them. A text shorter than
    a shingle counts as one shingle. A text that is null or has no words has no shingles and never matches. Duplicate
    rows get the same result. Shingles are compared by their 64-bit hashes.
    """
    with temporary_folder(docs.sparkSession, "jaccard") as folder:
        indexed = map_with_frequencies(
            docs,
            PrefixIndexer(join),
            NODES_SCHEMA,
            join.shingle_words,
            join.shard_bytes,
        )
        nodes = stored(indexed, "nodes", folder)
        labelled = _with_component(
            nodes.drop("shared", "signatures"),
            "node",
            _find_components(nodes, join, folder),
        )
        representatives = labelled.groupBy("component").agg(
            F.min(struct("ordinal", "text_sha256")).alias("first")
        )
        texts = labelled.join(stored(representatives, "firsts", folder), "component")
        texts = stored(texts.select("text_sha256", "size", "first"), "similar-texts")
    min_doc_id = nullif("first.ordinal", lit(MAX_ORDINAL))
    is_representative = col("doc_id").eqNullSafe(min_doc_id) & (
        col("text_sha256") == col("first.text_sha256")
    )
    return (
        docs.select(col("doc_id").cast("long"), text_sha256())
        .join(texts, "text_sha256")
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            when(col("size") > 0, min_doc_id)
            .otherwise(col("doc_id"))
            .alias("component_id"),
            "text_sha256",
            ((col("size") == 0) | is_representative).alias("kept"),
        )
    )


def remove_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep exactly one document per `similar_groups` component: the one with the smallest id."""
    return filter_documents(docs, similar_groups(docs, join).filter("kept"))


@dataclass(frozen=True)
class PrefixIndexer:
    """Builds a shard's `NODES_SCHEMA` columns. Tokens unique to one text count towards its size but are not indexed."""

    join: JaccardJoin

    def __call__(self, shard: Shard, frequencies: np.ndarray) -> list:
        num_texts = len(shard.texts)
        text_ids, token_ids = shard.sets()
        sizes = np.bincount(text_ids, minlength=num_texts)
        is_shared = frequencies[token_ids] > 1
        can_match = np.bincount(
            text_ids[is_shared], minlength=num_texts
        ) >= self.join.least_overlap(sizes)
        selected = np.flatnonzero(is_shared & can_match[text_ids])
        selected = selected[
            np.lexsort((frequencies[token_ids[selected]], text_ids[selected]))
        ]
        text_ids = text_ids[selected]
        tokens = shard.hashes[token_ids[selected]]
        doc_freqs = frequencies[token_ids[selected]]

        # Both texts in a pair must partition their token classes identically, so they use the smaller text's level.
        min_levels = self._level(self.join.least_overlap(sizes))[text_ids]
        max_levels = self._level(sizes)[text_ids]
        chunks = []
        for step in range((max_levels - min_levels).max(initial=0) + 1):
            active = np.flatnonzero(min_levels + step <= max_levels)
            chunks += self._signatures(
                text_ids[active],
                tokens[active],
                doc_freqs[active],
                sizes,
                min_levels[active] + step,
            )
        entry_text_ids, signatures, max_overlap = map(
            np.concatenate, zip(*chunks, strict=True)
        )
        order = np.argsort(entry_text_ids, kind="stable")
        entries = to_struct_array(
            signature=signatures[order].view(np.int64), reach=max_overlap[order]
        )
        return [
            shard.new_ids(num_texts),
            shard.texts["text_sha256"],
            shard.texts["ordinal"],
            sizes,
            to_list_array(
                tokens.view(np.int64),
                lengths_to_offsets(np.bincount(text_ids, minlength=num_texts)),
            ),
            to_list_array(
                entries,
                lengths_to_offsets(np.bincount(entry_text_ids, minlength=num_texts)),
            ),
        ]

    def _level(self, sizes: np.ndarray) -> np.ndarray:
        """Return the partitioning level for each set size.

        Each token class is split into `2 ** (level - 1)` groups, so the number of combinations grows only in
        proportion to the set size. A group of k-token combinations extends the prefix by up to k - 1 tokens, and
        the prefix must fit within the set. At level 0, the set is too small for any combination.
        """
        extension = max(sum(range(len(self.join.usable_limits) + 1)), 1)
        return np.frexp(np.maximum(self.join.least_overlap(sizes) - 1, 0) // extension)[
            1
        ].astype(np.int64)

    def _signatures(
        self,
        text_ids: np.ndarray,
        tokens: np.ndarray,
        doc_freqs: np.ndarray,
        sizes: np.ndarray,
        levels: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the text id, signature and reach of each prefix combination. Tokens must be in prefix order.

        The reach is an upper bound on the overlap with any set that shares no earlier signature: in each group,
        such a set contains at most k - 1 of the preceding tokens. The prefix ends where this bound falls below the
        minimum required overlap.
        """
        arity = np.where(
            levels > 0, 1 + np.searchsorted(self.join.usable_limits, doc_freqs), 1
        )
        buckets = tokens.view(np.int64) & ((1 << np.maximum(levels - 1, 0)) - 1)
        group_keys = np.where(arity > 1, buckets << 8 | arity, 0)
        order = np.lexsort((group_keys, text_ids))
        rank = np.empty(len(text_ids), np.int64)
        rank[order] = row_cumsums(
            np.ones(len(text_ids), np.int64),
            run_offsets(text_ids[order], group_keys[order]),
        )
        max_overlap = np.bincount(text_ids)[text_ids] - row_cumsums(
            rank >= arity - 1, run_offsets(text_ids)
        )
        prefix = order[(max_overlap >= self.join.least_overlap(sizes)[text_ids])[order]]

        # Build each combination backwards from its last token, adding earlier tokens from the same group.
        chunks = []
        last_indices = prefix
        positions = np.arange(len(prefix))
        signatures = tokens[prefix]
        for length in range(1, len(self.join.usable_limits) + 2):
            is_complete = arity[last_indices] == length
            chunks.append(
                (
                    text_ids[last_indices[is_complete]],
                    signatures[is_complete],
                    max_overlap[last_indices[is_complete]],
                )
            )
            num_choices = np.where(is_complete, 0, rank[prefix[positions]])
            last_indices = np.repeat(last_indices, num_choices)
            positions = concat_ranges(positions - num_choices, num_choices)
            signatures = (
                mix64(np.repeat(signatures, num_choices)) + tokens[prefix[positions]]
            )
        return chunks


def _find_components(nodes: DataFrame, join: JaccardJoin, folder: str) -> DataFrame:
    """Return the connected components of the nodes that have at least one edge."""
    entries = nodes.select("node", "size", inline(array_distinct("signatures")))
    # The hub is the text with the smallest fraction of tokens before the signature, so it best resembles the others.
    hubs = entries.groupBy("signature").agg(
        F.min(
            struct(
                (1 - col("reach") / col("size")).alias("skipped"),
                "node",
                "size",
                "reach",
            )
        ).alias("hub"),
        F.min("size").alias("least_size"),
        (F.min("node") < F.max("node")).alias("is_shared"),
    )
    hubs = stored(hubs.filter("is_shared").drop("is_shared"), "hubs", folder)
    candidates = entries.join(hubs, "signature").filter(
        join.links(col("reach"), col("size"), col("least_size"))
    )
    members = stored(
        candidates.filter("node != hub.node").drop("least_size"), "members", folder
    )

    hub_pairs = members.filter(
        join.links(least("reach", "hub.reach"), col("size"), col("hub.size"))
    )
    edges = stored(
        _verified(hub_pairs.selectExpr("node AS a", "hub.node AS b"), nodes, join),
        "links",
        folder,
    )
    components = connected_components(edges, folder)

    cross_edges = stored(
        _verified(
            _cross_component_pairs(members, components, join, folder), nodes, join
        ),
        "links",
        folder,
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(components), folder)
    )


def _cross_component_pairs(
    members: DataFrame, components: DataFrame, join: JaccardJoin, folder: str
) -> DataFrame:
    """Return candidate pairs that span two components. At least one node per pair is outside its hub's component."""
    with_hub = _with_component(
        members.withColumn("hub", col("hub.node")), "hub", components
    )
    labelled = _with_component(
        with_hub.withColumnRenamed("component", "home"), "node", components
    )
    labelled = labelled.selectExpr(
        "signature",
        "node",
        "size",
        "reach",
        "component",
        "component != home AS is_stray",
    )
    labelled = stored(labelled, "labelled", folder)
    disconnected = labelled.filter("is_stray").selectExpr(
        "signature", "struct(node, size, reach, component) AS stray"
    )
    return (
        labelled.join(disconnected, "signature")
        .filter("component != stray.component AND (NOT is_stray OR node < stray.node)")
        .filter(
            join.links(least("reach", "stray.reach"), col("size"), col("stray.size"))
        )
        .selectExpr("stray.node AS a", "node AS b")
    )


def _verified(pairs: DataFrame, nodes: DataFrame, join: JaccardJoin) -> DataFrame:
    sets = nodes.filter("size(shared) > 0").select("node", "size", "shared")
    joined = (
        pairs.distinct()
        .join(sets.toDF("a", "size_a", "set_a"), "a")
        .join(sets.toDF("b", "size_b", "set_b"), "b")
    )
    overlap = F.size(array_intersect("set_a", "set_b")).cast("long")
    return joined.filter(join.links(overlap, col("size_a"), col("size_b"))).select(
        "a", "b"
    )


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add a `component` column. An isolated node is its own component."""
    joined = df.join(components.toDF(node_col, "component"), node_col, "left")
    return joined.withColumn("component", coalesce("component", node_col))
