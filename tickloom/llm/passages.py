"""Find passages that are near-duplicates of a passage in an earlier document.

For each of several hash functions, all sequences in a compact window share one MinHash value, the window's
signature. Windows are joined on signature. Sequences covered by enough matching windows become candidates, which
are then verified.

To avoid an all-pairs join on passages shared by many documents, each window is first matched only to the earliest
occurrence of its signature (the `holder`). A sequence is resolved once all its words are removed. Unresolved
sequences are looked up by probe tokens, at least one of which any source must contain: first against the earliest
occurrence, then the first few, and finally every earlier segment (`stretch`) that could be a source. Segments with
the same context around a probe token are represented by the earliest one.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    nullif,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from tickloom.llm.batches import iter_bounded_slices, map_each_batch, stored
from tickloom.llm.compact_windows import (
    REQUESTS_SCHEMA,
    OFFERS_SCHEMA,
    SEGMENT_KEY_COLUMNS,
    PROBES_SCHEMA,
    TEXTS_SCHEMA,
    VERIFIED_SCHEMA,
    PassageSearch,
)
from tickloom.llm.corpus import MAX_ORDINAL, ordinal, text_sha256
from tickloom.llm.shingles import map_with_frequencies
from tickloom.llm.spans import remove_document_spans, merge_spans
from tickloom.llm.words import TokenizedTexts
from tickloom.session import broadcast_if_small
from tickloom.sources.scratch import temporary_folder

CANDIDATES_PER_ATTEMPT = (1, 8)
TOKEN_BATCH_SIZE = 1 << 17

WINDOW_COLUMNS = [*SEGMENT_KEY_COLUMNS, "centre", "first", "last"]
HOLDER_IS_EARLIER = "(holder.ordinal, holder.node) < (ordinal, node)"


def repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Find near-duplicate passages and return `doc_id`, `n_words`, `passages` and `removed` for each row.

    Each passage has a zero-based, half-open word range from `start` to `end`, the `source_id` of an earlier
    document, the word offset `source_start` in that document, and the `similarity` of its best-matching sequence.
    `removed` is the union of the passage spans.

    Documents are ordered by id, with nulls last and a hash breaking ties between different texts. Duplicate rows
    count as the same document and get the same result. Repeats within a document are ignored. Null, empty and
    short texts have no passages. Case folding is ASCII-only.
    """
    return _with_passages(docs, col("doc_id").cast("long"), search).select(
        "doc_id", "n_words", "passages", "removed"
    )


def without_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove the words flagged by `repeated_passages`, dropping documents whose words are all removed."""

    def convert_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_byte_spans(TokenizedTexts(texts[part]), removed[part])
                for part in iter_bounded_slices(texts)
            ]
        )

    byte_spans_udf = arrow_udf(convert_spans, "array<struct<start: long, end: long>>")
    rows = _with_passages(docs, struct("*").alias("row"), search)
    return remove_document_spans(
        rows.select(
            "row",
            byte_spans_udf(coalesce("row.text", lit("")), "removed").alias("removed"),
        )
    )


def _to_byte_spans(words: TokenizedTexts, removed: pa.Array) -> pa.Array:
    """Convert word spans to byte spans, including trailing whitespace and, at a text's start, leading whitespace."""
    text_indices = removed.value_parent_indices().to_numpy()
    start, end = (field.to_numpy() for field in removed.flatten().flatten())
    word_starts = words.starts.copy()
    word_starts[words.offsets[:-1][words.counts > 0]] = words.byte_offsets[:-1][
        words.counts > 0
    ]
    byte_ends = words.byte_offsets[text_indices + 1]
    has_next_word = end < words.counts[text_indices]
    byte_ends[has_next_word] = word_starts[
        (words.offsets[text_indices] + end)[has_next_word]
    ]
    spans = to_struct_array(
        start=word_starts[words.offsets[text_indices] + start], end=byte_ends
    )
    return to_list_array(spans, lengths_to_offsets(removed.value_lengths().to_numpy()))


def _with_passages(
    docs: DataFrame, passthrough_col: Column, search: PassageSearch
) -> DataFrame:
    """Attach passages to each row. Only a text's earliest copy is searched; later copies get one full-text passage."""
    keyed = docs.select(passthrough_col, ordinal().alias("own"), text_sha256())
    rows = keyed.join(_index_and_search(docs, search), "text_sha256")
    is_duplicate = (col("own") > col("ordinal")) & (col("n_words") >= search.words)
    full_span = [lit(0).cast("long").alias("start"), col("n_words").alias("end")]
    full_passage = _passage_struct(
        *full_span, col("ordinal"), lit(0).cast("long"), lit(1.0)
    )
    return rows.withColumns(
        {
            "passages": when(is_duplicate, array(full_passage)).otherwise(
                coalesce("passages", array())
            ),
            "removed": when(is_duplicate, array(struct(*full_span))).otherwise(
                coalesce("removed", array())
            ),
        }
    )


def _passage_struct(
    start: Column, end: Column, source: Column, source_start: Column, similarity: Column
) -> Column:
    source_id = nullif(source, lit(MAX_ORDINAL)).alias("source_id")
    return struct(
        start,
        end,
        source_id,
        source_start.alias("source_start"),
        similarity.alias("similarity"),
    )


def _index_and_search(docs: DataFrame, search: PassageSearch) -> DataFrame:
    with temporary_folder(docs.sparkSession, "passages") as folder:
        indexed = map_with_frequencies(
            docs, search.index, TEXTS_SCHEMA, search.shingle_words, search.shard_bytes
        )
        texts = stored(indexed, "texts", folder)
        word_span_cols = {
            "start": expr("word + start"),
            "end": expr("word + end") + search.shingle_words - 1,
        }
        verified = _find_passages(texts, search, folder).withColumns(word_span_cols)
        passage = _passage_struct(
            *map(col, ["start", "end", "source", "source_word", "similarity"])
        )
        passages = verified.groupBy("node").agg(
            sort_array(collect_set(passage)).alias("passages")
        )
        spans = sort_array(collect_list(struct("start", "end"))).alias("removed")
        removed = merge_spans(verified, ["node"]).groupBy("node").agg(spans)
        results = (
            texts.drop("stretches", "windows")
            .join(passages, "node", "left")
            .join(removed, "node", "left")
        )
        return stored(results.drop("node"), "searched-texts")


def _find_passages(texts: DataFrame, search: PassageSearch, folder: str) -> DataFrame:
    stretches = texts.select("ordinal", "node", inline("stretches"))
    windows = texts.select("ordinal", "node", inline("windows"))
    candidates = stored(
        _earliest_per_signature(windows.filter("is_widest"), 1), "holders", folder
    )
    pending = stored(_join_earlier_candidates(windows, candidates), "matches", folder)
    verified = stored(_verified(pending, stretches, search), "verified", folder)
    for max_candidates in (*CANDIDATES_PER_ATTEMPT, None):
        unresolved = stored(
            _unresolved_segments(pending, verified, stretches, search, folder),
            "unsettled",
            folder,
        )
        probes = stored(
            _map_segments(unresolved, search.probes, PROBES_SCHEMA), "probes", folder
        )
        if probes.isEmpty():
            break
        if max_candidates is None:
            matches = _find_all_matches(probes, unresolved, stretches, search, folder)
        else:
            occurrences = _map_segments(
                stretches, partial(search.places, most=max_candidates), PROBES_SCHEMA
            )
            candidates = _earliest_per_signature(
                _filter_by_keys(occurrences, probes.select("signature"), folder),
                max_candidates,
            )
            matches = _join_earlier_candidates(
                probes, stored(candidates, "holders", folder)
            )
        matches = stored(matches, "matches", folder)
        matched_segments = _filter_by_keys(
            stretches,
            matches.selectExpr("explode(array(stretch, holder.stretch)) AS stretch"),
            folder,
        )
        verified = verified.union(
            stored(
                _verified(matches, matched_segments, replace(search, enough_hashes=1)),
                "verified",
                folder,
            )
        )
        # A probe that did not hit the candidate limit has already been matched to every earlier occurrence.
        if (
            max_candidates is None
            or (pending := matches.filter(col("rank") == max_candidates)).isEmpty()
        ):
            break
    return verified


def _map_segments(
    stretches: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    return map_each_batch(
        stretches, func, schema, sized_by="tokens", most=TOKEN_BATCH_SIZE
    )


def _earliest_per_signature(windows: DataFrame, most: int) -> DataFrame:
    """Keep the first `most` windows per signature. Spark also applies the limit before the shuffle, avoiding skew."""
    rank = row_number().over(
        Window.partitionBy("signature").orderBy("ordinal", "node", "stretch", "centre")
    )
    earliest = windows.withColumn("rank", rank).filter(col("rank") <= most)
    return earliest.select("signature", struct(*WINDOW_COLUMNS).alias("holder"), "rank")


def _filter_by_keys(df: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """Semi-join `df` with `keys`. A small key set is broadcast, so unmatched rows are dropped before any shuffle."""
    keys = stored(keys.distinct(), "keys", folder)
    return df.join(broadcast_if_small(keys, keys.count()), keys.columns, "left_semi")


def _join_earlier_candidates(windows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each window to the candidates from earlier documents that share its signature."""
    return (
        windows.select("signature", *WINDOW_COLUMNS)
        .join(candidates, "signature")
        .filter(HOLDER_IS_EARLIER)
    )


def _unresolved_segments(
    windows: DataFrame,
    verified: DataFrame,
    stretches: DataFrame,
    search: PassageSearch,
    folder: str,
) -> DataFrame:
    """Return segments with `windows` not fully covered by `verified` passages, with `open` and `removed` spans."""
    removed = stored(_removed_token_spans(verified, search), "removed", folder)
    spans = broadcast_if_small(
        removed.withColumnRenamed("stretch", "owner"), removed.count()
    )
    is_covered = expr(
        f"stretch = owner AND start <= first AND last + {search.width} <= end"
    )
    uncovered = windows.join(spans, is_covered, "anti")
    open_ranges = uncovered.groupBy("stretch").agg(
        expr("collect_set(struct(first, last + 1 AS end)) AS open")
    )
    removed_ranges = removed.groupBy("stretch").agg(
        expr("collect_list(struct(start, end)) AS removed")
    )
    open_ranges = open_ranges.join(removed_ranges, "stretch", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    open_ranges = stored(open_ranges, "starts", folder)
    return _filter_by_keys(stretches, open_ranges.select("stretch"), folder).join(
        open_ranges, "stretch"
    )


def _find_all_matches(
    probes: DataFrame,
    unresolved: DataFrame,
    stretches: DataFrame,
    search: PassageSearch,
    folder: str,
) -> DataFrame:
    """Join each probe to every occurrence of its token in its segment's candidate sources."""
    pairs = stored(
        _find_candidate_sources(unresolved, stretches, search, folder), "pairs", folder
    )
    sources = _filter_by_keys(stretches, pairs.selectExpr("other AS stretch"), folder)
    occurrences = _map_segments(
        sources, partial(search.places, most=None), PROBES_SCHEMA
    )
    candidates = occurrences.select(
        "signature",
        col("stretch").alias("other"),
        struct(*WINDOW_COLUMNS).alias("holder"),
    )
    return (
        probes.join(pairs, "stretch")
        .join(candidates, ["other", "signature"])
        .drop("other")
    )


def _find_candidate_sources(
    unresolved: DataFrame, stretches: DataFrame, search: PassageSearch, folder: str
) -> DataFrame:
    """Pair each unresolved `stretch` with the earliest preceding segment (`other`) per requested signature and context."""
    requests = stored(
        _map_segments(unresolved, search.needs, REQUESTS_SCHEMA).distinct(),
        "needs",
        folder,
    )
    offers = _filter_by_keys(
        _map_segments(stretches, search.offers, OFFERS_SCHEMA),
        requests.select("signature"),
        folder,
    )
    candidates = offers.groupBy("signature", "context").agg(
        F.min(struct(*SEGMENT_KEY_COLUMNS)).alias("holder")
    )
    matches = requests.join(candidates.drop("context").distinct(), "signature").filter(
        HOLDER_IS_EARLIER
    )
    return matches.select("stretch", col("holder.stretch").alias("other")).distinct()


def _verified(
    matches: DataFrame, stretches: DataFrame, search: PassageSearch
) -> DataFrame:
    match = expr(
        "struct(first, last, holder.centre - centre AS shift, holder.first AS low, holder.last AS high)"
    )
    by_pair = matches.groupBy("stretch", col("holder.stretch").alias("other"))
    pairs = by_pair.agg(collect_list(match).alias("matches"))
    targets = stretches.drop("frequencies", "repeats")
    sources = stretches.selectExpr(
        "stretch other", "ordinal source", "word source_word", "tokens source_tokens"
    )
    candidate_pairs = (
        pairs.filter(size("matches") >= search.enough_hashes)
        .join(targets, "stretch")
        .join(sources, "other")
    )
    return _map_segments(candidate_pairs, search.verify, VERIFIED_SCHEMA)


def _removed_token_spans(passages: DataFrame, search: PassageSearch) -> DataFrame:
    """Return each segment's spans of tokens whose words are all covered by `passages`."""
    shingle_overlap = search.shingle_words - 1
    word_spans = passages.select(
        "stretch", "start", (col("end") + shingle_overlap).alias("end")
    )
    return merge_spans(word_spans, ["stretch"]).withColumn(
        "end", col("end") - shingle_overlap
    )
