"""Compact window indexing (Feng and Deng, 2021) and candidate verification, run per task by `passages`.

A token is a hashed shingle, and a sequence is a fixed-width run of tokens. A segment (`stretch` in the schemas) is
a union of overlapping sequences that may have near duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    sorted_distinct,
)
from tickloom.llm.shingles import SHARD_BYTES, Shard

TEXTS_SCHEMA = (
    "node long, text_sha256 string, ordinal long, n_words long,"
    " stretches array<struct<stretch: long, word: long, tokens: array<long>, frequencies: array<int>,"
    " repeats: boolean>>,"
    " windows array<struct<signature: long, stretch: long, centre: int, first: int, last: int, is_widest: boolean>>"
)
PROBES_SCHEMA = "signature long, ordinal long, node long, stretch long, centre int, first int, last int"
REQUESTS_SCHEMA = "signature long, ordinal long, node long, stretch long"
OFFERS_SCHEMA = f"{REQUESTS_SCHEMA}, context long"
VERIFIED_SCHEMA = "node long, stretch long, word long, start long, end long, source long, source_word long, similarity double"

SEGMENT_KEY_COLUMNS = ["ordinal", "node", "stretch"]

SEQUENCE_BATCH_SIZE = 1 << 14

# Multiplicative hash for 32-bit positions. Multiplying by the modular inverse recovers the position.
HASH_MULTIPLIER = 0x9E3779B1
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**32)


@dataclass(frozen=True)
class PassageSearch:
    """Find near duplicates: sequences of `words` words with a shingle Jaccard similarity of at least `percent`%.

    Shingles are compared as sets, which is what MinHash estimates, so repeat counts are ignored.

    Pairs that agree on at least `enough_hashes` of the `hashes` MinHash values are verified first. Pairs that agree
    on none are missed: with the defaults, three in a million at a similarity of 0.8, and never an exact duplicate.
    Sequences are only compared when aligned on a shared shingle, so inserted or moved words can push a borderline
    pair below the threshold.
    """

    words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 8
    enough_hashes: int = 3
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 1 <= self.shingle_words <= self.words):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words from 1 to words"
            )

    @property
    def width(self) -> int:
        """Number of tokens (shingles) in a sequence."""
        return self.words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """Maximum number of a sequence's distinct tokens that can be missing from a near duplicate."""
        return self.width * (100 - self.percent) // 100

    def index(self, shard: Shard, frequencies: np.ndarray) -> list:
        """Index a shard and return the `TEXTS_SCHEMA` columns.

        Only segments whose tokens mostly occur in other texts can contain a near duplicate.
        """
        is_shared = frequencies[shard.sequence] > 1
        starts, ends, has_repeats = self._stretches(shard, is_shared)
        text_idx = np.searchsorted(shard.offsets, starts, "right") - 1
        pos = concat_ranges(starts, ends - starts)
        offsets = lengths_to_offsets(ends - starts)
        tokens = shard.hashes[shard.sequence[pos]]
        segment_ids = shard.new_ids(len(text_idx))

        entries = []
        for seed in range(self.hashes):
            keys = mix64(tokens, seed)
            centre, first, last = compact_windows(keys, offsets, self.width)
            entries.append(
                np.column_stack([centre, first, last, keys[centre].view(np.int64)])[
                    is_shared[pos[centre]]
                ]
            )
        entries = np.concatenate(entries)
        centre, first, last, signature = entries[
            np.argsort(entries[:, 0], kind="stable")
        ].T
        row = np.searchsorted(offsets, centre, "right") - 1
        relative_pos = {
            "centre": centre - offsets[row],
            "first": first - offsets[row],
            "last": last - offsets[row],
        }
        widest_first = np.lexsort((first - last, signature, row))
        is_widest = np.zeros(len(row), bool)
        is_widest[
            widest_first[run_offsets(row[widest_first], signature[widest_first])[:-1]]
        ] = True
        windows = to_struct_array(
            signature=signature,
            stretch=segment_ids[row],
            **relative_pos,
            is_widest=is_widest,
        )

        segments = to_struct_array(
            stretch=segment_ids,
            word=starts - shard.offsets[text_idx],
            tokens=to_list_array(tokens.view(np.int64), offsets),
            frequencies=to_list_array(frequencies[shard.sequence[pos]], offsets),
            repeats=has_repeats,
        )
        text_range = np.arange(len(shard.texts) + 1)
        return [
            shard.new_ids(len(shard.texts)),
            shard.texts["text_sha256"],
            shard.texts["ordinal"],
            shard.word_counts,
            to_list_array(segments, np.searchsorted(text_idx, text_range)),
            to_list_array(windows, np.searchsorted(text_idx[row], text_range)),
        ]

    def probes(self, segments: pa.RecordBatch) -> list:
        """Return probe windows (`PROBES_SCHEMA`) for the `open` starts whose sequence is not fully `removed`.

        A near duplicate can miss only a few of a sequence's tokens, so it must contain one of the rarest (prefix
        filtering). To extend a sequence's only removed span, it must also contain a token outside that span. The
        more selective of these two token sets is probed.

        A source that misses many tokens meets the threshold only if it has few distinct tokens. Probes that only such
        a source can match use the token's bitwise complement, so they join only to segments with `repeats`.
        """
        tokens, offsets = flatten_lists(segments["tokens"])
        chunks = [np.zeros(0, np.int64)]
        for start, pos, n_distinct, overlap in self._telling_tokens(
            segments, by_size=False
        ):
            needs_repeats = 100 * overlap < self.percent * (
                n_distinct + self.width - overlap
            )
            chunks.append((2 * pos + needs_repeats) << 32 | start)
        packed = np.sort(np.concatenate(chunks))
        runs = run_offsets(packed - np.arange(len(packed)))
        centre, needs_repeats = np.divmod(packed[runs[:-1]] >> 32, 2)
        first = packed[runs[:-1]] & 0xFFFFFFFF
        last = packed[runs[1:] - 1] & 0xFFFFFFFF
        row = np.searchsorted(offsets, centre, "right") - 1
        signature = np.where(needs_repeats, ~tokens[centre], tokens[centre])
        return [
            signature,
            *_take_segment_keys(segments, row),
            *(idx - offsets[row] for idx in (centre, first, last)),
        ]

    def places(self, segments: pa.RecordBatch, most: int | None) -> list:
        """Return postings (`PROBES_SCHEMA`) to join probes against: each token's first `most` positions in the batch.

        If `most` is None, return every position except those whose sequences all occur earlier in the same segment.
        """
        segments = _sort_by_segment_key(segments)
        tokens, offsets = flatten_lists(segments["tokens"])
        rows = offsets_to_row_indices(offsets)
        pos = np.arange(len(tokens))
        if most is None:
            new_cumsum = lengths_to_offsets(self._new_sequences(tokens, offsets) != 0)
            pos = pos[
                new_cumsum[pos + 1] > new_cumsum[np.maximum(pos - self.width + 1, 0)]
            ]
        repeat_pos = pos[segments["repeats"].to_numpy(zero_copy_only=False)[rows[pos]]]
        signature = np.append(tokens[pos], ~tokens[repeat_pos])
        pos = np.append(pos, repeat_pos)
        if most is not None:
            order = np.argsort(signature, kind="stable")
            runs = run_offsets(signature[order])
            selected = order[concat_ranges(runs[:-1], np.minimum(np.diff(runs), most))]
            signature = signature[selected]
            pos = pos[selected]
        centre = pos - offsets[rows[pos]]
        return [
            signature,
            *_take_segment_keys(segments, rows[pos]),
            centre,
            centre - self.width + 1,
            centre,
        ]

    def needs(self, segments: pa.RecordBatch) -> list:
        """Return lookup requests (`REQUESTS_SCHEMA`) to join against `offers`.

        The matching offers include every source that the segment's probes can verify. Each signature combines a
        token with a sequence size (its number of distinct tokens).
        """
        tokens, offsets = flatten_lists(segments["tokens"])
        chunks = [np.zeros(0, np.int64)]
        for _, pos, n_distinct, overlap in self._telling_tokens(segments, by_size=True):
            min_size = -(-self.percent * n_distinct // 100)
            max_size = np.minimum(
                100 * overlap // self.percent + overlap - n_distinct, self.width
            )
            chunks.append(
                sorted_distinct(
                    concat_ranges(
                        pos << 32 | min_size, np.maximum(max_size - min_size + 1, 0)
                    )
                )
            )
        pos, size = np.divmod(np.concatenate(chunks), 1 << 32)
        return [
            tokens[pos] ^ size,
            *_take_segment_keys(segments, offsets_to_row_indices(offsets)[pos]),
        ]

    def offers(self, segments: pa.RecordBatch) -> list:
        """Return `OFFERS_SCHEMA` columns pairing each shared token with each size of the sequences containing it.

        Offers are deduplicated by signature and `context` within the batch. The context is a hash of the sequences of
        that size, with tokens unique to the text reduced to their repetition pattern. Positions with the same context
        are therefore equivalent sources for any other text.
        """
        segments = _sort_by_segment_key(segments)
        tokens, offsets = flatten_lists(segments["tokens"])
        rows = offsets_to_row_indices(offsets)
        is_shared = flatten_lists(segments["frequencies"])[0] > 1
        pos, low, high = (
            np.arange(len(tokens)),
            offsets[rows],
            offsets[rows + 1] - self.width,
        )
        token_ids = np.unique(tokens, return_inverse=True)[1]
        gaps = self._gaps(token_ids)
        sizes = self._distinct_tokens(token_ids, is_shared)[0]
        masked = np.where(
            is_shared, tokens, np.where(gaps <= pos - low, gaps, self.width)
        )
        by_size = np.sort(sizes << 32 | pos)
        prefix_sums = np.append(
            np.uint64(0),
            np.cumsum(self._new_sequences(masked, offsets)[by_size & 0xFFFFFFFF]),
        )

        # Sizes at adjacent starts differ by at most one, so every size between the minimum and maximum occurs.
        first = np.maximum(pos - self.width + 1, low)
        end = np.minimum(pos, high) + 1
        bounds = np.column_stack([first, end])[is_shared].ravel()
        min_size, max_size = (
            ufunc.reduceat(np.append(sizes, 0), bounds)[::2]
            for ufunc in (np.minimum, np.maximum)
        )
        pos, size = np.divmod(
            concat_ranges(pos[is_shared] << 32 | min_size, max_size - min_size + 1),
            1 << 32,
        )
        start_sum, end_sum = (
            prefix_sums[np.searchsorted(by_size, size << 32 | bound[pos])]
            for bound in (first, end)
        )
        signature = tokens[pos] ^ size
        context = (end_sum - start_sum).view(np.int64)
        unique_idx = np.unique(signature ^ context, return_index=True)[1]
        unique_idx = unique_idx[context[unique_idx] != 0]
        return [
            signature[unique_idx],
            *_take_segment_keys(segments, rows[pos[unique_idx]]),
            context[unique_idx],
        ]

    def verify(self, pairs: pa.RecordBatch) -> list:
        """Verify (segment, earlier source) pairs and return the segment's matching token spans (`VERIFIED_SCHEMA`)."""
        tokens, offsets = flatten_lists(pairs["tokens"])
        source_tokens, source_offsets = flatten_lists(pairs["source_tokens"])
        seqs = sliding_window_view(tokens, self.width)
        source_seqs = sliding_window_view(source_tokens, self.width)

        def verify_candidates(candidates: np.ndarray) -> list[np.ndarray]:
            x = candidates & 0xFFFFFFFF
            pair_idx = np.searchsorted(offsets, x, "right") - 1
            low = source_offsets[pair_idx]
            high = source_offsets[pair_idx + 1] - self.width
            y = np.clip(low + x - offsets[pair_idx] + (candidates >> 32), low, high)
            similarity = np.zeros(len(x))
            for batch in (
                slice(start, start + SEQUENCE_BATCH_SIZE)
                for start in range(0, len(x), SEQUENCE_BATCH_SIZE)
            ):
                similarity[batch] = jaccard_similarities(
                    seqs[x[batch]], source_seqs[y[batch]]
                )
            return [
                values[similarity >= self.percent / 100]
                for values in (candidates, x, y, similarity)
            ]

        seeds = self._candidates(pairs["matches"], offsets)
        hits = verify_candidates(seeds)
        extended_hits = verify_candidates(
            np.setdiff1d(self._overlapping(hits[0], offsets), seeds, assume_unique=True)
        )
        _, x, y, similarity = map(np.append, hits, extended_hits)
        order = np.argsort(x << 32 | y)
        x, y, similarity = x[order], y[order], similarity[order]

        ltrim, rtrim = np.zeros((2, len(x)), np.int64)
        inexact = np.flatnonzero(similarity < 1)
        for batch in np.array_split(inexact, len(inexact) // SEQUENCE_BATCH_SIZE + 1):
            query = seqs[x[batch]]
            source = source_seqs[y[batch]]
            ltrim[batch], rtrim[batch] = _count_leading_unmatched(
                query, source
            ), _count_leading_unmatched(query[:, ::-1], source)

        # Merge overlapping sequences into one passage, trimming end tokens that none of them matches in its source.
        runs = run_offsets(np.cumsum(np.diff(x, prepend=0) >= self.width))[:-1]
        first_hit = np.argsort(x + ltrim, kind="stable")[runs]
        source_ltrim = (
            source_seqs[y[first_hit]] == tokens[x[first_hit] + ltrim[first_hit], None]
        ).argmax(axis=1)
        pair_idx = np.searchsorted(offsets, x[first_hit], "right") - 1
        return [
            *(pairs[name].take(pair_idx) for name in ("node", "stretch", "word")),
            x[first_hit] + ltrim[first_hit] - offsets[pair_idx],
            np.maximum.reduceat(x + self.width - rtrim, runs) - offsets[pair_idx],
            pairs["source"].take(pair_idx),
            pairs["source_word"].to_numpy()[pair_idx]
            + y[first_hit]
            + source_ltrim
            - source_offsets[pair_idx],
            np.maximum.reduceat(similarity, runs),
        ]

    def _stretches(
        self, shard: Shard, is_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge overlapping sequences with enough shared tokens into segments.

        Return each segment's start, its end, and whether any of its sequences contains a repeated token.
        """
        rows = offsets_to_row_indices(shard.offsets)
        fits = (np.arange(len(rows)) + self.width <= shard.offsets[rows + 1]) & (
            shard.word_counts >= self.words
        )[rows]
        n_distinct, n_shared = self._distinct_tokens(shard.sequence, is_shared)
        starts = np.flatnonzero(fits & (100 * n_shared >= self.percent * n_distinct))
        runs = run_offsets(np.cumsum(np.diff(starts, prepend=0) >= self.width))
        has_repeats = np.minimum.reduceat(n_distinct[starts], runs[:-1]) < self.width
        return starts[runs[:-1]], starts[runs[1:] - 1] + self.width, has_repeats

    def _distinct_tokens(
        self, token_ids: np.ndarray, is_shared: np.ndarray
    ) -> list[np.ndarray]:
        """Count the distinct tokens and distinct shared tokens in the sequence at each start position."""
        pos = np.arange(len(token_ids))
        # Count a token only for the sequences in which this is its first occurrence.
        first_start = pos + 1 - self._gaps(token_ids)
        return [
            np.cumsum(
                np.bincount(np.maximum(first_start[mask], 0), minlength=len(pos)) - mask
            )
            + mask
            for mask in (np.ones(len(pos), bool), is_shared)
        ]

    def _gaps(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the distance from each token to its previous occurrence, capped at `width`."""
        packed = np.sort(token_ids << 32 | np.arange(len(token_ids)))
        gaps = np.zeros(len(token_ids), np.int64)
        gaps[packed & 0xFFFFFFFF] = np.minimum(
            np.diff(packed, prepend=-self.width), self.width
        )
        return gaps

    def _new_sequences(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the rolling hash at each start, or 0 if the sequence overruns its segment or occurs earlier in it."""
        pos = np.arange(len(tokens))
        rows = offsets_to_row_indices(offsets)
        factors = (int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 2**64))
        powers, inverses = (
            np.cumprod(np.full(len(tokens), factor, np.uint64)) for factor in factors
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(mix64(tokens) * powers))
        rolling = (
            prefix_sums[np.minimum(pos + self.width, len(tokens))] - prefix_sums[pos]
        ) * inverses
        # A segment's first and last sequences are also compared unaligned, so hash them differently from the rest.
        last = offsets[rows + 1] - self.width
        hashes = mix64(rolling ^ mix64(2 * (pos == offsets[rows]) + (pos == last)))
        is_new = np.zeros(len(tokens), bool)
        is_new[np.unique(hashes ^ mix64(rows), return_index=True)[1]] = True
        return hashes * (is_new & (pos <= last))

    def _telling_tokens(
        self, segments: pa.RecordBatch, by_size: bool
    ) -> Iterator[list[np.ndarray]]:
        """Yield the probe tokens of the open sequences. A matching source must contain at least one of them.

        Each batch holds arrays of sequence start, token position, sequence size and maximum overlap with such a source.
        When sources are looked up `by_size`, tokens that only a smaller source can match are given zero cost.
        """
        tokens, offsets = flatten_lists(segments["tokens"])
        frequencies = flatten_lists(segments["frequencies"])[0]
        is_kept = ~_span_mask(segments["removed"], offsets)
        kept_cumsum = lengths_to_offsets(is_kept)
        span_cumsum = lengths_to_offsets(is_kept[:-1] & ~is_kept[1:])
        starts = np.flatnonzero(_span_mask(segments["open"], offsets))
        starts = starts[kept_cumsum[starts + self.width] > kept_cumsum[starts]]
        rarest_first = np.lexsort(
            (
                mix64(
                    np.arange(len(tokens)) - offsets[offsets_to_row_indices(offsets)]
                ),
                tokens,
                frequencies,
            )
        )
        ranks = sliding_window_view(np.argsort(rarest_first), self.width)
        for batch in np.array_split(starts, len(starts) // SEQUENCE_BATCH_SIZE + 1):
            pos = rarest_first[np.sort(ranks[batch], axis=1)]
            is_new = np.diff(tokens[pos], prepend=~tokens[pos[:, :1]]) != 0
            n_distinct = is_new.sum(axis=1, keepdims=True)
            n_others = frequencies[pos] - 1
            # Upper bounds on the overlap if a source misses all rarer tokens, or only those unique to this text.
            overlap = n_distinct - is_new.cumsum(axis=1) + 1
            n_shared = (is_new & (n_others > 0)).sum(axis=1, keepdims=True)
            prefix = n_others * (is_new & (100 * overlap >= self.percent * n_distinct))
            outside = n_others * is_kept[pos]
            costs = (
                prefix * (100 * overlap >= self.percent * (2 * n_distinct - overlap))
                if by_size
                else prefix
            )
            n_spans = (
                span_cumsum[batch + self.width - 1]
                - span_cumsum[batch]
                + ~is_kept[batch]
            )
            use_outside = ((n_spans == 1) & (outside.sum(axis=1) <= costs.sum(axis=1)))[
                :, None
            ]
            row, col = np.nonzero(np.where(use_outside, outside, prefix))
            yield [
                batch[row],
                pos[row, col],
                n_distinct[row, 0],
                np.where(use_outside, n_shared, overlap)[row, col],
            ]

    def _candidates(self, matches: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Run an interval join to find the starts covered by at least `enough_hashes` matched windows.

        Each candidate is packed into an int64: the start in the low 32 bits, the shift to the source's start above.
        """
        pair_idx = matches.value_parent_indices().to_numpy()
        first, last, shift, source_first, source_last = (
            field.to_numpy() for field in matches.flatten().flatten()
        )
        first = np.maximum(first, source_first - shift - self.slack)
        last = np.minimum(last, source_last - shift + self.slack)
        lengths = np.maximum(last - first + 1, 0)
        starts = concat_ranges(first + offsets[pair_idx], lengths)
        candidates = np.repeat(shift.astype(np.int64), lengths) << 32 | starts
        return sorted_distinct(
            candidates[np.bincount(starts)[starts] >= self.enough_hashes]
        )

    def _overlapping(self, candidates: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Expand the sorted, packed `candidates` to all overlapping sequences with the same shift."""
        starts = candidates & 0xFFFFFFFF
        pair_idx = np.searchsorted(offsets, starts, "right") - 1
        runs = run_offsets(pair_idx, candidates - np.arange(len(candidates)))
        run_first, run_last = runs[:-1], runs[1:] - 1
        low = np.maximum(
            starts[run_first] - self.width + 1, offsets[pair_idx[run_first]]
        )
        high = np.minimum(
            starts[run_last] + self.width - 1,
            offsets[pair_idx[run_first] + 1] - self.width,
        )
        return sorted_distinct(
            concat_ranges(
                candidates[run_first] - starts[run_first] + low, high - low + 1
            )
        )


def compact_windows(keys: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return rows `centre`, `first` and `last`: sequences starting in [first, last] have their MinHash at `centre`.

    The windows are the nodes of each input row's Cartesian tree that span at least `width` keys. Trees are built
    top-down, one level at a time. Ties are broken by a hash of the position to keep trees shallow on repetitive rows.
    """
    tiebreaks = (
        np.arange(len(keys)) - offsets[offsets_to_row_indices(offsets)]
    ).astype(np.uint32) * np.uint32(HASH_MULTIPLIER)
    packed = np.append(keys >> np.uint64(32) << np.uint64(32) | tiebreaks, np.uint64(0))
    windows = [np.zeros((3, 0), np.int64)]
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        low, high = spans.T
        min_pos = np.minimum.reduceat(packed, spans.ravel())[::2].astype(
            np.uint32
        ) * np.uint32(HASH_MULTIPLIER_INVERSE)
        centre = offsets[np.searchsorted(offsets, low, "right") - 1] + min_pos
        windows.append(
            [
                centre,
                np.maximum(low, centre - width + 1),
                np.minimum(centre, high - width),
            ]
        )
        spans = np.column_stack([low, centre, centre + 1, high]).reshape(-1, 2)
    return np.hstack(windows)


def jaccard_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jaccard similarity, treating each row as a set of hashes."""
    result = np.ones(len(left))
    differing = np.flatnonzero((left != right).any(axis=1))
    result[differing] = _jaccard(
        np.sort(left[differing], axis=1), np.sort(right[differing], axis=1)
    )
    return result


def _jaccard(*sorted_rows: np.ndarray) -> np.ndarray:
    *sizes, union_size = (
        1 + (rows[:, 1:] != rows[:, :-1]).sum(axis=1)
        for rows in (*sorted_rows, np.sort(np.hstack(sorted_rows)))
    )
    return (sum(sizes) - union_size) / union_size


def _sort_by_segment_key(segments: pa.RecordBatch) -> pa.RecordBatch:
    return segments.sort_by([(name, "ascending") for name in SEGMENT_KEY_COLUMNS])


def _take_segment_keys(segments: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    return [segments[name].take(rows) for name in SEGMENT_KEY_COLUMNS]


def _span_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any span in their row."""
    row = spans.value_parent_indices().to_numpy()
    low, high = offsets[row], offsets[row + 1]
    bounds = (
        np.clip(low + bound.to_numpy(), low, high)
        for bound in spans.flatten().flatten()
    )
    start_counts, end_counts = (
        np.bincount(bound, minlength=offsets[-1] + 1) for bound in bounds
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _count_leading_unmatched(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Count the leading values in each row that are absent from the corresponding row of `reference`."""
    counts = np.zeros(len(values), np.int64)
    rows = np.arange(len(values))
    for column in values.T:
        rows = rows[(reference[rows] != column[rows, None]).all(axis=1)]
        counts[rows] += 1
    return counts
