"""Sparse suffixes that represent every fixed-length substring of a text. Per-task logic for `suffix_dedup`.

Each window (a substring of `length` bytes) has an anchor: the position of its minimizer, the eight bytes with the
smallest hash. The anchor depends only on the window's content, so equal windows have anchors at the same offset,
and the suffixes at those anchors share a prefix of `lead` bytes. Adjacent windows usually share an anchor and are
shuffled as a single row, which holds the suffix and the bytes before it:

    |<---- spread - 1 ---->|<-- lead -->|<---- spread - 1 ---->|
         ^ first    ^ last          columns at which the row's windows start

Windows are ordered by prefix, then column, then content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sliding_number_view,
    zero_pad,
    concat_ranges,
    run_offsets,
    scale_hashes,
)
from tickloom.llm.multikey import multikey_ranks

# Locates a row's windows in the corpus. `origin` is the byte offset of the row's column 0 in its document.
POSITION_DTYPE = np.dtype(
    [
        ("ordinal", "<i8"),
        ("fingerprint", "<i8"),
        ("origin", "<i4"),
        ("first", "<i2"),
        ("last", "<i2"),
    ]
)

TILE_BYTES = 1 << 15
WINDOW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Suffixes:
    """Rows of bytes, zeroed outside their windows, and their corpus positions (`places`)."""

    rows: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, index: np.ndarray | slice) -> "Suffixes":
        return Suffixes(self.rows[index], self.places[index])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column index of each window."""
        counts = (self.places["last"] - self.places["first"]).astype(np.int64) + 1
        return np.repeat(np.arange(len(self)), counts), concat_ranges(
            self.places["first"], counts
        )

    def runs(
        self, row: np.ndarray, column: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge adjacent windows with equal `keys` into runs. Return each run's first window index and position."""
        boundaries = run_offsets(row, column - np.arange(len(column)), *keys)
        positions = self.places[row[boundaries[:-1]]]
        positions["first"], positions["last"] = (
            column[boundaries[:-1]],
            column[boundaries[1:] - 1],
        )
        return boundaries[:-1], positions


@dataclass(frozen=True)
class SuffixLayout:
    """Row layout for windows of `length` bytes."""

    length: int

    @property
    def lead(self) -> int:
        return max(self.length // 4, 1)

    @property
    def spread(self) -> int:
        """Number of candidate anchor positions in a window."""
        return self.length - self.lead + 1

    @property
    def width(self) -> int:
        return self.length + self.spread - 1

    @cached_property
    def _masks_from(self) -> np.ndarray:
        """Byte masks in which row `i` has all bits set from column `i` onwards."""
        return sliding_window_view(
            np.repeat(np.uint8([0, 255]), self.width), self.width
        )[::-1]

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor position of each complete window in `data`."""
        ngrams = sliding_number_view(zero_pad(data), "<u8")
        anchors = np.empty(max(len(data) - self.length + 1, 0), np.int32)
        for start in range(0, len(anchors), TILE_BYTES):
            tile = anchors[start : start + TILE_BYTES]
            content = ngrams[start : start + len(tile) + self.spread - 1] << np.uint64(
                8 * max(8 - self.lead, 0)
            )
            minimizers = (content * GOLDEN_GAMMA >> np.uint64(48)).astype(
                np.uint32
            ) << 16
            minimizers |= np.arange(len(minimizers), dtype=np.uint32)
            covered = 1
            while step := min(covered, self.spread - covered):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered = covered + step
            tile[:] = (minimizers & 0xFFFF) + start
        return anchors

    def suffixes(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_positions: np.ndarray,
        most: int,
    ) -> Iterator[Suffixes]:
        """Yield rows for all windows in `data` that fit within a single text, in batches of up to `most` rows.

        Text `t` starts at `offsets[t]`, which may be outside `data`, and has corpus position `doc_positions[t]`.
        """
        anchors = self.anchors(data)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[
            np.clip(np.append(offsets, offsets - self.length + 1), 0, len(anchors))
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        contexts = sliding_window_view(
            zero_pad(data, self.spread - 1, self.width), self.width
        )
        for batch_start in range(0, len(boundaries) - 1, most):
            starts = boundaries[:-1][batch_start : batch_start + most]
            ends = boundaries[1:][batch_start : batch_start + most]
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + self.length <= offsets[text_indices + 1]
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            text_indices = text_indices[in_bounds]
            origins = anchors[starts] - (self.spread - 1)
            positions = doc_positions[text_indices]
            positions["origin"] = origins - offsets[text_indices]
            positions["first"], positions["last"] = starts - origins, ends - 1 - origins
            yield self.masked(contexts[anchors[starts]], positions)

    def masked(self, rows: np.ndarray, positions: np.ndarray) -> Suffixes:
        rows &= (
            self._masks_from[positions["first"]]
            ^ self._masks_from[positions["last"] + self.length]
        )
        return Suffixes(rows, positions)

    def leads(self, suffixes: Suffixes) -> np.ndarray:
        return suffixes.rows[:, self.spread - 1 : self.length]

    def sort_keys(
        self, suffixes: Suffixes, row: np.ndarray, column: np.ndarray
    ) -> np.ndarray:
        """Return a byte-string sort key (prefix, column, content) for each of the given windows."""
        content = sliding_window_view(suffixes.rows, self.length, axis=1)[row, column]
        return to_byte_strings(
            np.hstack(
                [
                    self.leads(suffixes)[row],
                    column.astype(">u2")[:, None].view(np.uint8),
                    content,
                ]
            )
        )

    def as_sort_keys(self, data: np.ndarray) -> np.ndarray:
        return data.view(f"S{self.lead + 2 + self.length}")


def to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def split_first_and_duplicates(
    class_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one first occurrence per class of equal, aligned rows, and of all later occurrences.

    Extra copies of a first occurrence, caused by duplicate input rows, share its position and are in neither result.
    """
    candidates = np.arange(len(class_ids))
    num_classes = class_ids.max(initial=-1) + 1
    for field in ("ordinal", "fingerprint", "origin"):
        candidate_classes = class_ids[candidates]
        values = positions[field][candidates].astype(np.int64)
        min_values = np.full(num_classes, np.iinfo(np.int64).max)
        np.minimum.at(min_values, candidate_classes, values)
        candidates = candidates[values == min_values[candidate_classes]]
    first_indices = np.full(num_classes, -1)
    first_indices[class_ids[candidates]] = candidates
    return np.sort(first_indices[first_indices >= 0]), np.delete(
        np.arange(len(class_ids)), candidates
    )


def map_side_combine(suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
    """Deduplicate rows before the shuffle. Return the first occurrences and the positions of the duplicates."""
    extents = np.column_stack([suffixes.places["first"], suffixes.places["last"]]).view(
        np.uint8
    )
    records = np.hstack([suffixes.rows, extents])
    binary_records = pa.Array.from_buffers(
        pa.binary(records.shape[1]), len(records), [None, pa.py_buffer(records.ravel())]
    )
    first_indices, duplicate_indices = split_first_and_duplicates(
        binary_records.dictionary_encode().indices.to_numpy(), suffixes.places
    )
    return suffixes[first_indices], suffixes.places[duplicate_indices]


def partition_suffixes(
    suffixes: Suffixes, layout: SuffixLayout, splitters: np.ndarray, num_slices: int = 1
) -> Iterator[tuple[np.ndarray, Suffixes]]:
    """Range-partition rows into buckets by the sorted `splitters`, yielding batches of (cell ids, rows).

    A cell is a hash slice of a bucket, with id `bucket * num_slices + slice`. A row is split only if it shares its
    prefix with a splitter. To handle skew, windows equal to a splitter are salted across all buckets adjacent to
    it, so no prefix or substring, however frequent, has to fit in one cell.
    """
    splitter_prefixes = splitters.astype(f"S{layout.lead}")
    prefixes = to_byte_strings(layout.leads(suffixes))
    low = np.searchsorted(splitter_prefixes, prefixes)
    needs_split = np.searchsorted(splitter_prefixes, prefixes, "right") > low
    yield (low * num_slices + _hash_to_slices(prefixes, num_slices))[
        ~needs_split
    ], suffixes[~needs_split]

    rows_to_split = suffixes[needs_split]
    chunk_size = WINDOW_BATCH_SIZE // layout.spread
    for start in range(0, len(rows_to_split), chunk_size):
        chunk = rows_to_split[start : start + chunk_size]
        row, column = chunk.windows()
        keys = layout.sort_keys(chunk, row, column)
        low = np.searchsorted(splitters, keys)
        high = np.searchsorted(splitters, keys, "right")
        salt = mix64(chunk.places["ordinal"] ^ chunk.places["fingerprint"]).view(
            np.int64
        )
        cells = (low + salt[row] % (high - low + 1)) * num_slices + _hash_to_slices(
            keys, num_slices
        )
        run_starts, positions = chunk.runs(row, column, cells)
        yield cells[run_starts], layout.masked(chunk.rows[row[run_starts]], positions)


def _hash_to_slices(strings: np.ndarray, num_slices: int) -> np.ndarray:
    width = -(-strings.itemsize // 8)
    packed = strings.astype(f"S{8 * width}").view(np.uint64).reshape(-1, width)
    return scale_hashes(
        mix64(packed @ (mix64(np.arange(width)) | np.uint64(1))), num_slices
    )


def find_duplicate_windows(
    bucket: Suffixes, layout: SuffixLayout
) -> Iterator[np.ndarray]:
    """Sort a bucket and yield the positions of all windows that have an earlier occurrence in it.

    Sorts by prefix, then by whole row, then by individual window. Each pass processes only the rows that the
    previous pass left unresolved.
    """
    prefix_ranks = multikey_ranks(
        zero_pad(layout.leads(bucket)),
        np.arange(len(bucket)) * layout.lead,
        layout.lead,
    )
    candidates, prefix_ranks = _filter_shared_prefixes(bucket, prefix_ranks)

    extents = (
        candidates.places["first"].astype(np.int64) * layout.spread
        + candidates.places["last"]
    )
    group_ids = np.unique(
        prefix_ranks * layout.spread**2 + extents, return_inverse=True
    )[1]
    class_ids = multikey_ranks(
        zero_pad(candidates.rows),
        np.arange(len(candidates)) * layout.width,
        layout.width,
        group_ids,
    )
    first_indices, duplicate_indices = split_first_and_duplicates(
        class_ids, candidates.places
    )
    yield candidates.places[duplicate_indices]
    candidates, prefix_ranks = _filter_shared_prefixes(
        candidates[first_indices], prefix_ranks[first_indices]
    )

    boundaries = run_offsets(
        np.searchsorted(prefix_ranks, prefix_ranks)
        // (WINDOW_BATCH_SIZE // layout.spread)
    )
    for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
        chunk = candidates[start:end]
        row, column = chunk.windows()
        group_ids = (prefix_ranks[start:end] - prefix_ranks[start])[
            row
        ] * layout.spread + column
        class_ids = multikey_ranks(
            zero_pad(chunk.rows), row * layout.width + column, layout.length, group_ids
        )
        _, duplicate_indices = split_first_and_duplicates(class_ids, chunk.places[row])
        yield chunk.runs(row[duplicate_indices], column[duplicate_indices])[1]


def _filter_shared_prefixes(
    suffixes: Suffixes, ranks: np.ndarray
) -> tuple[Suffixes, np.ndarray]:
    """Return the rows with a non-unique prefix, sorted by prefix, and their zero-based dense prefix ranks."""
    shared_indices = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    shared_indices = shared_indices[np.argsort(ranks[shared_indices])]
    return (
        suffixes[shared_indices],
        np.unique(ranks[shared_indices], return_inverse=True)[1],
    )


def find_first_occurrence(
    key: np.ndarray, bucket: Suffixes, layout: SuffixLayout
) -> np.ndarray:
    """Return the position of the bucket's earliest window matching the single sort key in `key`, if any."""
    column = int.from_bytes(key.tobytes()[layout.lead : layout.lead + 2])
    matches_prefix = to_byte_strings(layout.leads(bucket)) == key.astype(
        f"S{layout.lead}"
    )
    row = np.flatnonzero(
        matches_prefix
        & (bucket.places["first"] <= column)
        & (column <= bucket.places["last"])
    )
    positions = bucket.places[
        row[layout.sort_keys(bucket, row, np.full(len(row), column)) == key]
    ]
    positions["first"] = positions["last"] = column
    return positions[
        split_first_and_duplicates(np.zeros(len(positions), np.int64), positions)[0]
    ]
