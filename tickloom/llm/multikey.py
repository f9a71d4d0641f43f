"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorised across all active partitions."""

import numpy as np

from tickloom.llm.arrays import sliding_number_view, lengths_to_offsets


def multikey_ranks(
    data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Return the rank of each string `data[start:start + length]`: the number of strings that sort before it.

    Equal strings share a rank. If `groups` (small non-negative integers) is given, strings sort by group first.
    Sort keys are eight bytes wide, so `data` must extend at least eight bytes from each start.
    """
    uint64_view = sliding_number_view(data, ">u8")
    excess_bits = np.uint64(8 * max(8 - length, 0))

    def get_sort_keys(
        string_indices: np.ndarray, byte_offsets: np.ndarray | int
    ) -> np.ndarray:
        # The last key overlaps the previous one to avoid reading past the end of the string.
        return (
            uint64_view[
                starts[string_indices] + np.minimum(byte_offsets, max(length - 8, 0))
            ]
            >> excess_bits
        )

    ranks = np.empty(len(starts), np.int64)
    # Shuffle once so that any member of a partition serves as a random pivot.
    indices = np.random.default_rng(0).permutation(len(starts))
    keys = get_sort_keys(indices, 0)
    partition_ids = (
        np.zeros(len(starts), np.int64) if groups is None else groups[indices]
    )
    sizes = np.bincount(partition_ids)
    offsets = lengths_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    while len(indices):
        is_active = (sizes > 1) & (depths < length)
        is_pending = is_active[partition_ids]
        if not is_pending.all():
            finished = np.flatnonzero(~is_pending)
            pending = np.flatnonzero(is_pending)
            ranks[indices[finished]] = offsets[partition_ids[finished]]
            indices = indices[pending]
            keys = keys[pending]
            partition_ids = partition_ids[pending]
        partition_ids = (np.cumsum(is_active) - 1)[partition_ids]
        offsets = offsets[is_active]
        depths = depths[is_active]

        pivots = np.empty(len(offsets), np.uint64)
        pivots[partition_ids] = keys
        pivot_keys = pivots[partition_ids]
        equal = np.flatnonzero(keys == pivot_keys)
        partition_ids = 3 * partition_ids + (
            (keys >= pivot_keys).view(np.uint8) + (keys > pivot_keys).view(np.uint8)
        )
        sizes = np.bincount(partition_ids, minlength=3 * len(offsets))
        offsets = np.column_stack(
            [offsets, offsets + sizes[::3], offsets + sizes[::3] + sizes[1::3]]
        ).ravel()
        depths = np.column_stack([depths, depths + 8, depths]).ravel()
        keys[equal] = get_sort_keys(indices[equal], depths[partition_ids[equal]])
    return ranks
