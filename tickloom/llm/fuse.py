"""Binary fuse filters (Graf and Lemire, 2022): static membership filters for 64-bit keys, at about 18 bits per key."""

from dataclasses import dataclass
from itertools import count
from math import ceil, log

import numpy as np

from tickloom.llm.arrays import mix64, scale_hashes, sorted_distinct


@dataclass(frozen=True)
class FuseFilter:
    """A filter that matches keys whose fingerprint equals the XOR of one slot in each of three consecutive segments.

    There are no false negatives. The false positive rate is 1 in 65,536.
    """

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        keys = sorted_distinct(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper for three hash functions.
        segment_length = 2 ** min(int(log(size) / log(3.33) + 2.25), 18)
        num_segments = max(
            ceil(
                size * max(1.125, 0.875 + 0.25 * log(1e6) / log(size)) / segment_length
            ),
            3,
        )
        candidates = (
            cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint16)
            )
            for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        positions, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[positions], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys, self.seed)
        first = scale_hashes(hashes, len(self.slots) - 2 * self.segment_length)
        bits = hashes.view(np.int64)
        mask = self.segment_length - 1
        second = (first + self.segment_length) ^ (bits >> 18 & mask)
        third = (first + 2 * self.segment_length) ^ (bits & mask)
        return np.column_stack([first, second, third]), mix64(hashes).astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse. Return False if any keys remain."""
        positions, fingerprints = self._locate(keys)
        key_counts, key_index_sums = np.zeros((2, len(self.slots)), np.int64)

        def update_counts(key_indices: np.ndarray, sign: int) -> np.ndarray:
            updated_slots = positions[key_indices].ravel()
            np.add.at(key_counts, updated_slots, sign)
            np.add.at(key_index_sums, updated_slots, sign * np.repeat(key_indices, 3))
            return updated_slots[key_counts[updated_slots] == 1]

        peel_stack = []
        singleton_slots = update_counts(np.arange(len(keys)), 1)
        while len(singleton_slots):
            key_indices, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            peel_stack.append((key_indices, singleton_slots[first_indices]))
            singleton_slots = update_counts(key_indices, -1)
        for key_indices, key_slots in reversed(peel_stack):
            self.slots[key_slots] = fingerprints[key_indices] ^ np.bitwise_xor.reduce(
                self.slots[positions[key_indices]], axis=1
            )
        return not key_counts.any()
