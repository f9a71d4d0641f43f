"""Vectorised byte-pair encoding (BPE) that applies the vocabulary's merges to many words in rank order."""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)

NO_TOKEN = -1


@dataclass(frozen=True)
class Merges:
    """A byte-level vocabulary. `tokens[rank]` holds a token's bytes, and the sorted `pairs` merge into `pair_ranks`."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Merges":
        """Build the merge table. Two tokens merge if their concatenation is a token. All 256 bytes must be tokens."""
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, pair_ranks = np.array([*merges, (np.iinfo(np.int64).max, NO_TOKEN)]).T
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ranks, pairs.copy(), pair_ranks.astype(np.int32))

    def ranks_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], NO_TOKEN
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. A word in the vocabulary is encoded as one token, regardless of the merges."""
        whole_word_ids = pc.index_in(words.cast(pa.binary()), self.tokens)
        single_token_lists = to_list_array(
            whole_word_ids.fill_null(0), np.arange(len(words) + 1)
        )
        return pc.if_else(
            whole_word_ids.is_valid(),
            single_token_lists,
            _MergeReplay(self, words).run(),
        )


class _MergeReplay:
    """Stores all words in one doubly linked list of tokens, with a sentinel before and after each word.

    An inverted index maps the rank of each mergeable pair to the positions where it has occurred. A merge visits
    only those positions and indexes the two new adjacent pairs at each. Entries invalidated by a neighbouring
    merge are skipped when their rank is popped from the heap.
    """

    def __init__(self, merges: Merges, words: pa.Array):
        data, offsets = flatten_bytes(words)
        self._merges = merges
        self._offsets = offsets + np.arange(len(offsets))
        self._token = np.full(self._offsets[-1] + 1, NO_TOKEN, np.int32)
        self._token[np.arange(len(data)) + offsets_to_row_indices(offsets) + 1] = (
            merges.byte_ranks[data]
        )
        self._before, self._after = (
            np.arange(len(self._token)) - 1,
            np.arange(len(self._token)) + 1,
        )
        self._pair_rank = np.full(len(self._token), NO_TOKEN, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._index(np.flatnonzero(self._token != NO_TOKEN))

    def run(self) -> pa.Array:
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self._pair_rank[positions] == rank]
            if len(positions):
                self._merge(self._leftmost(positions, rank), rank)
        is_token = self._token != NO_TOKEN
        return to_list_array(
            self._token[is_token], lengths_to_offsets(row_sums(is_token, self._offsets))
        )

    def _leftmost(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Resolve overlapping pairs, as in `aaaaa`, by keeping every other pair starting from the left."""
        if not (self._pair_rank[self._after[positions]] == rank).any():
            return positions
        positions, indices = np.sort(positions), np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(self._pair_rank[self._before[positions]] == rank, 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._after[positions]
        self._token[positions] = rank
        self._token[right_positions] = self._pair_rank[right_positions] = NO_TOKEN
        self._after[positions] = next_positions = self._after[right_positions]
        self._before[next_positions] = positions
        prev_positions = self._before[positions]
        self._index(
            np.concatenate(
                [positions, prev_positions[self._pair_rank[prev_positions] != rank]]
            )
        )

    def _index(self, positions: np.ndarray) -> None:
        self._pair_rank[positions] = ranks = self._merges.ranks_of_pairs(
            self._token[positions], self._token[self._after[positions]]
        )
        mergeable = (ranks != NO_TOKEN).nonzero()[0]
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        positions, ranks = positions[order], ranks[order]
        offsets = run_offsets(ranks)
        for rank, start, end in zip(
            ranks[offsets[:-1]].tolist(),
            offsets.tolist(),
            offsets[1:].tolist(),
            strict=False,
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._due, rank)
            self._positions[rank].append(positions[start:end])
