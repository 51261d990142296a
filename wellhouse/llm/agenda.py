"""BPE-style merging of adjacent symbol pairs in rank order, with ties broken by leftmost position."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from wellhouse.llm import arrays

# Words up to this length are merged in a vectorized batch, one merge per word per step. Longer words use a heap.
MAX_LOCKSTEP_SYMBOLS = 48
_DELETED = -1


class PairMerger:
    """Applies merge rules that map each symbol pair to its rank (0 is highest priority) and merged symbol."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self.merges = merges
        self.never = max((rank for rank, _ in merges.values()), default=0) + 1
        self.pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        # The last entry is a sentinel for pairs missing from the index (get_indexer returns -1).
        self.ranks, self.results = np.array(
            [*merges.values(), (self.never, _DELETED)], np.int64
        ).T.copy()

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word until no rule applies, and return the resulting symbols and offsets."""
        symbols = symbols.astype(np.int64)
        sizes = np.diff(offsets)
        is_short = (sizes > 1) & (sizes <= MAX_LOCKSTEP_SYMBOLS)
        self._merge_in_lockstep(
            symbols,
            arrays.expand_ranges(offsets[:-1][is_short], sizes[is_short]),
            sizes[is_short],
        )
        for word_index in np.flatnonzero(sizes > MAX_LOCKSTEP_SYMBOLS):
            span = slice(offsets[word_index], offsets[word_index + 1])
            symbols[span] = self._merge_with_heap(symbols[span].tolist())
        keep_mask = symbols != _DELETED
        return symbols[keep_mask], arrays.sizes_to_offsets(keep_mask)[offsets]

    def _merge_in_lockstep(
        self, symbols: np.ndarray, positions: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge a batch of words in place, applying one merge per word per step.

        ``positions`` indexes the remaining symbols of unfinished words; ``pair_ids`` holds the pair starting at each.
        """

        def lookup_pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self.pairs.get_indexer(symbols[left] << 32 | symbols[right])

        pair_ids = lookup_pair_ids(positions, np.roll(positions, -1))
        while len(sizes):
            offsets = arrays.sizes_to_offsets(sizes)
            pair_ids[offsets[1:] - 1] = -1
            best_candidates = np.minimum.reduceat(
                self.ranks[pair_ids] << 32 | np.arange(len(pair_ids)), offsets[:-1]
            )
            can_merge = best_candidates >> 32 < self.never
            merge_indices = best_candidates[can_merge] & 0xFFFFFFFF
            symbols[positions[merge_indices]], symbols[positions[merge_indices + 1]] = (
                self.results[pair_ids[merge_indices]],
                _DELETED,
            )
            # Pairs that cross a word boundary are invalidated at the start of the next iteration.
            pair_ids[merge_indices - 1] = lookup_pair_ids(
                positions[merge_indices - 1], positions[merge_indices]
            )
            pair_ids[merge_indices] = lookup_pair_ids(
                positions[merge_indices], positions.take(merge_indices + 2, mode="clip")
            )
            active_mask = np.repeat(can_merge, sizes)
            active_mask[merge_indices + 1] = False
            positions = positions[active_mask]
            pair_ids = pair_ids[active_mask]
            sizes = sizes[can_merge] - 1

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        """Merge one word using a min-heap. Stale entries, whose symbols have changed, are skipped when popped."""
        num_symbols, heap = len(symbols), []
        prev_index = list(range(-1, num_symbols))
        next_index = list(range(1, num_symbols + 1))

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and next_index[left] < num_symbols
                and (pair := (symbols[left], symbols[next_index[left]])) in self.merges
            ):
                heapq.heappush(heap, (self.merges[pair][0], left, pair))

        for position in range(num_symbols):
            push_candidate(position)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_index[left]
            if right < num_symbols and (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = self.merges[pair][1], _DELETED
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols
