"""A log-frequency Bloom filter, based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level up to
that value. A lookup probes successive levels until the first miss. Levels are therefore never underestimated,
and the probability of overestimating by k decays as the k-th power of the false positive rate.

All bits for an insertion are in the same 64-bit word, so each probe needs a single memory access.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wellhouse.llm import arrays

# Maps each 12-bit value to a mask of two bit positions in a word. Each insertion combines three masks.
_BIT_PAIRS = np.array(
    [1 << (i & 63) | 1 << (i >> 6) for i in range(1 << 12)], np.uint64
)
_MIN_WORDS = 1024


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encodes counts in a Bloom filter. Twelve bits per insertion give a false positive rate of about 1%."""

    base: float = 2.0
    bits_per_insertion: int = 12

    def __post_init__(self) -> None:
        if self.base < 1.2:
            raise ValueError(
                "The base must be at least 1.2, so that a level fits a byte."
            )

    @cached_property
    def floors(self) -> np.ndarray:
        """The minimum count for each level, starting at level 1."""
        return np.unique(
            np.ceil(
                self.base
                ** np.arange(math.ceil(math.log(2**62, self.base)), dtype=float)
            )
        )

    @cached_property
    def estimates(self) -> np.ndarray:
        """The estimated count (range midpoint) for each level, starting at level 0."""
        return np.concatenate(
            [[0], (self.floors[:-1] + self.floors[1:] - 1) / 2, self.floors[-1:]]
        )

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        """Map each count to its quantization level."""
        return np.searchsorted(self.floors, counts, side="right").astype(np.uint8)

    def build(self, keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given 32-bit keys and levels, and return it as an array of 64-bit words."""
        num_insertions = int(levels.sum(dtype=np.int64))
        bitset = np.zeros(
            max(_MIN_WORDS, num_insertions * self.bits_per_insertion // 64), np.uint64
        )
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(bitset, *_locate_bits(keys, level, len(bitset)))
        return bitset

    def probe(self, bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level in the filter, returning 0 for absent keys."""
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, len(self.floors) + 1):
            word_indices, masks = _locate_bits(keys[active_indices], level, len(bitset))
            active_indices = active_indices[bitset[word_indices] & masks == masks]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels


def _locate_bits(
    keys: np.ndarray, level: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each key at the given level."""
    hashes = arrays.mix64(keys | np.uint64(level << 32))
    word_indices = ((hashes >> np.uint64(36)) * np.uint64(size) >> np.uint64(28)).view(
        np.int64
    )
    hashes = hashes.view(np.int64)
    return (
        word_indices,
        _BIT_PAIRS[hashes & 4095]
        | _BIT_PAIRS[hashes >> 12 & 4095]
        | _BIT_PAIRS[hashes >> 24 & 4095],
    )
