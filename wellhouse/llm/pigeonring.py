"""Find 64-bit fingerprints within a Hamming distance threshold using pigeonring filtering.

Based on Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018). The m
segments of a fingerprint form a ring. If two fingerprints differ in at most d bits, there is a start
segment from which every chain of l consecutive segments contains at most ``l * d / m`` differing bits.

Bucket keys come from the chain prefix whose error budget is at most one bit. Within a bucket, the rest
of the chain prunes candidate pairs before the full Hamming distance check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from wellhouse.llm.steps import checkpoint, crowded_buckets, union
from wellhouse.llm.tasks import Columns, map_buckets

# Buckets with more fingerprints than this are split before pairwise comparison.
MAX_BUCKET = 1024
_CHUNK_ROWS = 1 << 16


@dataclass(frozen=True)
class Ring:
    """Segments and error budgets for a distance. Twice the pigeonhole segment count gives 32-bit keys at distance 3."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 16:
            raise ValueError("The distance must be from 0 to 15 bits.")

    @property
    def segments(self) -> int:
        return 2 * (self.max_distance + 1)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask covering ``length`` consecutive segments from ``start``."""
        bits = (
            bit
            for bit in range(64)
            if (bit * self.segments // 64 - start) % self.segments < length
        )
        return sum(1 << bit for bit in bits)

    def keys(self) -> list[tuple[int, int]]:
        """Return (start, mask) pairs. Fingerprints whose chains are within budget match under at least one mask."""
        lengths = range(1, self.segments + 1)
        prefix_length = max(length for length in lengths if self.budget(length) <= 1)
        wildcard_offsets = [
            length - 1 for length in lengths if self.budget(length) == 1
        ]
        return [
            (start, self.chain(start, prefix_length) & ~wildcard_mask)
            for start in range(self.segments)
            for wildcard_mask in [
                self.chain(start + offset, 1) for offset in wildcard_offsets
            ]
            or [0]
        ]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning exactly the near-duplicate components of distinct ``fingerprint`` values.

    Each task reduces its matching pairs to one edge per fingerprint. Oversized buckets are split repeatedly
    on their varying bits, which are divided into ``max_distance + 1`` groups. A near-duplicate pair must match
    on one group, so no pair is lost and no fingerprint is compared with over ``max_bucket_size`` others per bucket.
    """
    ring = Ring(max_distance)
    limit = max(max_bucket_size, 2 ** (max_distance + 1))
    keys = array(
        *(
            struct(lit(start).alias("start"), _signed_long_literal(mask).alias("mask"))
            for start, mask in ring.keys()
        )
    )
    entries = _rehash_buckets(
        fingerprints.select("fingerprint", inline(keys)).withColumn(
            "bucket", col("start")
        )
    )
    edges = []

    def find_edges(bucketed: DataFrame) -> DataFrame:
        return checkpoint(
            map_buckets(
                bucketed, partial(_link_chunk, ring=ring), "a long, b long", _CHUNK_ROWS
            ),
            "links",
        )

    while True:
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        oversized = crowded_buckets(entries, limit, varying_bits)
        if oversized.isEmpty():
            return union([*edges, find_edges(entries)])
        edges.append(find_edges(entries.join(oversized, "bucket", "left_anti")))
        splits = oversized.select(
            "bucket",
            explode(_split_mask_round_robin(col("varying"), max_distance + 1)).alias(
                "mask"
            ),
        )
        entries = checkpoint(
            _rehash_buckets(entries.join(splits, "bucket")), "split-buckets"
        )


def _rehash_buckets(entries: DataFrame) -> DataFrame:
    bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return entries.select(bucket.alias("bucket"), "start", "fingerprint")


def _split_mask_round_robin(mask: Column, num_splits: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across an array of ``num_splits`` masks."""
    bits = F.filter(
        array(*(_signed_long_literal(1 << bit) for bit in range(64))),
        lambda bit: mask.bitwiseAND(bit) != 0,
    )

    def build_submask(split_index: int) -> Column:
        assigned_bits = F.filter(bits, lambda _, i: i % num_splits == split_index)
        return aggregate(
            assigned_bits, _signed_long_literal(0), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_submask, range(num_splits)))


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> 63 << 64)).cast("long")


def _link_chunk(chunk: pa.RecordBatch, ring: Ring) -> Columns:
    """Compare rows within each bucket at increasing lags and return a star graph per connected component."""
    buckets, starts, fingerprints = (
        chunk[name].to_numpy() for name in ("bucket", "start", "fingerprint")
    )
    left = np.arange(len(fingerprints))
    parents = np.arange(len(fingerprints))
    # Among chains with the same budget, the longest is the strictest, so only it needs checking.
    checks = [
        (
            np.array(
                [ring.chain(start, length) for start in range(ring.segments)], np.uint64
            ),
            ring.budget(length),
        )
        for length in range(ring.segments - 1, 0, -1)
        if ring.budget(length) < ring.budget(length + 1)
    ]
    for lag in count(1):
        left = left[left + lag < len(fingerprints)]
        left = left[buckets[left] == buckets[left + lag]]
        if not len(left):
            break
        candidates = left
        diff_bits = (fingerprints[left] ^ fingerprints[left + lag]).view(np.uint64)
        for chain_masks, budget in checks:
            within_budget = (
                np.bitwise_count(diff_bits & chain_masks[starts[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        _union(parents, matches, matches + lag)
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return {"a": fingerprints[non_roots], "b": fingerprints[_find(parents, non_roots)]}


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parents[np.maximum(left, right)] = np.minimum(left, right)


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents
