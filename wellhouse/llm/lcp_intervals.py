"""For each suffix in a suffix array, find the deepest LCP interval that also contains an earlier suffix.

The depth of that interval is the length of the longest previous factor: the longest prefix of the suffix
that also starts earlier in the corpus. A stack of open intervals computes it in one pass from each side
(Crochemore and Ilie, "Computing Longest Previous Factor in linear time", 2008). Tasks run this scan on
blocks of the array. When an interval crosses a block boundary, only its earliest suffixes matter outside
the block, so only those few are passed on to the next round of larger blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, lit, zeroifnull

from wellhouse.llm import arrays
from wellhouse.llm.corpus import DOC_KEY_SCHEMA
from wellhouse.llm.prefix_doubling import SUFFIX_KEY
from wellhouse.llm.steps import checkpoint, union
from wellhouse.llm.tasks import Columns, map_buckets

BLOCK_SUFFIXES = 1 << 12
_UNBOUNDED = np.iinfo(np.int32).max


def find_longest_previous_matches(
    suffix_array: DataFrame, lcps: DataFrame, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Return ``match`` for each ``index``: the length of its longest common prefix with any earlier suffix."""
    num_suffixes = suffix_array.count()
    block_size = block_suffixes
    rows = suffix_array.join(lcps, "index", "left").select(
        "index",
        *(f"first.{name}" for name in SUFFIX_KEY),
        zeroifnull("lcp").alias("lcp"),
        lit(0).alias("match"),
    )
    schema = f"index long, {DOC_KEY_SCHEMA}, position int, lcp int, match int, is_open boolean"
    resolved = []
    while True:
        rows = rows.withColumn(
            "bucket", call_function("div", col("index"), lit(block_size))
        )
        rows = checkpoint(
            map_buckets(rows, _scan_blocks, schema, block_suffixes), "lcp-intervals"
        )
        if block_size >= num_suffixes:
            return union([*resolved, rows]).select("index", "match")
        resolved.append(rows.filter(~col("is_open")))
        rows = rows.filter(col("is_open"))
        block_size = block_size * block_suffixes


def _scan_blocks(chunk: pa.RecordBatch) -> Columns:
    chunk = chunk.sort_by("index")
    corpus_ranks = np.argsort(
        pc.sort_indices(chunk, [(name, "ascending") for name in SUFFIX_KEY]).to_numpy()
    )
    lcps = chunk["lcp"].to_numpy().copy()
    matches = chunk["match"].to_numpy().copy()
    is_open = np.zeros(len(corpus_ranks), bool)
    bounds = arrays.run_offsets(chunk["bucket"].to_numpy())
    for block in map(slice, bounds, bounds[1:]):
        block_ranks = corpus_ranks[block]
        inner_lcps = lcps[block][1:]
        left_matches, open_left = _scan_previous_matches(block_ranks, inner_lcps)
        right_matches, open_right = _scan_previous_matches(
            block_ranks[::-1], inner_lcps[::-1]
        )
        matches[block] = np.maximum.reduce(
            [matches[block], left_matches, right_matches[::-1]]
        )
        is_open[block] = open_left | open_right[::-1]
        # Recompute each open suffix's LCP relative to the previous open suffix. Both ends of the block are open.
        open_indices = np.flatnonzero(is_open[block])
        lcps[block][open_indices] = np.minimum.reduceat(
            lcps[block], np.append(0, open_indices[:-1] + 1)
        )
    return {
        **{name: chunk[name] for name in ("index", *SUFFIX_KEY)},
        "lcp": lcps,
        "match": matches,
        "is_open": is_open,
    }


def _scan_previous_matches(
    corpus_ranks: np.ndarray, lcps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with the nearest preceding suffix that starts earlier in the corpus.

    Also return a mask of the suffixes whose match may lie beyond the block boundary.
    """
    lcps = np.append(_UNBOUNDED, lcps)
    stack, matches = [], []
    for rank, depth in zip(corpus_ranks.tolist(), lcps.tolist()):
        while stack and stack[-1][0] > rank:
            depth = min(depth, stack.pop()[1])
        matches.append(depth if stack else 0)
        stack.append((rank, depth))
    return np.array(matches), (corpus_ranks == np.minimum.accumulate(corpus_ranks)) & (
        np.minimum.accumulate(lcps) > 0
    )
