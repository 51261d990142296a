"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per fingerprint shard, and a single task merges
each shard's filters. A text with a million duplicates therefore takes one slot per partition.
Only texts whose fingerprint occurs more than once are then compared byte for byte, so a fingerprint
collision never causes distinct texts to be treated as duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    when,
    xxhash64,
)

from wellhouse.llm import arrays
from wellhouse.llm.corpus import (
    corpus_sort_key,
    normalize_whitespace,
    text_or_empty,
    row_as_struct,
)
from wellhouse.llm.hot_keys import join_skewed_groups
from wellhouse.llm.quotient_filter import CountingQuotientFilter
from wellhouse.llm.steps import checkpoint, get_shuffle_partitions
from wellhouse.llm.tasks import Batches, Columns, map_batches

# Maximum number of repeated fingerprints to broadcast (8 MB). Above this, the texts go through a shuffle join.
MAX_BROADCAST_FINGERPRINTS = 1 << 20
# A task flushes its filters and starts new ones after this many rows.
ROWS_PER_FILTER = 1 << 22


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as
    empty. The row with the smallest id is kept, with null ids sorted last. If several rows tie, as
    identical rows do, exactly one is marked ``kept``. Lowering ``fingerprint_bits`` increases the number
    of texts to compare but never changes the result.
    """
    flagged = _flag_candidates(docs, fingerprint_bits).select(
        "doc_id",
        monotonically_increasing_id().alias("row"),
        sha2("normalised", 256).alias("text_sha256"),
        when(col("is_suspect"), col("normalised")).alias("normalised"),
    )
    flagged = checkpoint(flagged, "routed-texts")
    with_groups = join_skewed_groups(
        flagged.drop("normalised"), _verify_duplicate_groups(flagged), "text_sha256"
    )
    return with_groups.withColumn(
        "first", coalesce("first", corpus_sort_key("row"))
    ).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        (col("row") == col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    flagged = _flag_candidates(
        docs, fingerprint_bits, row_as_struct(docs).alias("document")
    )
    first_doc = min_by("document", corpus_sort_key("document.text")).alias("document")
    # Re-normalize the few candidates to avoid carrying two copies of every text through the join.
    deduped = (
        flagged.filter(col("is_suspect"))
        .groupBy(normalize_whitespace(text_or_empty("document.text")))
        .agg(first_doc)
    )
    return (
        flagged.filter(~col("is_suspect"))
        .select("document.*")
        .union(deduped.select("document.*"))
    )


def repeated_fingerprints(
    fingerprints: DataFrame, shards: int | None = None
) -> DataFrame:
    """Return each value of the ``fingerprint`` column that occurs more than once, with its ``count``."""
    shards = shards or get_shuffle_partitions(fingerprints.sparkSession)
    filters = map_batches(
        fingerprints, partial(_build_filters, shards=shards), "shard int, filter binary"
    )
    return map_batches(
        filters.repartitionById(shards, "shard"),
        _merge_filters,
        "fingerprint long, count long",
    )


def _flag_candidates(
    docs: DataFrame, fingerprint_bits: int, *passthrough_cols: Column
) -> DataFrame:
    """Add the ``normalised`` text and an ``is_suspect`` flag for rows that share a fingerprint."""
    normalized = normalize_whitespace(text_or_empty()).alias("normalised")
    fingerprint = shiftleft(xxhash64("normalised"), 64 - fingerprint_bits)
    texts = docs.select("doc_id", normalized, *passthrough_cols).withColumn(
        "fingerprint", fingerprint
    )
    repeated = checkpoint(
        repeated_fingerprints(texts.select("fingerprint")), "repeated-fingerprints"
    )
    with_counts = join_skewed_groups(
        texts, repeated, "fingerprint", MAX_BROADCAST_FINGERPRINTS
    )
    return with_counts.withColumn("is_suspect", isnotnull("count"))


def _verify_duplicate_groups(flagged: DataFrame) -> DataFrame:
    """Return the ``first`` row and ``count`` of each group of byte-identical candidates, keyed by ``text_sha256``.

    Each task shuffles a distinct text once regardless of its duplicate count, and no text is joined back.
    """
    by_text = flagged.filter(isnotnull("normalised")).groupBy(
        "text_sha256", "normalised"
    )
    groups = by_text.agg(
        F.min(corpus_sort_key("row")).alias("first"), count("*").alias("count")
    )
    return checkpoint(groups.drop("normalised"), "exact-groups")


def _build_filters(batches: Batches, shards: int) -> Iterator[Columns]:
    for fingerprints in _coalesce_batches(
        batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches
    ):
        shard_ids = arrays.mix64(fingerprints) % np.uint64(shards)
        order = np.argsort(shard_ids)
        starts = arrays.run_offsets(shard_ids[order])[:-1]
        filters = map(
            CountingQuotientFilter.of, np.split(fingerprints[order], starts[1:])
        )
        yield {
            "shard": shard_ids[order[starts]],
            "filter": [shard_filter.to_bytes() for shard_filter in filters],
        }


def _coalesce_batches(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for part in parts:
        buffer.append(part)
        num_rows += len(part)
        if num_rows >= ROWS_PER_FILTER:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


def _merge_filters(batches: Batches) -> Iterator[Columns]:
    merged = CountingQuotientFilter.of(np.zeros(0, np.uint64))
    for batch in batches:
        batch_filters = map(
            CountingQuotientFilter.from_bytes, batch["filter"].to_pylist()
        )
        merged = CountingQuotientFilter.merge([merged, *batch_filters])
    fingerprints, counts = merged.items()
    yield {
        "fingerprint": fingerprints[counts > 1].view(np.int64),
        "count": counts[counts > 1],
    }
