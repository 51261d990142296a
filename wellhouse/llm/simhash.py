"""Near-duplicate detection with SimHash.

Texts are scanned once. Later stages operate on distinct fingerprints, so exact duplicates add no cost,
and no stage enumerates all pairs within a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, count, isnotnull

from wellhouse.llm import arrays
from wellhouse.llm.corpus import (
    DOC_KEY,
    corpus_sort_key,
    key_columns,
    select_key_and_text,
    row_as_struct,
)
from wellhouse.llm.hot_keys import join_skewed_groups
from wellhouse.llm.pigeonring import link_fingerprints
from wellhouse.llm.steps import checkpoint
from wellhouse.llm.tasks import Columns, map_texts
from wellhouse.operators.graph import connected_components
from wellhouse.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Maximum number of near-duplicate keys to broadcast (64 MB). Above this, the join shuffles the documents.
MAX_BROADCAST_COPIES = 1 << 19
# Lookup table: row v holds the eight bits of byte value v, least significant first.
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def fingerprint_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each text's SimHash ``fingerprint``: the bits set in more than half of its XXH64 shingle hashes.

    A shingle is an ASCII-lowercased word n-gram joined by spaces; every occurrence counts. A text with fewer
    than ``shingle_words`` words is a single shingle, and a null or blank text has fingerprint zero.
    """
    return map_texts(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
        carry,
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and is null only if every id in it is null. Texts without words
    form one component.
    """
    clustered = _with_component_representative(docs, shingle_words, max_distance)
    return clustered.select(
        "doc_id",
        "fingerprint",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each component, with all its columns unchanged."""
    clustered = _with_component_representative(
        docs, shingle_words, max_distance
    ).filter(isnotnull("first"))
    is_representative = bool_or(corpus_sort_key("text_hash") == col("first")).alias(
        "stays"
    )
    key_stats = clustered.groupBy(*DOC_KEY).agg(
        is_representative, count("*").alias("rows")
    )
    duplicate_keys = checkpoint(
        key_stats.filter(~col("stays") | (col("rows") > 1)), "near-copies"
    )
    duplicated_representatives = duplicate_keys.filter(col("stays"))
    if duplicate_keys.count() <= MAX_BROADCAST_COPIES:
        duplicate_keys = broadcast(duplicate_keys)

    keyed_docs = docs.select(*key_columns(), row_as_struct(docs).alias("document"))
    deduped = lookup_join(keyed_docs, duplicate_keys, DOC_KEY, "left_anti")
    if not duplicated_representatives.isEmpty():
        deduped = deduped.union(
            lookup_join(
                keyed_docs, duplicated_representatives, DOC_KEY, "left_semi"
            ).dropDuplicates(DOC_KEY)
        )
    return deduped.select("document.*")


def _with_component_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``fingerprint`` and component representative ``first`` (null for singletons)."""
    fingerprints = checkpoint(
        fingerprint_documents(select_key_and_text(docs), shingle_words, DOC_KEY),
        "fingerprints",
    )
    agg_exprs = F.min(corpus_sort_key("text_hash")).alias("first"), count("*").alias(
        "count"
    )
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(*agg_exprs), "distinct-fingerprints"
    )
    components = connected_components(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    labelled = lookup_join(distinct, components, ["fingerprint"]).filter(
        isnotnull("component") | (col("count") > 1)
    )
    labelled = checkpoint(
        labelled.withColumn("component", coalesce("component", "fingerprint")),
        "components",
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    groups = lookup_join(labelled.drop("first"), representatives, ["component"]).drop(
        "component"
    )
    return join_skewed_groups(
        fingerprints, checkpoint(groups, "near-groups"), "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    hashes, shingle_counts = _hash_shingles(texts, shingle_words)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes and the number of shingles per text."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    word_buffer, word_starts = arrays.to_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    word_counts = np.diff(offsets)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    first_word_idx = arrays.expand_ranges(offsets[:-1], shingle_counts)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(shingle_sizes, shingle_counts)] - 1
    shingles = map(
        word_buffer.tobytes().__getitem__,
        map(slice, memoryview(starts), memoryview(ends)),
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(first_word_idx),
        ),
        shingle_counts,
    )
