"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

The suffix index identifies candidate contexts that may contain a repeated window, and only those are
extracted from the texts. Identical contexts are duplicates in full. The rest are bucketed by the bytes
common to all their windows, which are then sorted and compared. Hash collisions cannot affect the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wellhouse.llm import arrays
from wellhouse.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_key_and_text
from wellhouse.llm.ranges import (
    join_removed_ranges,
    evaluate_once,
    remaining_bytes,
    removed_count,
)
from wellhouse.llm.steps import checkpoint, crowded_buckets, temporary, union
from wellhouse.llm.suffix_index import SuffixIndex
from wellhouse.llm.suffix_sampling import SamplingConfig, leading_bytes
from wellhouse.llm.tasks import Columns, map_buckets
from wellhouse.operators.joins import lookup_join
from wellhouse.scratch import new_scratch_path

NUM_BATCHES = 4
# Buckets with more distinct contexts than this are split before comparison.
MAX_BUCKET = 512
_SPLIT_FACTOR = 8
_CHUNK_ROWS = 128


def remove_repeated_substrings(
    docs: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    batches: int = NUM_BATCHES,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Build a suffix index in the given number of batches, then apply ``remove_indexed_repeats``."""
    index = SuffixIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "suffix-index"), sampling
    )
    index.add(docs, batches)
    return remove_indexed_repeats(docs, index, max_bucket)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Remove from all indexed documents every byte covered by a window that also occurs at another position.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` byte ranges, and
    ``kept_bytes``, which may begin or end inside a multi-byte character. All occurrences are removed,
    including the first. They may overlap or fall within the same text, but never span two texts. Duplicate
    rows count as repeats of each other. Texts that are null, empty or shorter than a window are unchanged.
    """
    matches = index.matches()
    sampling = index.sampling
    repeated_ranges = [
        matches.filter(col("certain")).select(
            *DOC_KEY, "start", (col("start") + col("length")).alias("end")
        )
    ]
    contexts = _extract_contexts(docs, matches.filter(~col("certain")))
    band_width = sampling.choices
    find_repeats = partial(_find_repeated_windows, min_length=sampling.min_length)
    while True:
        with temporary(contexts, "contexts") as staged:
            distinct = checkpoint(
                _deduplicate_contexts(staged).withColumn(
                    "bucket", _bucket_key(band_width, sampling)
                ),
                "distinct-contexts",
            )
            duplicates = staged.dropna(subset="start").join(
                distinct.filter(col("copies") > 1), "context", "left_semi"
            )
            duplicates = duplicates.select(
                *DOC_KEY, "start", (col("start") + F.length("context")).alias("end")
            )
            repeated_ranges.append(checkpoint(duplicates, "copied-contexts"))
        oversized_buckets = crowded_buckets(distinct, max_bucket)
        contexts_to_compare = distinct.join(oversized_buckets, "bucket", "left_anti")
        window_ranges = map_buckets(
            contexts_to_compare,
            find_repeats,
            f"{DOC_KEY_SCHEMA}, start int, end int",
            _CHUNK_ROWS,
        )
        repeated_ranges.append(checkpoint(window_ranges, "repeated-windows"))
        if band_width == 1 or oversized_buckets.isEmpty():
            break
        band_width = max(1, band_width // _SPLIT_FACTOR)
        contexts = _split_into_bands(
            distinct.join(oversized_buckets, "bucket", "left_semi"),
            band_width,
            sampling,
        )

    return join_removed_ranges(docs, union(repeated_ranges)).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        removed_count().alias("n_removed"),
        "removed",
        remaining_bytes(col("text").cast("binary")).alias("kept_bytes"),
    )


def _extract_contexts(docs: DataFrame, locations: DataFrame) -> DataFrame:
    doc_locations = locations.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "length", "lead")).alias("places")
    )

    def slice_contexts(data: Column) -> Column:
        return transform(
            "places",
            lambda loc: loc.withField(
                "context", data.substr(loc["start"] + 1, loc["length"])
            ),
        )

    matched = lookup_join(
        select_key_and_text(docs),
        doc_locations.withColumn("places", sort_array("places")),
        DOC_KEY,
        "inner",
    )
    return matched.select(
        *DOC_KEY, inline(evaluate_once(col("text").cast("binary"), slice_contexts))
    ).drop("length")


def _deduplicate_contexts(contexts: DataFrame) -> DataFrame:
    """Return the distinct contexts with their occurrence counts in ``copies``.

    A duplicated context is reported in full, so its ``start`` is set to null and it is retained only for
    comparison with other contexts.
    """
    location_aggs = (F.min(name).alias(name) for name in (*DOC_KEY, "start", "lead"))
    distinct = contexts.groupBy("context").agg(
        count("*").alias("copies"), *location_aggs
    )
    return distinct.withColumn("start", when(col("copies") == 1, col("start")))


def _bucket_key(band_width: int, sampling: SamplingConfig) -> Column:
    """Hash the bytes common to all windows whose ``lead`` falls in the same band as the context's.

    Identical windows have the same lead, so they land in the same bucket. Narrower bands hash more bytes;
    a band width of one hashes the entire window.
    """
    min_lead = col("lead") - col("lead") % band_width
    max_lead = least(min_lead + band_width, lit(sampling.choices)) - 1
    shared_bytes = substring(
        "context", col("lead") - min_lead + 1, sampling.min_length - max_lead + min_lead
    )
    return xxhash64(min_lead, shared_bytes)


def _split_into_bands(
    contexts: DataFrame, band_width: int, sampling: SamplingConfig
) -> DataFrame:
    """Split each context into one row per band of ``lead`` values. The lead decreases with each successive window."""
    last_lead = col("lead") - (F.length("context") - sampling.min_length)
    band_starts = sequence(
        last_lead - last_lead % band_width, col("lead"), lit(band_width)
    )
    lead = least("lead", col("band_start") + band_width - 1)
    offset = col("lead") - lead
    length = sampling.min_length + lead - greatest(last_lead, "band_start")
    return contexts.withColumn("band_start", explode(band_starts)).select(
        *DOC_KEY,
        (col("start") + offset).alias("start"),
        lead.alias("lead"),
        substring("context", offset + 1, length).alias("context"),
    )


def _find_repeated_windows(chunk: pa.RecordBatch, min_length: int) -> Columns:
    """Sort the contexts' windows to find duplicates, and return the byte ranges those duplicates cover."""
    bucket_sizes = np.diff(arrays.run_offsets(chunk["bucket"].to_numpy()))
    chunk = chunk.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
    data, offsets = arrays.to_bytes(chunk["context"])
    starts = arrays.expand_ranges(offsets[:-1], np.diff(offsets) - min_length + 1)
    if len(starts):
        # Prefilter on the first and last eight bytes: most windows differ there, and integers sort much faster than bytes.
        packed = leading_bytes(data)
        starts = starts[
            arrays.flag_duplicates(
                arrays.mix64(packed[starts])
                ^ packed[starts + min_length - packed.itemsize]
            )[0]
        ]
        windows = (
            sliding_window_view(data, min_length)[starts].view(f"S{min_length}").ravel()
        )
        starts = starts[arrays.flag_duplicates(windows)[0]]
    run_bounds = arrays.run_offsets(starts - np.arange(len(starts)))
    first_starts = starts[run_bounds[:-1]]
    last_starts = starts[run_bounds[1:] - 1]
    row_idx = np.searchsorted(offsets, first_starts, side="right") - 1
    shift = chunk["start"].fill_null(0).to_numpy()[row_idx] - offsets[row_idx]
    has_start = chunk["start"].is_valid().to_numpy(zero_copy_only=False)[row_idx]
    return {
        **{name: chunk[name].take(row_idx[has_start]) for name in DOC_KEY},
        "start": (first_starts + shift)[has_start],
        "end": (last_starts + shift + min_length)[has_start],
    }
