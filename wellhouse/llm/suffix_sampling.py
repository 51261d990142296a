"""Sample the small subset of a text's suffixes that an index needs to find every long match.

Each window of ``min_length`` bytes selects one suffix starting inside it, based only on the window's
content: the minimizer, whose first eight bytes have the smallest hash (winnowing; Schleimer, Wilkerson
and Aiken, 2003). Identical windows therefore select suffixes with the same prefix at the same offset.
Adjacent windows usually select the same suffix, and the byte range they cover is that suffix's context.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wellhouse.llm import arrays
from wellhouse.llm.corpus import DOC_KEY, select_key_and_text
from wellhouse.llm.tasks import Columns, map_texts

# Location of a suffix: its context's byte offset and length, and its own offset within that context (``lead``).
LOCATION_COLUMNS = [*DOC_KEY, "start", "length", "lead"]
_HASHED_BYTES = 8
_STRIDE = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling parameters: matches have at least ``min_length`` bytes, and suffixes sort by their first ``depth`` bytes."""

    min_length: int = 200
    depth: int = 32

    def __post_init__(self) -> None:
        if not _HASHED_BYTES <= self.depth <= self.min_length:
            raise ValueError(
                f"The depth must be from {_HASHED_BYTES} bytes to the length of a match."
            )

    @property
    def choices(self) -> int:
        """The number of candidate suffixes per window."""
        return self.min_length - self.depth + 1


def sample_suffixes(docs: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Return the ``prefix`` and ``LOCATION_COLUMNS`` of each sampled suffix.

    A context that repeats within its text, as in a long run of one word, is emitted once. The byte ranges
    covered by such contexts are known duplicates and are emitted as rows with a null prefix.
    """
    schema = "start int, length int, lead int, prefix binary"
    return map_texts(
        select_key_and_text(docs),
        partial(_sample_block, sampling=sampling),
        schema,
        DOC_KEY,
        col("text").cast("binary"),
    )


def leading_bytes(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data) - _HASHED_BYTES + 1, "<u8", data, strides=(1,))


def _sample_block(texts: pa.Array, sampling: SamplingConfig) -> Columns:
    data, offsets = arrays.to_bytes(texts)
    data = np.concatenate([data, np.zeros(sampling.min_length, np.uint8)])
    starts, ends, minimizers = _find_contexts(data, offsets, sampling)
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_duplicated, is_later_occurrence = _flag_duplicate_contexts(
        data, row_idx, starts, ends, minimizers
    )

    run_bounds = arrays.run_offsets(2 * row_idx + is_duplicated)
    first_idx, last_idx = (
        bound[is_duplicated[run_bounds[:-1]]]
        for bound in (run_bounds[:-1], run_bounds[1:] - 1)
    )
    distinct_idx = np.flatnonzero(~is_later_occurrence)
    prefixes = sliding_window_view(data, sampling.depth)[
        minimizers[distinct_idx]
    ].ravel()
    prefixes = arrays.to_binary_array(
        prefixes, sampling.depth * np.arange(len(distinct_idx) + 1)
    )
    first_idx = np.concatenate([distinct_idx, first_idx])
    last_idx = np.concatenate([distinct_idx, last_idx])
    return {
        "row": row_idx[first_idx],
        "start": starts[first_idx] - offsets[row_idx[first_idx]],
        "length": ends[last_idx] - starts[first_idx],
        "lead": minimizers[first_idx] - starts[first_idx],
        "prefix": pa.concat_arrays(
            [prefixes, pa.nulls(len(first_idx) - len(distinct_idx), prefixes.type)]
        ),
    }


def _find_contexts(
    data: np.ndarray, offsets: np.ndarray, sampling: SamplingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each context's start, end and minimizer position. Chunking keeps the working arrays in the CPU cache."""
    sizes = np.diff(offsets)
    window_counts = np.maximum(sizes - sampling.min_length + 1, 0)
    has_window = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([window_counts, sizes - window_counts]).ravel(),
    )
    run_starts = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.int64)]
    prev_minimizer = -1
    for chunk_start in range(0, len(has_window), _STRIDE):
        mask = has_window[chunk_start : chunk_start + _STRIDE]
        chunk_minimizers = np.where(
            mask,
            chunk_start
            + _select_minimizers(data[chunk_start:], len(mask), sampling.choices),
            -1,
        )
        change_idx = np.flatnonzero(np.diff(chunk_minimizers, prepend=prev_minimizer))
        run_starts.append(chunk_start + change_idx)
        minimizers.append(chunk_minimizers[change_idx])
        prev_minimizer = chunk_minimizers[-1]
    run_starts = np.concatenate(run_starts)
    minimizers = np.concatenate(minimizers)
    valid_runs = np.flatnonzero(minimizers >= 0)
    return (
        run_starts[valid_runs],
        run_starts[valid_runs + 1] - 1 + sampling.min_length,
        minimizers[valid_runs],
    )


def _select_minimizers(
    data: np.ndarray, num_windows: int, num_candidates: int
) -> np.ndarray:
    """Return the leftmost position with the minimum hash in each of the first ``num_windows`` windows."""
    size = num_windows + num_candidates - 1
    minima = leading_bytes(data)[:size] * np.uint64(
        0x9E3779B97F4A7C15
    ) & ~_LOW_32_BITS_MASK | np.arange(size, dtype=np.uint64)
    span = 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def _flag_duplicate_contexts(
    data: np.ndarray,
    row_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    minimizers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: contexts duplicated within their own text, and their occurrences after the first."""
    packed = leading_bytes(data)
    is_candidate, _ = arrays.flag_duplicates(
        arrays.mix64(arrays.mix64(row_idx) ^ packed[starts]) ^ packed[minimizers]
    )
    first_occurrence = np.arange(len(row_idx))
    seen = {}
    content = data.tobytes()
    candidates = zip(
        *(
            values[is_candidate].tolist()
            for values in (first_occurrence, row_idx, starts, ends)
        )
    )
    first_occurrence[is_candidate] = [
        seen.setdefault((row, content[start:end]), i)
        for i, row, start, end in candidates
    ]
    return arrays.flag_duplicates(first_occurrence)
