"""Ragged array utilities for NumPy and Arrow, using a flat values array and ``offsets`` for row boundaries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, stored as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets, starting at zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into a flat array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to zero."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def distinct(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is much faster than NumPy's hash-based deduplication."""
    values = np.sort(np.concatenate(arrays))
    return values[run_offsets(values)[:-1]]


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. The stable sort takes advantage of presorted runs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_offsets = run_offsets(keys)
    return keys[group_offsets[:-1]], row_sums(counts[order], group_offsets)


def flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: all occurrences of duplicated values, and only those after the first."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    equals_previous = sorted_values[1:] == sorted_values[:-1]
    seen_before = np.zeros(len(values), bool)
    seen_before[order[1:][equals_previous]] = True
    is_duplicated = seen_before.copy()
    is_duplicated[order[:-1][equals_previous]] = True
    return is_duplicated, seen_before


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in an Arrow string or binary array, along with its offsets."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def concat_rows(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each row of strings into one binary value."""
    data, byte_offsets = to_bytes(strings)
    return to_binary_array(data, byte_offsets[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace (space and code points 9-13), returning a flat word array and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words and dictionary-encode them."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
