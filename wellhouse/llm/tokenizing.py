"""Tokenize documents with a Hugging Face ``tokenizers`` file and chunk them to a maximum sequence length."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wellhouse.llm import arrays
from wellhouse.llm.tasks import Columns, map_texts

ID_TYPE = np.dtype("<u4")
# Maximum number of words in each task's token id cache.
MAX_CACHED_WORDS = 1 << 20
_BLOCK_BYTES = 4 << 20
# Latin, Greek or Cyrillic letters that lowercase to a single letter, optionally followed by ASCII punctuation.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωα-ωА-я]+[[:punct:]]*$"
_WORDS_PER_CALL = 64
# Config of the lowercasing, word-by-word tokenizers for which the ``_WordEncoder`` fast path is valid.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document and return one row per chunk: ``piece`` index, ``start`` offset, ``length`` and ``ids``.

    Each text is encoded without adding special tokens and then ``end_id`` is appended, so a null or empty
    text yields one chunk with one id. Documents longer than ``max_length`` are split into chunks of that
    length plus a remainder. ``ids`` holds little-endian uint32 values. The tokenizer file is read on the
    driver.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    chunker = _TokenChunker(definition, max_length, end_id)
    return map_texts(
        docs,
        chunker,
        "piece int, start long, length long, ids binary",
        carry,
        block_bytes=_BLOCK_BYTES,
    )


class _TokenChunker:
    """Tokenize and chunk blocks of texts. Each task gets its own copy, and therefore its own encoder."""

    def __init__(self, definition: Broadcast, max_length: int, end_id: int) -> None:
        self.definition = definition
        self.max_length = max_length
        self.end_id = end_id

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.Array]:
        tokenizer, ends_word = _load_tokenizer(self.definition.value)
        if ends_word is None:
            return lambda texts: arrays.to_binary_array(
                *_encode_texts(tokenizer, texts.to_pylist())
            )
        return _WordEncoder(tokenizer, ends_word)

    def __call__(self, texts: pa.Array) -> Columns:
        data, offsets = arrays.to_bytes(self.encode(texts))
        ids = np.insert(
            data.view(ID_TYPE), offsets[1:] // ID_TYPE.itemsize, self.end_id
        )
        token_counts = np.diff(offsets) // ID_TYPE.itemsize + 1
        chunk_counts = (token_counts + self.max_length - 1) // self.max_length
        row_idx = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_idx = arrays.expand_ranges(0, chunk_counts)
        starts = chunk_idx * self.max_length
        lengths = np.minimum(token_counts[row_idx] - starts, self.max_length)
        ids = arrays.to_binary_array(ids, arrays.sizes_to_offsets(lengths))
        return {
            "row": row_idx,
            "piece": chunk_idx,
            "start": starts,
            "length": lengths,
            "ids": ids,
        }


class _WordEncoder:
    """Encode each distinct word only once. This is exact because the supported tokenizers never merge across spaces."""

    def __init__(self, tokenizer: Tokenizer, ends_word: np.ndarray) -> None:
        self.tokenizer = tokenizer
        self.ends_word = ends_word
        self.known_stems = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = arrays.dictionary_encode_words(texts.cast(pa.string()))
        is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(words.vocabulary, string.punctuation)),
            "",
        )
        vocab_bytes, offsets = arrays.to_bytes(words.vocabulary)
        suffix_sizes = np.diff(offsets) - pc.binary_length(stems).to_numpy()
        suffix_bytes = vocab_bytes[
            arrays.expand_ranges(offsets[1:] - suffix_sizes, suffix_sizes)
        ]
        suffixes = (
            arrays.to_binary_array(suffix_bytes, arrays.sizes_to_offsets(suffix_sizes))
            .cast(pa.string())
            .dictionary_encode()
        )
        suffix_ids = arrays.to_binary_array(
            *_encode_texts(self.tokenizer, suffixes.dictionary.to_pylist())
        ).take(suffixes.indices)
        word_ids = pc.binary_join_element_wise(
            self._stem_ids(stems), suffix_ids, pa.scalar(b"", pa.large_binary())
        )
        return arrays.concat_rows(word_ids.take(words.ids), words.offsets)

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        num_cached = len(self.known_stems)
        dict_encoded = pa.concat_arrays([self.known_stems, stems]).dictionary_encode()
        ids = pa.concat_arrays(
            [self.known_ids, self._encode_stems(dict_encoded.dictionary[num_cached:])]
        )
        self.known_stems, self.known_ids = (
            dict_encoded.dictionary[:MAX_CACHED_WORDS],
            ids[:MAX_CACHED_WORDS],
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode several stems per tokenizer call, then split the ids at end-of-word tokens."""
        stem_list = stems.to_pylist()
        lines = [
            " ".join(stem_list[i : i + _WORDS_PER_CALL])
            for i in range(0, len(stem_list), _WORDS_PER_CALL)
        ]
        ids, _ = _encode_texts(self.tokenizer, lines)
        word_bounds = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        return arrays.to_binary_array(
            ids,
            word_bounds[
                arrays.sizes_to_offsets(pc.binary_length(stems).to_numpy() > 0)
            ],
        )


def _encode_texts(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets. A batch size of one stops ``tokenizers`` spawning threads."""
    encoded = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    offsets = arrays.sizes_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded))
    )
    return np.fromiter(chain.from_iterable(encoded), ID_TYPE, offsets[-1]), offsets


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Return the tokenizer and a mask of its end-of-word ids. The mask is None unless it encodes word by word."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = config["model"].get("end_of_word_suffix")
    normalizers = (config["normalizer"] or {}).get("normalizers")
    patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    if (
        not suffix
        or normalizers != _WORD_NORMALIZERS
        or patterns != [_WORD_PATTERN, None]
    ):
        return tokenizer, None
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[
        [
            token_id
            for token, token_id in config["model"]["vocab"].items()
            if token.endswith(suffix)
        ]
    ] = True
    return tokenizer, ends_word
