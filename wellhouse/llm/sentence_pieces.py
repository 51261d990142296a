"""Encode and decode text with a SentencePiece BPE model.

The sentencepiece library provides the vocabulary and normalization. BPE merges are applied here, once per
distinct word in an Arrow block, and each block's result can be verified against the library before it is returned.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from wellhouse.llm import arrays
from wellhouse.llm.agenda import PairMerger
from wellhouse.llm.tasks import Columns, map_texts

SPACE_MARKER = "▁"
_BLOCK_BYTES = 4 << 20
_NUM_CODE_POINTS = 0x110000
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class LibraryMismatchError(RuntimeError):
    """Raised when a result differs from the sentencepiece library's, as happens with non-BPE models."""


def encode_documents(
    docs: DataFrame,
    model_path: str,
    verify: bool = True,
    decode: bool = False,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each row's text as token ``ids`` without BOS or EOS. If ``decode`` is set, also add the ``decoded`` text.

    Null or empty text produces no tokens. Document ids are not used. With ``verify``, the job fails unless
    every result matches the library's, which more than doubles the runtime. The model file is read on
    the driver and must have byte fallback enabled.
    """
    encode = partial(
        _encode_block,
        model=_broadcast_model(docs, model_path),
        verify=verify,
        decode=decode,
    )
    return map_texts(
        docs,
        encode,
        "ids array<int>" + ", decoded string" * decode,
        carry,
        block_bytes=_BLOCK_BYTES,
    )


def decode_documents(
    encoded: DataFrame,
    model_path: str,
    verify: bool = True,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ``ids`` into a ``decoded`` text column.

    Null ids and control tokens produce no text, and each invalid UTF-8 byte is replaced with U+FFFD.
    An out-of-vocabulary id fails the job.
    """
    decode = partial(
        _decode_block, model=_broadcast_model(encoded, model_path), verify=verify
    )
    ids = coalesce(array_compact(col("ids").cast("array<int>")), array())
    return map_texts(encoded, decode, "decoded string", carry, source=ids)


class PieceCodec:
    """Encoder and decoder backed by lookup tables. Out-of-vocabulary characters map to symbol ``size + code point``."""

    def __init__(self, model: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        ids = range(self.size)
        vocab = [processor.id_to_piece(token_id) for token_id in ids]
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("The vocabulary has no byte fallback.")
        self.is_control = np.array([processor.is_control(token_id) for token_id in ids])
        reserved_ids = {
            *self.byte_ids,
            *np.flatnonzero(self.is_control),
            processor.unk_id(),
        }
        piece_to_id = {
            vocab[token_id]: token_id
            for token_id in ids
            if token_id not in reserved_ids
        }

        self.symbol_of = np.arange(
            self.size, self.size + _NUM_CODE_POINTS, dtype=np.int32
        )
        for piece, token_id in piece_to_id.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = token_id
        self.merger = PairMerger(self._merges(piece_to_id))
        self.merges_across_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in piece_to_id
        )

        # The second half holds each piece's surface form at the start of a text, where a leading space is dropped.
        surfaces = [piece.replace(SPACE_MARKER, " ").encode() for piece in vocab]
        surfaces += [processor.decode([token_id]).encode() for token_id in ids]
        for token_id in reserved_ids:
            surfaces[token_id] = surfaces[self.size + token_id]
        for byte, token_id in enumerate(self.byte_ids):
            surfaces[token_id] = surfaces[self.size + token_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        data, text_offsets = arrays.to_bytes(
            pa.array(map(self.library.normalize, texts), pa.large_string())
        )
        word_offsets = arrays.distinct(text_offsets, self._word_starts(data))
        words = (
            arrays.to_binary_array(data, word_offsets)
            .cast(pa.large_string())
            .dictionary_encode()
        )
        utf32_bytes = (
            arrays.to_bytes(words.dictionary)[0].tobytes().decode().encode("utf-32-le")
        )
        symbols = self.symbol_of[np.frombuffer(utf32_bytes, "<u4")]
        merged = self.merger.merge(
            symbols,
            arrays.sizes_to_offsets(pc.utf8_length(words.dictionary).to_numpy()),
        )
        ids, byte_offsets = arrays.to_bytes(
            arrays.to_binary_array(*self._fall_back_to_bytes(*merged)).take(
                words.indices
            )
        )
        return (
            ids.view(np.int32),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of token ids to text."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError("An id lies outside the vocabulary.")
        is_control = self.is_control[ids]
        non_control = np.flatnonzero(~is_control)
        first_tokens = arrays.distinct(np.searchsorted(non_control, offsets[:-1]))
        surface_ids = ids.copy()
        surface_ids[
            non_control[first_tokens[first_tokens < len(non_control)]]
        ] += self.size
        # A multi-byte character cannot span a control token.
        run_offsets = arrays.distinct(offsets, np.flatnonzero(is_control))
        runs = [
            _decode_utf8(run)
            for run in arrays.concat_rows(
                self.surfaces.take(surface_ids), run_offsets
            ).to_pylist()
        ]
        row_offsets = np.searchsorted(run_offsets, offsets)
        return [
            "".join(runs[start:end]) for start, end in zip(row_offsets, row_offsets[1:])
        ]

    def _merges(
        self, piece_to_id: dict[str, int]
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each symbol pair that concatenates to a piece to its (rank, token id), ranked by descending score."""

        def lookup_symbol(part: str) -> int | None:
            return (
                int(self.symbol_of[ord(part)])
                if len(part) == 1
                else piece_to_id.get(part)
            )

        _, ranks = np.unique(
            [-self.library.get_score(token_id) for token_id in piece_to_id.values()],
            return_inverse=True,
        )
        return {
            pair: (rank, token_id)
            for (piece, token_id), rank in zip(piece_to_id.items(), ranks.tolist())
            for split in range(1, len(piece))
            if None
            not in (
                pair := (lookup_symbol(piece[:split]), lookup_symbol(piece[split:]))
            )
        }

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offset of each run of space markers, or an empty array if any piece spans a word boundary."""
        first, second, third = SPACE_MARKER.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        return (
            spaces[:0]
            if self.merges_across_words
            else spaces[np.diff(spaces, prepend=-1) != 3]
        )

    def _fall_back_to_bytes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_unknown = symbols >= self.size
        encoded_chars = [
            chr(symbol - self.size).encode() for symbol in symbols[is_unknown].tolist()
        ]
        sizes = np.ones(len(symbols), np.int64)
        sizes[is_unknown] = [len(char_bytes) for char_bytes in encoded_chars]
        ids = np.repeat(symbols, sizes).astype(np.int32)
        ids[np.repeat(is_unknown, sizes)] = [
            self.byte_ids[byte] for byte in b"".join(encoded_chars)
        ]
        return ids, arrays.sizes_to_offsets(sizes)[offsets]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _broadcast_model(rows: DataFrame, model_path: str) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encode_block(
    block: pa.Array, model: Broadcast, verify: bool, decode: bool
) -> Columns:
    codec = _codec(model.value)
    texts = block.to_pylist()
    ids, offsets = codec.encode(texts)
    lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    if verify and not lists.equals(
        pa.array(codec.library.encode_as_numpy(texts, num_threads=1), lists.type)
    ):
        raise LibraryMismatchError(
            "The sentencepiece library encodes a text differently."
        )
    return {"ids": lists, **(_decode_block(lists, model, verify) if decode else {})}


def _decode_block(lists: pa.Array, model: Broadcast, verify: bool) -> Columns:
    codec = _codec(model.value)
    ids = lists.flatten().to_numpy()
    offsets = arrays.sizes_to_offsets(pc.list_value_length(lists).to_numpy())
    texts = codec.decode(ids, offsets)
    if verify and texts != [
        codec.library.decode(row) if len(row) else ""
        for row in np.split(ids, offsets[1:-1])
    ]:
        raise LibraryMismatchError(
            "The sentencepiece library decodes some ids differently."
        )
    return {"decoded": texts}
