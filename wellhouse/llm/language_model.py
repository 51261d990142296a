"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, so the filter grows with the corpus. It is sharded by
n-gram hash, and each shard is counted and built by one task. A filter of at most ``MAX_BROADCAST_BYTES``
is broadcast, so scoring needs no shuffle. A larger filter stays distributed, and the distinct n-grams of
each block of texts are shuffled to its shards for lookup. Both strategies produce the same scores.

A text is tokenized into ASCII-lowercased words followed by an end token. The end token also serves as
the context for the first word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from wellhouse.llm import arrays
from wellhouse.llm.bloom_filter import LogFrequencyCode
from wellhouse.llm.corpus import column
from wellhouse.llm.steps import checkpoint
from wellhouse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    sanitize_text,
    exclude_conflicting_names,
)

MAX_BROADCAST_BYTES = 192 << 20
# Bytes of training text per shard. The task that builds a shard needs about ten times this much memory.
SHARD_BYTES = 16 << 20
BLOCK_BYTES = 4 << 20
_BLOCKS_PER_SHARD_COPY = 8
_END_HASH = 0


@dataclass(frozen=True)
class NgramKeyEncoder:
    """Encodes n-grams as keys: a shard id in the high 32 bits, then a fingerprint that is odd for unigrams.

    N-grams whose keys collide share a count. At the default shard size this affects fewer than one in a
    thousand, well below the filter's own error rate.
    """

    order: int
    shards: int

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all n-gram keys, a (length, token) mask of where n-grams end, and each text's token offsets."""
        words = arrays.dictionary_encode_words(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        tokens = np.insert(word_hashes[words.ids], words.offsets[1:], _END_HASH)
        offsets = words.offsets + np.arange(len(words.offsets))
        ngram_mask = (
            arrays.expand_ranges(1, np.diff(offsets)) >= np.arange(self.order)[:, None]
        )
        keys, hashes = [], np.zeros_like(tokens)
        for length, is_ngram_end in enumerate(ngram_mask, start=1):
            hashes = arrays.mix64(np.roll(hashes, 1) + tokens)
            keys.append(
                hashes[is_ngram_end] % np.uint64(self.shards << 31) * np.uint64(2)
                + np.uint64(length == 1)
            )
        return np.concatenate(keys), ngram_mask, offsets


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation down to add-one unigrams.

    For a history seen c times, the relative frequency of the next token gets the weight
    ``max_weight * c / (c + prior)``, and the lower-order estimate gets the remaining weight.
    """

    max_weight: float = 0.5
    prior: float = 8.0

    def probabilities(
        self, counts: np.ndarray, ngram_mask: np.ndarray, unigram_mass: float
    ) -> np.ndarray:
        """Compute each token's probability from the counts of the n-grams of every length that end at it."""
        lower_order_count = counts[0]
        probability = np.minimum((lower_order_count + 1) / unigram_mass, 1)
        for count, has_history in zip(counts[1:], ngram_mask[1:]):
            history_count = np.roll(lower_order_count, 1) * has_history
            # An n-gram cannot be more frequent than its prefix or suffix. Capping it removes most false positives.
            lower_order_count = np.minimum(
                count, np.minimum(history_count, lower_order_count)
            )
            weight = self.max_weight * history_count / (history_count + self.prior)
            probability += weight * (
                lower_order_count / np.maximum(history_count, 1) - probability
            )
        return probability


@dataclass(frozen=True)
class _Scorer:
    """The model parameters a task needs to score texts, excluding the filter."""

    keys: NgramKeyEncoder
    code: LogFrequencyCode
    smoothing: Smoothing
    unigram_mass: float

    def score(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each text's log10 probability. ``lookup_levels`` maps sorted distinct keys to quantized counts."""
        keys, ngram_mask, offsets = self.keys.of(texts)
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.zeros(ngram_mask.shape)
        counts[ngram_mask] = self.code.estimates[lookup_levels(distinct_keys)[inverse]]
        return np.add.reduceat(
            np.log10(
                self.smoothing.probabilities(counts, ngram_mask, self.unigram_mass)
            ),
            offsets[:-1],
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model: the bit array (``words``) of each filter ``shard`` on shared storage, and their total size."""

    filters: DataFrame
    filter_bytes: int
    scorer: _Scorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        code: LogFrequencyCode = LogFrequencyCode(),
        smoothing: Smoothing = Smoothing(),
        shard_bytes: int = SHARD_BYTES,
    ) -> BloomLanguageModel:
        """Count n-grams up to ``order`` in all rows, including duplicates. Null or empty text is one end token."""
        encoder = NgramKeyEncoder(order, _estimate_partitions(docs, shard_bytes))
        count_fn = partial(_count_block, keys=encoder)
        counts = map_texts(
            docs,
            count_fn,
            "shard int, keys binary, counts binary",
            block_bytes=BLOCK_BYTES,
        )
        build_fn = partial(_build_shard, code=code)
        schema = "shard int, words binary, bytes long, unigram_mass double"
        filters = checkpoint(
            map_batches(
                counts.repartitionById(encoder.shards, "shard"), build_fn, schema
            ),
            "bloom-filter",
        )
        filter_bytes, unigram_mass = filters.agg(
            F.sum("bytes"), F.sum("unigram_mass")
        ).first()
        return cls(
            filters,
            filter_bytes or 0,
            _Scorer(encoder, code, smoothing, (unigram_mass or 0) + 1),
        )

    def score(
        self,
        docs: DataFrame,
        carry: Sequence[str] = ("doc_id",),
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Add ``score``, the log10 probability of each row's full text. A model fitted on no rows always scores 0."""
        if self.filter_bytes <= max_broadcast_bytes:
            return self._score_with_broadcast(docs, carry)
        return self._score_at_shards(docs, exclude_conflicting_names(carry, ["score"]))

    def _score_with_broadcast(self, docs: DataFrame, carry: Sequence[str]) -> DataFrame:
        scorer = self.scorer
        rows = self.filters.select("shard", "words").toLocalIterator()
        filters = docs.sparkSession.sparkContext.broadcast(
            {shard: bytes(words) for shard, words in rows}
        )

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            shards, fingerprints, bounds = _group_by_shard(keys)
            by_shard = zip(shards.tolist(), np.split(fingerprints, bounds[1:-1]))
            return np.concatenate(
                [
                    _probe(scorer.code, filters.value.get(shard), chunk)
                    for shard, chunk in by_shard
                ]
            )

        def score_block(texts: pa.Array) -> Columns:
            return {"score": scorer.score(texts, lookup_levels)}

        return map_texts(
            docs, score_block, "score double", carry, block_bytes=BLOCK_BYTES
        )

    def _score_at_shards(self, docs: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Score texts by shuffling lookup requests to the filter shards.

        A block's sorted distinct keys do not depend on row order, so responses can omit the keys.
        """
        scorer = self.scorer
        num_blocks = _estimate_partitions(docs, BLOCK_BYTES)
        block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks))
        carry_aliases = [f"_carried_{index}" for index in range(len(carry))]
        rows = docs.select(*map(column, carry), block_id, sanitize_text()).toDF(
            *carry_aliases, "block", "text"
        )
        requests = rows.groupBy("block").applyInArrow(
            lambda texts: _build_lookup_requests(texts, scorer.keys),
            "asker long, shard int, keys binary",
        )
        # When scoring far more text than the model was trained on, replicate each shard to spread its lookups.
        num_replicas = math.ceil(
            num_blocks / (scorer.keys.shards * _BLOCKS_PER_SHARD_COPY)
        )
        filters = self.filters.withColumn(
            "copy", explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
        )
        responses = (
            requests.withColumn("copy", col("asker") % num_replicas)
            .groupBy("shard", "copy")
            .cogroup(filters.groupBy("shard", "copy"))
            .applyInArrow(
                lambda batch, shard: _lookup_in_shard(batch, shard, scorer.code),
                "asker long, shard int, levels binary",
            )
        )
        schema = StructType(
            [*rows.schema.fields[:-2], StructField("score", DoubleType())]
        )
        blocks = rows.groupBy("block").cogroup(responses.groupBy("asker"))
        scores = blocks.applyInArrow(
            lambda texts, lookups: _score_from_lookups(texts, lookups, scorer), schema
        )
        return scores.toDF(*carry, "score")


def _estimate_partitions(docs: DataFrame, partition_bytes: int) -> int:
    total_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0]
    return math.ceil((total_bytes or 1) / partition_bytes)


def _group_by_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split sorted keys into distinct shard ids, fingerprints, and each shard's offsets into the fingerprints."""
    shards = (keys >> np.uint64(32)).astype(np.int32)
    bounds = arrays.run_offsets(shards)
    return shards[bounds[:-1]], keys.astype(np.uint32), bounds


def _probe(
    code: LogFrequencyCode, words: bytes | None, fingerprints: np.ndarray
) -> np.ndarray:
    return code.probe(np.frombuffer(words or bytes(8), np.uint64), fingerprints)


def _count_block(texts: pa.Array, keys: NgramKeyEncoder) -> Columns:
    distinct_keys, counts = np.unique(keys.of(texts)[0], return_counts=True)
    shards, fingerprints, bounds = _group_by_shard(distinct_keys)
    return {
        "shard": shards,
        "keys": arrays.to_binary_array(fingerprints, bounds),
        "counts": arrays.to_binary_array(counts.astype(np.uint32), bounds),
    }


def _build_shard(batches: Batches, code: LogFrequencyCode) -> Iterator[Columns]:
    entries = []
    for batch in batches:
        shard = batch["shard"][0].as_py()
        keys, counts = (
            arrays.to_bytes(batch[name])[0].view(np.uint32)
            for name in ("keys", "counts")
        )
        entries.append(keys.astype(np.uint64) << np.uint64(32) | counts)
    if not entries:
        return
    entries = np.concatenate(entries)
    entries.sort()
    keys = (entries >> np.uint64(32)).astype(np.uint32)
    key_offsets = arrays.run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    levels = code.quantise(arrays.row_sums(entries.astype(np.uint32), key_offsets))
    words = code.build(keys, levels)
    unigram_mass = np.sum(code.estimates[levels[keys & 1 == 1]] + 1)
    yield {
        "shard": [shard],
        "words": [words.tobytes()],
        "bytes": [words.nbytes],
        "unigram_mass": [unigram_mass],
    }


def _build_lookup_requests(block: pa.Table, keys: NgramKeyEncoder) -> pa.Table:
    shards, fingerprints, bounds = _group_by_shard(
        arrays.distinct(keys.of(block["text"].combine_chunks())[0])
    )
    packed_keys = arrays.to_binary_array(fingerprints, bounds).cast(pa.binary())
    return pa.table(
        {
            "asker": pa.repeat(block["block"][0], len(shards)),
            "shard": shards,
            "keys": packed_keys,
        }
    )


def _lookup_in_shard(
    requests: pa.Table, shard: pa.Table, code: LogFrequencyCode
) -> pa.Table:
    words = shard["words"][0].as_py() if shard.num_rows else None
    key_bytes, bounds = arrays.to_bytes(requests["keys"].combine_chunks())
    levels = arrays.to_binary_array(
        _probe(code, words, key_bytes.view(np.uint32)), bounds // 4
    ).cast(pa.binary())
    return requests.select(["asker", "shard"]).append_column("levels", levels)


def _score_from_lookups(
    block: pa.Table, responses: pa.Table, scorer: _Scorer
) -> pa.Table:
    levels, _ = arrays.to_bytes(responses.sort_by("shard")["levels"].combine_chunks())
    scores = scorer.score(block["text"].combine_chunks(), lambda _: levels)
    return block.append_column("score", pa.array(scores)).drop_columns(
        ["block", "text"]
    )
