"""An exact unigram model with add-one smoothing, used as the baseline for models with approximate counts.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most frequent
tokens are broadcast; the few remaining tokens in each text are rare and are looked up with a join.
A text's tokens are its ASCII-lowercased words followed by one end token.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    zeroifnull,
)

from wellhouse.llm import arrays
from wellhouse.llm.corpus import column
from wellhouse.llm.steps import checkpoint
from wellhouse.llm.tasks import Columns, map_texts, exclude_conflicting_names

END_TOKEN = ""
# Together these limits cap the broadcast at 24 MB.
MAX_COMMON_TOKENS = 1 << 19
MAX_COMMON_TOKEN_BYTES = 32
_BLOCK_BYTES = 4 << 20
_SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


@dataclass(frozen=True)
class UnigramModel:
    """A fitted model: the ``count`` per ``token``, total and distinct token counts, and the common-token threshold."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    common_from: int

    @classmethod
    def fit(
        cls, docs: DataFrame, max_common_tokens: int = MAX_COMMON_TOKENS
    ) -> UnigramModel:
        """Count tokens across all rows, including duplicate rows. A null or empty text contributes one end token."""
        block_counts = map_texts(
            docs,
            _count_block_tokens,
            "token string, count long",
            block_bytes=_BLOCK_BYTES,
        )
        counts = checkpoint(
            block_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "token-counts",
        )
        log2_histogram = (
            counts.groupBy(length(F.bin("count")))
            .agg(count("*"), F.sum("count"))
            .collect()
        )
        total_tokens = 0
        vocab_size = 0
        min_common_count = 2**62
        for bit_length, bin_vocab_size, bin_tokens in sorted(
            log2_histogram, reverse=True
        ):
            total_tokens = total_tokens + bin_tokens
            vocab_size = vocab_size + bin_vocab_size
            if vocab_size <= max_common_tokens:
                min_common_count = 2 ** (bit_length - 1)
        return cls(counts, total_tokens, vocab_size, min_common_count)

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each row.

        The score is the sum of ``log10((count + 1) / (tokens + distinct_tokens + 1))`` over the text's tokens.
        """
        carry = exclude_conflicting_names(carry, _SCORE_COLUMNS)
        aliases = [f"_kept_{i}" for i in range(len(carry))]
        is_common = (col("count") >= self.common_from) & (
            octet_length("token") <= MAX_COMMON_TOKEN_BYTES
        )
        common_counts = docs.sparkSession.sparkContext.broadcast(
            self.counts.filter(is_common).toArrow()
        )
        common_scores = map_texts(
            docs.select(*map(column, carry), "text").toDF(*aliases, "text"),
            partial(_score_common_tokens, common=common_counts),
            "n_tokens long, common_logs double, others array<string>",
            aliases,
            block_bytes=_BLOCK_BYTES,
        )
        common_scores = checkpoint(
            common_scores.withColumn("row", monotonically_increasing_id()),
            "common-scores",
        )
        rare_scores = (
            common_scores.select("row", explode("others").alias("token"))
            .join(self.counts.filter(~is_common), "token")
            .groupBy("row")
            .agg(
                count("*").alias("other_known"),
                F.sum(log10(col("count") + 1)).alias("other_logs"),
            )
        )
        log_count_sum = col("common_logs") + zeroifnull("other_logs")
        scores = (
            common_scores.withColumn("n_common", col("n_tokens") - size("others"))
            .join(rare_scores, "row", "left")
            .select(
                *aliases,
                "n_tokens",
                col("n_common") + zeroifnull("other_known"),
                lit(self.tokens).cast("long"),
                log_count_sum
                - col("n_tokens") * math.log10(self.tokens + self.distinct_tokens + 1),
            )
        )
        return scores.toDF(*carry, *_SCORE_COLUMNS)


def _tokenize(texts: pa.Array) -> arrays.EncodedWords:
    vocabulary, ids, offsets = arrays.dictionary_encode_words(pc.ascii_lower(texts))
    return arrays.EncodedWords(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN], vocabulary.type)]),
        np.insert(ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _count_block_tokens(texts: pa.Array) -> Columns:
    tokens = _tokenize(texts)
    return {"token": tokens.vocabulary, "count": np.bincount(tokens.ids)}


def _score_common_tokens(texts: pa.Array, common: Broadcast) -> Columns:
    tokens = _tokenize(texts)
    common_idx = pc.index_in(tokens.vocabulary, common.value["token"])
    counts = common.value["count"].take(common_idx).fill_null(0).to_numpy()
    is_rare = (counts == 0)[tokens.ids]
    rare_offsets = arrays.sizes_to_offsets(is_rare)[tokens.offsets].astype(np.int32)
    return {
        "n_tokens": np.diff(tokens.offsets),
        "common_logs": np.add.reduceat(
            np.log10(counts + 1)[tokens.ids], tokens.offsets[:-1]
        ),
        "others": pa.ListArray.from_arrays(
            rare_offsets, tokens.vocabulary.take(tokens.ids[is_rare])
        ),
    }
