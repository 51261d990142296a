"""Deduplicate passages using a sliding window of sentences.

Each span of consecutive sentences is hashed and the hashes are counted across the corpus. The first
occurrence of each repeated span is kept and the others are removed. Counts and first occurrences are both
aggregations, so even a passage shared by a third of the corpus shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    transform,
    trim,
    when,
)

from wellhouse.llm.corpus import (
    DOC_KEY,
    WIDE_HASH_COLUMNS,
    corpus_sort_key,
    select_key_and_text,
    normalize_whitespace,
    wide_hash,
)
from wellhouse.llm.ranges import (
    join_removed_ranges,
    evaluate_once,
    remaining_items,
    removed_count,
)
from wellhouse.llm.steps import checkpoint
from wellhouse.operators.joins import lookup_join

SPAN_SENTENCES = 3
MIN_SPAN_CHARS = 50
LONG_SPAN_CHARS = 120
# A sentence ends at terminal punctuation followed by whitespace, or at the end of the line. It includes
# its trailing whitespace, so concatenating the sentences reproduces the original text.
SENTENCE_PATTERN = r"""(?=[\s\S])\s*+(?:[^.!?\n。！？]++|[.!?](?!["'”’»)\]]{0,3}\s))*+(?:[.!?]["'”’»)\]]{0,3}|[。！？])?\s*+"""


def remove_repeated_spans(
    docs: DataFrame,
    span_sentences: int = SPAN_SENTENCES,
    min_span_chars: int = MIN_SPAN_CHARS,
    long_span_chars: int = LONG_SPAN_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_sentences``, ``n_removed``, ``removed`` ranges and deduplicated ``text`` per input row.

    Spans are compared after normalizing whitespace. Spans shorter than ``min_span_chars`` characters are
    ignored because they repeat by chance. Spans with fewer than ``span_sentences`` sentences also qualify once
    they reach ``long_span_chars``, so that passages of one or two long sentences are not missed.

    The first occurrence is chosen by document id, then position; duplicates within a document also count. Null
    or empty text has no sentences and is returned as empty. Rows with the same id and text are treated as one
    document and each receives the same result.
    """
    spans = checkpoint(
        _hash_spans(docs, span_sentences, min_span_chars, long_span_chars),
        "sentence-spans",
    )
    # Count on a single long column first to filter out the many unique spans before the more expensive steps.
    repeated_hashes = checkpoint(
        spans.groupBy("hash").count().filter(col("count") > 1).select("hash"),
        "span-hashes",
    )
    repeated_spans = checkpoint(
        spans.join(repeated_hashes, "hash", "left_semi"), "repeated-spans"
    )
    sort_key = corpus_sort_key("text_hash", "start")
    first_occurrences = repeated_spans.groupBy(*WIDE_HASH_COLUMNS).agg(
        F.min(sort_key).alias("first")
    )
    duplicates = lookup_join(
        repeated_spans, first_occurrences, WIDE_HASH_COLUMNS
    ).filter(sort_key != col("first"))
    docs_with_ranges = join_removed_ranges(
        docs, duplicates.select(*DOC_KEY, "start", "end")
    )
    return docs_with_ranges.withColumn("sentences", _split_sentences()).select(
        "doc_id",
        size("sentences").cast("long").alias("n_sentences"),
        removed_count().alias("n_removed"),
        "removed",
        array_join(remaining_items(col("sentences")), "").alias("text"),
    )


def _split_sentences() -> Column:
    return regexp_extract_all("text", lit(SENTENCE_PATTERN), 0)


def _hash_spans(
    docs: DataFrame, span_sentences: int, min_span_chars: int, long_span_chars: int
) -> DataFrame:
    """Return the ``start``, ``end`` and hash of each span."""

    def build_windows(sentences: Column) -> Column:
        return transform(
            sentences, lambda _, i: F.slice(sentences, i + 1, span_sentences)
        )

    normalized = transform(
        _split_sentences(), lambda sentence: trim(normalize_whitespace(sentence))
    )
    min_length = when(col("size") == span_sentences, min_span_chars).otherwise(
        long_span_chars
    )
    return (
        select_key_and_text(docs)
        .select(
            *DOC_KEY,
            posexplode(evaluate_once(normalized, build_windows)).alias("start", "run"),
        )
        .withColumn("size", explode(sequence(lit(1), size("run"))))
        .withColumn("span", concat_ws(" ", F.slice("run", 1, col("size"))))
        .filter(length("span") >= min_length)
        .select(*DOC_KEY, "start", col("start") + col("size"), *wide_hash("span"))
        .toDF(*DOC_KEY, "start", "end", *WIDE_HASH_COLUMNS)
    )
