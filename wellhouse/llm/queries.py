"""Queries that run each operator on a directory's full ``documents`` table, replacing large outputs with digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from wellhouse.llm import (
    credentials,
    exact_dedup,
    line_dedup,
    packing,
    repetition,
    sentence_dedup,
    sentence_pieces,
    simhash,
    substring_dedup,
    tokenizing,
)
from wellhouse.llm.corpus import DOC_KEY, select_key_and_text, read_documents
from wellhouse.llm.language_model import BloomLanguageModel
from wellhouse.llm.steps import checkpoint
from wellhouse.llm.unigram_model import UnigramModel
from wellhouse.operators.joins import lookup_join

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition.measure_repetition(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bigram and unigram log10 probability, holding out 1/7 of documents from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    docs = select_key_and_text(read_documents(spark, data_dir)).withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    train_docs = docs.filter(~col("held_out"))
    baseline = UnigramModel.fit(train_docs).score(docs, [*DOC_KEY, "held_out"])
    scores = checkpoint(
        BloomLanguageModel.fit(train_docs).score(docs, DOC_KEY), "model-scores"
    )
    return lookup_join(baseline, scores.dropDuplicates(DOC_KEY), DOC_KEY).drop(
        "text_hash"
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and summarize the result per document."""
    return _summarize_removals(
        line_dedup.remove_repeated_line_runs(read_documents(spark, data_dir)),
        "n_lines",
        "text",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize the result per document."""
    deduplicated = substring_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir)
    )
    return _summarize_removals(deduplicated, "n_bytes", "kept_bytes")


def repeated_sentence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-sentence spans, keeping the first occurrence, and summarize the result per document."""
    return _summarize_removals(
        sentence_dedup.remove_repeated_spans(read_documents(spark, data_dir)),
        "n_sentences",
        "text",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of strong findings, and all spans as ``kind:start:end``.

    A strong finding's span covers the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = when(
            kind.isin(*credentials.STRONG_KINDS), finding["match_start"]
        ).otherwise(finding["start"])
        rank = array_position(lit(list(credentials.KINDS)), kind)
        return struct(
            start.alias("start"),
            rank.alias("rank"),
            kind.alias("kind"),
            finding["end"].alias("end"),
        )

    def format_spans(findings: Column) -> Column:
        spans = sort_array(transform(findings, to_span))
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return credentials.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.STRONG_KINDS
        ),
        sha2(format_spans(filter_by_kind(*credentials.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        F.size(filter_by_kind(*credentials.ROLES)).cast("long").alias("n_linked"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    components = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode_documents(
        read_documents(spark, data_dir), model_path, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token training sequences and return each chunk's position."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = tokenizing.tokenize_and_chunk(
        read_documents(spark, data_dir),
        tokenizer_path,
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


def _summarize_removals(
    deduplicated: DataFrame, size: str, content_col: str
) -> DataFrame:
    span_count = F.size("removed").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        size,
        "n_removed",
        span_count,
        sha2(content_col, 256).alias("kept_sha256"),
    )
