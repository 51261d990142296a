"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous stage and is checkpointed to shared storage before
the next one starts. Every stage except the last preserves its input schema.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wellhouse.llm import (
    credentials,
    exact_dedup,
    packing,
    repetition,
    simhash,
    tokenizing,
)
from wellhouse.llm.corpus import read_documents
from wellhouse.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_LENGTH,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from wellhouse.llm.steps import checkpoint
from wellhouse.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive. Null and empty texts count as too short."""
    return repetition.drop_repetitive(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the smallest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and linked credential parts with a placeholder. Preserves all rows and null texts."""
    return credentials.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids and packed position. Null or empty text yields one end token."""
    pieces = tokenizing.tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.tables)).write.parquet(
        arguments.output
    )
