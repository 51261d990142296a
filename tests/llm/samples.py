"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "count",
        "first",
        "size",
        "key",
        "document",
        "source",
        "bucket",
        "text_hash",
        "normalised",
        "kept",
    ),
    *(
        "fingerprint",
        "start",
        "end",
        "length",
        "position",
        "removed",
        "score",
        "ids",
        "Offset",
        "a.b",
        "odd`name",
    ),
)


def generate_prose(seed, num_words, vocabulary=5000):
    """Generate text from synthetic words with random punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        make_synthetic_word(rng.randrange(vocabulary)) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def make_synthetic_word(word_id):
    syllables = ["ka", "lo", "Mi", "né", "ру", "su", "ta", "vö", "xi", "語"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


PASSAGE = generate_prose("passage", 90)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "two\u00a0words\x1cstill one, \x00 😀 <|endoftext|> İ ΣΑΣ e\u0301 ▁"),
    (6, generate_prose(6, 60)),
    (6, generate_prose(6, 60)),
    (7, generate_prose(7, 60)),
    (7, generate_prose("other", 60)),
    (None, generate_prose(7, 60)),
    (None, generate_prose("nameless", 60)),
    (None, None),
    (-8, f"{generate_prose(8, 30)}\n{PASSAGE}\n{generate_prose(88, 30)}"),
    (2**63 - 1, f"{PASSAGE}\n{generate_prose(9, 40)}"),
    (10, f"{generate_prose(10, 200_000, vocabulary=10**5)}\n{PASSAGE}"),
    (11, "again " * 3000),
    (12, "x" * 5000),
]


def documents(spark, rows, num_partitions=3):
    return create_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )


def with_conflicting_columns(docs):
    """Append ``CONFLICTING_COLUMNS`` to the documents, with every other column set to null."""
    extra_columns = [
        lit("extra" if i % 2 else None).cast("string")
        for i in range(len(CONFLICTING_COLUMNS))
    ]
    return docs.select("*", *extra_columns).toDF(*docs.columns, *CONFLICTING_COLUMNS)


def read_document_rows(data_dir):
    """Read the documents table in ``data_dir`` as (doc_id, text) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
