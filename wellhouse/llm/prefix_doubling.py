"""Build a suffix array and longest common prefix (LCP) array over many sequences by distributed prefix doubling.

The input has one row per symbol: its document's ``DOC_KEY``, its ``position``, its ``rank`` among the
symbols, the number of symbols from it to the end of its sequence (``left``), and the sequence's ``size``.
A document may contain several sequences, separated by at least one unused position.

Every step aggregates or sorts distinct values, or is a join that Spark can split, so even a symbol or
sequence that makes up a third of the input does not cause task skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    col,
    floor,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    zip_with,
)

from wellhouse.llm import arrays
from wellhouse.llm.corpus import DOC_KEY, corpus_sort_key
from wellhouse.llm.steps import checkpoint, union
from wellhouse.operators.joins import lookup_join

SUFFIX_KEY = [*DOC_KEY, "position"]
# ``monotonically_increasing_id`` stores the row number in its low bits and the partition id in the rest.
_ROW_BITS = 33


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Compute ``ranks`` per ``SUFFIX_KEY``, one per doubling. The first k ranks order the first 2^(k-1) symbols.

    Suffixes sort in the same order as their rank arrays. Doubling a prefix of length n appends the rank of the
    suffix n symbols ahead. Only every other doubling needs a sort, which ranks four consecutive prefixes at once.
    A sequence is processed only while it is longer than the prefix length, so it costs ``size * log2(size)``.
    """
    lead_cols = ["second", "third", "fourth"]

    def append_rank(rank_col: str, prefix_length: int) -> Column:
        return when(
            col("left") > prefix_length, array_append("ranks", col(rank_col))
        ).otherwise(col("ranks"))

    def double_prefixes(df: DataFrame, prefix_length: int) -> DataFrame:
        window = Window.partitionBy(*DOC_KEY).orderBy("position")
        lead_ranks = {
            name: when(
                col("left") > step * prefix_length,
                lead("rank", step * prefix_length).over(window),
            ).otherwise(-1)
            for step, name in enumerate(lead_cols, start=1)
        }
        df = df.withColumns(lead_ranks).withColumn(
            "ranks", append_rank("second", prefix_length)
        )
        return checkpoint(
            df.select(*SUFFIX_KEY, "left", "size", "ranks", "rank", *lead_cols),
            "suffix-ranks",
        )

    max_length = symbols.agg(F.max("size")).first()[0] or 0
    df, prefix_length, finished = (
        double_prefixes(symbols.withColumn("ranks", array("rank")), 1),
        2,
        [],
    )
    while prefix_length < max_length:
        finished.append(df.filter(col("size") <= prefix_length))
        df = df.filter(col("size") > prefix_length)
        prefixes = df.select("rank", *lead_cols).distinct().orderBy("rank", *lead_cols)
        df = df.join(
            prefixes.withColumn("new_rank", monotonically_increasing_id()),
            prefixes.columns,
        )
        df = df.withColumns(
            {"ranks": append_rank("new_rank", prefix_length), "rank": col("new_rank")}
        )
        df, prefix_length = double_prefixes(df, 2 * prefix_length), 4 * prefix_length
    return checkpoint(
        union([*finished, df]).select(*SUFFIX_KEY, "left", "ranks"), "ranked-suffixes"
    )


def suffix_array(suffixes: DataFrame) -> DataFrame:
    """Return each distinct ``ranks`` value with its zero-based sort ``index`` and its ``first`` occurrence."""
    distinct = suffixes.groupBy("ranks").agg(
        F.min(corpus_sort_key("text_hash", "position")).alias("first")
    )
    numbered = checkpoint(
        distinct.orderBy("ranks").withColumn("id", monotonically_increasing_id()),
        "suffix-array",
    )
    numbered = numbered.withColumn("task", shiftright("id", _ROW_BITS))
    # Collects only one row per sort partition.
    partition_ids, sizes = (
        np.array(sorted(numbered.groupBy("task").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    offsets = suffixes.sparkSession.createDataFrame(
        pa.table({"task": partition_ids, "before": arrays.sizes_to_offsets(sizes)[:-1]})
    )
    index = col("before") + col("id").bitwiseAND(2**_ROW_BITS - 1)
    return numbered.join(broadcast(offsets), "task").select(
        index.alias("index"), "ranks", "first"
    )


def common_prefixes(suffix_array_df: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return the ``lcp`` for each suffix array ``index`` that shares a prefix with the preceding suffix.

    If exactly the first k ranks of two suffixes match, they share at least 2^(k-1) and fewer than 2^k symbols.
    Both advance by 2^(k-1) symbols and are compared again, so each iteration resolves one more bit of the length.
    """

    def select_side(side: str, shift: int) -> DataFrame:
        key_cols = (col("first")[name].alias(f"{side}_{name}") for name in SUFFIX_KEY)
        return suffix_array_df.select(
            (col("index") + shift).alias("index"),
            col("ranks")[0].alias("symbol"),
            *key_cols,
        )

    def join_ranks(df: DataFrame, side: str) -> DataFrame:
        renamed = suffixes.toDF(*(f"{side}_{name}" for name in suffixes.columns))
        return lookup_join(
            df, renamed, [f"{side}_{name}" for name in SUFFIX_KEY], "inner"
        )

    pending = (
        select_side("a", 0)
        .join(select_side("b", 1), ["index", "symbol"])
        .drop("symbol")
        .withColumn("lcp", lit(0))
    )
    num_equal_ranks = (
        array_position(
            zip_with("a_ranks", "b_ranks", lambda a, b: a.eqNullSafe(b)), False
        )
        - 1
    )
    prefix_length = floor(F.pow(2, num_equal_ranks - 1)).cast("int")
    match_length = when(col("a_ranks") == col("b_ranks"), col("a_left")).otherwise(
        prefix_length
    )
    updates = {
        name: col(name) + match_length for name in ("lcp", "a_position", "b_position")
    }
    can_extend = (match_length > 1) & (match_length < least("a_left", "b_left"))
    finished = []
    while True:
        compared = join_ranks(join_ranks(pending, "a"), "b").withColumns(
            {**updates, "goes_on": can_extend}
        )
        compared = checkpoint(
            compared.select(*pending.columns, "goes_on"), "common-prefixes"
        )
        finished.append(compared.filter(~col("goes_on")).select("index", "lcp"))
        pending = compared.filter(col("goes_on")).drop("goes_on")
        if pending.isEmpty():
            return union(finished)
