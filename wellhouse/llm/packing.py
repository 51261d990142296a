"""Bin-pack document pieces into sequences: pair the large pieces, then place the rest by best-fit decreasing.

Pieces of equal length are interchangeable, so packing is planned from a length histogram with at most
``capacity`` entries. Each step of the plan fills a range of sequences identically. Spark then numbers
the pieces of each length, and that row number determines a piece's step, sequence and offset. At any
scale, the result is the same as packing the pieces one at a time on a single machine.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wellhouse.llm.corpus import column, row_as_struct
from wellhouse.llm.steps import checkpoint, get_shuffle_partitions


class PackingStep(NamedTuple):
    """A placement of ``per_sequence`` equal-length pieces in each sequence of a range, starting at ``offset``."""

    length: int
    first_number: int
    per_sequence: int
    first_sequence: int
    sequences: int
    offset: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Ties between pieces of equal length are broken
    by a hash of their columns, and duplicate rows each get their own position. Existing ``sequence_id`` and
    ``offset`` columns are replaced. Raises ``ValueError`` if a length is null or out of range.
    """
    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    tie_break = xxhash64(
        *(column(name) for name, dtype in pieces.dtypes if "map<" not in dtype)
    )
    rows = pieces.select(row_as_struct(pieces), col("length").cast("long"), tie_break)
    rows = checkpoint(rows.toDF("piece", "length", "tie_break"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")

    columns = (
        np.array(plan_packing(counts, capacity), np.int64)
        .reshape(-1, len(PackingStep._fields))
        .T
    )
    steps = spark.createDataFrame(
        pa.table(dict(zip(PackingStep._fields, columns)))
    ).withColumnRenamed("length", "step_length")
    piece_index = col("number") - col("first_number")
    per_sequence = col("per_sequence")
    in_step = (
        (col("length") == col("step_length"))
        & (piece_index >= 0)
        & (piece_index < per_sequence * col("sequences"))
    )
    return (
        _add_row_number_by_length(rows)
        .join(broadcast(steps), in_step)
        .select(
            "piece.*",
            (
                col("first_sequence") + call_function("div", piece_index, per_sequence)
            ).alias("sequence_id"),
            (col("offset") + piece_index % per_sequence * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingStep]:
    """Compute the packing steps from the number of pieces of each length.

    Each length adds at most three ranges of sequences, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so the capacity alone bounds the number of steps.
    """
    plan = _PackingPlan(counts, capacity)
    plan.match_large([length for length in sorted(counts) if 3 * length > capacity])
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan.steps


class _PackingPlan:
    """Tracks planned steps, unplaced piece counts (``waiting``), and open sequence ranges sorted by free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = counts
        self.waiting = dict(counts)
        self.capacity = capacity
        self.steps: list[PackingStep] = []
        self.gaps: list[tuple[int, int, int]] = []
        self.opened = 0

    def match_large(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining piece with the longest piece that fits alongside it.

        A sequence can hold at most two large pieces.
        """
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (self.waiting[longest] == 1)
            num_fitting = bisect_right(
                lengths, self.capacity - longest, hi=num_candidates
            )
            pair = [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            num_sequences = min(
                self.waiting[length] // pair.count(length) for length in pair
            )
            gap = self.capacity
            first_sequence = self._open(num_sequences)
            for length in pair:
                gap = self._place(length, 1, gap, first_sequence, num_sequences)
                if not self.waiting[length]:
                    del lengths[bisect_left(lengths, length)]
            self._leave(gap, first_sequence, num_sequences)

    def best_fit(self, length: int) -> None:
        """Place each piece in the smallest gap that fits it. That gap remains the best fit until it is too small."""
        while remaining := self.waiting[length]:
            best_index = bisect_left(self.gaps, (length,))
            if best_index < len(self.gaps):
                gap, first_sequence, num_sequences = self.gaps.pop(best_index)
            else:
                num_sequences = max(1, remaining // (self.capacity // length))
                gap = self.capacity
                first_sequence = self._open(num_sequences)
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            self._leave(
                self._place(length, per_sequence, gap, first_sequence, num_filled),
                first_sequence,
                num_filled,
            )
            self._leave(gap, first_sequence + num_filled, num_sequences - num_filled)

    def _open(self, num_sequences: int) -> int:
        self.opened += num_sequences
        return self.opened - num_sequences

    def _place(
        self,
        length: int,
        per_sequence: int,
        gap: int,
        first_sequence: int,
        num_sequences: int,
    ) -> int:
        num_placed = self.counts[length] - self.waiting[length]
        self.steps.append(
            PackingStep(
                length,
                num_placed,
                per_sequence,
                first_sequence,
                num_sequences,
                self.capacity - gap,
            )
        )
        self.waiting[length] -= per_sequence * num_sequences
        return gap - per_sequence * length

    def _leave(self, gap: int, first_sequence: int, num_sequences: int) -> None:
        if gap and num_sequences:
            insort(self.gaps, (gap, first_sequence, num_sequences))


def _add_row_number_by_length(rows: DataFrame) -> DataFrame:
    """Add a zero-based row ``number`` within each length. Salting spreads skewed lengths across all tasks."""
    rows = rows.withColumn(
        "salt", pmod("tie_break", lit(get_shuffle_partitions(rows.sparkSession)))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        rows.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("before"))
    )
    numbered = rows.withColumn(
        "number",
        row_number().over(Window.partitionBy("length", "salt").orderBy("tie_break")),
    )
    return numbered.join(salt_offsets, ["length", "salt"]).withColumn(
        "number", col("before") + col("number") - 1
    )
