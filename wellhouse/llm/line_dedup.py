"""Deduplicate repeated runs of lines using a suffix array over line ids, removing later occurrences.

A unique line cannot be part of a repeated run, so only the segments between unique lines are indexed.
Deduplication applies to whole runs rather than individual lines: an isolated closing brace is kept, and
is removed only as part of a longer block that occurred earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    count,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    split,
    when,
)

from wellhouse.llm.corpus import (
    DOC_KEY,
    WIDE_HASH_COLUMNS,
    corpus_sort_key,
    select_key_and_text,
    wide_hash,
)
from wellhouse.llm.lcp_intervals import BLOCK_SUFFIXES, find_longest_previous_matches
from wellhouse.llm.prefix_doubling import (
    SUFFIX_KEY,
    common_prefixes,
    rank_suffixes,
    suffix_array,
)
from wellhouse.llm.ranges import join_removed_ranges, remaining_items, removed_count
from wellhouse.llm.steps import checkpoint
from wellhouse.operators.joins import lookup_join

MIN_RUN_LINES = 1
MIN_RUN_CHARS = 50


def remove_repeated_line_runs(
    docs: DataFrame, min_lines: int = MIN_RUN_LINES, min_chars: int = MIN_RUN_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, the ``removed`` ranges and remaining ``text`` per input row.

    All lines in the runs from ``find_repeated_line_runs`` are removed. Null or empty text has no lines and
    is returned as empty. Rows with the same id and text count as one document and get the same result.
    """
    with_ranges = join_removed_ranges(
        docs, find_repeated_line_runs(docs, min_lines, min_chars)
    )
    return with_ranges.withColumn("lines", _split_lines()).select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        removed_count().alias("n_removed"),
        "removed",
        array_join(remaining_items(col("lines")), "\n").alias("text"),
    )


def find_repeated_line_runs(
    docs: DataFrame,
    min_lines: int = MIN_RUN_LINES,
    min_chars: int = MIN_RUN_CHARS,
    block_suffixes: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Return the maximal runs (``DOC_KEY``, ``start``, ``end``) that meet both minimums and also occur earlier.

    Lines are split on line feeds and trimmed of whitespace before being compared and measured. An earlier
    occurrence has a smaller document id or starts earlier in the same text, where the two runs may overlap.
    """
    symbols = checkpoint(
        _find_candidate_runs(docs, min_lines, min_chars), "repeated-lines"
    )
    suffixes = rank_suffixes(symbols)
    array = suffix_array(suffixes)
    matches = array.join(
        find_longest_previous_matches(
            array, common_prefixes(array, suffixes), block_suffixes
        ),
        "index",
    )

    # Every occurrence of a suffix after the first is a full-length match.
    is_first = corpus_sort_key("text_hash", "position") == col("first")
    match_length = when(is_first, col("match")).otherwise(col("left"))
    spans = suffixes.join(matches, "ranks").select(
        *SUFFIX_KEY, (col("position") + match_length).alias("end")
    )
    prev_end = lag("end", 1, -1).over(Window.partitionBy(*DOC_KEY).orderBy("position"))
    runs = spans.withColumn("is_maximal", col("end") > prev_end)
    runs = runs.filter(
        col("is_maximal") & (col("end") - col("position") >= max(min_lines, 1))
    )

    start_offsets = symbols.select(
        *SUFFIX_KEY, (col("chars_through") - col("chars")).alias("chars_before")
    )
    end_offsets = symbols.select(
        *DOC_KEY, (col("position") + 1).alias("end"), "chars_through"
    )
    with_offsets = lookup_join(
        lookup_join(runs, start_offsets, SUFFIX_KEY), end_offsets, [*DOC_KEY, "end"]
    )
    qualifying_runs = with_offsets.filter(
        col("chars_through") - col("chars_before") >= min_chars
    )
    return qualifying_runs.select(*DOC_KEY, col("position").alias("start"), "end")


def _split_lines() -> Column:
    return when(col("text") == "", F.array()).otherwise(split("text", "\n"))


def _find_candidate_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the repeated lines in segments long enough to contain a run, as symbols for ``rank_suffixes``."""
    trimmed = btrim("line", lit(" \t\v\f\r"))
    lines = (
        select_key_and_text(docs)
        .select(*DOC_KEY, posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", trimmed)
    )
    lines = lines.select(*SUFFIX_KEY, length("line"), *wide_hash("line"))
    lines = checkpoint(lines.toDF(*SUFFIX_KEY, "chars", *WIDE_HASH_COLUMNS), "lines")
    repeated = (
        lines.groupBy(*WIDE_HASH_COLUMNS)
        .count()
        .filter(col("count") > 1)
        .orderBy(*WIDE_HASH_COLUMNS)
    )
    line_ids = checkpoint(
        repeated.select(
            *WIDE_HASH_COLUMNS, monotonically_increasing_id().alias("rank")
        ),
        "line-ids",
    )

    doc_window = Window.partitionBy(*DOC_KEY).orderBy("position")
    segment_window = Window.partitionBy(*DOC_KEY, "stretch")
    return (
        lines.join(line_ids, WIDE_HASH_COLUMNS)
        .select(*SUFFIX_KEY, "chars", "rank")
        .distinct()
        .withColumn("stretch", col("position") - row_number().over(doc_window))
        .withColumn("chars_through", F.sum("chars").over(doc_window))
        .withColumns(
            {
                "left": F.max("position").over(segment_window) - col("position") + 1,
                "size": count("*").over(segment_window),
                "stretch_chars": F.sum("chars").over(segment_window),
            }
        )
        .filter((col("size") >= min_lines) & (col("stretch_chars") >= min_chars))
        .drop("stretch", "stretch_chars")
    )
