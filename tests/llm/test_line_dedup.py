"""Tests for prefix doubling, LCP intervals and deduplication of line runs."""

from __future__ import annotations

import random
from os.path import commonprefix

from tests.llm import brute_force
from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from tests.llm.samples import documents
from tests.support import create_df, collect_sorted_rows
from wellhouse.llm.line_dedup import remove_repeated_line_runs, find_repeated_line_runs
from wellhouse.llm.prefix_doubling import common_prefixes, rank_suffixes, suffix_array


def test_removes_only_later_occurrences_of_line_runs(corpus):
    runs_by_row = brute_force.find_duplicate_line_runs(corpus.rows, 1, 50)
    expected = []
    for doc_id, text in corpus.rows:
        positions = {
            pos
            for start, end in runs_by_row[doc_id, text or ""]
            for pos in range(start, end)
        }
        *stats, remaining_lines = brute_force.remove_positions(
            brute_force.lines(text), positions
        )
        expected.append((doc_id, *stats, "\n".join(remaining_lines)))
    assert_rows_equal_unordered(
        collect_rows(remove_repeated_line_runs(corpus.docs)), expected
    )


def test_suffix_array_and_lcp_match_naive_suffix_sort(spark):
    rng = random.Random(3)
    base_sequence = rng.choices([0, 1], k=20)
    slices = [base_sequence[rng.randrange(6) : rng.randrange(7, 21)] for _ in range(25)]
    sequences = [prefix + rng.choices([0, 1, 2], k=2) for prefix in slices]
    rows = [
        (doc_id, 0, pos, symbol, len(sequence) - pos, len(sequence))
        for doc_id, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    schema = "doc_id long, text_hash long, position int, rank long, left int, size int"
    suffixes = rank_suffixes(create_df(spark, schema, rows))
    suffix_array_df = suffix_array(suffixes)

    expected = sorted(
        {
            tuple(sequence[pos:])
            for sequence in sequences
            for pos in range(len(sequence))
        }
    )
    suffix_positions = collect_sorted_rows(
        suffix_array_df, "index", "first.doc_id", "first.position"
    )
    assert [
        tuple(sequences[doc_id][pos:]) for _, doc_id, pos in suffix_positions
    ] == expected
    expected_lcps = [
        (index, len(commonprefix(pair)))
        for index, pair in enumerate(zip(expected, expected[1:]), start=1)
    ]
    assert collect_sorted_rows(common_prefixes(suffix_array_df, suffixes)) == [
        (index, lcp) for index, lcp in expected_lcps if lcp
    ]


def test_finds_maximal_runs_across_block_boundaries(spark):
    rng = random.Random(33)
    texts = [
        "\n".join(rng.choices(["a", "bb", " bb\r", "", "cccc"], k=rng.randrange(15)))
        for _ in range(150)
    ]
    rows = list(enumerate([*texts, "a\n" * 15]))
    runs_df = find_repeated_line_runs(
        documents(spark, rows), min_lines=2, min_chars=4, block_suffixes=8
    )
    expected = [
        (row[0], *run)
        for row, doc_runs in brute_force.find_duplicate_line_runs(rows, 2, 4).items()
        for run in doc_runs
    ]
    assert collect_sorted_rows(runs_df, "doc_id", "start", "end") == expected


def test_short_line_is_removed_only_within_longer_duplicate_run(spark):
    boilerplate = "This line is long enough to count as boilerplate on its own."
    texts = [f"{boilerplate}\n}}\nfirst", f"second\n{boilerplate}\n}}", "third\n}"]
    deduplicated_df = remove_repeated_line_runs(
        documents(spark, list(enumerate(texts)))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "second"),
        (2, texts[2]),
    ]
