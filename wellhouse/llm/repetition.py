"""Repetition quality filters based on the fraction of a document's characters in duplicate word n-grams and lines.

Each document is evaluated independently, so there is no shuffle. Default thresholds come from Rae et al.,
"Scaling Language Models" (2021), table A1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wellhouse.llm import arrays
from wellhouse.llm.corpus import row_as_struct
from wellhouse.llm.tasks import Columns, map_texts

SYMBOLS = b"#*$%&|<>"
# The n-gram length used to compute ``n_repeat_words``.
WINDOW_WORDS = 5
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy. A value equal to a threshold passes."""

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_dup_line_share: float = 0.30
    max_dup_line_char_share: float = 0.20
    # Maximum fraction of word characters in previously seen n-grams, keyed by n-gram length.
    max_dup_ngram_char_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def share_limits(self) -> dict[str, float]:
        """Return the threshold for each ratio, keyed by column name."""
        return {
            "dup_line_share": self.max_dup_line_share,
            "dup_line_char_share": self.max_dup_line_char_share,
            **{
                _ngram_column(length): threshold
                for length, threshold in self.max_dup_ngram_char_shares.items()
            },
        }


def measure_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return counts, duplicate text ratios and the pass/fail result for each input row.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, word characters, and characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in 5-grams that occur more than once, including the first occurrence.
    - ``base_failed``: whether there are too few words or too many repeated words.
    - The ratio columns in ``rules.share_limits()``. These exclude first occurrences.
    - ``failed_rule``: the first failed rule, or null; ``kept``: whether all rules pass.

    Null or empty text gets all-zero metrics and fails ``min_words``. Document ids are not used, so null and
    duplicate ids pass through unchanged. Time and memory are linear in text length.
    """
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    ratio_fields = ", ".join(f"{name} double" for name in rules.share_limits())
    schema = f"{count_fields}, base_failed boolean, kept boolean, failed_rule string, {ratio_fields}"
    return map_texts(docs, partial(_evaluate_rules, rules=rules), schema, carry)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass ``measure_repetition``, with all columns unchanged."""
    df = docs.select(row_as_struct(docs).alias("document"), "text")
    return (
        measure_repetition(df, rules, carry=["document"])
        .filter(col("kept"))
        .select("document.*")
    )


def _evaluate_rules(texts: pa.Array, rules: RepetitionRules) -> Columns:
    metrics = {
        **_measure_words(texts, list(rules.max_dup_ngram_char_shares)),
        **_measure_lines(texts),
    }
    violations = {
        "min_words": metrics["n_words"] < rules.min_words,
        "repeat_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_word_percent * metrics["n_words"],
        **{
            name: metrics[name] > threshold
            for name, threshold in rules.share_limits().items()
        },
    }
    violation_matrix = np.array(list(violations.values()))
    passed = ~violation_matrix.any(axis=0)
    return {
        **metrics,
        "base_failed": violations["min_words"] | violations["repeat_words"],
        "kept": passed,
        "failed_rule": pa.array(list(violations)).take(
            pa.array(violation_matrix.argmax(axis=0), mask=passed)
        ),
    }


def _measure_words(texts: pa.Array, ngram_lengths: Sequence[int]) -> Columns:
    words = arrays.dictionary_encode_words(texts)
    vocab_bytes, vocab_offsets = arrays.to_bytes(words.vocabulary)
    symbol_counts = arrays.row_sums(np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets)
    char_offsets = arrays.sizes_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    )
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": arrays.row_sums(symbol_counts[words.ids], words.offsets),
    }

    def sum_coverage(
        starts: np.ndarray, length: int, cum_weights: np.ndarray
    ) -> np.ndarray:
        """Sum the word weights in these n-grams per text, clipping each at the next start to avoid double counting."""
        ends = np.minimum(starts + length, np.append(starts[1:], len(words.ids)))
        return arrays.row_sums(
            cum_weights[ends] - cum_weights[starts],
            np.searchsorted(starts, words.offsets),
        )

    for length, repeated_starts, duplicate_starts in _find_repeated_ngrams(
        words, {WINDOW_WORDS, *ngram_lengths}
    ):
        if length == WINDOW_WORDS:
            metrics["n_repeat_words"] = sum_coverage(
                repeated_starts, length, np.arange(len(char_offsets))
            )
        metrics[_ngram_column(length)] = _safe_ratio(
            sum_coverage(duplicate_starts, length, char_offsets), metrics["word_chars"]
        )
    return metrics


def _find_repeated_ngrams(
    words: arrays.EncodedWords, ngram_lengths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the starts of n-grams repeated within a text: all occurrences, and all but the first.

    A polynomial hash, seeded with the text's row index, is extended by one word per length. An n-gram can
    repeat only if its prefix does, so lengths after the shortest check few positions.
    """
    row_indices = arrays.offsets_to_row_indices(words.offsets)
    word_hashes = arrays.mix64(words.ids)
    starts = np.arange(len(word_hashes))
    text_ends = words.offsets[1:][row_indices]
    hashes = arrays.mix64(~row_indices)
    for length in range(1, max(ngram_lengths) + 1):
        hashes = hashes * _HASH_BASE + word_hashes.take(
            starts + length - 1, mode="clip"
        )
        if length in ngram_lengths:
            in_bounds = starts + length <= text_ends[starts]
            starts = starts[in_bounds]
            hashes = hashes[in_bounds]
            is_repeated, seen_before = arrays.flag_duplicates(hashes)
            yield length, starts[is_repeated], starts[seen_before]
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]


def _measure_lines(texts: pa.Array) -> Columns:
    line_lists = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(line_lists.flatten())).to_numpy() > 0
    )
    lines = line_lists.flatten().filter(has_word)
    offsets = arrays.sizes_to_offsets(has_word)[line_lists.offsets.to_numpy()]
    _, seen_before = arrays.flag_duplicates(
        arrays.offsets_to_row_indices(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    line_lengths = pc.utf8_length(lines).to_numpy()
    dup_line_counts = arrays.row_sums(seen_before, offsets)
    return {
        "n_dup_lines": dup_line_counts,
        "dup_line_share": _safe_ratio(dup_line_counts, np.diff(offsets)),
        "dup_line_char_share": _safe_ratio(
            arrays.row_sums(line_lengths * seen_before, offsets),
            arrays.row_sums(line_lengths, offsets),
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _ngram_column(length: int) -> str:
    return f"dup_{length}gram_char_share"
