"""Brute-force reference implementations of the operators for in-memory (id, text) rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def ngrams(items, n):
    return list(zip(*(items[offset:] for offset in range(n))))


def distinct_in_corpus_order(rows):
    """Return distinct rows sorted by id (nulls last), then by signed text hash."""

    def sort_key(row):
        return (
            row[0] is None,
            row[0],
            int.from_bytes(xxhash.xxh64_digest(row[1], 42), signed=True),
        )

    return sorted({(doc_id, text or "") for doc_id, text in rows}, key=sort_key)


def positions_to_ranges(positions):
    """Merge consecutive positions into half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def remove_positions(units, positions):
    """Remove units by position and return (original count, removed count, removed ranges, remaining units)."""
    remaining = [unit for pos, unit in enumerate(units) if pos not in positions]
    return len(units), len(positions), positions_to_ranges(positions), remaining


def repetition_counts(text):
    doc_words = words(text)
    nonblank_lines = [line for line in (text or "").split("\n") if words(line)]
    windows = ngrams(doc_words, 5)
    counts = Counter(windows)
    repeated_positions = {
        pos + offset
        for pos, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        symbol_count,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated_positions),
    )


def duplicate_ngram_char_fraction(text, n):
    doc_words = words(text)
    seen = set()
    duplicate_positions = set()
    for pos, ngram in enumerate(ngrams(doc_words, n)):
        duplicate_positions.update(range(pos, pos + n) if ngram in seen else ())
        seen.add(ngram)
    return sum(len(doc_words[pos]) for pos in duplicate_positions) / max(
        1, sum(map(len, doc_words))
    )


def simhash(text, shingle_words=3):
    """Return the SimHash fingerprint as a signed 64-bit integer."""
    doc_words = words(text, lower=True)
    shingles = ngrams(doc_words, min(shingle_words, len(doc_words)))
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    fingerprint = sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )
    return to_signed_int64(fingerprint)


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def components(nodes, edges):
    """Map each node to its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return component_by_node


def hamming_components(fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def find_duplicate_byte_positions(rows, window_size):
    """Return each row's byte positions covered by a window that occurs more than once in the corpus."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [
            hash(text[pos : pos + window_size])
            for pos in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    starts = [
        {pos for pos, window in enumerate(doc_windows) if counts[window] > 1}
        for doc_windows in windows
    ]
    return [
        {
            pos
            for run in positions_to_ranges(doc_starts)
            for pos in range(run["start"], run["end"] + window_size - 1)
        }
        for doc_starts in starts
    ]


def sentences(text):
    boundary_pattern = r"""[.!?]["'”’»)\]]{0,3}\s+|[\n。！？]\s*|\Z"""
    return re.findall(
        rf"(?=.)\s*+.*?(?:{boundary_pattern})", text or "", re.DOTALL | re.ASCII
    )


def find_duplicate_sentence_positions(rows, span_size, min_chars, short_span_min_chars):
    """Map each distinct row to the positions of its sentences that belong to previously seen spans."""
    seen, positions_by_row = set(), {}
    for row in distinct_in_corpus_order(rows):
        doc_sentences, positions_by_row[row] = [
            " ".join(words(sentence)) for sentence in sentences(row[1])
        ], set()
        for start in range(len(doc_sentences)):
            for end in range(start + 1, min(start + span_size, len(doc_sentences)) + 1):
                span_text = " ".join(doc_sentences[start:end])
                if len(span_text) >= (
                    min_chars if end - start == span_size else short_span_min_chars
                ):
                    positions_by_row[row].update(
                        range(start, end) if span_text in seen else ()
                    )
                    seen.add(span_text)
    return positions_by_row


def lines(text):
    return text.split("\n") if text else []


def find_duplicate_line_runs(rows, min_lines, min_chars):
    """Map each distinct row to its maximal (start, end) line runs that meet both minimums and match an earlier-starting run."""
    occurrences_by_line, runs_by_row = {}, {}
    for row in distinct_in_corpus_order(rows):
        doc_lines, runs_by_row[row], max_end = (
            [line.strip(" \t\v\f\r") for line in lines(row[1])],
            [],
            0,
        )
        for pos, line in enumerate(doc_lines):
            occurrences = occurrences_by_line.setdefault(line, [])
            end = pos + max(
                (
                    _common_prefix_length(doc_lines, pos, other_lines, start)
                    for other_lines, start in occurrences
                ),
                default=0,
            )
            if (
                end > max_end
                and end - pos >= min_lines
                and sum(map(len, doc_lines[pos:end])) >= min_chars
            ):
                runs_by_row[row].append((pos, end))
            max_end = max(max_end, end)
            occurrences.append((doc_lines, pos))
    return runs_by_row


def tokens(text):
    return [*words(text, lower=True), ""]


def unigram_scores(training_rows, rows):
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    total = sum(counts.values())
    return [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens(text)
            ),
        )
        for doc_id, text in rows
    ]


def interpolated_scores(training_texts, texts, order, max_weight, prior):
    """Compute Jelinek-Mercer scores from exact counts quantised to the midpoints of power-of-two buckets."""
    exact_counts = Counter(
        (token,) for text in training_texts for token in tokens(text)
    )
    for n in range(2, order + 1):
        exact_counts.update(
            ngram for text in training_texts for ngram in ngrams(["", *tokens(text)], n)
        )
    counts = Counter(
        {
            ngram: (3 * 2 ** (count.bit_length() - 1) - 1) / 2
            for ngram, count in exact_counts.items()
        }
    )
    unigram_total = 1 + sum(
        count + 1 for ngram, count in counts.items() if len(ngram) == 1
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_total
        context_count = counts[ngram[:-1]]
        weight = max_weight * context_count / (context_count + prior)
        return weight * counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    def score(padded_tokens):
        ends = range(2, len(padded_tokens) + 1)
        return math.fsum(
            math.log10(probability(tuple(padded_tokens[max(0, end - order) : end])))
            for end in ends
        )

    return [score(["", *tokens(text)]) for text in texts]


def strong_secrets(text):
    """Return (kind, start, end) for the three strong secret kinds, applying minimum lengths after matching."""
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def pack_sequentially(lengths, capacity):
    """Pair the large pieces, pack the rest best-fit decreasing, and return the piece lengths per sequence."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidates := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bins[-1].append(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if not (
            open_bins := [
                bin_lengths
                for bin_lengths in bins
                if sum(bin_lengths) + length <= capacity
            ]
        ):
            bins.append([])
        max(open_bins or bins[-1:], key=sum).append(length)
    return bins


def _common_prefix_length(left, left_start, right, right_start):
    max_length = min(len(left) - left_start, len(right) - right_start)
    return next(
        (
            offset
            for offset in range(max_length)
            if left[left_start + offset] != right[right_start + offset]
        ),
        max_length,
    )
