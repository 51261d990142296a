"""Detect and redact secrets, linking the components of a credential by proximity.

Strong candidates are secrets regardless of context. Weak candidates, such as a user name, a host or a
short password, are sensitive only in combination. A weak candidate is reported only if an interval join
finds the other required components nearby in the same scope (a paragraph or a section of a configuration
file). Scopes never span documents, so no shuffle is needed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, length, when

from wellhouse.llm.corpus import row_as_struct
from wellhouse.llm.tasks import Columns, map_texts

IDENTIFIER, SECRET, ENDPOINT = ROLES = ("identifier", "secret", "endpoint")
# Kinds that are reported regardless of context. A linked weak candidate uses its role as its kind.
STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, *ROLES)
# Maximum number of characters between two components of the same credential.
MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


class Detector(NamedTuple):
    """A pattern that captures a candidate as ``value``, reported if all roles of any set in ``needs`` are nearby."""

    kind: str
    role: str
    pattern: re.Pattern
    needs: Sequence[set[str]] = (set(),)
    min_length: int = 1


class Candidate(NamedTuple):
    """The span of a detected value, with the start of its full regex match and its scope index."""

    start: int
    end: int
    match_start: int
    scope: int
    detector: Detector


def _compile_ascii(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII)


def _assignment_pattern(names: str) -> re.Pattern:
    """Build a pattern for values assigned to one of ``names``, including prefixed forms such as ``DB_USER``."""
    return _compile_ascii(
        rf"""(?i)(?<![a-z])(?:{names})["']? *[:=] *["']?(?P<value>[^\s"',;&<>()\[\]{{}}]+)"""
    )


_URL = r"(?<=[A-Za-z0-9])://"
_HOST = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_LOGIN_REQUIRED_ROLES = ({IDENTIFIER}, {ENDPOINT})
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _compile_ascii(
            r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)"""
        ),
        min_length=6,
    ),
    Detector("access", IDENTIFIER, _compile_ascii(r"(?P<value>AKIA[A-Z0-9]{16,})")),
    Detector("hex", SECRET, _compile_ascii(r"(?P<value>[0-9a-f]{24,})")),
    Detector(
        IDENTIFIER,
        IDENTIFIER,
        _assignment_pattern(
            "user(?:[ _]?(?:name|id))?|uid|login|account(?:_?(?:name|s?id))?|(?:client|app|tenant|key)[_-]?id"
        ),
        [{SECRET}],
    ),
    Detector(
        IDENTIFIER,
        IDENTIFIER,
        _compile_ascii(rf"{_URL}(?P<value>[^\s/:@\[]+):[^\s/@]+@"),
        [{SECRET}],
    ),
    Detector(
        SECRET,
        SECRET,
        _assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|account|secret|private)[_-]?key"
        ),
        _LOGIN_REQUIRED_ROLES,
    ),
    Detector(
        SECRET,
        SECRET,
        _compile_ascii(rf"{_URL}[^\s/:@]*:(?P<value>[^\s/@\[]+)@"),
        _LOGIN_REQUIRED_ROLES,
    ),
    # Forty mixed-case base64 characters, the format of a cloud secret key.
    Detector(
        SECRET,
        SECRET,
        _compile_ascii(
            r"(?<![\w/+])(?=[\w/+]{0,39}[a-z])(?=[\w/+]{0,39}[A-Z])(?P<value>[A-Za-z0-9/+]{40})(?![\w/+])"
        ),
        [{IDENTIFIER}],
    ),
    Detector(
        ENDPOINT,
        ENDPOINT,
        _assignment_pattern("host(?:name)?|server|endpoint(?:_url)?|data source"),
        [{SECRET}],
    ),
    Detector(
        ENDPOINT,
        ENDPOINT,
        _compile_ascii(rf"{_URL}[^\s/@]+@(?P<value>[\w.-]*\w(?::\d+)?)"),
        [{SECRET}],
    ),
    # Plain addresses are common in prose, so they require both a secret and an identifier nearby.
    Detector(
        ENDPOINT,
        ENDPOINT,
        _compile_ascii(rf"{_URL}(?P<value>{_HOST}(?::\d+)?)"),
        [{SECRET, IDENTIFIER}],
    ),
    Detector(
        ENDPOINT,
        ENDPOINT,
        _compile_ascii(rf"(?<![\w./@-])(?P<value>{_HOST}:\d{{2,5}})\b"),
        [{SECRET, IDENTIFIER}],
    ),
)
# Every finding requires an access key or a secret, and both match this pattern. Arrow evaluates it in linear time.
_PREFILTER_PATTERN = (
    r"""(?i:pass|word|wd|phrase|secret|token|key)["']? *[:=]"""
    r"|AKIA|[0-9a-f]{24}|[A-Za-z0-9/+]{40}|://[^ \n/@]*@"
)
# A blank line, or a section header such as ``[staging]``.
_SCOPE_BREAK = _compile_ascii(r"\n[ \t\r]*(?=\n)|\n\[[^\[\]\n]+\][ \t\r]*(?=\n)")
_KIND_ORDER = {kind: index for index, kind in enumerate(KINDS)}


def find_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``findings`` to each row: an array of ``kind``, ``start``, ``end``, ``credential`` and ``match_start``.

    Offsets are in code points, and ends are exclusive. Findings are sorted by start, then by kind.
    Findings within ``reach`` characters of each other in a scope share a ``credential`` id. Strong findings
    may overlap; a weak finding nested in another finding is dropped. Null or empty text has no findings.

    ``start`` is the offset of the value, which is the part that gets redacted. ``match_start`` includes
    the prefix that introduces the value, such as the name in ``token = ...``.
    """
    schema = "findings array<struct<kind: string, start: long, end: long, credential: int, match_start: long>>"
    return map_texts(docs, partial(_scan_block, reach=reach), schema, carry)


def redact_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each contiguous span of findings in ``text`` with ``placeholder``, keeping all rows and columns.

    ``n_chars`` is recomputed if present. Rows without findings, including those with null text, are unchanged.
    """
    rows = docs.select(row_as_struct(docs).alias("document"), "text")
    redact = partial(_redact_block, reach=reach, placeholder=placeholder)
    rows = map_texts(rows, redact, "redacted string", ["document"])
    redacted_doc = col("document").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    document = when(isnull("redacted"), col("document")).otherwise(redacted_doc)
    return rows.select(document.alias("document")).select("document.*")


def _scan_block(texts: pa.Array, reach: int) -> Columns:
    findings = [[] for _ in range(len(texts))]
    for row, _, spans in _iter_findings(texts, reach):
        credential_id, scope, max_end = -1, None, 0
        for span in spans:
            credential_id += span.scope != scope or span.start > max_end + reach
            scope = span.scope
            max_end = max(max_end, span.end)
            findings[row].append(
                (
                    span.detector.kind,
                    span.start,
                    span.end,
                    credential_id,
                    span.match_start,
                )
            )
    return {"findings": findings}


def _redact_block(texts: pa.Array, reach: int, placeholder: str) -> Columns:
    redacted = [None] * len(texts)
    for row, text, spans in _iter_findings(texts, reach):
        clean_segments = [text[: spans[0].start]]
        max_end = spans[0].end
        for span in spans:
            if span.start > max_end:
                clean_segments.append(text[max_end : span.start])
            max_end = max(max_end, span.end)
        redacted[row] = placeholder.join([*clean_segments, text[max_end:]])
    return {"redacted": redacted}


def _iter_findings(
    texts: pa.Array, reach: int
) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield the row index, text and sorted findings for each text with at least one finding."""
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        text = texts[row].as_py()
        if findings := _drop_nested(
            _filter_by_required_roles(_find_candidates(text), reach)
        ):
            yield row, text, findings


def _find_candidates(text: str) -> list[Candidate]:
    scope_breaks = [match.end() for match in _SCOPE_BREAK.finditer(text)]
    return [
        Candidate(
            *match.span("value"),
            match.start(),
            bisect_right(scope_breaks, match.start("value")),
            detector,
        )
        for detector in DETECTORS
        for match in detector.pattern.finditer(text)
        if len(match["value"]) >= detector.min_length
    ]


def _filter_by_required_roles(
    spans: Sequence[Candidate], reach: int
) -> list[Candidate]:
    """Keep candidates whose required roles are nearby, using an interval semi-join against sorted offsets."""
    starts = {
        role: sorted(
            (span.scope, span.start) for span in spans if span.detector.role == role
        )
        for role in ROLES
    }
    ends = {
        role: sorted(
            (span.scope, span.end) for span in spans if span.detector.role == role
        )
        for role in ROLES
    }

    def any_in_range(
        points: list[tuple[int, int]], scope: int, low: int, high: int
    ) -> bool:
        return bisect_left(points, (scope, low)) < bisect_right(points, (scope, high))

    def is_near(span: Candidate, role: str) -> bool:
        found_before = any_in_range(
            ends[role], span.scope, span.start - reach, span.start
        )
        return found_before or any_in_range(
            starts[role], span.scope, span.end, span.end + reach
        )

    return [
        span
        for span in spans
        if any(
            all(is_near(span, role) for role in roles) for roles in span.detector.needs
        )
    ]


def _drop_nested(spans: Sequence[Candidate]) -> list[Candidate]:
    findings, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, _KIND_ORDER[span.detector.kind])
    ):
        if span.end > max_end or span.detector.kind in STRONG_KINDS:
            findings.append(span)
        max_end = max(max_end, span.end)
    return sorted(
        findings, key=lambda span: (span.start, _KIND_ORDER[span.detector.kind])
    )
