"""Configuration options for data loads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class LoadOptions:
    """Load settings. The defaults give the classic load; each option fixes or relaxes one of its behaviours."""

    # Create SCD type 2 versions only for actual changes. On every run, the classic merge creates new versions
    # for each operator with multiple licensees and each well with conflicting rows.
    strict_history: bool = False
    # Quarantine rows whose validation result is undetermined, as ``OTHER``, instead of leaving them in bronze only.
    quarantine_unrouted: bool = False
    # Deduplicate wells during staging, keeping the last row of each.
    dedupe_wells: bool = False
    # Fail the staging load if a string exceeds its declared column width.
    enforce_widths: bool = False
    # Ignore ASCII case and trailing spaces in merges and the market view, like a case-insensitive database
    # collation. Stored values keep their original spelling.
    ignore_case: bool = False
    # Date to substitute for an empty date field; some databases parse it as 1900-01-01.
    blank_date: date | None = None
    # Number of most recent records to stage per price series; None stages all of them.
    newest_prices: int | None = 5000
    # Fail if a staged price has no valid date or value, after quarantining it.
    fail_on_invalid_prices: bool = False
    # Archive expired versions along with the current ones.
    archive_history: bool = False


CLASSIC = LoadOptions()
STRICT = LoadOptions(strict_history=True)
CASE_INSENSITIVE = LoadOptions(ignore_case=True)
