"""Metadata that identifies a batch load."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all other lakehouse timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Batch:
    """Run date and load timestamp, captured once so they stay consistent if a run crosses midnight."""

    run_date: date
    loaded_at: datetime = field(default_factory=utc_now)
