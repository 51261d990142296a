"""Persistent record of started runs and their completed stages."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime
from itertools import count
from typing import Any

from wellhouse.batch import Batch, utc_now
from wellhouse.storage import files
from wellhouse.storage.lake import Lake

_OPENED = "opened"
_CLOSED = "closed"


def attempt_marker_key(run_date: date) -> str:
    """Return the key of the release marker that identifies the ledger of a reloaded run date."""
    return f"attempt.{run_date}"


class RunLedger:
    """Append-only run log with one small JSON file per completed stage under ``runs/<run date>``.

    Reloading a date creates a new ledger in a subfolder named after its ``attempt``. The attempt defaults
    to the one referenced by the latest release, so tables and ledgers switch atomically.
    """

    def __init__(self, lake: Lake, run_date: date, attempt: str | None = None) -> None:
        self.run_date = run_date
        self._spark = lake.spark
        attempt = attempt or lake.warehouse().marks.get(attempt_marker_key(run_date))
        self._folder = lake.path(
            f"runs/{run_date}/{attempt}" if attempt else f"runs/{run_date}"
        )

    @classmethod
    def newest_first(cls, lake: Lake) -> Iterator[RunLedger]:
        """Iterate over the ledgers of all runs with recorded entries, newest first."""
        folder_names = reversed(files.list_directory(lake.spark, lake.path("runs")))
        return (cls(lake, date.fromisoformat(name)) for name in folder_names)

    @classmethod
    def latest(cls, lake: Lake) -> RunLedger | None:
        """Return the ledger of the latest opened run, or None if there is none."""
        return next(
            (ledger for ledger in cls.newest_first(lake) if ledger.has(_OPENED)), None
        )

    def open(self) -> Batch:
        """Start or resume the run as the owner of the staging tables. Resuming keeps the original load time."""
        if not self.has(_OPENED):
            self.record(_OPENED, utc_now().isoformat())
        return Batch(self.run_date, datetime.fromisoformat(self.result(_OPENED)))

    def close(self, outcome: str) -> None:
        """Close the run with the given outcome, unless it is already closed."""
        if not self.is_closed:
            self.record(_CLOSED, outcome)

    @property
    def is_closed(self) -> bool:
        """Whether the run has completed or been abandoned."""
        return self.has(_CLOSED)

    @property
    def outcome(self) -> str | None:
        """The run's final status, or None if it is not closed."""
        return self.result(_CLOSED)

    def has(self, entry: str) -> bool:
        """Return whether the entry has been recorded."""
        return files.exists(self._spark, self._path(entry))

    def record(self, entry: str, result: Any = None) -> None:
        """Record a completed stage, with an optional result for downstream stages."""
        files.create_json(
            self._spark,
            self._path(entry),
            {"at": utc_now().isoformat(), "result": result},
        )

    def result(self, entry: str) -> Any:
        """Return the entry's recorded result, or None if the entry does not exist."""
        return (
            files.read_json(self._spark, self._path(entry))["result"]
            if self.has(entry)
            else None
        )

    def note(self, topic: str, value: Any) -> None:
        """Append a numbered entry under ``topic``, for values that each retry may recompute."""
        self.record(f"{topic}.{self._notes(topic) + 1}", value)

    def last_note(self, topic: str) -> Any:
        """Return the latest value recorded under ``topic``, or None if there is none."""
        return self.result(f"{topic}.{self._notes(topic)}")

    def _notes(self, topic: str) -> int:
        return next(index for index in count() if not self.has(f"{topic}.{index + 1}"))

    def _path(self, entry: str) -> str:
        return f"{self._folder}/{entry}.json"
