"""Ordered row-level validation rules with three outcomes: passed, failed or undetermined."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Reject reason for a row where no rule fails but at least one evaluates to null.
UNDETERMINED_REASON = "OTHER"


@dataclass(frozen=True)
class Rule:
    """A validation rule. ``passes`` is true for a valid row, false for an invalid one and null if undetermined."""

    reason: str
    passes: Column


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true only when every rule evaluates to true."""
    return reduce(operator.and_, (rule.passes for rule in rules))


def reject_reason(rules: Sequence[Rule]) -> Column:
    """Return null for a valid row, otherwise the first failed rule's reason, defaulting to ``UNDETERMINED_REASON``."""
    reason = when(passes_all(rules), lit(None))
    for rule in rules:
        reason = reason.when(~rule.passes, rule.reason)
    return reason.otherwise(UNDETERMINED_REASON)
