"""Load the reference SQL for the Spark jobs.

Each package's ``sql`` directory contains DuckDB reference implementations of its queries, which are not
tuned for scale. The tests compare the Spark results against them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+/\w+) \}\}")


def load_sql(name: str) -> str:
    """Load the query ``<package>/<name>``, recursively expanding each ``{{ package/name }}`` into a subquery."""
    package, query_name = name.split("/")
    template = (files("wellhouse") / package / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", template)
