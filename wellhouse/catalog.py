"""Discover query entry points across packages and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("plans", "quality", "marts", "streaming", "models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module by name. All take ``(spark, data_dir)``."""
    modules = [
        import_module(f"wellhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
