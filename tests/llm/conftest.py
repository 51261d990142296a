"""Corpus fixtures that every operator is tested against."""

from __future__ import annotations

from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    read_document_rows,
    with_conflicting_columns,
)
from wellhouse.llm.corpus import read_documents


class Corpus(NamedTuple):
    rows: list[tuple[int | None, str | None]]
    docs: DataFrame


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, spark):
    """Provide a realistic, edge-case (nulls, duplicates, long texts, conflicting column names) or empty corpus."""
    if request.param == "empty":
        return Corpus([], documents(spark, []))
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    return Corpus(read_document_rows(data_dir), read_documents(spark, data_dir))
