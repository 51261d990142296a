"""Apply a licensee code change to the operator dimension before the registry reports it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from wellhouse import schemas, star
from wellhouse.batch import Batch
from wellhouse.concurrency import run_concurrently
from wellhouse.functions.text import has_text
from wellhouse.operators.merge import update_where
from wellhouse.options import CLASSIC, LoadOptions
from wellhouse.plans.gold import merge_run
from wellhouse.scratch import materialize
from wellhouse.storage.folders import FullRefreshTable
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Link:
    """An operator and one of its licensees."""

    operator_code: str
    licensee_code: str

    def matches(self) -> Column:
        """Return a predicate that matches rows with this operator and licensee."""
        return (col("operator_code") == self.operator_code) & (
            col("licensee_code") == self.licensee_code
        )


def find_most_frequent_link(wells_df: DataFrame) -> Link | None:
    """Return the link with the most rows, breaking ties by lowest codes, or None if no row has both codes."""
    code_columns = schemas.OPERATOR_ATTRIBUTES.names
    counts_df = (
        wells_df.filter(has_text("operator_code") & has_text("licensee_code"))
        .groupBy(*code_columns)
        .count()
    )
    top_link = counts_df.orderBy(desc("count"), *code_columns).first()
    return Link(top_link.operator_code, top_link.licensee_code) if top_link else None


def rename_licensee(
    lake: Lake, link: Link, new_code: str, batch: Batch, options: LoadOptions = CLASSIC
) -> Warehouse:
    """Update the licensee code on the link's staged rows and rerun the operator dimension merge.

    The link's existing versions are saved to ``prior_versions_folder``.
    """
    warehouse = lake.warehouse()
    prior_versions = prior_versions_folder(lake, warehouse.release + 1)
    renamed_df = update_where(
        lake.staging_wells.read(), link.matches(), licensee_code=lit(new_code)
    )
    run_concurrently(
        lake.spark,
        lambda: prior_versions.replace(
            warehouse.read(star.DIM_OPERATOR).filter(link.matches())
        ),
        # A path cannot be overwritten while it is being read, so materialize the updated rows first.
        lambda: lake.staging_wells.replace(materialize(renamed_df, "renamed-staging")),
    )
    return merge_run(
        warehouse, {star.DIM_OPERATOR: lake.staging_wells.read()}, batch, options
    )


def prior_versions_folder(lake: Lake, release: int) -> FullRefreshTable:
    """Return the table that stores a link's versions from before the rename published as ``release``."""
    return FullRefreshTable(
        lake.spark, lake.path(f"takeovers/release={release}"), schemas.DIM_OPERATOR
    )
