"""Transform bronze data into silver wells, quarantined wells and typed gold prices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Observation
from pyspark.sql.functions import array, col, count_if, lit

from wellhouse.cleansing.prices import lake_prices
from wellhouse.cleansing.wells import clean_wells, rejected_wells
from wellhouse.concurrency import run_concurrently
from wellhouse.operators.constraints import ConstraintViolation
from wellhouse.operators.totals import union_all
from wellhouse.operators.validation import UNDETERMINED_REASON
from wellhouse.options import CLASSIC, LoadOptions
from wellhouse.storage.folders import repartition_for_write
from wellhouse.storage.lake import Lake


class RowCountMismatch(ConstraintViolation):
    """Raised when a run's silver, quarantine and unrouted row counts do not add up to its bronze row count."""


@dataclass(frozen=True)
class LayerCounts:
    """Well row counts per layer for one run. Unrouted rows stay in bronze only, as their validity is undetermined."""

    bronze_rows: int
    silver_rows: int
    quarantine_rows: int
    unrouted_rows: int

    @property
    def missing_rows(self) -> int:
        """The number of bronze rows unaccounted for; negative if the other layers have extra rows."""
        return (
            self.bronze_rows
            - self.silver_rows
            - self.quarantine_rows
            - self.unrouted_rows
        )


def split_wells(
    lake: Lake,
    dates: Sequence[date],
    loaded_at: datetime,
    options: LoadOptions = CLASSIC,
) -> dict[date, int]:
    """Write valid bronze rows to silver and rejected rows to quarantine. Return the unrouted row count per date.

    Each write scans only the columns it needs, which is cheaper than caching bronze.
    """
    bronze_df = lake.bronze_wells.read(dates)
    observation = Observation()
    is_unrouted = (col("reject_reason") == UNDETERMINED_REASON) & lit(
        not options.quarantine_unrouted
    )
    counts = array(
        *(count_if(is_unrouted & (col("run_date") == day)) for day in dates)
    ).alias("rows")
    rejected_df = repartition_for_write(
        rejected_wells(bronze_df, loaded_at, with_unrouted=True)
    ).observe(observation, counts)
    run_concurrently(
        lake.spark,
        lambda: lake.silver_wells.replace(
            clean_wells(bronze_df, loaded_at, options.blank_date), dates
        ),
        lambda: lake.well_rejects.replace(rejected_df.filter(~is_unrouted), dates),
    )
    return dict(zip(dates, observation.get["rows"])) if dates else {}


def count_layers(lake: Lake, unrouted: Mapping[date, int]) -> dict[date, LayerCounts]:
    """Count the rows in each layer for the dates in ``unrouted``. Only Parquet footers are read."""
    layers = (lake.bronze_wells, lake.silver_wells, lake.well_rejects)
    layers_df = union_all(
        layer.read(list(unrouted)).select("run_date", lit(layer.path).alias("layer"))
        for layer in layers
    )
    counts = {
        (day, path): count
        for day, path, count in layers_df.groupBy("run_date", "layer").count().collect()
    }
    return {
        day: LayerCounts(
            *(counts.get((day, layer.path), 0) for layer in layers), unrouted[day]
        )
        for day in unrouted
    }


def reconcile_row_counts(counts: Mapping[date, LayerCounts]) -> None:
    """Raise ``RowCountMismatch`` if the layer row counts do not reconcile for any date."""
    rule = "bronze = silver + quarantine + unrouted"
    if diffs := {
        f"{rule} on {day}": abs(layers.missing_rows)
        for day, layers in counts.items()
        if layers.missing_rows
    }:
        raise RowCountMismatch("bronze/well", diffs)


def type_prices(lake: Lake, dates: Sequence[date], loaded_at: datetime) -> None:
    """Cast the bronze price records for the given dates and write them to the lake's gold price partitions."""
    lake.gold_prices.replace(
        lake_prices(lake.bronze_prices.read(dates), loaded_at), dates
    )
