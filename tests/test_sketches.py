"""Tests that sketch estimates stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import collect_sorted_rows
from wellhouse.marts import queries
from wellhouse.marts.common import ACTIVE_MODES
from wellhouse.marts.sketches import DEPTH_QUANTILES
from wellhouse.sources.tables import read_table


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_roll_up_across_snapshots(spark, data_dir):
    snapshot_df = read_table(spark, data_dir, "well_snapshots")
    rows = collect_sorted_rows(
        snapshot_df, "snapshot_date", "well_id", "mode_desc", "operator_code"
    )
    rows_by_period = defaultdict(list)
    for day, *values in rows:
        for period in [
            ("snapshot", day),
            ("year", day.replace(month=1, day=1)),
            ("all", rows[0][0]),
        ]:
            rows_by_period[period].append(values)

    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_distinct_rollup(spark, data_dir))
    }
    assert estimates.keys() == rows_by_period.keys()
    for period, period_rows in rows_by_period.items():
        wells = {well for well, _, _ in period_rows}
        active_wells = {well for well, mode, _ in period_rows if mode in ACTIVE_MODES}
        operators = {
            operator for _, _, operator in period_rows if (operator or "").strip(" ")
        }
        assert estimates[period][0] == len(period_rows)
        assert estimates[period][1:] == pytest.approx(
            (len(wells), len(active_wells), len(operators)), rel=0.05
        )


def test_approx_depth_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    measured_df = read_table(spark, data_dir, "well_snapshots").filter(
        "well_total_depth > 0"
    )
    depths_by_group = defaultdict(list)
    for day, fluid, depth in collect_sorted_rows(
        measured_df, "snapshot_date", "fluid_desc", "well_total_depth"
    ):
        depths_by_group[day, fluid].append(depth)

    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_depth_quantiles(spark, data_dir))
    }
    assert estimates.keys() == depths_by_group.keys()
    for group, depths in depths_by_group.items():
        count, min_depth, *quantiles, max_depth = estimates[group]
        assert (count, min_depth, max_depth) == (len(depths), depths[0], depths[-1])
        assert quantiles == sorted(quantiles)
        for probability, depth in zip(DEPTH_QUANTILES.values(), quantiles):
            min_rank = bisect_left(depths, depth) + 1
            max_rank = bisect_right(depths, depth)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
