"""Tests for entity resolution of well rows without a usable ID. The corrupted IDs and names are synthetic."""

from __future__ import annotations

from decimal import Decimal
from hashlib import sha256

from pyspark.sql.functions import col, lit, overlay, pmod, when, xxhash64

from tests.support import (
    create_df,
    make_raw_well,
    collect_sorted_rows,
    make_dimension_row,
)
from wellhouse import schemas
from wellhouse.models.identity import resolve_identities
from wellhouse.sources.tables import read_tables


def test_assigns_expected_resolution_to_each_row(spark):
    known_wells = [
        ("00/01", "ALDER", 100),
        ("00/02", "BIRCH 7-12", 200),
        ("00/03", "CEDAR", 300),
        ("00/04", "ELM", 400),
    ]
    known_wells += [
        ("00/05", "TWIN", 500),
        ("00/06", "TWIN", 500),
        ("00/07", "SPRUCE", 700),
    ]
    shared_attrs = {"field_code": "F", "operator_code": "OP1"}
    wells = [
        make_dimension_row(
            well_sk=key,
            well_id=well_id,
            well_name=name,
            well_total_depth=Decimal(depth),
            **shared_attrs,
        )
        for key, (well_id, name, depth) in enumerate(known_wells)
    ]
    expected = {
        ("00-01 ", None, "0"): ("matched", "00/01", True),
        (None, " birch 7 12", "200"): ("matched", "00/02", True),
        ("", "CEDRA", "300"): ("matched", "00/03", True),
        (None, "SPRUCE", "-1"): ("matched", "00/07", False),
        ("99/99", "ELM", "400"): ("already_listed", None, False),
        (None, "TWIN", "500"): ("ambiguous", None, False),
        ("00/0X", "TWIN", "500"): ("ambiguous", None, False),
        ("77/77", "NEW WELL", "1"): ("no_match", None, False),
    }
    raw_rows = [
        make_raw_well(
            row_id, well_id, well_name=name, well_total_depth=depth, **shared_attrs
        )
        for row_id, (well_id, name, depth) in enumerate(
            [*expected, ("00/04", "ELM", "400")]
        )
    ]
    resolved_df = resolve_identities(
        create_df(spark, schemas.WELL_EXTRACTS, raw_rows * 2),
        create_df(spark, schemas.DIM_WELL, wells),
    )
    actual = collect_sorted_rows(
        resolved_df, "row_id", "resolution", "matched_well_id", "can_release"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_finds_best_match_among_ten_thousand_near_duplicates(spark):
    def make_well_id(key):
        return sha256(str(key).encode()).hexdigest()[:12]

    shared_attrs = {"field_code": "F", "operator_code": "OP1"}
    name_overrides = {7000: "TWINE"}
    depth_overrides = {8000: 900}
    wells = [
        make_dimension_row(
            well_sk=key,
            well_id=make_well_id(key),
            well_name=name_overrides.get(key, "TWIN"),
            well_total_depth=Decimal(depth_overrides.get(key, 500)),
            **shared_attrs,
        )
        for key in range(10_000)
    ]
    # With 1,000 rows to resolve, a cross join against all wells would take ten million comparisons.
    expected = {
        (f"X{make_well_id(key)[1:]}", "TWIN", "500"): ("matched", make_well_id(key))
        for key in range(1000)
    }
    expected[None, "TWIN", "500"] = ("ambiguous", None)
    expected[None, "TWIN", "900"] = ("matched", make_well_id(8000))
    expected[None, "TWINED", "500"] = ("matched", make_well_id(7000))
    raw_rows = [
        make_raw_well(
            row_id, input_id, well_name=name, well_total_depth=depth, **shared_attrs
        )
        for row_id, (input_id, name, depth) in enumerate(expected)
    ]
    resolved_df = resolve_identities(
        create_df(spark, schemas.WELL_EXTRACTS, raw_rows),
        create_df(spark, schemas.DIM_WELL, wells),
    )
    actual = collect_sorted_rows(resolved_df, "row_id", "resolution", "matched_well_id")
    assert [row[1:] for row in actual] == list(expected.values())


def test_recovers_missing_and_corrupted_ids(spark, sample_dir):
    extracts_df, dim_well_df = read_tables(
        spark, sample_dir, "well_extracts", "dim_well"
    )
    true_id = col("uwi_display_format")
    bucket = pmod(xxhash64("uwi_display_format"), lit(10))
    input_id = when(bucket > 1, true_id).when(
        bucket == 1, overlay(true_id, lit("X"), 5, 1)
    )
    ground_truth = dict(
        collect_sorted_rows(
            extracts_df.filter(bucket <= 1).join(
                dim_well_df, true_id == dim_well_df.well_id
            ),
            "row_id",
            true_id,
        )
    )

    resolved_df = resolve_identities(
        extracts_df.withColumn("uwi_display_format", input_id), dim_well_df
    )
    matches = dict(
        collect_sorted_rows(
            resolved_df.filter("resolution = 'matched'"), "row_id", "matched_well_id"
        )
    )
    is_correct = [
        matches[row_id] == well_id
        for row_id, well_id in ground_truth.items()
        if row_id in matches
    ]
    assert len(ground_truth) > 1000
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert sum(is_correct) >= 0.9 * len(ground_truth)


def test_matches_agree_with_held_out_sort_format_id(spark, large_dir):
    extracts_df, dim_well_df = read_tables(
        spark, large_dir, "well_extracts", "dim_well"
    )
    known_df = extracts_df.join(
        dim_well_df, extracts_df.uwi_display_format == dim_well_df.well_id
    )
    well_id_by_sort_key = dict(
        collect_sorted_rows(known_df.select("key_list_of_wells", "well_id").distinct())
    )
    resolved_df = resolve_identities(
        extracts_df.drop("key_list_of_wells"), dim_well_df
    ).join(extracts_df.distinct(), "row_id")
    pairs = [
        (well_id_by_sort_key.get(key), matched_id)
        for key, matched_id in collect_sorted_rows(
            resolved_df, "key_list_of_wells", "matched_well_id"
        )
    ]
    true_positives = sum(
        matched_id == true_id for true_id, matched_id in pairs if matched_id
    )
    assert true_positives >= 0.99 * sum(
        matched_id is not None for _, matched_id in pairs
    )
    assert (
        true_positives >= 0.9 * sum(true_id is not None for true_id, _ in pairs) > 100
    )
