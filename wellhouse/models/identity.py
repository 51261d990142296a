"""Entity resolution for registry rows with a missing or misspelled well id."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    overlay,
    regexp_replace,
    sequence,
    struct,
    transform,
    trim,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from wellhouse.cleansing.wells import NULL_UWI, well_rules
from wellhouse.functions.casts import parse_amount
from wellhouse.functions.text import empty_to_null, has_text
from wellhouse.marts.common import current_wells
from wellhouse.operators.joins import flag_matches, lookup_join, anti_join
from wellhouse.operators.validation import passes_all
from wellhouse.scratch import materialize

# A row is compared only with wells that match it on every attribute of at least one blocking key.
BLOCKING_KEYS = (("id",), ("name",), ("depth", "field", "operator"))
# Weights for exact and fuzzy matches. A fuzzy match has one character inserted, deleted, replaced or moved.
EXACT_MATCH_WEIGHTS = {"id": 6, "name": 4, "depth": 2, "field": 1, "operator": 1}
FUZZY_MATCH_WEIGHTS = {"id": 1, "name": 2}
MIN_MATCH_SCORE = 5


def resolve_identities(extracts: DataFrame, dim_well: DataFrame) -> DataFrame:
    """Return one row per extract row with a blank or unknown id, with its matching well if unambiguous.

    ``resolution`` is ``matched``, ``no_match`` (usually a new well), ``ambiguous`` (two wells tie for the
    best score), or ``already_listed`` (the best candidate has its own row in that run, so this is more
    likely an adjacent wellbore). ``can_release`` marks matched rows that pass all other validation rules.

    Rows are never compared with every well in a block. Blocks with multiple wells are refined with a
    signature for each more specific attribute match. Two candidates per signature are then enough to find
    the best match or detect a tie, so the cost stays linear regardless of block size.
    """
    unmatched = materialize(_find_unmatched_rows(extracts, dim_well), "stray-rows")
    listed_ids = extracts.select("run_date", col("uwi_display_format").alias("well_id"))
    best_matches = flag_matches(
        _find_best_matches(unmatched, dim_well),
        listed_ids,
        ["well_id", "run_date"],
        "is_listed",
    )
    resolution = (
        when(zeroifnull("points") < MIN_MATCH_SCORE, "no_match")
        .when(col("is_tied"), "ambiguous")
        .when(col("is_listed") & ~col("has_same_id"), "already_listed")
        .otherwise("matched")
    )
    is_matched = resolution == "matched"
    return unmatched.join(best_matches, ["row_id", "run_date"], "left").select(
        *("row_id", "run_date", "given_well_id"),
        when(has_text("given_well_id"), "unknown")
        .otherwise("missing")
        .alias("id_problem"),
        resolution.alias("resolution"),
        when(is_matched, col("well_id")).alias("matched_well_id"),
        (zeroifnull("points") / sum(EXACT_MATCH_WEIGHTS.values())).alias("match_score"),
        (is_matched & col("is_otherwise_clean")).alias("can_release"),
    )


def _find_unmatched_rows(extracts: DataFrame, dim_well: DataFrame) -> DataFrame:
    other_rules = [rule for rule in well_rules() if rule.reason != NULL_UWI]
    records = extracts.withColumnRenamed("uwi_display_format", "well_id")
    unmatched = anti_join(
        records, dim_well.filter(has_text("well_id")), ["well_id"]
    ).select(
        *("row_id", "run_date"),
        col("well_id").alias("given_well_id"),
        passes_all(other_rules).eqNullSafe(True).alias("is_otherwise_clean"),
        _normalized_attributes(parse_amount("well_total_depth")).alias("given"),
    )
    return unmatched.distinct()


def _find_best_matches(unmatched: DataFrame, dim_well: DataFrame) -> DataFrame:
    """Return the highest-scoring candidate for each unmatched row that shares a block with a well."""
    wells_with_id = dim_well.filter(has_text("well_id"))
    wells = current_wells(
        wells_with_id, "well_name", "field_code", "operator_code", "well_total_depth"
    )
    wells = wells.select(
        "well_id", _normalized_attributes(col("well_total_depth")).alias("known")
    )
    records = unmatched.select("row_id", "run_date", "given")
    record_sigs = _explode_signatures(records, _block_signatures("given"))
    well_sigs = materialize(
        _filter_shared_signatures(
            _explode_signatures(wells, _block_signatures("known")), record_sigs
        ),
        "sought-blocks",
    )

    multi_well_blocks = materialize(
        well_sigs.groupBy("signature").count().filter(col("count") > 1), "shared-blocks"
    )
    refined_record_sigs = _explode_signatures(
        _filter_shared_signatures(record_sigs, multi_well_blocks)
        .select(records.columns)
        .distinct(),
        _refined_signatures("given"),
    )
    refined_well_sigs = _explode_signatures(
        _filter_shared_signatures(well_sigs, multi_well_blocks)
        .select(wells.columns)
        .distinct(),
        _refined_signatures("known"),
    )
    record_sigs = record_sigs.union(refined_record_sigs)
    well_sigs = well_sigs.union(
        _filter_shared_signatures(refined_well_sigs, refined_record_sigs)
    )

    well = struct("well_id", "known")
    min_max_wells = well_sigs.groupBy("signature").agg(
        array_distinct(array(F.min(well), F.max(well))).alias("wells")
    )
    candidates = min_max_wells.select("signature", inline("wells"))
    has_same_id = isnotnull("given.id") & col("given.id").eqNullSafe(col("known.id"))
    return (
        lookup_join(record_sigs, candidates, ["signature"], "inner")
        .withColumns({"points": _match_score(), "has_same_id": has_same_id})
        .groupBy("row_id", "run_date")
        .agg(
            F.max(struct("points", "well_id", "has_same_id")).alias("best"),
            F.min(struct(-col("points"), "well_id"))["well_id"].alias("rival"),
        )
        .select(
            "row_id",
            "run_date",
            "best.*",
            (col("rival") != col("best.well_id")).alias("is_tied"),
        )
    )


def _normalized_attributes(depth: Column) -> Column:
    """Build a struct of attributes with case, whitespace and punctuation normalized. Missing values are null."""

    def normalize_text(column: str, separator: str) -> Column:
        return empty_to_null(
            trim(regexp_replace(upper(column), r"[^\p{L}\p{N}]+", separator))
        )

    return struct(
        normalize_text("well_id", "").alias("id"),
        normalize_text("well_name", " ").alias("name"),
        normalize_text("field_code", "").alias("field"),
        normalize_text("operator_code", "").alias("operator"),
        when(depth > 0, depth.cast("string")).alias("depth"),
    )


def _explode_signatures(df: DataFrame, signatures: Column) -> DataFrame:
    return df.withColumn("signature", explode(signatures)).filter(
        isnotnull("signature")
    )


def _filter_shared_signatures(df: DataFrame, other_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, other_df.select("signature").distinct(), ["signature"], "left_semi"
    )


def _signature(struct_column: str, attrs: Sequence[str]) -> Column:
    """Concatenate the attributes into a join key, which is null if any attribute is null."""
    return concat(
        *(
            part
            for attr in attrs
            for part in (lit(f"|{attr}="), col(struct_column)[attr])
        )
    )


def _block_signatures(struct_column: str) -> Column:
    return array(
        *(_signature(struct_column, blocking_key) for blocking_key in BLOCKING_KEYS)
    )


def _refined_signatures(struct_column: str) -> Column:
    """Build a signature for each superset of a blocking key, plus variants that add one fuzzy attribute."""
    attr_sets = [
        attrs
        for size in range(1, len(EXACT_MATCH_WEIGHTS) + 1)
        for attrs in combinations(EXACT_MATCH_WEIGHTS, size)
        if any(set(blocking_key) <= set(attrs) for blocking_key in BLOCKING_KEYS)
    ]

    def build_fuzzy_signatures(attr: str) -> Column:
        exact_sigs = array(
            *(
                _signature(struct_column, attrs)
                for attrs in attr_sets
                if attr not in attrs
            )
        )

        def append_variant(variant: Column) -> Column:
            return transform(
                exact_sigs,
                lambda signature: concat(signature, lit(f"|{attr}~"), variant),
            )

        return flatten(
            transform(
                _deletion_variant_hashes(col(struct_column)[attr]), append_variant
            )
        )

    superset_sigs = array(
        *(
            _signature(struct_column, attrs)
            for attrs in attr_sets
            if attrs not in BLOCKING_KEYS
        )
    )
    return concat(superset_sigs, *map(build_fuzzy_signatures, FUZZY_MATCH_WEIGHTS))


def _deletion_variant_hashes(text: Column) -> Column:
    """Hash a string and each of its single-character deletions. Fuzzy matches share at least one hash."""
    positions = sequence(lit(1), length(text) + 1)
    hashes = transform(
        positions, lambda pos: xxhash64(overlay(text, lit(""), pos, 1)).cast("string")
    )
    return coalesce(array_distinct(hashes), array())


def _match_score() -> Column:
    total = lit(0)
    for attr, weight in EXACT_MATCH_WEIGHTS.items():
        record_value = col("given")[attr]
        well_value = col("known")[attr]
        score = when(record_value == well_value, weight)
        if attr in FUZZY_MATCH_WEIGHTS:
            score = score.when(
                arrays_overlap(
                    _deletion_variant_hashes(record_value),
                    _deletion_variant_hashes(well_value),
                ),
                FUZZY_MATCH_WEIGHTS[attr],
            )
        total += score.otherwise(0)
    return total
