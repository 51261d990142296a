"""Slowly changing dimension (SCD) merges and upserts as DataFrame transformations.

Each merge returns the rows that replace its target, with each row's change type in ``CHANGE_TYPE_COLUMN``.
Inserted rows have no surrogate key yet; one is assigned on write. The type 2 merges take only the current
versions, since expired ones are immutable. Merges never delete: keys that are absent from the staged data
are left unchanged.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from wellhouse import concurrency
from wellhouse.batch import Batch
from wellhouse.functions.casts import time_literal
from wellhouse.functions.text import comparison_key, normalize_case, fold_code
from wellhouse.operators.joins import flag_matches, lookup_join, anti_join
from wellhouse.operators.periods import OPEN_END
from wellhouse.operators.ranking import latest_per_key
from wellhouse.operators.totals import union_all
from wellhouse.scratch import materialize

CHANGE_TYPE_COLUMN = "load_change"
INSERTED = "inserted"
UPDATED = "updated"


def merge_scd2_on_change(
    current: DataFrame,
    staged: DataFrame,
    batch: Batch,
    *,
    key: str,
    tracked: Sequence[str],
    null_never_matches: bool = False,
) -> DataFrame:
    """Apply the classic SCD type 2 merge: expire changed rows, then insert new versions.

    A current row expires if any staged row with its key differs in a tracked column, treating null as
    an empty string. Every staged row that matches no remaining current row is then inserted, so a key
    staged with conflicting values gets new versions on every load. With ``null_never_matches``, a row
    with a null in a tracked column matches nothing, as under SQL equality.

    Only keys and tracked columns are aggregated to find the few changed keys. The full rows are then
    joined to those keys, which usually avoids a shuffle.
    """
    state = comparison_key(tracked)
    can_match = (
        reduce(operator.and_, map(isnotnull, tracked))
        if null_never_matches
        else lit(True)
    )
    is_staged = col("is_staged")
    states = _aggregate_states(
        current,
        staged,
        key,
        tracked,
        bool_or(~is_staged & can_match).alias("can_match"),
    )
    has_one_staged_state = col("staged_states") == 1
    changed_keys = (
        states.groupBy(key)
        .agg(
            count("*").alias("states"),
            count_if(is_staged).alias("staged_states"),
            F.max(when(is_staged, col("state"))).alias("staged_state"),
            bool_or(is_staged & col("can_match")).alias("is_matched"),
        )
        .filter((col("staged_states") > 0) & ((col("states") > 1) | ~col("is_matched")))
        .select(
            key,
            when(has_one_staged_state, col("staged_state")).alias("_kept_state"),
            (~(has_one_staged_state & col("is_matched"))).alias("_inserts"),
        )
    )
    changed_keys = materialize(changed_keys, "changing-keys")
    should_expire = isnotnull("_inserts") & ~state.eqNullSafe(col("_kept_state"))
    inserts = lookup_join(staged, changed_keys, [key]).filter(
        col("_inserts") | ~can_match
    )
    return _expire_and_insert(
        lookup_join(current, changed_keys, [key]),
        should_expire,
        inserts,
        batch,
        current.columns,
    )


def merge_scd2_latest(
    current: DataFrame,
    staged: DataFrame,
    batch: Batch,
    *,
    key: str,
    tracked: Sequence[str],
    surrogate_key: str,
    order: str,
) -> DataFrame:
    """Type 2 merge that leaves each staged key with exactly one current row.

    Of a key's staged rows, the one with the greatest ``order`` counts. Of the current rows that agree
    with it in the tracked columns, null counting as empty, the newest stays. All others expire, and if
    none stays the staged row is inserted. Merging the same rows again changes nothing.
    """
    aggs = (
        F.max(order).alias(order),
        F.max(surrogate_key).alias("newest"),
        count(surrogate_key).alias("rows"),
    )
    changed_keys = (
        _aggregate_states(current, staged, key, tracked, *aggs)
        .groupBy(key)
        .agg(
            bool_or("is_staged").alias("_is_staged"),
            max_by("newest", order).alias("_kept"),
            F.sum("rows").alias("current_rows"),
        )
        .filter(col("_is_staged") & (isnull("_kept") | (col("current_rows") > 1)))
        .drop("current_rows")
    )
    changed_keys = materialize(changed_keys, "changing-keys")
    should_expire = col("_is_staged") & ~col(surrogate_key).eqNullSafe(col("_kept"))
    inserts = latest_per_key(
        lookup_join(staged, changed_keys.filter(isnull("_kept")), [key], "left_semi"),
        [key],
        [order],
    )
    return _expire_and_insert(
        lookup_join(current, changed_keys, [key]),
        should_expire,
        inserts,
        batch,
        current.columns,
    )


def merge_scd2_memberships(
    current: DataFrame, staged: DataFrame, batch: Batch, *, key: str, member: str
) -> DataFrame:
    """Apply an SCD type 2 merge to a bridge table in which each key has a set of members.

    ``staged`` must contain distinct (key, member) pairs. A current pair expires only if its key is staged
    without that member, and a staged pair is inserted only if it is not already current. Comparisons are
    null-safe, and the merge is idempotent.
    """
    pair_cols = [key, member]
    flagged = flag_matches(
        flag_matches(current, staged, [key], "_key_staged"),
        staged,
        pair_cols,
        "_pair_staged",
    )
    should_expire = col("_key_staged") & ~col("_pair_staged")
    return _expire_and_insert(
        flagged,
        should_expire,
        anti_join(staged, current, pair_cols),
        batch,
        current.columns,
    )


def insert_missing(
    target: DataFrame,
    staged: DataFrame,
    batch: Batch,
    *,
    on: Sequence[str],
    null_is_empty: bool = False,
    ignore_case: bool = False,
) -> DataFrame:
    """Insert the distinct staged values missing from a type 1 lookup table, leaving existing rows unchanged.

    With ``null_is_empty``, null matches an empty string in rows that existed before the run; within one
    run the two remain distinct. With ``ignore_case``, the spelling that sorts first is inserted. If
    ``staged`` has a ``run_date`` column, it may span several runs; one pass equals merging them in order.
    """
    normalized_cols = [normalize_case(name, ignore_case) for name in on]
    join_key = (
        comparison_key(normalized_cols) if null_is_empty else struct(*normalized_cols)
    )
    has_run_date = "run_date" in staged.columns
    run_date = col("run_date") if has_run_date else lit(batch.run_date)
    candidates = (
        staged.groupBy(*on)
        .agg(F.min(run_date).alias("added_on"))
        .select("added_on", *on)
    )
    candidates = (
        deduplicate_spellings(candidates, on) if ignore_case else candidates
    ).withColumn("_match", join_key)
    inserts = anti_join(candidates, target.select(join_key.alias("_match")), ["_match"])
    if null_is_empty and has_run_date:
        first_run_date = F.min("added_on").over(Window.partitionBy("_match"))
        inserts = inserts.withColumn(
            "_is_first", col("added_on") == first_run_date
        ).filter("_is_first")
    audit_values = {
        "updated_at": time_literal(batch.loaded_at),
        CHANGE_TYPE_COLUMN: lit(INSERTED),
    }
    return union_all(
        [target, inserts.select(*on, "added_on").withColumns(audit_values)]
    )


def upsert(
    target: DataFrame,
    staged: DataFrame,
    batch: Batch,
    *,
    on: Sequence[str],
    update: Sequence[str],
    size: int = 0,
) -> DataFrame:
    """Overwrite the ``update`` columns of matched target rows and insert unmatched staged rows.

    Both sides must be unique on ``on``, so the join has no skew. A duplicate staged key produces duplicate
    output rows and violates the table's unique constraint.

    If ``size``, the combined row count, is too large for one task, both sides are repartitioned to bound the
    rows per task. This allows a shuffle hash join with the staged rows as build side, instead of a sort-merge join.
    """
    if size > concurrency.MAX_TASK_ROWS:
        target = concurrency.repartition_by_row_count(target, on, size)
        staged = concurrency.repartition_by_row_count(staged, on, size).hint(
            "shuffle_hash"
        )
    value_cols = [column for column in staged.columns if column not in on]
    source = staged.select(*on, struct(*value_cols).alias("_staged"))
    joined = target.withColumn("_stored", lit(True)).join(source, list(on), "full")
    is_staged = isnotnull("_staged")
    is_new = isnull("_stored")
    loaded_at = time_literal(batch.loaded_at)
    staged_values = {column: col(f"_staged.{column}") for column in value_cols}
    updates = {column: staged_values.pop(column) for column in update}
    assignments = {
        **_conditional_assignments(
            is_staged,
            **updates,
            updated_at=loaded_at,
            last_run_date=lit(batch.run_date),
        ),
        **_conditional_assignments(is_new, **staged_values, created_at=loaded_at),
        CHANGE_TYPE_COLUMN: when(is_new, INSERTED).when(is_staged, UPDATED),
    }
    return joined.withColumns(assignments).select(*target.columns, CHANGE_TYPE_COLUMN)


def snapshot(staged: DataFrame, batch: Batch) -> DataFrame:
    """Add the snapshot date and audit columns to staged rows that fully replace a snapshot fact table."""
    return staged.withColumns(
        {
            "snapshot_date": lit(batch.run_date),
            "created_at": time_literal(batch.loaded_at),
            CHANGE_TYPE_COLUMN: lit(INSERTED),
        }
    )


def update_where(df: DataFrame, condition: Column, **values: Column) -> DataFrame:
    """Update columns in the rows matching ``condition``, which is evaluated on the pre-update values."""
    return df.withColumns(_conditional_assignments(condition, **values))


def deduplicate_spellings(df: DataFrame, code_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on ``code_cols``, ignoring case and trailing spaces; keep the first row sorted by all columns."""
    return (
        df.groupBy(*map(fold_code, code_cols))
        .agg(F.min(struct(*df.columns)).alias("_row"))
        .select("_row.*")
    )


def _conditional_assignments(condition: Column, **values: Column) -> dict[str, Column]:
    return {
        name: when(condition, value).otherwise(col(name))
        for name, value in values.items()
    }


def _aggregate_states(
    current: DataFrame,
    staged: DataFrame,
    key: str,
    tracked: Sequence[str],
    *aggs: Column,
) -> DataFrame:
    """Aggregate both inputs to one row per key and ``state`` (tracked values), with an ``is_staged`` flag."""
    combined = union_all(
        [
            current.withColumn("is_staged", lit(False)),
            staged.withColumn("is_staged", lit(True)),
        ]
    )
    return combined.groupBy(key, comparison_key(tracked).alias("state")).agg(
        bool_or("is_staged").alias("is_staged"), *aggs
    )


def _expire_and_insert(
    current: DataFrame,
    should_expire: Column,
    inserts: DataFrame,
    batch: Batch,
    columns: Sequence[str],
) -> DataFrame:
    run_date = lit(batch.run_date)
    loaded_at = time_literal(batch.loaded_at)
    expiry = _conditional_assignments(
        should_expire,
        effective_to=run_date,
        is_current=lit(False),
        updated_at=loaded_at,
    )
    existing_versions = current.withColumns(
        {**expiry, CHANGE_TYPE_COLUMN: when(should_expire, UPDATED)}
    )
    new_versions = inserts.withColumns(
        {
            "effective_from": run_date,
            "effective_to": lit(OPEN_END),
            "is_current": lit(True),
            "created_at": loaded_at,
            "updated_at": loaded_at,
            CHANGE_TYPE_COLUMN: lit(INSERTED),
        }
    )
    return union_all([existing_versions, new_versions]).select(
        *columns, CHANGE_TYPE_COLUMN
    )
