"""Graph analysis of the registry: corporate groups, acquisition chains and consolidators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stack,
    struct,
    unix_date,
    zeroifnull,
)

from wellhouse.functions.text import has_text
from wellhouse.marts.transfers import operator_changes, well_transfers
from wellhouse.operators.calendar import filter_latest_date
from wellhouse.operators.graph import connected_components, resolve_chains, page_rank
from wellhouse.operators.joins import lookup_join, anti_join
from wellhouse.scratch import materialize


def ownership_groups(dim_operator: DataFrame) -> DataFrame:
    """Group companies by connected component in the graph of current operator-licensee links.

    Each group is identified by its lowest company code.
    """
    current = dim_operator.filter("is_current")
    edges = current.filter(has_text("operator_code") & has_text("licensee_code"))
    components = connected_components(
        edges.select("operator_code", "licensee_code").toDF("a", "b")
    )
    roles = stack(lit(2), "operator_code", lit(True), "licensee_code", lit(False))
    companies = (
        current.select(roles.alias("node", "is_operator"))
        .filter(has_text("node"))
        .groupBy("node")
        .agg(bool_or("is_operator").alias("is_operator"))
    )
    members = lookup_join(companies, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
    members = materialize(members, "group-members")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_code"),
        count("*").alias("group_companies"),
        count_if("is_operator").alias("group_operators"),
    )
    return lookup_join(members, groups, ["component"]).select(
        col("node").alias("company_code"),
        "group_code",
        "group_companies",
        "group_operators",
    )


def operator_successors(snapshots: DataFrame) -> DataFrame:
    """Resolve the final successor of each operator that no longer holds any wells.

    The direct successor acquired the largest share of the wells the operator last held; ties are broken by lowest
    code. A successor is always last seen later than its predecessor, so the chains are acyclic.
    """
    transitions = (
        operator_changes(snapshots)
        .groupBy(
            col("before.operator_code").alias("operator_code"),
            col("after.operator_code").alias("heir"),
            "previous_date",
            "snapshot_date",
        )
        .agg(count("after.operator_code").alias("wells"))
    )
    transitions = materialize(transitions, "handovers")
    # Order by latest date, then by highest well count. The count is 0 if no operator acquired the wells.
    sort_key = struct(
        -unix_date("previous_date"), -col("wells"), "heir", "previous_date", "wells"
    )
    last_transitions = (
        transitions.dropna(subset=["operator_code"])
        .groupBy("operator_code")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "operator_code",
            col("best.previous_date").alias("last_seen"),
            col("best.heir").alias("direct_successor"),
            col("best.wells").alias("wells_passed"),
        )
    )
    current_operators = filter_latest_date(transitions, "snapshot_date").select(
        col("heir").alias("operator_code")
    )
    former_operators = materialize(
        anti_join(last_transitions, current_operators, ["operator_code"]),
        "vanished-operators",
    )

    edges = former_operators.select(
        col("operator_code").alias("node"), col("direct_successor").alias("target")
    )
    final_successors = resolve_chains(edges.dropna()).toDF(
        "operator_code", "final_successor", "hops"
    )
    return lookup_join(
        former_operators, final_successors, ["operator_code"]
    ).withColumn("hops", zeroifnull("hops").cast("int"))


def acquirer_rank(dim_well: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score operators by PageRank on the well transfer graph, reflecting direct and indirect acquisitions."""
    edges = (
        well_transfers(dim_well)
        .groupBy(
            col("from_operator").alias("source"), col("to_operator").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    edges = materialize(edges, "transfer-flows")
    zero = lit(0).cast("long")
    endpoints = stack(lit(2), "target", "weight", zero, "source", zero, "weight").alias(
        "node", "bought", "sold"
    )
    transfer_counts = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(
            F.sum("bought").alias("transfers_in"), F.sum("sold").alias("transfers_out")
        )
    )
    return (
        page_rank(edges, damping)
        .join(transfer_counts, "node")
        .withColumnRenamed("node", "operator_code")
    )
