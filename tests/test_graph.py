"""Tests that compare the graph algorithms with exact in-memory solutions."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    DISTANT_PAST_DATE,
    create_df,
    collect_sorted_rows,
    run_sql,
    make_dimension_row,
)
from wellhouse import schemas
from wellhouse.marts import networks, queries
from wellhouse.operators.graph import connected_components, resolve_chains
from wellhouse.sql_text import load_sql


def exact_page_rank(edges, damping=0.85):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def test_connected_components_handles_long_chain_hub_and_cycle(spark):
    chain = [f"chain{i}" for i in random.Random(1).sample(range(999), 150)]
    spokes = [f"spoke{i}" for i in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        *zip("xyzxy", "yzxyx"),
        ("loop", "loop"),
    ]
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(create_df(spark, "a string, b string", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, ["hub", *spokes], "xyz"])
    )


def test_resolve_chains_finds_terminal_nodes(spark):
    edges = [(node, node + 1) for node in range(21)] + [(100, 5), (200, 201)]
    expected = [(node, 21, 21 - node) for node in range(21)] + [
        (100, 21, 17),
        (200, 201, 1),
    ]
    assert (
        collect_sorted_rows(
            resolve_chains(create_df(spark, "node int, target int", edges))
        )
        == expected
    )


def test_resolve_chains_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_chains(
            create_df(spark, "node int, target int", [(1, 2), (2, 3), (3, 1)])
        )


def test_acquirer_rank_handles_cycles_and_dangling_nodes(spark):
    operators_by_well = {
        "W1": ["A", "B", "A", "B"],
        "W2": ["C", None, " ", "A"],
        "W3": ["C", "C", "D"],
        "W4": ["E"],
    }
    history = [
        (well_id, offset, operator)
        for well_id, operators in operators_by_well.items()
        for offset, operator in enumerate(operators)
    ]
    versions = [
        make_dimension_row(
            well_sk=key,
            well_id=well_id,
            operator_code=operator,
            effective_from=DISTANT_PAST_DATE + timedelta(days=offset),
        )
        for key, (well_id, offset, operator) in enumerate(history)
    ]
    actual = collect_sorted_rows(
        networks.acquirer_rank(create_df(spark, schemas.DIM_WELL, versions))
    )
    expected = exact_page_rank(
        [("A", "B", 2), ("B", "A", 1), ("C", "A", 1), ("C", "D", 1)]
    )
    assert {row[0]: row[1] for row in actual} == pytest.approx(expected, abs=1e-8)
    assert [row[2:] for row in actual] == [(2, 2), (2, 1), (0, 2), (1, 0)]


def test_acquirer_rank_matches_exact_page_rank_on_sample_tables(spark, sample_dir):
    flows_sql = f"SELECT from_operator, to_operator, transfers FROM ({load_sql('marts/well_transfer_flows')})"
    expected = exact_page_rank(run_sql(flows_sql, sample_dir)[1])
    scores = dict(
        collect_sorted_rows(
            queries.acquirer_rank(spark, sample_dir), "operator_code", "score"
        )
    )
    assert scores.keys() == expected.keys()
    assert sum(abs(scores[node] - expected[node]) for node in expected) < 1e-8
