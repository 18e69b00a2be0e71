"""Test transitive closure and connected components against a reference breadth-first search."""

from __future__ import annotations

import random
from contextlib import contextmanager
from itertools import pairwise

from emberlake.analytics.rollups import group_totals
from emberlake.operators import graph
from tests.builders import SILVER_SCHEMA, create_df
from tests.comparison import assert_rows_equal

EDGES_SCHEMA = "source int, target int"


def search(edges, start):
    visited, frontier = {start}, {start}
    while (
        frontier := {target for source, target in edges if source in frontier} - visited
    ):
        visited |= frontier
    return visited


def test_transitive_closure_handles_long_chain_cycles_and_duplicate_edges(spark):
    rng = random.Random(5)
    edges = [*pairwise(range(40)), (30, 20), (7, 7), (0, 1)]
    edges += [(rng.randrange(50, 90), rng.randrange(50, 90)) for _ in range(50)]
    expected = [
        (start, end) for start in range(90) for end in search(edges, start) - {start}
    ]
    assert_rows_equal(
        graph.transitive_closure(create_df(spark, EDGES_SCHEMA, [*edges, (1, None)])),
        expected,
    )


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = random.Random(6)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((199, leaf) for leaf in range(100, 199)),
        *((rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)),
    ]
    undirected_edges = [*edges, *((target, source) for source, target in edges)]
    connected_nodes = {
        source for source, target in undirected_edges if source != target
    }
    expected = [(node, min(search(undirected_edges, node))) for node in connected_nodes]
    assert_rows_equal(
        graph.connected_components(
            create_df(spark, EDGES_SCHEMA, [*edges, (400, 400)])
        ),
        expected,
    )


def test_connected_components_converges_in_few_iterations_on_chain(spark, monkeypatch):
    checkpoints = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: checkpoints.append(df) or original_materialize(df),
    )
    components_df = graph.connected_components(
        create_df(spark, EDGES_SCHEMA, list(pairwise(range(512))))
    )
    assert_rows_equal(components_df.groupBy("component").count(), [(0, 512)])
    assert len(checkpoints) <= 22


def test_empty_graph_returns_no_rows(spark):
    assert graph.transitive_closure(create_df(spark, EDGES_SCHEMA, [])).isEmpty()
    assert graph.connected_components(create_df(spark, EDGES_SCHEMA, [])).isEmpty()


def test_nodes_and_cycle_representatives_are_mutually_reachable(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)] + [
        (70, 71),
        (71, 70),
        (72, 70),
    ]
    representatives = dict(
        graph.find_cycle_representatives(
            create_df(spark, EDGES_SCHEMA, edges)
        ).collect()
    )
    assert representatives[71] == 70 and len(representatives) > 5
    assert all(
        rep in search(edges, node) and node in search(edges, rep)
        for node, rep in representatives.items()
    )


def test_group_totals_avoids_transitive_closure_of_long_cycle(spark, monkeypatch):
    names = [f"g{i}" for i in range(5000)]
    members = [
        (name, next_name, name.upper())
        for name, next_name in pairwise([*names, names[0]])
    ]
    emissions = [(name, 2020, name.upper(), None, 1.0) for name in names]
    row_counts, original_staged = [], graph.staged

    @contextmanager
    def staged_spy(df):
        with original_staged(df) as staged_df:
            row_counts.append(staged_df.count())
            yield staged_df

    monkeypatch.setattr(graph, "staged", staged_spy)
    memberships_df = create_df(
        spark, "group_name string, member_group string, member_code string", members
    )
    totals_df = group_totals(create_df(spark, SILVER_SCHEMA, emissions), memberships_df)
    assert_rows_equal(
        totals_df.groupBy("code_count", "total_co2").count(), [(5000, 5000.0, 5000)]
    )
    assert max(row_counts) <= 16 * 5000 and len(row_counts) < 25
