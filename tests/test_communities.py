"""Tests for the shuffle behaviour of Louvain move proposals."""

from propgraph.algorithms import communities
from propgraph.algorithms.routes import SaltedArcs
from propgraph.operators.frames import create_local_df
from tests.support import to_multiset, executed_plan


def test_move_proposals_shuffle_messages_once_and_are_unaffected_by_salting(
    spark, monkeypatch
):
    edges = [(0, node) for node in range(1, 61)] + [
        (node, node + 1) for node in range(1, 61, 2)
    ]
    arcs = [*edges, *((dst, src) for src, dst in edges)]
    nodes = [(node, 2.0 if node else 60.0, node % 7) for node in range(61)]
    state_df = create_local_df(
        spark, nodes, "node_id bigint, strength double, label bigint"
    )
    rows = [(src, dst, 1, None if dst else 60.0) for src, dst in arcs]
    arcs_df = create_local_df(
        spark, rows, "src bigint, dst bigint, weight bigint, dst_strength double"
    )
    monkeypatch.setattr(communities, "_HEAVY_STRENGTH", 10)
    monkeypatch.setattr(communities, "_ARCS_PER_TASK", 50)
    with SaltedArcs(arcs_df) as unsalted_arcs, SaltedArcs(
        arcs_df, min_arcs_per_partition=50
    ) as salted_arcs:
        unsalted_moves_df, salted_moves_df = (
            communities._propose_moves(partitioned_arcs, None, state_df, len(arcs))
            for partitioned_arcs in (unsalted_arcs, salted_arcs)
        )
        assert (
            executed_plan(unsalted_moves_df).count("Exchange hashpartitioning(node_id")
            == 1
        )
        assert to_multiset(unsalted_moves_df.select(*state_df.columns)) == to_multiset(
            nodes
        )
        assert to_multiset(salted_moves_df) == to_multiset(unsalted_moves_df)
