"""Tests for the batched multi-source search used by betweenness centrality."""

import pytest

from propgraph.algorithms import centrality
from propgraph.operators.frames import create_local_df
from tests import brute_force
from tests.support import scratch_sizes


def test_multi_source_search_keeps_one_row_per_node_with_hubs(spark, monkeypatch):
    monkeypatch.setattr(centrality, "_ARCS_PER_SEARCH_PARTITION", 100)
    edges = [
        (hub, node)
        for hub, nodes in enumerate([range(2, 100), range(40, 128)])
        for node in nodes
    ]
    arcs = [*edges, *((dst, src) for src, dst in edges)]
    with scratch_sizes() as row_counts:
        actual_df = centrality.sampled_betweenness(
            spark.range(128).toDF("node_id"),
            create_local_df(spark, arcs, "src bigint, dst bigint"),
        )
    assert dict(actual_df.collect()) == pytest.approx(
        brute_force.betweenness(range(128), arcs), abs=1e-7
    )
    assert max(row_counts) <= len(arcs)
