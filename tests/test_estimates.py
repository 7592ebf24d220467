"""Tests that sketches and samples stay within their stated error bounds."""

import math

import pytest
from propgraph.plans.exports import graph_sample
from propgraph.plans.trade_analytics import approx_neighbourhood_size
from tests import brute_force
from tests.support import query, parametrize_job

DATA_SETS = ("awkward_data", "medium_data", "empty_data")


def check_supernodes(result, data_dir):
    exact_counts = dict(
        query(
            data_dir, "SELECT person_id, count(*) FROM view_credits GROUP BY person_id"
        )
    )
    total = sum(exact_counts.values())
    rows = result.collect()
    assert {person for person, n in exact_counts.items() if n >= 0.001 * total} <= {
        row.person_id for row in rows
    }
    for person, n_credits, n_total in rows:
        assert n_total == total
        assert exact_counts[person] >= 0.0005 * total
        assert n_credits == pytest.approx(exact_counts[person], abs=0.0005 * total)


@parametrize_job(approx_neighbourhood_size, *DATA_SETS)
def test_approx_neighbourhood_sizes_are_within_error_bounds(result, data_dir):
    adjacency = brute_force.build_adjacency(query(data_dir, "FROM view_neighbours"))
    depths = {
        node: brute_force.shortest_distances(adjacency, node)
        for (node,) in query(data_dir, "FROM view_node_ids")
    }
    estimates = {(node, hops): n for node, hops, n in result.collect()}
    assert len(estimates) == 3 * len(depths)
    for hops in (1, 2, 3):
        errors = [
            abs(
                estimates[node, hops] / sum(d <= hops for d in depths[node].values())
                - 1
            )
            for node in depths
        ]
        assert all(error <= 0.5 for error in errors)
        assert sum(error <= 0.15 for error in errors) >= 0.95 * len(errors)
    for node in depths:
        assert 1 <= estimates[node, 1] <= estimates[node, 2] <= estimates[node, 3]
        assert adjacency[node] or estimates[node, 3] == 1
