"""Tests for shuffles in the common-neighbours query plan."""

from propgraph.algorithms.suggestions import top_common_neighbours
from propgraph.operators.frames import create_local_df
from tests import brute_force
from tests.support import to_multiset, executed_plan


def test_two_hop_pairs_are_shuffled_once(spark):
    edges = [
        (node, (node + offset) % 30)
        for node in range(30)
        for offset in (-3, -2, -1, 1, 2, 3)
    ]
    rows = [(*edge, 1, False) for edge in edges]
    suggestions_df = top_common_neighbours(
        create_local_df(
            spark, rows, "src bigint, dst bigint, weight int, in_clique boolean"
        ),
        3,
    )
    shuffles = [
        line
        for line in executed_plan(suggestions_df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert sum("(src" in line and " dst" in line for line in shuffles) == 1
    assert not any("~centre" in line for line in shuffles)
    assert to_multiset(suggestions_df) == to_multiset(
        brute_force.suggest_links(edges, dict.fromkeys(range(30), 1), 3, 1)
    )
