"""Tests for the broadcast behaviour of the strongly connected components algorithm."""

from pyspark.sql.functions import col, greatest, least, lit

from propgraph.algorithms import components
from propgraph.workspace import materialize
from tests.support import to_multiset, executed_plan


def test_pointer_jumping_advances_pivots_without_broadcasting_state(spark):
    node_col = col("id")
    chain_df = spark.range(100).select(
        node_col,
        greatest(node_col - 1, lit(0)),
        least(node_col + 1, lit(99)),
        lit(False),
    )
    actual_df = components._apply_pointer_jumping(
        materialize(chain_df.toDF("node_id", "upstream", "downstream", "changed"))
    )
    assert "Broadcast" not in executed_plan(actual_df)
    assert to_multiset(actual_df) == to_multiset(
        (node, max(node - 2, 0), min(node + 2, 99), True) for node in range(100)
    )
