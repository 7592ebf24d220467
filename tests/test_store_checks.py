"""Tests for bitmap-based integrity checks on stored ids."""

import pytest
from pyspark.sql.functions import lit

from propgraph import IntegrityError
from propgraph.operators.frames import create_local_df
from propgraph.sinks import store

VALID_IDS = [-(2**63), -65, -1, 0, 31, 63, 64, 2**63 - 1]
RELATIONSHIP_SCHEMA = (
    "edge_id bigint, start_id bigint, end_id bigint, rel_type string, outcome string"
)


@pytest.mark.parametrize(
    "more_nodes, more_relationships, fault",
    [
        ([-1], [], "node id -1 has 2"),
        ([63, 63], [], "node id 63 has 3"),
        ([], [(5, 0, 32, "T", "stored")], "node id 32 has 0"),
        (
            [],
            [(2**63 - 1, 0, 32, "T", "skipped")],
            f"relationship id {2**63 - 1} has 2",
        ),
    ],
)
def test_integrity_violation_is_detected_among_valid_ids(
    spark, more_nodes, more_relationships, fault
):
    nodes = [(node_id, ["A"]) for node_id in VALID_IDS + more_nodes]
    nodes = create_local_df(spark, nodes, "node_id bigint, node_labels array<string>")
    relationships = [
        (node_id, node_id, 0, "T", "stored") for node_id in VALID_IDS
    ] + more_relationships
    with pytest.raises(IntegrityError, match=fault):
        store.verify_store(
            nodes,
            create_local_df(spark, relationships, RELATIONSHIP_SCHEMA),
            nodes.limit(0),
            {},
            [],
        )


def test_consecutive_ids_are_packed_into_shared_bitmaps(spark):
    id_refs_df = spark.range(-640, 640).withColumns(
        {"is_node": lit(True), "is_held": lit(True)}
    )
    assert [
        bitmap.is_faulty for bitmap in store._build_id_bitmaps(id_refs_df).collect()
    ] == [False] * 20
