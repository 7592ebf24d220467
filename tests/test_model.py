"""Tests for declaring node and relationship tables and scanning them as a property graph."""

import pytest

from propgraph import NodeTable, PropertyGraph, RelationshipTable, SchemaError
from propgraph.operators.frames import create_local_df
from tests.support import to_multiset


@pytest.fixture
def people(spark):
    rows = [
        (1, "Ana", ["Actor"]),
        (2, "Bo", None),
        (3, "Cy", ["Writer", "Actor", None]),
    ]
    return create_local_df(
        spark, rows, "key int, full_name string, roles array<string>"
    )


@pytest.fixture
def graph(spark, people):
    films_df = create_local_df(spark, [(10, 1999)], "key bigint, year int")
    relationships_df = create_local_df(
        spark,
        [(1, 10, "ACTED", "lead"), (3, 10, "WROTE", "stray"), (2, 10, "WATCHED", None)],
        "who int, what int, how string, part string",
    )
    rel_table = RelationshipTable.declare(
        relationships_df,
        start_column="who",
        end_column="what",
        type_column="how",
        properties=["part"],
    )
    person_table = NodeTable.declare(
        people,
        id_column="key",
        labels=["Person"],
        labels_column="roles",
        properties={"name": "full_name"},
    )
    return PropertyGraph(
        [
            person_table,
            NodeTable.declare(
                films_df, id_column="key", labels=["Work", "Film"], properties=["year"]
            ),
        ],
        [
            rel_table.of_type("ACTED"),
            rel_table.of_type("WROTE", []),
            rel_table.of_type("EDITED", []),
        ],
    )


def ids(nodes_df):
    return sorted(row.node_id for row in nodes_df.collect())


def test_node_scan_fills_missing_properties_with_null(graph):
    expected = [(1, "Ana", None), (2, "Bo", None), (3, "Cy", None), (10, None, 1999)]
    assert to_multiset(graph.nodes().select("node_id", "name", "year")) == to_multiset(
        expected
    )


def test_label_scan_supports_exact_and_subset_matching(graph):
    assert ids(graph.nodes(["Person"])) == [2]
    assert ids(graph.nodes(["Person", "Actor", "Actor"])) == [1]
    assert ids(graph.nodes(["Actor"], exact=False)) == [1, 3]
    assert ids(graph.nodes("Film", exact=False)) == [10]
    assert ids(graph.nodes(["Film"])) == []


def test_label_scan_prunes_non_matching_tables(graph):
    assert graph.nodes(["Person"]).columns == ["node_id", "node_labels", "name"]


def test_schema_lists_declared_and_observed_labels_and_types(graph):
    combinations = [
        ["Person"],
        ["Actor", "Person"],
        ["Actor", "Person", "Writer"],
        ["Film", "Work"],
    ]
    assert to_multiset(graph.label_combinations()) == to_multiset(
        [(labels,) for labels in combinations]
    )
    assert to_multiset(graph.relationship_types()) == to_multiset(
        [("ACTED",), ("WROTE",), ("EDITED",)]
    )


def test_tables_sharing_a_source_keep_their_own_rows_and_properties(graph):
    assert to_multiset(graph.relationships().drop("edge_id")) == to_multiset(
        [(1, 10, "ACTED", "lead"), (3, 10, "WROTE", None)]
    )
    assert to_multiset(graph.relationships("WROTE").drop("edge_id")) == to_multiset(
        [(3, 10, "WROTE")]
    )
    assert graph.relationships("WATCHED").count() == 0


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ({"id_column": "id"}, "'id' is absent"),
        ({"id_column": "key", "properties": ["age"]}, "'age' is absent"),
        ({"id_column": "key", "labels_column": "tags"}, "'tags' is absent"),
        ({"id_column": "full_name"}, "must hold integers"),
        ({"id_column": "key", "properties": {"Node_Id": "full_name"}}, "must differ"),
    ],
)
def test_invalid_node_declaration_raises_schema_error(people, arguments, complaint):
    with pytest.raises(SchemaError, match=complaint):
        NodeTable.declare(people, **arguments)


def test_relationship_table_requires_exactly_one_type_source(people):
    with pytest.raises(SchemaError, match="either"):
        RelationshipTable.declare(people, start_column="key", end_column="key")


def test_conflicting_property_types_are_not_silently_coerced(people):
    tables = [
        NodeTable.declare(
            people, id_column="key", labels=[label], properties={"code": source_column}
        )
        for label, source_column in (("A", "key"), ("B", "full_name"))
    ]
    assert PropertyGraph(tables).nodes(["B"]).count() == 3
    with pytest.raises(SchemaError, match="both int and string"):
        PropertyGraph(tables).nodes()
