"""Resolve node id collisions in a graph whose ids were assigned independently per label."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from propgraph.errors import IntegrityError, SchemaError
from propgraph.functions.lists import string_array_literal, translate
from propgraph.model import NodeTable, PropertyGraph, group_by_source
from propgraph.operators.frames import column, explode_variants, union_all
from propgraph.operators.joins import skew_join
from propgraph.operators.ordering import with_global_index
from propgraph.workspace import materialize, write_scratch_table

ENTITY_COLUMNS = ["old_id", "label", "name"]

_ENDPOINT_COLUMNS = ("start_id", "end_id")


@dataclass(frozen=True)
class EntityIdentity:
    """Rules for identifying the entity a row refers to, in a graph of declared single-label tables.

    An entity is identified by its label and id. For labels with hashed ids, ``node_names`` gives the node
    property that disambiguates entities, and ``end_names`` gives the corresponding relationship property.
    """

    node_names: Mapping[str, str]
    end_names: Mapping[str, str]

    def of_node(self, table: NodeTable) -> dict[str, Column]:
        """Return the ``label`` and ``name`` expressions that identify a node table's entities."""
        if table.labels is None or len(table.labels) != 1:
            raise SchemaError("Every node table must declare exactly one label")
        [label] = table.labels
        name = column(self.node_names[label]) if label in self.node_names else lit("")
        return {"label": lit(label), "name": name}

    def of_end(
        self, graph: PropertyGraph, df: DataFrame, side: int
    ) -> dict[str, Column]:
        """Return the ``label`` and ``name`` expressions for a relationship's start (side 0) or end (side 1)."""
        if not all(
            table.rel_type and table.connects for table in graph.relationship_tables
        ):
            raise SchemaError(
                "Every relationship table must declare its type and the labels that it connects"
            )
        label = translate(
            col("rel_type"),
            {
                table.rel_type: table.connects[side]
                for table in graph.relationship_tables
            },
        )
        names = (
            when(label == end_label, column(name))
            for end_label, name in self.end_names.items()
            if name in df.columns
        )
        return {"label": label, "name": coalesce(*names, lit(""))}

    def census(self, graph: PropertyGraph) -> DataFrame:
        """Count the node rows and relationship endpoints for each ``id``, ``label`` and ``name``."""
        node_fields = {"id": "node_id", "is_row": lit(True)}
        nodes = [
            explode_variants(table.rows, node_fields | self.of_node(table))
            for table in graph.node_tables
        ]
        relationships = graph.relationships()
        endpoints = (
            {
                "id": endpoint,
                **self.of_end(graph, relationships, side),
                "is_row": lit(False),
            }
            for side, endpoint in enumerate(_ENDPOINT_COLUMNS)
        )
        counts = count_if("is_row").alias("n_rows"), count_if(~col("is_row")).alias(
            "n_ends"
        )
        return (
            union_all([*nodes, explode_variants(relationships, *endpoints)])
            .groupBy("id", "label", "name")
            .agg(*counts)
        )


def resolve_id_collisions(
    entity_counts: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    """Return an ``old_id`` to ``new_id`` mapping for the entities that need a new id.

    ``entity_counts`` is the materialized result of ``EntityIdentity.census``. When entities share an id, the
    top-ranked one keeps it: those with node rows rank first, with ties broken by label ``precedence``, then
    name. New ids count up from the maximum existing id, or down from the minimum if that would overflow.
    """
    rank = struct(
        col("n_rows") == 0,
        array_position(string_array_literal(precedence), col("label")),
        "label",
        "name",
    )
    ranked = entity_counts.withColumn("rank", rank).withColumnRenamed("id", "old_id")
    collisions = (
        ranked.groupBy("old_id")
        .agg(F.min("rank").alias("first"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    to_remap = skew_join(ranked, collisions, "old_id").filter(
        col("rank") != col("first")
    )
    to_remap = write_scratch_table(to_remap.select(*ENTITY_COLUMNS), n=count("*"))
    min_id, max_id = (
        bound or 0 for bound in entity_counts.agg(F.min("id"), F.max("id")).first()
    )
    offset = col("position") + 1
    if max_id + to_remap.figures["n"] < 2**63:
        new_id = max_id + offset
    elif min_id - to_remap.figures["n"] >= -(2**63):
        new_id = min_id - offset
    else:
        raise IntegrityError(
            "The ids reach both ends of the 64-bit range, which leaves no room for new ones"
        )
    return materialize(
        with_global_index(to_remap.rows, ENTITY_COLUMNS, "position").select(
            *ENTITY_COLUMNS, new_id.alias("new_id")
        )
    )


def remap_entity_ids(
    graph: PropertyGraph, identity: EntityIdentity, id_mapping: DataFrame
) -> PropertyGraph:
    """Apply ``id_mapping`` to the graph's node ids and relationship endpoints."""
    join_keys = [f"_{name}" for name in ENTITY_COLUMNS]
    lookup = id_mapping.select(*ENTITY_COLUMNS, "new_id").toDF(*join_keys, "_new_id")

    def remap_column(
        df: DataFrame, id_column: str, entity: dict[str, Column]
    ) -> DataFrame:
        keyed = df.withColumns(
            dict(zip(join_keys, (col(id_column), entity["label"], entity["name"])))
        )
        joined = skew_join(keyed, lookup, join_keys, "left")
        return joined.withColumn(id_column, coalesce("_new_id", id_column)).drop(
            *lookup.columns
        )

    nodes = [
        replace(
            table, rows=remap_column(table.rows, "node_id", identity.of_node(table))
        )
        for table in graph.node_tables
    ]
    relationships = []
    for tables in group_by_source(graph.relationship_tables):
        source = tables[0].source
        for side, endpoint in enumerate(_ENDPOINT_COLUMNS):
            source = remap_column(
                source, endpoint, identity.of_end(graph, source, side)
            )
        relationships += [replace(table, source=source) for table in tables]
    return PropertyGraph(nodes, relationships)
