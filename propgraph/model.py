"""The property graph: node and relationship tables as lazy DataFrames.

Node rows have ``node_id``, ``node_labels`` and their properties. Relationship rows have ``edge_id``,
``start_id``, ``end_id``, ``rel_type`` and their properties. All labels share a single node id space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import IntegralType

from propgraph.errors import SchemaError
from propgraph.functions.lists import normalize_labels, string_array_literal
from propgraph.operators.frames import column, create_local_df, union_all

NODE_COLUMNS = ("node_id", "node_labels")
RELATIONSHIP_COLUMNS = ("edge_id", "start_id", "end_id", "rel_type")

# Column names, or a mapping from property name to source column.
Properties = Sequence[str] | Mapping[str, str]


@dataclass(frozen=True, eq=False)
class NodeTable:
    """Nodes with the same property columns. ``labels`` is set if all rows are known to share them."""

    rows: DataFrame
    labels: tuple[str, ...] | None = None

    @classmethod
    def declare(
        cls,
        rows: DataFrame,
        *,
        id_column: str,
        labels: Iterable[str] = (),
        labels_column: str | None = None,
        properties: Properties = (),
    ) -> NodeTable:
        """Map a DataFrame to nodes. Each node gets all ``labels``, plus those in its ``labels_column``."""
        implied_labels = _normalize_labels(labels)
        node_labels = string_array_literal(implied_labels)
        if labels_column:
            row_labels = _require_column(rows, labels_column)
            node_labels = (
                concat(node_labels, coalesce(row_labels, string_array_literal()))
                if implied_labels
                else row_labels
            )
        nodes = rows.select(
            _id_column(rows, id_column).alias("node_id"),
            node_labels.alias("node_labels"),
            *_property_columns(rows, properties, NODE_COLUMNS),
        )
        return cls(nodes, None if labels_column else implied_labels)

    @property
    def properties(self) -> tuple[str, ...]:
        """The names of the property columns, in table order."""
        return tuple(name for name in self.rows.columns if name not in NODE_COLUMNS)


@dataclass(frozen=True, eq=False)
class RelationshipTable:
    """The relationships in ``source``, filtered by ``rel_type`` if it is set.

    ``connects`` optionally declares the expected labels of the start and end nodes.
    If ``has_own_ids`` is false, ids are generated and may collide with those of another table.
    """

    source: DataFrame
    properties: tuple[str, ...]
    rel_type: str | None = None
    connects: tuple[str, str] | None = None
    has_own_ids: bool = False

    @classmethod
    def declare(
        cls,
        rows: DataFrame,
        *,
        start_column: str,
        end_column: str,
        rel_type: str | None = None,
        type_column: str | None = None,
        id_column: str | None = None,
        properties: Properties = (),
        connects: tuple[str, str] | None = None,
    ) -> RelationshipTable:
        """Map a DataFrame to relationships of one ``rel_type``, or of the types in ``type_column``.

        Without ``id_column`` the rows get generated ids, which are unique within this table.
        """
        if (rel_type is None) == (type_column is None):
            raise SchemaError("Give either rel_type or type_column")
        source = rows.select(
            (
                _id_column(rows, id_column)
                if id_column
                else monotonically_increasing_id()
            ).alias("edge_id"),
            _id_column(rows, start_column).alias("start_id"),
            _id_column(rows, end_column).alias("end_id"),
            (
                _require_column(rows, type_column) if type_column else lit(rel_type)
            ).alias("rel_type"),
            *_property_columns(rows, properties, RELATIONSHIP_COLUMNS),
        )
        return cls(source, tuple(properties), rel_type, connects, bool(id_column))

    @property
    def rows(self) -> DataFrame:
        """The table's relationships."""
        return scan_source_group([self])

    def of_type(
        self, rel_type: str, properties: Sequence[str] | None = None
    ) -> RelationshipTable:
        """Return a table filtered to one relationship type, optionally with a subset of the properties."""
        selected = self.properties if properties is None else tuple(properties)
        if self.rel_type not in (None, rel_type) or not set(selected) <= set(
            self.properties
        ):
            raise SchemaError(
                f"The table has no type {rel_type!r} with the properties {list(selected)}"
            )
        return replace(self, properties=selected, rel_type=rel_type)


@dataclass(frozen=True, eq=False)
class PropertyGraph:
    """A set of node and relationship tables that can be scanned as one graph."""

    node_tables: Sequence[NodeTable] = ()
    relationship_tables: Sequence[RelationshipTable] = ()

    @property
    def spark(self) -> SparkSession:
        """The session that the graph's tables belong to."""
        dfs = [table.rows for table in self.node_tables]
        dfs += [table.source for table in self.relationship_tables]
        return dfs[0].sparkSession if dfs else SparkSession.active()

    def nodes(
        self, labels: Iterable[str] | None = None, *, exact: bool = True
    ) -> DataFrame:
        """Return all nodes, or those with the given labels. Extra labels are allowed if ``exact`` is false.

        Properties missing from a row's table are null. Tables that cannot match are not scanned.
        """
        scans = [table.rows for table in self.node_tables]
        if labels is not None:
            requested = _normalize_labels(labels)
            actual = normalize_labels(col("node_labels"))
            matches = (
                actual
                if exact
                else array_intersect(actual, string_array_literal(requested))
            ) == string_array_literal(requested)
            scans = [
                table.rows.filter(matches)
                for table in self.node_tables
                if table.labels in (None, requested)
                or (not exact and set(requested) <= set(table.labels))
            ]
        return self._union(scans, "node_id bigint, node_labels array<string>")

    def node_ids(self) -> DataFrame:
        """Return the distinct node ids in a ``node_id`` column."""
        scans = [table.rows.select("node_id") for table in self.node_tables]
        return self._union(scans, "node_id bigint").distinct()

    def relationships(self, rel_type: str | None = None) -> DataFrame:
        """Return all relationships, or those of one type. Tables with the same source share a single scan."""
        tables = self.relationship_tables
        if rel_type is not None:
            tables = [
                table.of_type(rel_type)
                for table in tables
                if table.rel_type in (None, rel_type)
            ]
        scans = [scan_source_group(group) for group in group_by_source(tables)]
        return self._union(
            scans, "edge_id bigint, start_id bigint, end_id bigint, rel_type string"
        )

    def label_combinations(self) -> DataFrame:
        """Return the distinct label sets as sorted arrays in ``node_labels``. Declared labels need no scan."""
        declared = [
            (list(table.labels),)
            for table in self.node_tables
            if table.labels is not None
        ]
        scans = [
            table.rows.select(normalize_labels(col("node_labels")).alias("node_labels"))
            for table in self.node_tables
            if table.labels is None
        ]
        return union_all(
            [create_local_df(self.spark, declared, "node_labels array<string>"), *scans]
        ).distinct()

    def relationship_types(self) -> DataFrame:
        """Return the distinct relationship types in ``rel_type``. Declared types need no scan."""
        tables = self.relationship_tables
        declared = [(table.rel_type,) for table in tables if table.rel_type is not None]
        scans = [
            table.rows.select("rel_type") for table in tables if table.rel_type is None
        ]
        return union_all(
            [create_local_df(self.spark, declared, "rel_type string"), *scans]
        ).distinct()

    @classmethod
    def combining(cls, graphs: Sequence[PropertyGraph]) -> PropertyGraph:
        """Combine the tables of several graphs into one graph."""
        return cls(
            [table for graph in graphs for table in graph.node_tables],
            [table for graph in graphs for table in graph.relationship_tables],
        )

    @classmethod
    def from_scans(
        cls, nodes: DataFrame | None, relationships: DataFrame | None = None
    ) -> PropertyGraph:
        """Build a graph from DataFrames with the schemas returned by ``nodes()`` and ``relationships()``."""
        node_tables, relationship_tables = [], []
        if nodes is not None:
            properties = [name for name in nodes.columns if name not in NODE_COLUMNS]
            node_tables.append(
                NodeTable.declare(
                    nodes,
                    id_column="node_id",
                    labels_column="node_labels",
                    properties=properties,
                )
            )
        if relationships is not None:
            relationship_tables.append(
                RelationshipTable.declare(
                    relationships,
                    id_column="edge_id" if "edge_id" in relationships.columns else None,
                    start_column="start_id",
                    end_column="end_id",
                    type_column="rel_type",
                    properties=[
                        name
                        for name in relationships.columns
                        if name not in RELATIONSHIP_COLUMNS
                    ],
                )
            )
        return cls(node_tables, relationship_tables)

    def _union(self, scans: Sequence[DataFrame], fallback_schema: str) -> DataFrame:
        types = {}
        for name, data_type in (entry for scan in scans for entry in scan.dtypes):
            if types.setdefault(name, data_type) != data_type:
                raise SchemaError(
                    f"Property {name!r} is both {types[name]} and {data_type}; scan its tables one by one"
                )
        return (
            union_all(scans)
            if scans
            else create_local_df(self.spark, [], fallback_schema)
        )


def group_by_source(
    tables: Iterable[RelationshipTable],
) -> list[list[RelationshipTable]]:
    """Group single-type tables that share a source DataFrame."""
    groups = defaultdict(list)
    for table in tables:
        groups[id(table if table.rel_type is None else table.source)].append(table)
    return list(groups.values())


def scan_source_group(tables: Sequence[RelationshipTable]) -> DataFrame:
    """Return the rows of one ``group_by_source`` group, scanning its source only once."""
    source = tables[0].source
    if tables[0].rel_type is None:
        return source.select(*RELATIONSHIP_COLUMNS, *map(column, tables[0].properties))
    types_by_property = defaultdict(list)
    for table in tables:
        for name in table.properties:
            types_by_property[name].append(table.rel_type)
    rel_type = col("rel_type")
    properties = [
        when(rel_type.isin(types), column(name)).alias(name)
        for name, types in types_by_property.items()
    ]
    filtered = source.filter(rel_type.isin([table.rel_type for table in tables]))
    return filtered.select(*RELATIONSHIP_COLUMNS, *properties)


def _normalize_labels(labels: Iterable[str]) -> tuple[str, ...]:
    return (labels,) if isinstance(labels, str) else tuple(sorted(set(labels)))


def _require_column(rows: DataFrame, name: str) -> Column:
    if name not in rows.columns:
        raise SchemaError(
            f"Declared column {name!r} is absent; the table has {rows.columns}"
        )
    return column(name)


def _id_column(rows: DataFrame, name: str) -> Column:
    value = _require_column(rows, name)
    data_type = rows.schema[name].dataType
    if not isinstance(data_type, IntegralType):
        raise SchemaError(
            f"Id column {name!r} must hold integers, not {data_type.simpleString()}"
        )
    return value.cast("bigint")


def _property_columns(
    rows: DataFrame, properties: Properties, reserved: Sequence[str]
) -> list[Column]:
    names = [name.lower() for name in (*reserved, *properties)]
    if len(set(names)) < len(names):
        raise SchemaError(
            f"Properties {list(properties)} must differ from each other and from {reserved}"
        )
    sources = (
        properties
        if isinstance(properties, Mapping)
        else {name: name for name in properties}
    )
    return [
        _require_column(rows, source).alias(name) for name, source in sources.items()
    ]
