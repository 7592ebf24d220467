"""Declare how raw text tables map to a property graph, and build the graph from those specs.

A spec is plain data: it names a table and the fields to parse from it. Building a spec does not trigger a
Spark job. It returns a lazily evaluated graph and the rows that failed to parse.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit

from propgraph.functions.cells import is_missing
from propgraph.functions.lists import translate
from propgraph.model import NodeTable, PropertyGraph, RelationshipTable
from propgraph.operators.frames import column, union_all
from propgraph.operators.joins import skew_left_join
from propgraph.operators.parsing import ValidationResult, Field, parse_rows

RawTables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Lookup:
    """Properties from a lookup table that shares the node's key column.

    The tables are left-joined on the raw key string, so duplicate keys produce duplicate nodes.
    """

    table: str
    properties: Sequence[Field]


@dataclass(frozen=True)
class TypeByCell:
    """A mapping from values of the raw column ``source`` to relationship types. Unmapped rows are skipped."""

    source: str
    types: Mapping[str, str]

    @property
    def names(self) -> tuple[str, ...]:
        """The distinct relationship types, in declaration order."""
        return tuple(dict.fromkeys(self.types.values()))

    def only(self, rel_types: Collection[str]) -> TypeByCell:
        """Return a copy of this mapping restricted to ``rel_types``."""
        return replace(
            self,
            types={
                raw_value: name
                for raw_value, name in self.types.items()
                if name in rel_types
            },
        )

    def value(self) -> Column:
        """Return the row's relationship type, or null if its value is unmapped."""
        return translate(column(self.source), self.types)

    def assign(self, raw_df: DataFrame) -> DataFrame:
        """Filter to rows with a mapped type and add ``rel_type``. The filter is pushed down to the scan."""
        return raw_df.filter(column(self.source).isin(list(self.types))).withColumn(
            "rel_type", self.value()
        )


@dataclass(frozen=True, kw_only=True)
class Spec(ABC):
    """Base class for node and relationship specs.

    Attributes:
        table: the name of the raw table to read.
        properties: the fields that become properties.
        where: a SQL filter on the raw columns. Filtered-out rows are skipped, not reported as rejected.
        for_each: an array field to explode into one row per element. Other fields can use this field as
            their source to read the element.
    """

    table: str
    properties: Sequence[Field] = ()
    where: str | None = None
    for_each: Field | None = None

    @property
    @abstractmethod
    def fields(self) -> Sequence[Field]:
        """All fields parsed from the spec's own table."""

    @abstractmethod
    def build(self, tables: RawTables) -> ValidationResult[PropertyGraph]:
        """Build the graph for this spec and return it with the rejected rows."""

    def restricted(self, condition: str) -> Spec:
        """Return a copy of this spec with an additional SQL filter."""
        return replace(
            self, where=f"({self.where}) AND ({condition})" if self.where else condition
        )

    def _raw(self, tables: RawTables) -> DataFrame:
        return (
            tables[self.table].filter(self.where) if self.where else tables[self.table]
        )

    def _parse(
        self,
        raw_df: DataFrame,
        keep_cols: Sequence[str] = (),
        *,
        distinct: bool = False,
    ) -> ValidationResult[DataFrame]:
        """Parse the fields. An invalid cell rejects its whole row; invalid exploded elements are rejected individually."""
        fields, rejected_dfs = self.fields, []
        if self.for_each:
            array_field = self.for_each
            row_fields = [f for f in fields if f.source != array_field.name]
            passthrough_cols = [
                name
                for name in raw_df.columns
                if name in (*keep_cols, array_field.source)
            ]
            row_result = parse_rows(
                raw_df.filter(~is_missing(column(array_field.source))),
                self.table,
                row_fields,
                passthrough_cols,
            )
            raw_df = row_result.accepted.withColumn(
                array_field.name, explode(array_field.parse(column(array_field.source)))
            )
            fields = [f for f in fields if f not in row_fields]
            keep_cols, rejected_dfs = [*keep_cols, *_field_names(row_fields)], [
                row_result.rejected
            ]
        if distinct:
            raw_df = raw_df.select(
                *map(column, dict.fromkeys([*keep_cols, *(f.source for f in fields)]))
            ).distinct()
        parsed = parse_rows(raw_df, self.table, fields, keep_cols)
        return ValidationResult(
            parsed.accepted, union_all([*rejected_dfs, parsed.rejected])
        )


@dataclass(frozen=True, kw_only=True)
class NodeSpec(Spec):
    """Map each table row to a node with ``label``. With ``distinct``, deduplicate on the source columns first."""

    label: str
    key: Field
    lookups: Sequence[Lookup] = ()
    distinct: bool = False

    @property
    def fields(self) -> Sequence[Field]:
        return [self.key, *self.properties]

    def build(self, tables: RawTables) -> ValidationResult[PropertyGraph]:
        join_keys = [self.key.source] if self.lookups else []
        parsed = self._parse(self._raw(tables), join_keys, distinct=self.distinct)
        df = parsed.accepted
        rejected_dfs = [parsed.rejected]
        properties = _field_names(self.properties)
        for lookup in self.lookups:
            lookup_result = parse_rows(
                tables[lookup.table],
                lookup.table,
                [self.key, *lookup.properties],
                join_keys,
            )
            # Keys are already non-null, but the explicit filter lets both branches of the join reuse one shuffle.
            df = df.filter(column(self.key.source).isNotNull())
            df = skew_left_join(
                df, lookup_result.accepted.drop(self.key.name), self.key.source
            )
            rejected_dfs.append(lookup_result.rejected)
            properties += _field_names(lookup.properties)
        node_table = NodeTable.declare(
            df, id_column=self.key.name, labels=[self.label], properties=properties
        )
        return ValidationResult(PropertyGraph([node_table]), union_all(rejected_dfs))


@dataclass(frozen=True, kw_only=True)
class RelationshipSpec(Spec):
    """Map each table row to a relationship from ``start`` to ``end``, with a generated id.

    With a ``TypeByCell``, the graph has one table per type. Each can be read independently, and reading
    them together takes a single scan.

    Attributes:
        connects: the labels of the start and end nodes.
        properties_by_type: additional properties for specific relationship types.
    """

    rel_type: str | TypeByCell
    start: Field
    end: Field
    connects: tuple[str, str] | None = None
    properties_by_type: Mapping[str, Sequence[Field]] = field(default_factory=dict)

    @property
    def rel_types(self) -> tuple[str, ...]:
        """The relationship types this spec builds."""
        return (
            (self.rel_type,) if isinstance(self.rel_type, str) else self.rel_type.names
        )

    @property
    def fields(self) -> Sequence[Field]:
        return [self.start, self.end, *self._properties(self.rel_types)]

    def build(self, tables: RawTables) -> ValidationResult[PropertyGraph]:
        raw_df = self._raw(tables)
        if isinstance(self.rel_type, str):
            parsed = self._parse(raw_df)
            df = parsed.accepted.withColumn("rel_type", lit(self.rel_type))
        else:
            parsed = self._parse(self.rel_type.assign(raw_df), ["rel_type"])
            df = parsed.accepted
        return ValidationResult(self.declare(df), parsed.rejected)

    def declare(self, rows: DataFrame) -> PropertyGraph:
        """Build the spec's graph from rows that already have ``rel_type`` and a typed column per field."""
        combined_table = RelationshipTable.declare(
            rows,
            start_column=self.start.name,
            end_column=self.end.name,
            type_column="rel_type",
            properties=_field_names(self._properties(self.rel_types)),
            connects=self.connects,
        )
        tables = [
            combined_table.of_type(name, _field_names(self._properties([name])))
            for name in self.rel_types
        ]
        return PropertyGraph(relationship_tables=tables)

    def _properties(self, rel_types: Sequence[str]) -> list[Field]:
        type_specific_fields = (
            f for name in rel_types for f in self.properties_by_type.get(name, ())
        )
        return list(dict.fromkeys([*self.properties, *type_specific_fields]))


def build_graph(
    tables: RawTables, specs: Sequence[Spec]
) -> ValidationResult[PropertyGraph]:
    """Build one graph from several specs and return it with the rows rejected by any of them."""
    results = [spec.build(tables) for spec in specs]
    graph = PropertyGraph.combining([result.accepted for result in results])
    rejected_dfs = (
        result.rejected
        for spec, result in zip(specs, results)
        if not _has_redundant_validation(spec, specs)
    )
    return ValidationResult(graph, union_all(rejected_dfs))


def _has_redundant_validation(spec: Spec, specs: Sequence[Spec]) -> bool:
    """Check whether a node spec already covers this relationship spec's rejected rows, so a scan can be skipped."""
    validated_fields = {f for f in spec.fields if f.is_checked}
    return isinstance(spec, RelationshipSpec) and any(
        isinstance(other, NodeSpec)
        and (other.table, other.where, other.for_each, other.distinct)
        == (spec.table, spec.where, None, False)
        and validated_fields <= set(other.fields)
        for other in specs
    )


def _field_names(fields: Sequence[Field]) -> list[str]:
    return [f.name for f in fields]
