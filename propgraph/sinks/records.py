"""Plan a graph's file groups and render its rows as CSV records.

Each folder has its own columns, so Spark's CSV writer would need one pass over the graph per folder.
Rendering each record as a line of text allows writing all folders in a single pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from propgraph import files
from propgraph.errors import SchemaError
from propgraph.functions.csv_fields import quote_field
from propgraph.functions.lists import ARRAY_DELIMITER, label_text, translate
from propgraph.headers import LABEL, NODE, RELATIONSHIP, TYPE, Header, HeaderCell
from propgraph.manifest import FileGroup, build_folder_names, max_file_groups
from propgraph.model import (
    NodeTable,
    PropertyGraph,
    RelationshipTable,
    group_by_source,
    scan_source_group,
)
from propgraph.operators.frames import column, create_local_df, union_all
from propgraph.session import run_concurrently

# Holds a row's label text or relationship type. Property names cannot contain a colon, so this cannot collide.
_GROUP_COLUMN = ":group"

# Label texts and types matching this pattern never need quoting.
_PLAIN_NAME_PATTERN = re.compile(r"[\w|]+")


@dataclass(frozen=True)
class _GroupContribution:
    """The properties and record count that one scan adds to a file group. Declared groups have no count."""

    name: str
    properties: Sequence[HeaderCell]
    n_records: int | None = None


@dataclass(frozen=True)
class _Scan:
    """A single pass over one or more of the graph's tables."""

    kind: str
    rows: DataFrame
    properties: Sequence[HeaderCell]
    declared: Sequence[_GroupContribution] | None

    @classmethod
    def of_nodes(cls, table: NodeTable) -> _Scan:
        cells = _header_cells(table.rows, table.properties)
        if table.labels is None:
            return cls(
                NODE,
                table.rows.withColumn(_GROUP_COLUMN, label_text(col("node_labels"))),
                cells,
                None,
            )
        name = ARRAY_DELIMITER.join(table.labels)
        return cls(
            NODE,
            table.rows.withColumn(_GROUP_COLUMN, lit(name)),
            cells,
            [_GroupContribution(name, cells)],
        )

    @classmethod
    def of_relationships(cls, tables: Sequence[RelationshipTable]) -> _Scan:
        df = scan_source_group(tables).withColumn(_GROUP_COLUMN, col("rel_type"))
        contributions = [
            _GroupContribution(table.rel_type, _header_cells(df, table.properties))
            for table in tables
        ]
        cells = list(
            dict.fromkeys(
                cell for contrib in contributions for cell in contrib.properties
            )
        )
        return cls(
            RELATIONSHIP,
            df,
            cells,
            None if tables[0].rel_type is None else contributions,
        )

    def shares(self) -> Sequence[_GroupContribution]:
        """Return the declared contributions, or infer the groups and their populated properties from the data."""
        if self.declared is not None:
            return self.declared
        count_exprs = [count(column(cell.name)) for cell in self.properties]
        limit = max_file_groups(self.rows.sparkSession)
        group_stats = (
            self.rows.groupBy(_GROUP_COLUMN)
            .agg(count("*"), *count_exprs)
            .take(limit + 1)
        )
        if len(group_stats) > limit:
            raise SchemaError(
                f"The graph would need more than {limit} {self.kind} folders"
            )
        if any(row[0] is None for row in group_stats):
            raise SchemaError("A relationship without a type cannot be exported")
        return [
            _GroupContribution(
                name,
                [cell for cell, n_values in zip(self.properties, counts) if n_values],
                n_records,
            )
            for name, n_records, *counts in group_stats
        ]


class RecordPlan:
    """The file groups of a graph, nodes first, and the CSV records for each group."""

    def __init__(self, graph: PropertyGraph):
        self._spark = graph.spark
        self._scans = [_Scan.of_nodes(table) for table in graph.node_tables]
        self._scans += [
            _Scan.of_relationships(group)
            for group in group_by_source(graph.relationship_tables)
        ]
        self._shares = run_concurrently(
            self._spark, *(scan.shares for scan in self._scans)
        )
        self.groups = [*self._groups(NODE), *self._groups(RELATIONSHIP)]

    def records(self, groups: Sequence[FileGroup]) -> DataFrame:
        """Return the ``record`` lines of the given groups, each with its ``kind`` and folder ``name``."""
        dfs = []
        for scan, contributions in zip(self._scans, self._shares):
            names = {contrib.name for contrib in contributions}
            target_groups = [
                group
                for group in groups
                if group.kind == scan.kind and group.name in names
            ]
            if target_groups:
                df = (
                    scan.rows
                    if len(target_groups) == len(names)
                    else scan.rows.filter(_in_file_groups(target_groups))
                )
                dfs.append(self._render(scan, df, target_groups))
        return union_all(
            dfs
            or [
                create_local_df(
                    self._spark, [], "kind string, name string, record string"
                )
            ]
        )

    def by_scan(self, groups: Sequence[FileGroup]) -> list[list[FileGroup]]:
        """Batch the groups by the first scan that contributes to each, to avoid repeating scans when writing."""
        batches, pending = [], list(groups)
        for scan, contributions in zip(self._scans, self._shares):
            names = {contrib.name for contrib in contributions}
            batches.append(
                [
                    group
                    for group in pending
                    if group.kind == scan.kind and group.name in names
                ]
            )
            pending = [group for group in pending if group not in batches[-1]]
        return [batch for batch in batches if batch]

    def _properties(self, kind: str) -> list[HeaderCell]:
        """Return all properties of the given kind, in the order shared by all headers."""
        return list(
            dict.fromkeys(
                cell
                for scan in self._scans
                if scan.kind == kind
                for cell in scan.properties
            )
        )

    def _groups(self, kind: str) -> list[FileGroup]:
        by_name = defaultdict(list)
        for scan, contributions in zip(self._scans, self._shares):
            for contrib in contributions if scan.kind == kind else ():
                by_name[contrib.name].append(contrib)
        ordered_cells = self._properties(kind)
        groups = []
        folders = build_folder_names(
            by_name, ascii_only=not files.supports_unicode_filenames(self._spark)
        )
        for name, folder_name in sorted(folders.items()):
            cells = [
                cell
                for cell in ordered_cells
                if any(cell in contrib.properties for contrib in by_name[name])
            ]
            if len({cell.name for cell in cells}) < len(cells):
                raise SchemaError(
                    f"The tables of {name!r} disagree on a property's type: {list(map(str, cells))}"
                )
            counts = [contrib.n_records for contrib in by_name[name]]
            n_records = None if None in counts else sum(counts)
            groups.append(
                FileGroup(
                    kind, name, folder_name, Header.around(kind, cells), n_records
                )
            )
        return groups

    def _render(
        self, scan: _Scan, df: DataFrame, groups: Sequence[FileGroup]
    ) -> DataFrame:
        # Serialize properties in a separate projection, because quoting references each value more than once.
        serialized_df = df.withColumns(
            {cell.name: cell.write(column(cell.name)) for cell in scan.properties}
        )
        fields = []
        for cell in Header.around(scan.kind, self._properties(scan.kind)).cells:
            cell_groups = [group for group in groups if cell in group.header.cells]
            if cell_groups:
                field = _render_csv_field(cell, scan, groups)
                # concat_ws skips nulls, so the field is omitted for groups whose header lacks it.
                fields.append(
                    field
                    if len(cell_groups) == len(groups)
                    else when(_in_file_groups(cell_groups), field)
                )
        return serialized_df.select(
            lit(scan.kind).alias("kind"),
            translate(
                col(_GROUP_COLUMN), {group.name: group.folder_name for group in groups}
            ).alias("name"),
            concat_ws(",", *fields).alias("record"),
        )


def _render_csv_field(
    cell: HeaderCell, scan: _Scan, groups: Sequence[FileGroup]
) -> Column:
    """Return the non-null CSV field for a header cell. Properties must already be serialized to strings."""
    if cell in (LABEL, TYPE):
        all_names_plain = all(
            _PLAIN_NAME_PATTERN.fullmatch(group.name) for group in groups
        )
        return (
            col(_GROUP_COLUMN) if all_names_plain else quote_field(col(_GROUP_COLUMN))
        )
    if not cell.is_key and cell not in scan.properties:
        return lit("")
    text = column(cell.column).cast("string")
    return coalesce(quote_field(text) if cell.is_free_text else text, lit(""))


def _header_cells(df: DataFrame, properties: Sequence[str]) -> list[HeaderCell]:
    return [HeaderCell.for_property(df.schema[name]) for name in properties]


def _in_file_groups(groups: Sequence[FileGroup]) -> Column:
    return col(_GROUP_COLUMN).isin([group.name for group in groups])
