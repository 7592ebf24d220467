"""Rebuild a property graph from exported files, deriving the schema from their headers alone."""

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    raise_error,
    when,
)

from propgraph import files
from propgraph.functions.lists import ARRAY_DELIMITER
from propgraph.headers import NODE, RELATIONSHIP, Header, HeaderCell
from propgraph.manifest import HEADER_FILE, FileGroup, Manifest, csv_root
from propgraph.model import PropertyGraph


def read_export(
    spark: SparkSession,
    destination: str,
    *,
    names: Collection[str] | None = None,
    split_lists: bool = True,
) -> PropertyGraph:
    """Read a complete export as a graph.

    Args:
        names: the label texts and relationship types to read. Defaults to all.
        split_lists: if false, list properties are left as delimited strings.
    """
    groups = [
        group
        for group in Manifest.load(spark, destination).groups
        if names is None or group.name in names
    ]
    locations = [
        (group.header_path(destination), group.folder(destination)) for group in groups
    ]
    return read_exported_groups(spark, locations, split_lists=split_lists)


def find_file_groups(spark: SparkSession, destination: str) -> list[tuple[str, str]]:
    """List the header and data paths of every folder at the destination, ignoring the manifest."""
    parents = [
        files.join(csv_root(destination), f"kind={kind}")
        for kind in (NODE, RELATIONSHIP)
    ]
    folders = [
        files.join(parent, name)
        for parent in parents
        for name in files.list_directory(spark, parent)
    ]
    return [(files.join(folder, HEADER_FILE), folder) for folder in folders]


def read_exported_groups(
    spark: SparkSession,
    locations: Iterable[tuple[str, str]],
    *,
    split_lists: bool = True,
) -> PropertyGraph:
    """Read a graph from (header file, data folder) pairs written by this library.

    Groups with identical headers are read as one table. A malformed record fails the job that reads it.
    Use ``sources.bulk_tree`` for third-party files, which may have different line endings.
    """
    paths_by_header = defaultdict(list)
    for header_path, data_path in locations:
        paths_by_header[Header.parse(files.read_text(spark, header_path))].append(
            data_path
        )

    node_tables, relationship_tables = [], []
    for header, paths in paths_by_header.items():
        raw_df = _csv_reader(spark, len(header.cells)).csv(
            paths, mode="FAILFAST", recursiveFileLookup=True
        )
        parsed_df = raw_df.select(
            *(
                _parse_field(cell, col(f"field_{index}"), split_lists).alias(
                    cell.column
                )
                for index, cell in enumerate(header.cells)
            )
        )
        if header.kind == NODE:
            node_tables += PropertyGraph.from_scans(parsed_df).node_tables
        else:
            relationship_tables += PropertyGraph.from_scans(
                None, parsed_df
            ).relationship_tables
    return PropertyGraph(node_tables, relationship_tables)


def label_field() -> Column:
    """Reconstruct the original ``:LABEL`` field of a node read from a file."""
    return coalesce(array_join("node_labels", ARRAY_DELIMITER), lit(""))


def audit_export(spark: SparkSession, destination: str) -> DataFrame:
    """Count the records an importer would read at the destination, using the files rather than the manifest.

    Returns one row per ``kind`` and ``name`` (label text or type), with ``n_records`` and ``n_distinct``,
    the number of distinct node ids or (start id, end id) pairs.
    """
    graph = read_exported_groups(spark, find_file_groups(spark, destination))
    nodes = graph.nodes().select(lit(NODE), label_field(), "node_id", "node_id")
    relationships = graph.relationships().select(
        lit(RELATIONSHIP), "rel_type", "start_id", "end_id"
    )
    return (
        nodes.union(relationships)
        .toDF("kind", "name", "first_id", "second_id")
        .groupBy("kind", "name")
        .agg(
            count("*").alias("n_records"),
            count_distinct("first_id", "second_id").alias("n_distinct"),
        )
    )


def count_records(
    spark: SparkSession, destination: str, groups: Sequence[FileGroup]
) -> list[int]:
    """Count the records in each group's files."""
    records = _csv_reader(spark, 1, "kind string", "name string").csv(
        csv_root(destination)
    )
    count_rows = records.groupBy("kind", "name").count().collect()
    counts = {(kind, name): n_records for kind, name, n_records in count_rows}
    return [counts.get((group.kind, group.folder_name), 0) for group in groups]


def _csv_reader(
    spark: SparkSession, n_fields: int, *partition_columns: str
) -> DataFrameReader:
    schema = ", ".join(
        [*(f"field_{index} string" for index in range(n_fields)), *partition_columns]
    )
    # By default, quoted empty fields are also read as null. Setting nullValue to a sentinel that never occurs
    # keeps them as empty strings. An explicit lineSep preserves carriage returns inside fields.
    return spark.read.schema(schema).options(
        multiLine=True,
        escape='"',
        charToEscapeQuoteEscaping='"',
        lineSep="\n",
        nullValue=uuid.uuid4().hex,
    )


def _parse_field(cell: HeaderCell, text: Column, split_lists: bool) -> Column:
    if cell.is_list and not split_lists:
        return text
    value = cell.read(text, non_finite=True)
    if not cell.is_checked:
        return value
    return coalesce(
        value, when(text != "", raise_error(concat(lit(f"Malformed {cell}: "), text)))
    )
