"""Graph schema discovery: label combinations, their properties, and each relationship type's endpoints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    inline,
    lit,
    struct,
    when,
)

from propgraph.functions.lists import label_text
from propgraph.headers import NODE, RELATIONSHIP, HeaderCell
from propgraph.model import (
    NODE_COLUMNS,
    RELATIONSHIP_COLUMNS,
    PropertyGraph,
    group_by_source,
    scan_source_group,
)
from propgraph.operators.frames import column, create_local_df, union_all
from propgraph.operators.joins import skew_join

# Placeholder for the labels of an endpoint with no matching node.
MISSING_LABELS = "(missing)"


def describe_labels(graph: PropertyGraph) -> DataFrame:
    """Summarize each label combination: row count, distinct id count, and properties set in any or all rows."""
    nodes = graph.nodes()
    properties = sorted(set(nodes.columns) - set(NODE_COLUMNS))

    def list_populated_properties(min_count: Column) -> Column:
        names = array(
            *(when(count(column(name)) >= min_count, name) for name in properties)
        )
        return array_compact(names.cast("array<string>"))

    return nodes.groupBy(label_text(col("node_labels")).alias("label_text")).agg(
        count("*").alias("n_rows"),
        count_distinct("node_id").alias("n_ids"),
        list_populated_properties(lit(1)).alias("used_properties"),
        list_populated_properties(count("*")).alias("required_properties"),
    )


def describe_properties(graph: PropertyGraph) -> DataFrame:
    """Summarize each populated ``property`` per label combination or relationship type.

    The result includes its ``header_type``, non-null count (``n_filled``) and total row count (``n_rows``).
    """
    scans = [
        (NODE, label_text(col("node_labels")), table.rows, NODE_COLUMNS)
        for table in graph.node_tables
    ]
    scans += [
        (RELATIONSHIP, col("rel_type"), scan_source_group(tables), RELATIONSHIP_COLUMNS)
        for tables in group_by_source(graph.relationship_tables)
    ]
    schema = "kind string, name string, property string, header_type string, n_rows bigint, n_filled bigint"
    summaries = [create_local_df(graph.spark, [], schema)]
    for kind, name, df, key_columns in scans:
        cells = [
            HeaderCell.for_property(field)
            for field in df.schema
            if field.name not in key_columns
        ]
        if cells:
            summaries.append(
                _count_populated(df, name, cells).withColumn("kind", lit(kind))
            )
    return union_all(summaries)


def describe_relationship_types(graph: PropertyGraph) -> DataFrame:
    """Count relationships by type and endpoint labels, merging the labels of all rows with the same node id."""
    labels = (
        graph.nodes()
        .select("node_id", explode_outer("node_labels").alias("label"))
        .groupBy("node_id")
        .agg(label_text(collect_set("label")).alias("labels"))
    )
    return (
        with_endpoint_columns(
            graph.relationships().select("rel_type", "start_id", "end_id"), labels
        )
        .fillna(MISSING_LABELS, ["start_labels", "end_labels"])
        .groupBy("rel_type", "start_labels", "end_labels")
        .agg(
            count("*").alias("n_relationships"),
            count_distinct("start_id").alias("n_starts"),
            count_distinct("end_id").alias("n_ends"),
        )
    )


def with_endpoint_columns(relationships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each node column as ``start_<name>`` and ``end_<name>``. ``nodes`` must have one row per id."""
    for endpoint in ("start", "end"):
        names = [
            f"{endpoint}_id" if name == "node_id" else f"{endpoint}_{name}"
            for name in nodes.columns
        ]
        relationships = skew_join(
            relationships, nodes.toDF(*names), f"{endpoint}_id", "left"
        )
    return relationships


def _count_populated(
    df: DataFrame, group_key: Column, cells: Sequence[HeaderCell]
) -> DataFrame:
    stats = (
        struct(
            lit(cell.name).alias("property"),
            lit(cell.full_type).alias("header_type"),
            count(column(cell.name)).alias("n_filled"),
        )
        for cell in cells
    )
    counts = df.groupBy(group_key.alias("_group")).agg(
        count("*").alias("n_rows"), array(*stats).alias("_figures")
    )
    return counts.select(
        col("_group").alias("name"), "n_rows", inline("_figures")
    ).filter(col("n_filled") > 0)
