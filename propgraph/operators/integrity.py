"""Bulk import integrity checks in Spark: unique node ids, existing endpoints and safe list elements.

Nodes and relationships use the schemas returned by ``PropertyGraph.nodes`` and ``relationships``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from propgraph.errors import IntegrityError
from propgraph.functions.lists import (
    element_problem,
    normalize_labels,
    label_text,
    string_array_literal,
    translate,
)
from propgraph.model import NODE_COLUMNS, PropertyGraph
from propgraph.operators.frames import find_any_row, column, explode_variants
from propgraph.operators.joins import BROADCAST_ROWS, flag_key_exists, skew_join
from propgraph.operators.ordering import repeat_rows
from propgraph.operators.parsing import ValidationResult
from propgraph.workspace import materialize


def label_priority(precedence: Sequence[str]) -> Column:
    """Score nodes by label text: earlier entries in ``precedence`` score higher, and unlisted ones lowest."""
    return array_position(
        string_array_literal(reversed(precedence)), label_text(col("node_labels"))
    )


def deduplicate_nodes(nodes: DataFrame, priority: Column | None = None) -> DataFrame:
    """Keep one whole row per ``node_id``, with the id's original row count in ``n_rows``.

    The row with the highest ``priority`` is kept. Ties go to the greatest row by column values, with nulls
    sorting lowest, so the result does not depend on input order.
    """
    rank = lit(0) if priority is None else priority
    candidate = struct(
        rank.alias("_rank"),
        *(column(name) for name in nodes.columns if name != "node_id"),
    )
    deduplicated = nodes.groupBy("node_id").agg(
        F.max(candidate).alias("_kept"), count("*").alias("n_rows")
    )
    return deduplicated.select("node_id", "_kept.*", "n_rows").drop("_rank")


def find_dropped_duplicates(nodes: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the rows ``deduplicate_nodes`` dropped to produce ``deduplicated``, including exact duplicates."""
    row = struct(*map(column, nodes.columns))
    duplicated_nodes = deduplicated.filter(col("n_rows") > 1).select(
        "node_id", row.alias("_kept")
    )
    dropped_counts = (
        skew_join(nodes, duplicated_nodes, "node_id")
        .groupBy(*map(column, nodes.columns))
        .agg((count("*") - bool_or(row == col("_kept")).cast("int")).alias("_dropped"))
    )
    return repeat_rows(dropped_counts, "_dropped").drop("copy_no")


def find_missing_endpoints(relationships: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Return the distinct endpoint ids that are missing from ``node_ids``, in an ``id`` column."""
    endpoints = relationships.select(
        explode(array("start_id", "end_id")).alias("id"), lit(False).alias("is_node")
    )
    ids = (
        endpoints.union(node_ids.select("*", lit(True)))
        .groupBy("id")
        .agg(bool_or("is_node").alias("is_node"))
    )
    return ids.filter(~col("is_node")).select("id")


def flag_missing_endpoints(
    relationships: DataFrame, node_ids: DataFrame, n_nodes: int | None = None
) -> DataFrame:
    """Add a ``missing`` column: ``start``, ``end``, ``both``, or null if both endpoints are in ``node_ids``.

    If ``n_nodes`` is known and small enough, the node ids are broadcast. Otherwise a first pass finds the
    missing ids to join against. That set is usually small too, which also avoids shuffling the relationships.
    """
    use_node_ids = n_nodes is not None and n_nodes <= BROADCAST_ROWS
    lookup = (
        broadcast(node_ids.distinct())
        if use_node_ids
        else materialize(find_missing_endpoints(relationships, node_ids))
    )
    flagged = flag_key_exists(
        flag_key_exists(relationships, "start_id", lookup, "_start_id"),
        "end_id",
        lookup,
        "_end_id",
    )
    start_missing, end_missing = (
        (col(f"_{endpoint}") != use_node_ids) | isnull(endpoint)
        for endpoint in ("start_id", "end_id")
    )
    missing = (
        when(start_missing & end_missing, "both")
        .when(start_missing, "start")
        .when(end_missing, "end")
    )
    return flagged.withColumn("missing", missing).drop("_start_id", "_end_id")


def drop_dangling_relationships(
    relationships: DataFrame, node_ids: DataFrame
) -> DataFrame:
    """Keep only relationships with both endpoints in ``node_ids``, which must be distinct."""
    for endpoint in ("start_id", "end_id"):
        relationships = skew_join(
            relationships, node_ids.toDF(endpoint), endpoint, "semi"
        )
    return relationships


def find_duplicate_ids(nodes: DataFrame, label_counts: dict[str, str]) -> DataFrame:
    """Return duplicate node ids, with ``labels_differ``, ``rows_differ`` and counts per label.

    ``label_counts`` maps each output column to the label whose rows it counts. Rows are compared by a
    64-bit hash to avoid shuffling their properties.
    """

    def has_multiple_values(text: Column) -> Column:
        return F.min(xxhash64(text)) != F.max(xxhash64(text))

    return (
        nodes.groupBy("node_id")
        .agg(
            count("*").alias("n_rows"),
            has_multiple_values(label_text(col("node_labels"))).alias("labels_differ"),
            has_multiple_values(
                to_json(struct(*map(column, nodes.drop("node_labels").columns)))
            ).alias("rows_differ"),
            *(
                count_if(array_contains("node_labels", label)).alias(name)
                for name, label in label_counts.items()
            ),
        )
        .filter(col("n_rows") > 1)
    )


def find_label_mismatches(
    graph: PropertyGraph, priority: Column | None = None
) -> DataFrame:
    """Return each endpoint ``id`` whose deduplicated node lacks the ``expected_label`` a relationship declares.

    The result also includes ``n_relationships`` and the node's label text as ``stored_label``. ``priority``
    may only reference the labels.
    """
    endpoint_labels = {
        table.rel_type: table.connects
        for table in graph.relationship_tables
        if table.rel_type
    }

    def project_endpoint(id_column: str, side: int) -> dict[str, Column | str]:
        labels = {
            rel_type: connects[side]
            for rel_type, connects in endpoint_labels.items()
            if connects
        }
        return {
            "node_id": id_column,
            "expected_label": translate(col("rel_type"), labels),
        }

    endpoints = explode_variants(
        graph.relationships(),
        project_endpoint("start_id", 0),
        project_endpoint("end_id", 1),
    )
    endpoint_counts = endpoints.groupBy("node_id", "expected_label").agg(
        count("*").alias("n_relationships")
    )
    deduplicated = deduplicate_nodes(graph.nodes().select(*NODE_COLUMNS), priority)
    labels = col("node_labels")
    return (
        skew_join(endpoint_counts, deduplicated, "node_id")
        .filter(~array_contains(normalize_labels(labels), col("expected_label")))
        .select("node_id", "expected_label", label_text(labels), "n_relationships")
        .toDF("id", "expected_label", "stored_label", "n_relationships")
    )


def find_unsafe_elements(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per list element that could be split or altered when serialized as delimited text."""
    projections = (
        {
            "column_name": lit(name),
            "owner_id": id_column,
            "elements": column(name).cast("array<string>"),
        }
        for name in _array_columns(df)
    )
    elements = explode_variants(df, *projections).select(
        "*", posexplode("elements").alias("index", "element")
    )
    return elements.select(
        "column_name",
        "owner_id",
        (col("index") + 1).alias("position"),
        "element",
        element_problem(col("element")).alias("problem"),
    ).filter(col("problem").isNotNull())


def reject_unsafe_lists(df: DataFrame, table_name: str) -> ValidationResult[DataFrame]:
    """Reject rows with a list element that would not round-trip through an export."""
    problems = (transform(column(name), element_problem) for name in _array_columns(df))
    reason = coalesce(
        *(get(array_compact(column_problems), 0) for column_problems in problems),
        lit(None).cast("string"),
    )
    rejected = df.filter(reason.isNotNull()).select(
        lit(table_name).alias("table_name"),
        reason.alias("reason"),
        to_json(struct("*")).alias("row"),
    )
    return ValidationResult(df.filter(reason.isNull()), rejected)


def require_unique(df: DataFrame, id_column: str) -> None:
    """Raise ``IntegrityError`` if ``id_column`` contains duplicates."""
    if duplicate := find_any_row(
        df.groupBy(id_column).count().filter(col("count") > 1)
    ):
        raise IntegrityError(
            f"{id_column} {duplicate[id_column]} occurs {duplicate['count']} times"
        )


def require_endpoints(relationships: DataFrame, node_ids: DataFrame) -> None:
    """Raise ``IntegrityError`` if a relationship references an id that is not in ``node_ids``."""
    if missing := find_any_row(find_missing_endpoints(relationships, node_ids)):
        raise IntegrityError(
            f"A relationship names the node {missing.id}, which does not exist"
        )


def _array_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]
