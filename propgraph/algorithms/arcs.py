"""Edge-list views of a property graph, and helpers shared by the graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from propgraph.model import PropertyGraph
from propgraph.operators.frames import explode_variants
from propgraph.operators.integrity import drop_dangling_relationships
from propgraph.operators.joins import skew_join


def get_valid_relationships(graph: PropertyGraph) -> DataFrame:
    """Drop self-loops and dangling relationships, and rename the endpoint columns to ``src`` and ``dst``."""
    non_loops = graph.relationships().filter(col("start_id") != col("end_id"))
    return drop_dangling_relationships(non_loops, graph.node_ids()).withColumnsRenamed(
        {"start_id": "src", "end_id": "dst"}
    )


def directed_arcs(graph: PropertyGraph) -> DataFrame:
    """Return one arc for each ordered pair of nodes connected by a relationship."""
    return get_valid_relationships(graph).select("src", "dst").distinct()


def undirected_arcs(graph: PropertyGraph) -> DataFrame:
    """Return arcs in both directions for each pair of nodes connected by a relationship."""
    return add_reverse_arcs(
        get_valid_relationships(graph).select("src", "dst")
    ).distinct()


def add_reverse_arcs(arcs: DataFrame) -> DataFrame:
    """Return each arc and its reverse, with the other columns unchanged."""
    other_cols = [name for name in arcs.columns if name not in ("src", "dst")]
    bidirectional = explode_variants(
        arcs,
        {"src": "src", "dst": "dst"},
        {"src": "dst", "dst": "src"},
        keep=other_cols,
    )
    return bidirectional.select(*arcs.columns)


def self_loops(nodes: DataFrame) -> DataFrame:
    """Return a self-loop per node, so that its own value is aggregated with its neighbours' messages."""
    return nodes.select(col("node_id").alias("src"), col("node_id").alias("dst"))


def degrees(arcs: DataFrame) -> DataFrame:
    """Return ``node_id`` and ``degree`` (out-degree) for nodes with at least one outgoing arc."""
    return arcs.groupBy(col("src").alias("node_id")).agg(count("*").alias("degree"))


def join_source_state(arcs: DataFrame, state: DataFrame) -> DataFrame:
    """Join each arc to the state of its ``src`` node, dropping arcs whose source has no state.

    This shuffles the arcs. For repeated message passing over the same arcs, use ``SaltedArcs``.
    """
    return skew_join(arcs, state.withColumnRenamed("node_id", "src"), "src")


def assign_group_ids(members: DataFrame, prefix: str) -> DataFrame:
    """Replace ``label`` in materialized ``members`` with ``<prefix>_id`` (minimum ``node_id``) and ``<prefix>_size``."""
    groups = members.groupBy("label").agg(
        F.min("node_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return skew_join(members, groups, "label").drop("label")
