"""Scans, schema discovery and cleanup jobs for the film trade graph, whose source tables are already typed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from propgraph.model import PropertyGraph
from propgraph.operators import graph_schema, integrity, reshaping
from propgraph.operators.patterns import Link, Pattern, match_pattern
from propgraph.sinks.load_plan import write_load_batches
from propgraph.sinks.tables import write_table
from propgraph.sources.tables import read_table
from propgraph.workspace import resolve_output_folder

# Match the deal first to avoid a quadratic join on owners of many nodes.
DEALS_UNDER_ONE_OWNER = Pattern(
    {"owner_id": ["Company"], "seller_id": [], "buyer_id": []},
    [
        Link("seller_id", "buyer_id", ["LICENSES_TO", "DISTRIBUTES_FOR"], "deal_id"),
        Link("owner_id", "seller_id", ["OWNS"], "owns_seller_id"),
        Link("owner_id", "buyer_id", ["OWNS"], "owns_buyer_id"),
    ],
    forbidden=[Link("seller_id", "buyer_id", ["OWNS"], directed=False)],
    optional=[
        Link(
            "seller_id",
            "buyer_id",
            ["CO_PRODUCES_WITH"],
            "coproduction_id",
            directed=False,
        )
    ],
)


def read_trade_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Read the graph of companies, festivals, venues and their relationships."""
    nodes, edges = (
        read_table(spark, data_dir, name) for name in ("trade_nodes", "trade_edges")
    )
    return PropertyGraph.from_scans(nodes, edges)


def label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each label combination with its node count, the properties it uses and those that are always set."""
    return graph_schema.describe_labels(
        PropertyGraph.from_scans(read_table(spark, data_dir, "trade_nodes"))
    )


def relationship_type_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the relationship types in the graph, grouped by the labels of their endpoints."""
    return graph_schema.describe_relationship_types(read_trade_graph(spark, data_dir))


def scan_exact_labels(
    spark: SparkSession, data_dir: str, labels: tuple[str, ...] = ("Company", "Studio")
) -> DataFrame:
    """Return the nodes that have exactly the given labels, without the label column."""
    return (
        PropertyGraph.from_scans(read_table(spark, data_dir, "trade_nodes"))
        .nodes(labels)
        .drop("node_labels")
    )


def scan_relationship_triplets(
    spark: SparkSession, data_dir: str, rel_type: str = "LICENSES_TO"
) -> DataFrame:
    """Return the relationships of one type with their endpoint names, using the minimum if a node has several."""
    graph = read_trade_graph(spark, data_dir)
    names = graph.nodes().groupBy("node_id").agg(F.min("name").alias("name"))
    return graph_schema.with_endpoint_columns(
        graph.relationships(rel_type), names
    ).select(
        "edge_id",
        "start_id",
        "start_name",
        "end_id",
        "end_name",
        "since_year",
        "fee",
        "territories",
    )


def dedupe_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one intact row per node id to ``<output>/nodes`` and the dropped rows to ``<output>/duplicates``."""
    output = resolve_output_folder(spark, "deduped_nodes", output)
    nodes = read_table(spark, data_dir, "trade_nodes")
    deduplicated = write_table(integrity.deduplicate_nodes(nodes), output, "nodes")
    write_table(
        integrity.find_dropped_duplicates(nodes, deduplicated), output, "duplicates"
    )
    return deduplicated


def drop_dangling_relationships(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the relationships whose endpoints both exist.

    ``<output>/relationships`` is partitioned by ``missing``: ``none`` for the valid rows, and
    ``start``, ``end`` or ``both`` for the dropped ones.
    """
    graph = read_trade_graph(spark, data_dir)
    node_ids = graph.nodes().select("node_id")
    flagged = integrity.flag_missing_endpoints(graph.relationships(), node_ids).fillna(
        "none", "missing"
    )
    written = write_table(
        flagged,
        resolve_output_folder(spark, "checked_endpoints", output),
        "relationships",
        ["missing"],
    )
    return written.filter(col("missing") == "none").drop("missing")


def array_delimiter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the elements of list properties that an export could split or alter."""
    graph = read_trade_graph(spark, data_dir)
    unsafe_node_elements = integrity.find_unsafe_elements(
        graph.nodes().drop("node_labels"), "node_id"
    )
    return unsafe_node_elements.union(
        integrity.find_unsafe_elements(graph.relationships(), "edge_id")
    )


def merge_parallel_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge relationships by endpoints and type, taking the earliest year, total fee and union of territories."""
    aggregates = [
        F.min("edge_id").alias("edge_id"),
        F.min("since_year").alias("since_year"),
        F.sum("fee").alias("total_fee"),
    ]
    return reshaping.merge_parallel(
        read_table(spark, data_dir, "trade_edges"), aggregates, "territories"
    ).select(
        "start_id",
        "end_id",
        "rel_type",
        "edge_id",
        "n_merged",
        "since_year",
        "total_fee",
        "territories",
    )


def dense_node_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remap relationship endpoints to contiguous node ids, and write the mapping to ``<output>/node_numbers``."""
    graph = read_trade_graph(spark, data_dir)
    output = resolve_output_folder(spark, "dense_ids", output)
    id_mapping = write_table(
        reshaping.index_nodes(graph.nodes()), output, "node_numbers"
    )
    remapped = graph_schema.with_endpoint_columns(graph.relationships(), id_mapping)
    return remapped.select("edge_id", "start_no", "end_no", "rel_type")


def match_graph_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals between nodes with the same parent company where neither owns the other, with any co-production."""
    matches = match_pattern(read_trade_graph(spark, data_dir), DEALS_UNDER_ONE_OWNER)
    return matches.select(
        *DEALS_UNDER_ONE_OWNER.nodes,
        "owns_seller_id",
        "owns_buyer_id",
        "deal_id",
        "coproduction_id"
    )


def relationship_load_batches(
    spark: SparkSession, data_dir: str, output: str | None = None, *, n_writers: int = 8
) -> DataFrame:
    """Plan a parallel load into a live database, in rounds of batches where no two writers lock the same node."""
    batches = write_load_batches(
        read_trade_graph(spark, data_dir),
        n_writers,
        resolve_output_folder(spark, "load", output),
    )
    return batches.select(
        "edge_id", "start_id", "end_id", "rel_type", "round_no", "writer_no"
    )
