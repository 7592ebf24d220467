"""Graph analytics jobs on the film trade graph.

Nodes are deduplicated by id. Self-loops, duplicate edges and dangling relationships are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, when

from propgraph.algorithms import centrality, cohesion, communities, components, paths
from propgraph.algorithms.arcs import (
    degrees,
    directed_arcs,
    undirected_arcs,
    get_valid_relationships,
)
from propgraph.algorithms.routes import SaltedArcs
from propgraph.operators.frames import explode_variants
from propgraph.plans.trade_graph import read_trade_graph


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's PageRank with 20 iterations and a damping factor of 0.85."""
    graph = read_trade_graph(spark, data_dir)
    return centrality.pagerank(graph.node_ids(), directed_arcs(graph))


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with ten iterations of label propagation, including each node's own label in the vote."""
    graph = read_trade_graph(spark, data_dir)
    return communities.label_propagation(graph.node_ids(), undirected_arcs(graph))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's core number, the largest k for which it belongs to the k-core."""
    graph = read_trade_graph(spark, data_dir)
    return cohesion.core_numbers(graph.node_ids(), undirected_arcs(graph))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's triangle count and local clustering coefficient."""
    graph = read_trade_graph(spark, data_dir)
    return cohesion.triangle_counts(graph.node_ids(), undirected_arcs(graph))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the directed trade graph."""
    graph = read_trade_graph(spark, data_dir)
    return components.strongly_connected_components(
        graph.node_ids(), directed_arcs(graph)
    )


def cheapest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fee-weighted shortest path costs from the highest-degree node to every reachable node.

    Relationships with a null or negative fee are excluded.
    """
    weighted_edges = get_valid_relationships(read_trade_graph(spark, data_dir)).filter(
        col("fee") >= 0
    )
    with SaltedArcs(
        weighted_edges.groupBy("src", "dst").agg(F.min("fee").alias("weight"))
    ) as salted_arcs:
        source = degrees(salted_arcs.arcs).orderBy(desc("degree"), "node_id").limit(1)
        return paths.cheapest_paths(salted_arcs, source).withColumnRenamed(
            "cost", "total_fee"
        )


def ownership_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the ``OWNS`` relationships and flag mutual ownership."""
    ownership_edges = get_valid_relationships(read_trade_graph(spark, data_dir)).filter(
        col("rel_type") == "OWNS"
    )
    closure = paths.transitive_closure(ownership_edges.select("src", "dst").distinct())
    is_ascending = col("src") < col("dst")
    pairs = closure.groupBy(
        least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
    ).agg(
        F.min(when(is_ascending, col("hops"))).alias("up"),
        F.min(when(~is_ascending, col("hops"))).alias("down"),
        (count("*") == 2).alias("mutual"),
    )
    return explode_variants(
        pairs,
        {"owner_id": "low", "owned_id": "high", "hops": "up", "mutual": "mutual"},
        {"owner_id": "high", "owned_id": "low", "hops": "down", "mutual": "mutual"},
    ).dropna(subset="hops")


def approx_neighbourhood_size(
    spark: SparkSession, data_dir: str, max_hops: int = 3
) -> DataFrame:
    """Estimate the size of each node's k-hop neighbourhood for k from 1 to ``max_hops``."""
    graph = read_trade_graph(spark, data_dir)
    return centrality.neighbourhood_sizes(
        graph.node_ids(), undirected_arcs(graph), max_hops
    )


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's normalized betweenness centrality to within 0.05."""
    graph = read_trade_graph(spark, data_dir)
    return centrality.sampled_betweenness(graph.node_ids(), undirected_arcs(graph))
