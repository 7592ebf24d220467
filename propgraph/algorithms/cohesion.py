"""Cohesion measures for undirected graphs: triangle counts and k-core decomposition."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from propgraph.algorithms.arcs import join_source_state, degrees
from propgraph.algorithms.iteration import SMALL_STATE_ROWS, propagate_changes
from propgraph.algorithms.routes import SaltedArcs
from propgraph.operators.joins import skew_join
from propgraph.workspace import materialize


def triangle_counts(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Compute each node's ``degree``, ``n_triangles`` and ``clustering`` coefficient.

    Edges are oriented towards the higher-degree endpoint (Chiba and Nishizeki, 1985). This keeps adjacency
    lists small: at most sqrt(2 * edges) out-neighbours per node, and none for a hub. Each triangle is found
    once, by intersecting the adjacency lists of its two lower-ranked nodes.
    """
    arcs = materialize(arcs)
    node_degrees = materialize(
        nodes.join(degrees(arcs), "node_id", "left").fillna(0, "degree")
    )
    with_degrees = skew_join(
        join_source_state(arcs, node_degrees),
        node_degrees.toDF("dst", "dst_degree"),
        "dst",
    )
    degree = col("degree")
    dst_degree = col("dst_degree")
    oriented = with_degrees.filter(
        (degree < dst_degree) | ((degree == dst_degree) & (col("src") < col("dst")))
    )
    adjacency = materialize(
        oriented.groupBy("src").agg(collect_list("dst").alias("above_src"))
    )

    edges = skew_join(
        adjacency.withColumn("dst", explode("above_src")),
        adjacency.toDF("dst", "above_dst"),
        "dst",
    )
    triangles = edges.select(
        "src", "dst", explode(array_intersect("above_src", "above_dst")).alias("apex")
    )
    triangle_nodes = triangles.select(
        explode(array("src", "dst", "apex")).alias("node_id")
    )
    totals = triangle_nodes.groupBy("node_id").agg(count("*").alias("n_triangles"))
    clustering = when(
        degree > 1, col("n_triangles") / (degree / 2 * (degree - 1))
    ).otherwise(0.0)
    return (
        node_degrees.join(totals, "node_id", "left")
        .fillna(0, "n_triangles")
        .withColumn("clustering", clustering)
    )


def core_numbers(
    nodes: DataFrame, arcs: DataFrame, small_state: int = SMALL_STATE_ROWS
) -> DataFrame:
    """Compute each node's ``degree`` and ``core_number``.

    A node's upper bound starts at its degree and is lowered to the h-index of its neighbours' bounds until
    convergence (Montresor, De Pellegrini and Miorandi, 2013). Each node stores only a neighbour count per
    level, and there are at most sqrt(4 * edges) levels. Only nodes whose bound decreased send messages.
    """
    with SaltedArcs(arcs) as routes:
        node_degrees = degrees(routes.arcs)
        zero_cols = dict.fromkeys(["level", "n", "previous"], lit(0).cast("bigint"))
        initial_state = node_degrees.toDF("node_id", "bound").withColumns(
            {**zero_cols, "changed": lit(True)}
        )
        converged = propagate_changes(
            routes, initial_state, partial(_update_core_bounds, routes), small_state
        )
    cores = converged.groupBy("node_id").agg(
        F.sum("n").alias("degree"), F.max("bound").cast("int").alias("core_number")
    )
    return nodes.join(cores, "node_id", "left").fillna(0)


def _update_core_bounds(routes: SaltedArcs, state: DataFrame) -> DataFrame:
    """Run one iteration. Each state row holds a node's ``bound`` and its neighbour count ``n`` at one ``level``.

    When a node's bound decreases, one of its rows is flagged ``changed``. That row moves the node from the
    ``previous`` level to the new one in its neighbours' counts. Levels are capped at a node's own bound.
    """
    is_own, bound = col("is_own"), col("bound")

    def level_count(level: Column, n: Column) -> Column:
        return struct(level.alias("level"), n.alias("n"))

    current_counts = array(level_count(least("level", bound), col("n")))
    count_deltas = array(
        level_count(col("previous"), lit(-1)), level_count(bound, lit(1))
    )
    counts = (
        routes.inbox(state, only=col("changed"))
        .select(
            "node_id",
            when(is_own, bound).alias("own_bound"),
            inline(when(is_own, current_counts).otherwise(count_deltas)),
        )
        .groupBy("node_id", "level")
        .agg(F.sum("n").alias("n"), F.max("own_bound").alias("own_bound"))
    )
    node_window = Window.partitionBy("node_id")
    n_at_least = F.sum("n").over(node_window.orderBy(desc("level")))
    h_index = F.max("supported").over(node_window)
    previous_bound = F.max("own_bound").over(node_window)
    is_max_level = col("level") == F.max("level").over(node_window)
    return (
        counts.withColumn("supported", least("level", n_at_least))
        .select(
            "node_id",
            "level",
            "n",
            h_index.alias("bound"),
            previous_bound.alias("previous"),
            (is_max_level & (h_index < previous_bound)).alias("changed"),
        )
        .filter(col("changed") | ((col("n") != 0) & (col("level") > 0)))
    )
