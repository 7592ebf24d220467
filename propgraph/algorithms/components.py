"""Connected and strongly connected components."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from propgraph.algorithms.arcs import add_reverse_arcs, assign_group_ids
from propgraph.algorithms.iteration import run_until_converged
from propgraph.algorithms.routes import SaltedArcs
from propgraph.operators.frames import explode_variants, union_all
from propgraph.operators.joins import hint_shuffle_join, skew_join
from propgraph.workspace import materialize, write_scratch_table

_LEAST_BIGINT = -(2**63)

# Maps each of a node's two pivot columns to whether it propagates forward along the arcs.
_PROPAGATES_FORWARD = {"upstream": True, "downstream": False}


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node_id``, ``component_id`` and ``component_size`` for each node in the undirected ``edges``.

    Uses randomised contraction (after Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with
    the smallest hash, and the groups become the nodes of a smaller graph. Even a long path shrinks by a constant
    factor per level. A large group has a small hash, so it absorbs all of its neighbours at once.
    """
    src, dst = col("src"), col("dst")
    src_hash = xxhash64(src)
    dst_hash = xxhash64(dst)
    representative = min_by(
        when(src_hash < dst_hash, src).otherwise(dst), least(src_hash, dst_hash)
    )

    levels = []
    remaining = write_scratch_table(edges.select(src, dst))
    while not levels or remaining.figures["n"]:
        representatives = materialize(
            add_reverse_arcs(remaining.rows)
            .groupBy(src.alias("node_id"))
            .agg(representative.alias("label"))
        )
        levels.append(representatives)
        relabelled = skew_join(
            remaining.rows, representatives.toDF("src", "one"), "src"
        )
        relabelled = skew_join(relabelled, representatives.toDF("dst", "other"), "dst")
        contracted = relabelled.select(
            least("one", "other").alias("src"), greatest("one", "other").alias("dst")
        )
        remaining = write_scratch_table(
            contracted.filter(src != dst).distinct(), replacing=remaining, n=count("*")
        )

    labels = levels.pop()
    for representatives in reversed(levels):
        with_parent = skew_join(
            representatives, labels.toDF("label", "above"), "label", "left"
        )
        labels = with_parent.select(
            "node_id", coalesce("above", "label").alias("label")
        )
    return assign_group_ids(materialize(labels), "component")


def strongly_connected_components(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return ``node_id``, ``component_id`` and ``component_size`` for groups of mutually reachable nodes.

    Each node gets two pivots: the top-ranked node that reaches it and the top-ranked node that it reaches.
    If they match, that pivot labels the component. Nodes that differ in either pivot cannot share a component,
    so the arcs between them are dropped and the next pass processes all remaining subgraphs in parallel.
    """
    label_dfs = [nodes.select("node_id", lit(None).cast("bigint").alias("label"))]
    remaining = write_scratch_table(arcs, n=count("*"))
    while remaining.figures["n"]:
        pivots = _find_pivots(remaining.rows)
        is_resolved = col("upstream") == col("downstream")
        label_dfs.append(
            pivots.filter(is_resolved).select("node_id", col("upstream").alias("label"))
        )

        pivot_pairs = hint_shuffle_join(
            pivots.filter(~is_resolved).select(
                "node_id", struct("upstream", "downstream")
            )
        )
        with_pivots = skew_join(
            remaining.rows, pivot_pairs.toDF("src", "src_side"), "src"
        )
        with_pivots = skew_join(with_pivots, pivot_pairs.toDF("dst", "dst_side"), "dst")
        internal_arcs = with_pivots.filter(col("src_side") == col("dst_side")).select(
            "src", "dst"
        )
        remaining = write_scratch_table(
            internal_arcs, replacing=remaining, n=count("*")
        )
    labels = (
        union_all(label_dfs)
        .groupBy("node_id")
        .agg(coalesce(F.max("label"), "node_id").alias("label"))
    )
    return assign_group_ids(materialize(labels), "component")


def _find_pivots(arcs: DataFrame) -> DataFrame:
    """Find the ``upstream`` and ``downstream`` pivots of each node with both incoming and outgoing arcs.

    The best-connected node ranks first, so that a giant component is resolved in one pass. The other nodes
    are ranked randomly, which keeps the number of passes logarithmic on long chains.
    """
    node, forward = col("node_id"), col("forward")
    bidirectional = explode_variants(
        arcs,
        {"src": "src", "dst": "dst", "forward": lit(True)},
        {"src": "dst", "dst": "src", "forward": lit(False)},
    )
    min_degree = least(count_if(forward), count_if(~forward)).alias("reach")
    interior_nodes = (
        bidirectional.groupBy(col("src").alias("node_id"))
        .agg(min_degree)
        .filter(col("reach") > 0)
    )
    candidates = write_scratch_table(interior_nodes, first=max_by(node, "reach"))
    first = candidates.figures["first"]
    initial_state = candidates.rows.select(
        node, *(node.alias(pivot_col) for pivot_col in _PROPAGATES_FORWARD)
    )
    if first is None:
        return initial_state
    with SaltedArcs(bidirectional) as routes:
        return run_until_converged(
            initial_state.withColumn("changed", lit(True)),
            partial(_propagate_pivots, routes, first),
            _apply_pointer_jumping,
        )


def _propagate_pivots(routes: SaltedArcs, first: int, state: DataFrame) -> DataFrame:
    """Run one iteration in which each node adopts the top-ranked pivots among its own and those it receives."""
    is_own = col("is_own")
    pivots, changed = [], lit(False)
    for pivot_col, forward in _PROPAGATES_FORWARD.items():
        pivot = min_by(
            pivot_col,
            when(
                is_own | (col("forward") == forward),
                _random_rank(col(pivot_col), first),
            ),
        )
        pivots.append(pivot.alias(pivot_col))
        changed |= pivot != F.max(when(is_own, col(pivot_col)))
    updated = (
        routes.inbox(state, only=col("changed"))
        .groupBy("node_id")
        .agg(*pivots, changed.alias("changed"))
    )
    # Drop receivers with no state row: they lack incoming or outgoing arcs, so no path passes through them.
    return updated.filter(col("changed").isNotNull())


def _random_rank(node: Column, first: int) -> Column:
    """Rank ``first`` on top and the rest by a hash seeded with it. Bigint hashes never collide, so there are no ties."""
    return when(node == first, _LEAST_BIGINT).otherwise(xxhash64(lit(first), node))


def _apply_pointer_jumping(state: DataFrame) -> DataFrame:
    """Replace each pivot with its own pivot, doubling the propagation distance.

    Most nodes share a few pivots, so the stored state looks small enough to broadcast. A shuffle join is hinted
    because broadcasting would collect the whole state on the driver twice per jump.
    """
    updated = state
    for pivot_col in _PROPAGATES_FORWARD:
        parent_pivots = (
            state.filter(col(pivot_col) != col("node_id"))
            .select("node_id", pivot_col)
            .toDF(pivot_col, "further")
        )
        updates = {
            pivot_col: coalesce("further", pivot_col),
            "changed": col("changed") | col("further").isNotNull(),
        }
        updated = (
            skew_join(updated, hint_shuffle_join(parent_pivots), pivot_col, "left")
            .withColumns(updates)
            .drop("further")
        )
    return updated
