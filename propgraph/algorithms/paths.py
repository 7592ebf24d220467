"""Shortest paths and reachability, over paths of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from propgraph.algorithms.iteration import SMALL_STATE_ROWS, propagate_changes
from propgraph.algorithms.routes import SaltedArcs
from propgraph.operators.joins import tiled_join
from propgraph.workspace import read_scratch_tables, write_scratch_table


def cheapest_paths(
    salted_arcs: SaltedArcs, sources: DataFrame, small_state: int = SMALL_STATE_ROWS
) -> DataFrame:
    """Return the minimum ``cost`` from any source to each reachable node, and the fewest ``hops`` at that cost.

    Arcs must have a non-negative ``weight``. Each step relaxes the outgoing arcs of the nodes that just improved.
    """
    is_message = ~col("is_own")
    # On a tie, the node's own row sorts before an incoming message, so the node is not marked as changed.
    best = F.min(
        struct(
            (col("cost") + coalesce("weight", lit(0))).alias("cost"),
            (col("hops") + is_message.cast("int")).alias("hops"),
            is_message.alias("changed"),
        )
    )

    def relax(state: DataFrame) -> DataFrame:
        messages = salted_arcs.inbox(state, only=col("changed"))
        return (
            messages.groupBy("node_id")
            .agg(best.alias("best"))
            .select("node_id", "best.*")
        )

    initial_columns = {
        "cost": lit(0).cast("bigint"),
        "hops": lit(0),
        "changed": lit(True),
    }
    return propagate_changes(
        salted_arcs,
        sources.select("node_id").withColumns(initial_columns),
        relax,
        small_state,
    )


def distances_through_groups(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search in which members of the same ``group`` are one hop apart.

    Returns each reachable ``member`` with its ``distance`` and ``via``, the predecessor with the lowest id. The
    search traverses the bipartite graph, so pairs within a group are never generated. The memberships are
    partitioned once per direction, and each level shuffles only the messages from its frontier.
    """
    initial_frontier = sources.select(
        col("member").alias("node_id"), lit(0), lit(None).cast("bigint")
    )
    levels = [
        write_scratch_table(
            initial_frontier.toDF("node_id", "distance", "via"), n=count("*")
        )
    ]
    member_to_group = memberships.select("member", "group").toDF("src", "dst")
    group_to_member = memberships.select("group", "member").toDF("src", "dst")
    with SaltedArcs(member_to_group) as to_groups, SaltedArcs(
        group_to_member
    ) as to_members:
        while levels[-1].figures["n"]:
            group_messages = to_groups.send_from(
                levels[-1], "node_id", col("node_id").alias("via")
            )
            reached = to_members.send(
                group_messages.groupBy("node_id").agg(F.min("via").alias("via"))
            )
            # In an undirected graph, a hop can only revisit nodes from the last two levels.
            visited = read_scratch_tables(levels[-2:]).select("node_id", lit(None))
            level = (
                reached.union(visited)
                .groupBy("node_id")
                .agg(
                    F.min("via").alias("via"),
                    (count("via") == count("*")).alias("is_new"),
                )
                .filter("is_new")
                .select("node_id", lit(len(levels)).alias("distance"), "via")
            )
            levels.append(write_scratch_table(level, n=count("*")))
    return read_scratch_tables(levels).withColumnRenamed("node_id", "member")


def transitive_closure(arcs: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes connected by a path, as ``src``, ``dst`` and the minimum ``hops``.

    Uses path doubling: once all pairs up to d hops are known, a longer path of up to 2d hops is a path of exactly
    d hops followed by a known path. The number of steps is therefore logarithmic in the longest path.
    """
    pairs = write_scratch_table(arcs.withColumn("hops", lit(1)), longest=F.max("hops"))
    depth = 1
    while pairs.figures["longest"] == depth:
        prefixes = pairs.rows.filter(col("hops") == depth).select(
            "src", col("dst").alias("middle")
        )
        extended = tiled_join(
            prefixes, pairs.rows.withColumnRenamed("src", "middle"), "middle"
        )
        extended = extended.filter(col("src") != col("dst")).select(
            "src", "dst", col("hops") + depth
        )
        shortest = (
            pairs.rows.union(extended)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        pairs = write_scratch_table(shortest, replacing=pairs, longest=F.max("hops"))
        depth *= 2
    return pairs.rows
