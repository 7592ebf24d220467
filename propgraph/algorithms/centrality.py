"""Node centrality measures: PageRank, sampled betweenness and neighbourhood sizes."""

import math
from collections import defaultdict
from collections.abc import Callable
from statistics import pvariance

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from propgraph.algorithms.arcs import join_source_state, degrees, self_loops
from propgraph.algorithms.routes import SaltedArcs
from propgraph.operators.frames import create_local_df, union_all
from propgraph.workspace import (
    Saved,
    materialize,
    read_scratch_tables,
    write_scratch_table,
)

# 2^10 HyperLogLog registers give a standard error of about 3 percent.
_SKETCH_BITS = 10

# This many sources miss a subgraph with 5% of the nodes about 1 time in 700. Source indexes fit in a tinyint.
_SOURCES_PER_BATCH = 128
_STANDARD_ERRORS = 4

# Each arc carries a message for every source, so use fewer arcs per task.
_ARCS_PER_SEARCH_PARTITION = 10_000
_ARCS_PER_RECEIVING_TASK = 200_000


def pagerank(
    nodes: DataFrame, arcs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank ``score`` with a fixed number of power iterations. Scores sum to 1.

    Nodes without outgoing arcs distribute their score evenly over all nodes. This dangling mass is whatever
    did not flow along arcs, so it is measured in the same pass that writes each iteration.
    """
    state = write_scratch_table(nodes, n=count("*"))
    n_nodes = state.figures["n"] or 1
    scores = state.rows.withColumn("score", lit(1 / n_nodes))
    transitions = join_source_state(arcs, degrees(arcs)).select(
        "src", "dst", (1 / col("degree")).alias("share")
    )
    inflow = F.sum(col("score") * col("share")).alias("inflow")
    # Zero-weight self-loops keep nodes without incoming arcs in the state.
    with SaltedArcs(
        transitions.union(self_loops(state.rows).withColumn("share", lit(0.0)))
    ) as salted_arcs:
        for _ in range(iterations):
            state = write_scratch_table(
                salted_arcs.send(scores).groupBy("node_id").agg(inflow),
                replacing=state,
                flowed=F.sum("inflow"),
            )
            base_score = (1 - damping * (state.figures["flowed"] or 0)) / n_nodes
            scores = state.rows.select(
                "node_id", (base_score + damping * col("inflow")).alias("score")
            )
    return scores


def neighbourhood_sizes(nodes: DataFrame, arcs: DataFrame, max_hops: int) -> DataFrame:
    """Estimate the number of nodes within 1 to ``max_hops`` hops of each node, including the node itself.

    Uses HyperANF (Boldi, Rosa and Vigna, 2011): a node's k-hop neighbourhood is the union of its neighbours'
    (k-1)-hop neighbourhoods, stored as a HyperLogLog sketch whose size stays fixed even next to a hub.
    """
    arcs_with_loops = materialize(arcs.union(self_loops(nodes)))
    receiver = col("dst").alias("node_id")
    sketches = [
        materialize(
            arcs_with_loops.groupBy(receiver).agg(
                hll_sketch_agg("src", _SKETCH_BITS).alias("ball")
            )
        )
    ]
    while len(sketches) < max_hops:
        merged = (
            join_source_state(arcs_with_loops, sketches[-1])
            .groupBy(receiver)
            .agg(hll_union_agg("ball").alias("ball"))
        )
        sketches.append(
            merged if len(sketches) + 1 == max_hops else materialize(merged)
        )
    # Use each estimate as a lower bound for larger hop counts, so that a node's sizes never decrease.
    estimates = (
        sketch.select(
            "node_id",
            explode(sequence(lit(hops), lit(max_hops))).alias("hops"),
            hll_sketch_estimate("ball").alias("n_nodes"),
        )
        for hops, sketch in enumerate(sketches, start=1)
    )
    return (
        union_all(estimates)
        .groupBy("node_id", "hops")
        .agg(F.max("n_nodes").alias("n_nodes"))
    )


def sampled_betweenness(
    nodes: DataFrame,
    arcs: DataFrame,
    tolerance: float = 0.05,
    sum_tolerance: float = 0.15,
) -> DataFrame:
    """Estimate each node's ``betweenness`` in an undirected graph, normalized by the number of ordered pairs.

    Runs Brandes's algorithm on batches of sources. Each batch is merged into per-node running sums and then
    discarded. A node's mean dependency over the sources that reach it is scaled by its component size, which
    the same searches provide. Sampling stops when four standard errors are within ``tolerance`` for every
    node, and within either ``tolerance`` or the relative ``sum_tolerance`` for the sum over all nodes.
    The number of batches therefore depends on the graph's structure, not its size. Sources are sampled by hash;
    the result is exact if every node is sampled.
    """
    saved_nodes = write_scratch_table(nodes, n=count("*"))
    n_nodes = saved_nodes.figures["n"]
    hash_ordered = saved_nodes.rows.orderBy(xxhash64("node_id"), "node_id")
    betweenness, standard_error = _estimate_betweenness(n_nodes)
    node_stats, source_stats = None, []
    with SaltedArcs(arcs, _ARCS_PER_SEARCH_PARTITION) as salted_arcs:
        while True:
            sources = hash_ordered.limit(len(source_stats) + _SOURCES_PER_BATCH).offset(
                len(source_stats)
            )
            levels = _accumulate_dependencies(
                salted_arcs, _count_shortest_paths(salted_arcs, sources)
            )
            dependencies = _explode_by_source(read_scratch_tables(levels), "dependency")
            batch_stats = (
                dependencies.groupBy("source")
                .agg(count("*"), F.sum("dependency"))
                .collect()
            )
            source_stats += batch_stats
            merged = _merge_dependency_stats(dependencies, batch_stats, node_stats)
            node_stats = write_scratch_table(
                merged,
                replacing=node_stats,
                error=F.max(standard_error),
                total=F.sum(betweenness),
            )
            for level in levels:
                level.discard()
            if len(source_stats) >= n_nodes:
                break
            errors = node_stats.figures["error"] or 0, _standard_error_of_sum(
                source_stats, n_nodes
            )
            limits = tolerance, max(
                tolerance, sum_tolerance * node_stats.figures["total"]
            )
            if all(
                _STANDARD_ERRORS * error <= limit
                for error, limit in zip(errors, limits)
            ):
                break
    estimates = node_stats.rows.select("node_id", betweenness.alias("betweenness"))
    return saved_nodes.rows.join(estimates, "node_id", "left").fillna(
        0.0, "betweenness"
    )


def _count_shortest_paths(salted_arcs: SaltedArcs, sources: DataFrame) -> list[Saved]:
    """Count shortest paths with a multi-source BFS, returning one level per distance from 0.

    Each level has one row per node, with parallel ``source`` and ``paths`` arrays; the ``n`` metric counts their
    entries. Each arc therefore carries a single message per level for all sources.
    """
    source_rows = (
        (node, [index], [1.0])
        for index, (node,) in enumerate(sources.select("node_id").collect())
    )
    initial_frontier = create_local_df(
        sources.sparkSession,
        source_rows,
        "node_id bigint, source array<tinyint>, paths array<double>",
    )

    def select_unvisited(aggregated: DataFrame) -> DataFrame:
        return aggregated.filter(col("paths").isNull()).select(
            "node_id", "source", col("received").alias("paths")
        )

    levels = [_save_level(initial_frontier)]
    while levels[-1].figures["n"]:
        # In an undirected graph, a step can only revisit nodes in the last two levels.
        levels.append(
            _save_level(
                _propagate_level(
                    salted_arcs,
                    levels[-1],
                    col("paths"),
                    read_scratch_tables(levels[-2:]),
                    select_unvisited,
                )
            )
        )
    if len(levels) > 1:
        levels.pop().discard()
    return levels


def _accumulate_dependencies(
    salted_arcs: SaltedArcs, levels: list[Saved]
) -> list[Saved]:
    """Rewrite the BFS levels in reverse order, adding a ``dependency`` column.

    A dependency is the fraction of shortest paths from the source that pass through the node, summed over targets.
    Sources and nodes in the last level are never intermediate nodes, so those two levels need no messages.
    """
    paths, accumulated = col("paths"), []
    dependency = coalesce(paths * col("received"), lit(0.0)).alias("dependency")
    per_path = zip_with(
        "dependency", "paths", lambda delta, n_paths: (1 + delta) / n_paths
    )

    def compute_dependencies(aggregated: DataFrame) -> DataFrame:
        return aggregated.filter(paths.isNotNull()).select(
            "node_id", "source", paths, dependency
        )

    for level in reversed(levels):
        if level is levels[0] or level is levels[-1]:
            rows = level.rows.withColumn(
                "dependency", array_repeat(lit(0.0), F.size("source"))
            )
        else:
            rows = _propagate_level(
                salted_arcs, accumulated[-1], per_path, level.rows, compute_dependencies
            )
        accumulated.append(_save_level(rows, replacing=level))
    return accumulated


def _propagate_level(
    salted_arcs: SaltedArcs,
    senders: Saved,
    values: Column,
    visited: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the next level by sending the ``values`` array, one entry per source, along the senders' arcs.

    ``finalize`` gets one row per node and source, with the ``received`` sum and any ``paths`` from ``visited``.
    """
    value = col("value")
    is_known = col("is_known")

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        agg_exprs = F.sum(when(~is_known, value)).alias("received"), F.max(
            when(is_known, value)
        ).alias("paths")
        return _collect_by_node(
            finalize(
                _explode_by_source(messages, "value")
                .groupBy("node_id", "source")
                .agg(*agg_exprs)
            )
        )

    sent = salted_arcs.send_from(
        senders, "node_id", "source", values.alias("value")
    ).withColumn("is_known", lit(False))
    visited_state = visited.select(
        "node_id", "source", col("paths").alias("value"), lit(True).alias("is_known")
    )
    return salted_arcs.per_receiver(
        union_all([sent, visited_state]), aggregate_messages, _ARCS_PER_RECEIVING_TASK
    )


def _collect_by_node(visits: DataFrame) -> DataFrame:
    """Group by ``node_id`` and collect the other columns into arrays. Sorted arrays repeat, so they compress well."""
    value_cols = [name for name in visits.columns if name != "node_id"]
    collected = visits.groupBy("node_id").agg(
        sort_array(collect_list(struct(*value_cols))).alias("visits")
    )
    return collected.select(
        "node_id", *(col("visits")[name].alias(name) for name in value_cols)
    )


def _explode_by_source(df: DataFrame, name: str) -> DataFrame:
    """Explode the ``source`` array, pairing each source with its element of the array column ``name``."""
    exploded = df.withColumnRenamed("source", "sources").select(
        "*", posexplode("sources").alias("place", "source")
    )
    return exploded.withColumn(name, col(name)[col("place")])


def _save_level(rows: DataFrame, replacing: Saved | None = None) -> Saved:
    return write_scratch_table(rows, replacing=replacing, n=F.sum(F.size("source")))


def _merge_dependency_stats(
    dependencies: DataFrame, batch_stats: list[Row], previous_stats: Saved | None
) -> DataFrame:
    """Merge a batch into per-node stats: component ``size`` and the count, sum and sum of squares of dependencies."""
    sizes = create_local_df(
        dependencies.sparkSession,
        (row[:2] for row in batch_stats),
        "source tinyint, size bigint",
    )
    dependency = col("dependency")
    # Decimal sums are order-independent, which keeps reruns deterministic.
    terms = {
        "n": lit(1),
        "total": dependency.cast("decimal(28, 6)"),
        "squares": dependency * dependency,
    }
    rows = (
        dependencies.join(broadcast(sizes), "source")
        .withColumns(terms)
        .select("node_id", "size", *terms)
    )
    if previous_stats:
        rows = rows.union(previous_stats.rows)
    return rows.groupBy("node_id", "size").agg(
        *(F.sum(name).alias(name) for name in terms)
    )


def _estimate_betweenness(n_nodes: int) -> tuple[Column, Column]:
    """Build expressions for a node's betweenness and its standard error from the node's dependency stats."""
    size, n = col("size"), col("n")
    scale = size / max(float(n_nodes) * (n_nodes - 1), 1.0)
    mean = col("total").cast("double") / n
    variance = try_divide(greatest(col("squares") - n * mean * mean, lit(0.0)), n - 1)
    return scale * mean, scale * sqrt(variance / n * (1 - n / size))


def _standard_error_of_sum(source_stats: list[Row], n_nodes: int) -> float:
    """Return the standard error of total betweenness. Only variance within each component size contributes."""
    totals_by_size = defaultdict(list)
    for _, size, total in source_stats:
        totals_by_size[size].append(total)
    squared_deviations = sum(
        len(totals) * pvariance(totals) for totals in totals_by_size.values()
    )
    return (
        math.sqrt(squared_deviations * (1 - len(source_stats) / n_nodes))
        / len(source_stats)
        / (n_nodes - 1)
    )
