"""Community detection: label propagation and hierarchical Louvain clustering."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from propgraph.algorithms.arcs import join_source_state
from propgraph.algorithms.crowds import Cliques
from propgraph.algorithms.iteration import run_iterations
from propgraph.algorithms.routes import SaltedArcs
from propgraph.operators.frames import union_all
from propgraph.operators.joins import broadcast_if_small, skew_join
from propgraph.workspace import materialize, write_scratch_table

# Above this strength, a node's candidate communities may not fit in one task, so its arcs carry its strength.
_HEAVY_STRENGTH = 10_000
_ARCS_PER_TASK = 1_000_000


def label_propagation(
    nodes: DataFrame, arcs: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute each node's ``community_id`` and ``community_size`` by synchronous label propagation.

    Each node adopts the most frequent label among itself and its neighbours; the smallest id wins ties. Votes
    are pre-aggregated per community, so a hub's individual votes never land in a single task.
    """
    top_label = F.min(struct(-col("count"), "community_id"))["community_id"].alias(
        "community_id"
    )
    with SaltedArcs(arcs) as salted_arcs:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            return (
                salted_arcs.inbox(labels)
                .groupBy("node_id", "community_id")
                .count()
                .groupBy("node_id")
                .agg(top_label)
            )

        labels = run_iterations(
            nodes.withColumn("community_id", col("node_id")),
            propagate_labels,
            iterations,
        )
    sizes = labels.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return skew_join(labels, sizes, "community_id")


def louvain_communities(
    arcs: DataFrame,
    crowds: DataFrame | None = None,
    start: DataFrame | None = None,
    min_gain: float = 0.005,
) -> DataFrame:
    """Build a community hierarchy for an undirected graph whose arcs have a ``weight``.

    Uses the Louvain method (Blondel et al., 2008): nodes move to the neighbouring community with the highest
    modularity gain, then the communities become the nodes of the next level. Both loops stop when the gain
    drops below ``min_gain``. Returns one row per node and ``level`` (1 is the finest), with
    ``community_id`` (the smallest member id), ``community_size`` and the level's ``modularity``.

    Args:
        crowds: clique memberships as ``member`` and ``group``. Each group adds 1 to the weight between
            every pair of its members, exactly as arcs would, without materializing the pairs.
        start: the initial community ``label`` of each ``node_id``; nodes may still move afterwards.
            May include isolated nodes. By default each node starts in its own community.
    """
    graph = write_scratch_table(arcs.select("src", "dst", "weight"))
    if crowds is not None:
        crowds = Cliques(
            crowds.select(col("member").alias("node_id"), "group", lit(1.0).alias("n"))
        )
    assignments, modularity = _move_nodes(graph.rows, crowds, start, min_gain, seed=1)
    levels = [(assignments, modularity)]
    while len(levels) == 1 or levels[-1][1] - levels[-2][1] >= min_gain:
        previous_labels, previous_modularity = levels[-1]
        graph = write_scratch_table(
            _contract_graph(graph.rows, assignments), replacing=graph
        )
        crowds = crowds and Cliques(crowds.headcounts(assignments))
        singletons = assignments.select(col("label").alias("node_id"), "label")
        assignments, modularity = _move_nodes(
            graph.rows, crowds, singletons, min_gain, seed=len(levels) + 1
        )
        if modularity <= previous_modularity:
            break
        levels.append((_relabel_members(previous_labels, assignments), modularity))

    memberships = union_all(
        labels.withColumns({"level": lit(level), "modularity": lit(modularity)})
        for level, (labels, modularity) in enumerate(levels, start=1)
    )
    communities = memberships.groupBy("label", "level").agg(
        F.min("node_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_join(memberships, communities, ["label", "level"]).select(
        "node_id", "level", "community_id", "community_size", "modularity"
    )


def _relabel_members(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replace each node's ``label`` with the label of its parent community at the next level."""
    with_parent = skew_join(members, assignments.toDF("label", "above"), "label")
    return materialize(with_parent.select("node_id", col("above").alias("label")))


def _contract_graph(arcs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Contract each community into a single node. Intra-community weight becomes a self-loop."""
    labelled_arcs = skew_join(
        join_source_state(arcs, assignments),
        assignments.toDF("dst", "dst_label"),
        "dst",
    )
    return (
        labelled_arcs.groupBy("label", "dst_label")
        .agg(F.sum("weight"))
        .toDF("src", "dst", "weight")
    )


def _move_nodes(
    arcs: DataFrame,
    crowds: Cliques | None,
    start: DataFrame | None,
    min_gain: float,
    seed: int,
) -> tuple[DataFrame, float]:
    """Run synchronous local moves and return the best assignment (``node_id``, ``label``) and its modularity.

    Each sweep scores the current assignment and proposes the next.
    """
    is_loop = col("src") == col("dst")
    weight = col("weight").cast("double")
    arc_weights = arcs.select(
        "src", weight, when(is_loop, weight), lit(None).cast("bigint")
    )
    node_inputs = [
        arc_weights.toDF("node_id", "strength", "looped", "label"),
        crowds and crowds.weights(),
        start,
    ]
    grouped = union_all(df for df in node_inputs if df is not None).groupBy("node_id")
    node_totals = grouped.agg(
        coalesce(F.sum("strength"), lit(0.0)).alias("strength"),
        F.sum("looped").alias("looped"),
        coalesce(F.max("label"), "node_id").alias("label"),
    )
    is_heavy = col("strength") > _HEAVY_STRENGTH
    nodes = write_scratch_table(
        node_totals,
        total=F.sum("strength"),
        looped=F.sum("looped"),
        n_heavy=count_if(is_heavy),
    )
    total = nodes.figures["total"] or 1.0
    heavy_strengths = (
        nodes.rows.filter(is_heavy)
        .select("node_id", "strength")
        .toDF("dst", "dst_strength")
    )
    heavy_strengths = broadcast_if_small(heavy_strengths, nodes.figures["n_heavy"] or 0)

    state = nodes.rows.drop("looped")
    best, best_modularity = None, float("-inf")
    with SaltedArcs(
        skew_join(arcs.filter(~is_loop), heavy_strengths, "dst", "left")
    ) as salted_arcs:
        for sweep in count():
            scored = write_scratch_table(
                _propose_moves(salted_arcs, crowds, state, total),
                surplus=F.sum("surplus"),
            )
            modularity = round(
                ((nodes.figures["looped"] or 0) + (scored.figures["surplus"] or 0))
                / total,
                9,
            )
            gain = modularity - best_modularity
            if gain > 0:
                if best:
                    best.discard()
                best, best_modularity = scored, modularity
            if gain < min_gain:
                return best.rows.select("node_id", "label"), best_modularity
            state = scored.rows.select(
                "node_id", "strength", _next_label(seed, sweep).alias("label")
            )


def _propose_moves(
    salted_arcs: SaltedArcs, crowds: Cliques | None, state: DataFrame, total: float
) -> DataFrame:
    """Return each node's state, its ``surplus``, and the community with the highest gain as ``proposal``.

    The surplus is the node's edge weight to its current community minus the weight expected under the null model.
    """
    is_own = col("is_own")
    is_home = col("is_home")
    strength = col("strength")
    state = skew_join(
        state, state.groupBy("label").agg(F.sum(strength).alias("volume")), "label"
    )
    receiver_strength = (
        when(is_own, strength).otherwise(col("dst_strength")).alias("strength")
    )
    inbox = salted_arcs.inbox(state).select(
        "weight", is_own, receiver_strength, "volume", "label", "node_id"
    )

    def build_candidates(messages: DataFrame) -> DataFrame:
        candidates = messages.groupBy("node_id", "label").agg(
            coalesce(F.sum("weight"), lit(0)).alias("tie"),
            F.max("volume").alias("volume"),
            bool_or(is_own).alias("is_home"),
            F.max(strength).alias("strength"),
        )
        # Nodes at or below _HEAVY_STRENGTH get their strength from their own state row.
        strength_window = Window.partitionBy(
            "node_id", when(strength > _HEAVY_STRENGTH, col("label"))
        )
        return candidates.withColumn("strength", F.max(strength).over(strength_window))

    def select_best(candidates: DataFrame) -> DataFrame:
        surplus = col("tie") - strength / total * col("volume")
        gain = surplus + when(is_home, strength / total * strength).otherwise(0)
        return candidates.groupBy("node_id").agg(
            F.max(strength).alias("strength"),
            F.max(when(is_home, col("label"))).alias("label"),
            F.max(struct(gain, is_home, "label"))["label"].alias("proposal"),
            F.sum(when(is_home, surplus)).alias("surplus"),
        )

    if crowds:
        return select_best(
            crowds.add_ties(
                state, salted_arcs.per_receiver(inbox, build_candidates, _ARCS_PER_TASK)
            )
        )
    return salted_arcs.per_receiver(
        inbox, lambda messages: select_best(build_candidates(messages)), _ARCS_PER_TASK
    )


def _next_label(seed: int, sweep: int) -> Column:
    """Return the proposed label if this sweep allows the move, otherwise the current label.

    To prevent two nodes from swapping communities, a sweep orders the communities randomly and only allows
    moves in one direction. The next sweep allows the opposite direction.
    """
    hash_seed = lit(f"{seed}/{sweep // 2}")
    is_descending = xxhash64("proposal", hash_seed) < xxhash64("label", hash_seed)
    return when(is_descending == (sweep % 2 == 0), col("proposal")).otherwise(
        col("label")
    )
