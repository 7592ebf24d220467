"""Edge weights in groups too large to enumerate pairwise, computed from member counts per group and community."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from propgraph.operators.joins import skew_join, tiled_join
from propgraph.operators.ordering import top_n_per_group
from propgraph.workspace import materialize


class Cliques:
    """Fully connected groups, defined by materialized memberships: ``node_id``, ``group`` and multiplicity ``n``.

    Nodes with identical memberships form a cohort. They have the same edge weight to every community, so
    those weights are computed once per cohort.
    """

    def __init__(self, memberships: DataFrame):
        self.seats = memberships
        node_groups = memberships.groupBy("node_id").agg(
            sort_array(collect_list(struct("group", "n"))).alias("held")
        )
        cohorts = materialize(
            node_groups.groupBy("held").agg(F.min("node_id").alias("cohort"))
        )
        self_weight = aggregate("held.n", lit(0.0), lambda acc, n: acc + n * n).alias(
            "to_itself"
        )
        self._members = materialize(
            skew_join(node_groups, cohorts, "held").select(
                "node_id", "cohort", self_weight
            )
        )
        self._cohort_seats = cohorts.select("cohort", inline("held"))

    def weights(self) -> DataFrame:
        """Return each membership's ``node_id``, weighted degree (``strength``) and self-loop weight (``looped``)."""
        n = col("n")
        sizes = self.seats.groupBy("group").agg(F.sum("n").alias("size"))
        with_sizes = skew_join(self.seats, sizes, "group")
        return with_sizes.select(
            "node_id",
            (n * (col("size") - 1)).alias("strength"),
            (n * (n - 1)).alias("looped"),
        )

    def headcounts(self, assignments: DataFrame) -> DataFrame:
        """Aggregate memberships by community, where ``assignments`` maps each ``node_id`` to its ``label``."""
        labelled = skew_join(
            self.seats, assignments.select("node_id", "label"), "node_id"
        )
        return materialize(
            labelled.groupBy("label", "group")
            .agg(F.sum("n"))
            .toDF("node_id", "group", "n")
        )

    def add_ties(self, state: DataFrame, candidates: DataFrame) -> DataFrame:
        """Add clique edges to the candidate moves: ``node_id``, ``label``, ``tie``, ``volume``, ``is_home``, ``strength``.

        Each candidate's ``tie`` gains its clique edge weight. Among communities that a node reaches only through
        cliques, those with equal weight differ only in volume, so only the smallest is added, plus the second
        smallest in case the first is the node's current community.
        """
        joined = tiled_join(
            self._cohort_seats,
            self.headcounts(state).toDF("label", "group", "heads"),
            "group",
        )
        clique_weights = joined.groupBy("cohort", "label").agg(
            F.sum(col("n") * col("heads")).alias("crowd_tie")
        )
        clique_weights = materialize(
            skew_join(
                clique_weights, state.select("label", "volume").distinct(), "label"
            )
        )
        keyed = clique_weights.withColumn("equals", struct("cohort", "crowd_tie"))
        smallest = top_n_per_group(
            keyed, "equals", ["volume", desc("label")], 2
        ).select("cohort", "label", "volume")
        members = self._members.join(state.select("node_id", "strength"), "node_id")
        new_candidates = skew_join(members, smallest, "cohort").join(
            candidates, ["node_id", "label"], "anti"
        )
        new_candidates = new_candidates.withColumns(
            {"tie": lit(0), "is_home": lit(False)}
        ).select(*candidates.columns)

        combined = skew_join(
            candidates.union(new_candidates), self._members, "node_id", "left"
        )
        combined = skew_join(
            combined, clique_weights.drop("volume"), ["cohort", "label"], "left"
        )
        added_weight = col("crowd_tie") - when(
            col("is_home"), col("to_itself")
        ).otherwise(0)
        return combined.withColumn(
            "tie", col("tie") + coalesce(added_weight, lit(0))
        ).select(*candidates.columns)
