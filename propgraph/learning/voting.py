"""Predict item labels by weighted voting over the labels of other items that share a contributor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, rint, struct

from propgraph.operators.joins import hint_shuffle_join, skew_join
from propgraph.operators.ordering import greatest_per_key, in_ranges
from propgraph.workspace import materialize, write_scratch_table

# Pseudo-count of unlabelled items added to each contributor's item count to smooth their vote weights.
_PRIOR_ITEMS = 2


def predict_labels_by_vote(
    targets: DataFrame, links: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add a ``label`` to each target item by contributor vote, falling back to the most frequent label.

    ``links`` has distinct rows of ``item_id`` and ``contributor``, and ``labels`` of ``item_id`` and
    ``label``. Contributors vote for every label on their items, weighted by the share of their items that have it.
    """
    most_frequent = (
        labels.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    # Weight each label by 1 / its item's label count, so one aggregation counts both items and labels.
    weighted = skew_join(
        labels, labels.groupBy("item_id").agg((1 / count("*")).alias("part")), "item_id"
    )
    labelled_links = in_ranges(
        skew_join(links, weighted, "item_id"),
        ["contributor", "label", "item_id"],
        links.count(),
    )
    label_counts = materialize(
        labelled_links.groupBy("contributor", "label").agg(
            count("*").alias("n_items"), F.sum("part").alias("parts")
        )
    )
    contributor_stats = label_counts.groupBy("contributor").agg(
        rint(F.sum("parts")).alias("all_items"),
        count("*").alias("n_labels"),
        F.max(struct("n_items", "label"))["label"].alias("favourite"),
    )
    voters = skew_join(
        skew_join(links, targets, "item_id", "semi"), contributor_stats, "contributor"
    )
    vote_totals = _count_votes(materialize(voters), label_counts.drop("parts"))
    predictions = greatest_per_key(vote_totals, ["item_id"], ["votes"]).drop("votes")
    fallback_label = lit(most_frequent.label if most_frequent else None)
    return targets.join(predictions, "item_id", "left").withColumn(
        "label", coalesce("label", fallback_label)
    )


def _count_votes(voters: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Return the exact ``votes`` for every ``label`` that could rank first for each ``item_id``.

    A prolific contributor can have every label. To limit join fan-out, the votes of each item's top voter (the one
    with the most labels) are looked up only for candidate labels. Among the labels that no one else votes for,
    none can outscore that voter's most frequent label (``favourite``).
    """
    vote = (col("n_items") / (col("all_items") + _PRIOR_ITEMS)).cast("decimal(13, 12)")
    top_voters = materialize(greatest_per_key(voters, ["item_id"], ["n_labels"]))
    other_voters = write_scratch_table(
        voters.join(top_voters, ["item_id", "contributor"], "anti"),
        n_votes=F.sum("n_labels"),
    )
    votes = skew_join(other_voters.rows, hint_shuffle_join(label_counts), "contributor")
    votes = votes.select("item_id", "label", "contributor", vote.alias("vote"))
    votes = votes.union(
        top_voters.select("item_id", "favourite", "contributor", lit(0))
    )
    partial_totals = (
        in_ranges(
            votes,
            ["item_id", "label", "contributor"],
            (other_voters.figures["n_votes"] or 0) + top_voters.count(),
        )
        .groupBy("item_id", "label")
        .agg(F.sum("vote").alias("votes"))
    )
    join_condition = (col("contributor") == col("voter")) & col("label").eqNullSafe(
        col("choice")
    )
    count_lookup = hint_shuffle_join(label_counts.toDF("voter", "choice", "n_items"))
    joined = skew_join(partial_totals, top_voters, "item_id").join(
        count_lookup, join_condition, "left"
    )
    return joined.select(
        "item_id", "label", (col("votes") + coalesce(vote, lit(0))).alias("votes")
    )
