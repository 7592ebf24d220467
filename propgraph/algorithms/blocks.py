"""Partition an undirected graph into blocks of bounded size, so that most neighbours share a block.

A few rounds of label propagation send a single number along each arc. This pays off before running an
algorithm with large messages, which then only need to be shuffled for edges that cross blocks.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from propgraph.operators.joins import broadcast_if_small, hint_shuffle_join, skew_join
from propgraph.session import partitions_for_rows
from propgraph.workspace import Saved, materialize, write_scratch_table

BLOCK_ARCS = 1 << 16

# Blocks are hashed to tasks, and clusters to blocks. This many per bucket keeps bucket sizes balanced.
_HUB_BLOCK_DIVISOR = 4

# Nodes above this degree are excluded from voting, as they would pull all their neighbours into one cluster.
_MAX_VOTER_DEGREE = 1024
_VOTING_ROUNDS = 4

# A label packs a node's degree above its id hash. The largest wins ties, so clusters form around high-degree nodes.
_HASH_BITS = 32
_LABEL_BITS = _HASH_BITS + _MAX_VOTER_DEGREE.bit_length()


class BlockedGraph(NamedTuple):
    """A graph with each node assigned to a block.

    Attributes:
        nodes: ``node_id``, ``degree``, ``block``, ``is_hub`` and the node's distinct ``rows``. To avoid skew,
            a hub's edges are assigned to the blocks of their other endpoints.
        n_blocks: the number of blocks.
        n_tasks: the number of tasks to distribute the blocks across.
    """

    nodes: DataFrame
    n_blocks: int
    n_tasks: int

    def contents(self, arcs: DataFrame) -> DataFrame:
        """Return each edge once per endpoint ``block``, plus each node's ``rows`` in its block with a null ``dst``.

        Endpoints carry their degree and home block (``src_degree``, ``src_home``, etc.). A hub's home block is -1.
        """
        home_block = when(col("is_hub"), -1).otherwise(col("block"))

        def endpoint_columns(name: str) -> list[Column]:
            return [
                col("node_id").alias(name),
                col("degree").alias(f"{name}_degree"),
                home_block.alias(f"{name}_home"),
            ]

        edges = arcs.select("src", "dst").filter(col("src") <= col("dst"))
        for name in ("src", "dst"):
            edges = skew_join(edges, self.nodes.select(endpoint_columns(name)), name)
        home_blocks = array_remove(array_distinct(array("src_home", "dst_home")), -1)
        hub_edge_block = array(_hash_bucket(self.n_blocks, "src", "dst"))
        block_edges = edges.withColumn(
            "block",
            explode(when(size(home_blocks) > 0, home_blocks).otherwise(hub_edge_block)),
        )
        return block_edges.unionByName(
            self.nodes.select("block", *endpoint_columns("src"), "rows"),
            allowMissingColumns=True,
        )

    def deliver(self, rows: DataFrame, *keys: Column, **derived: Column) -> DataFrame:
        """Repartition by ``block`` and collect the rows into one ``parcel`` array per block and ``keys``.

        ``derived`` columns are added after the shuffle. Results can be unioned and cogrouped without reshuffling.
        """
        partitioned = rows.repartition(self.n_tasks, "block").withColumns(derived)
        return partitioned.groupBy("block", *keys).agg(
            collect_list(struct(*partitioned.drop("block").columns)).alias("parcel")
        )


@contextmanager
def holding() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches a DataFrame until the ``with`` block exits. Materialize results before then.

    Caching is eager, because Spark only relies on a cache's partitioning once it is populated.
    """

    def cache(rows: DataFrame) -> DataFrame:
        exit_stack.callback(rows.persist().unpersist)
        rows.count()
        return rows

    with ExitStack() as exit_stack:
        yield cache


def partition_into_blocks(
    arcs: DataFrame,
    keep_cols: Sequence[str] = (),
    side: Column | None = None,
    block_arcs: int = BLOCK_ARCS,
) -> BlockedGraph:
    """Partition a graph into blocks of about ``block_arcs`` arcs. ``arcs`` must contain both directions.

    ``keep_cols`` are attributes of an arc's ``src``, stored with the node id in that node's ``rows``. ``side`` is a
    predicate on them that selects one side of a bipartite graph. The sides then vote alternately, that one first.
    """
    arc_counts = arcs.groupBy(col("src").alias("node_id"), *keep_cols).agg(
        count("*").alias("_n_arcs")
    )
    nodes = write_scratch_table(
        arc_counts.groupBy("node_id").agg(
            F.sum("_n_arcs").alias("degree"),
            collect_list(struct("node_id", *keep_cols)).alias("rows"),
            bool_or(lit(True) if side is None else side).alias("starts"),
        ),
        n_arcs=F.sum("degree"),
        n_busy=count_if(col("degree") > _MAX_VOTER_DEGREE),
    )
    n_tasks = partitions_for_rows(
        arcs.sparkSession, nodes.figures["n_arcs"] or 0, block_arcs * _HUB_BLOCK_DIVISOR
    )
    n_blocks = n_tasks * _HUB_BLOCK_DIVISOR
    arcs_per_split = block_arcs / _HUB_BLOCK_DIVISOR
    clustered = _find_clusters(arcs, nodes, n_tasks)

    # Safe to broadcast: there are fewer than n_arcs / arcs_per_split oversized clusters.
    split_counts = clustered.groupBy("cluster").agg(
        ceil(F.sum("degree") / arcs_per_split).alias("n_pieces")
    )
    oversized = broadcast(materialize(split_counts.filter(col("n_pieces") > 1)))
    salt = _hash_bucket(coalesce("n_pieces", lit(1)), "node_id")
    block = _hash_bucket(n_blocks, "cluster", salt).alias("block")
    is_hub = (col("degree") > arcs_per_split).alias("is_hub")
    node_blocks = clustered.join(oversized, "cluster", "left").select(
        "node_id", "degree", block, is_hub, "rows"
    )
    return BlockedGraph(node_blocks, n_blocks, n_tasks)


def _find_clusters(arcs: DataFrame, nodes: Saved, n_tasks: int) -> DataFrame:
    """Assign each node a ``cluster`` by label propagation and materialize the result."""
    high_degree_nodes = nodes.rows.filter(col("degree") > _MAX_VOTER_DEGREE).select(
        "node_id"
    )
    voting_arcs = arcs.select("src", "dst")
    for endpoint in ("src", "dst"):
        voting_arcs = skew_join(
            voting_arcs,
            broadcast_if_small(
                high_degree_nodes.toDF(endpoint), nodes.figures["n_busy"]
            ),
            endpoint,
            "anti",
        )
    neighbours = (
        voting_arcs.toDF("node_id", "dst")
        .repartition(n_tasks, "node_id")
        .sortWithinPartitions("node_id")
    )
    partitioned_nodes = nodes.rows.repartition(n_tasks, "node_id")
    capped_degree = least("degree", lit(_MAX_VOTER_DEGREE))
    initial_label = shiftleft(capped_degree, _HASH_BITS) + shiftrightunsigned(
        xxhash64("node_id"), 64 - _HASH_BITS
    )

    def propagate_labels(labels: DataFrame) -> DataFrame:
        messages = (
            hint_shuffle_join(neighbours)
            .join(labels, "node_id")
            .select(col("dst").alias("node_id"), "cluster")
        )
        counts = (
            messages.repartition(n_tasks, "node_id")
            .groupBy("node_id", "cluster")
            .count()
        )
        top_label = F.max(shiftleft("count", _LABEL_BITS) + col("cluster")) % (
            1 << _LABEL_BITS
        )
        return counts.groupBy("node_id").agg(top_label.alias("cluster"))

    with holding() as cache:
        cache(neighbours)
        labels = partitioned_nodes.filter("starts").select(
            "node_id", initial_label.alias("cluster")
        )
        for _ in range(_VOTING_ROUNDS - 1):
            labels = propagate_labels(labels)
        labelled = partitioned_nodes.join(
            hint_shuffle_join(propagate_labels(cache(labels))), "node_id", "left"
        )
        labelled = labelled.join(
            hint_shuffle_join(labels.toDF("node_id", "earlier")), "node_id", "left"
        )
        latest_label = when(col("starts"), col("cluster")).otherwise(col("earlier"))
        cluster = coalesce(latest_label, initial_label).alias("cluster")
        return write_scratch_table(
            labelled.select("node_id", "degree", "rows", cluster), replacing=nodes
        ).rows


def _hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")
