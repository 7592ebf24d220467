"""Message passing over pre-partitioned arcs, so that each iteration shuffles only state and messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from propgraph.algorithms.arcs import degrees
from propgraph.operators.joins import BROADCAST_ROWS
from propgraph.session import get_shuffle_partitions, partitions_for_rows
from propgraph.workspace import Saved, write_scratch_table

MIN_ARCS_PER_PARTITION = 20_000

# A salt bucket holds at most 1 / _SALTS_PER_PARTITION of a partition, which bounds both skew and the number of hubs.
_SALTS_PER_PARTITION = 4

# Sentinel salt that matches no arc. A state row with it passes through the left join as the node's own row.
_DEFAULT_SALT = -1


class SaltedArcs:
    """Arcs, cached and partitioned by ``src`` and a salt column, ``_lane``. Use as a context manager.

    A regular node has one salt bucket. A hub's arcs are hashed into enough buckets to balance the partitions,
    and its state is replicated to each. The cache is backed by a scratch table, from which lost partitions are
    recomputed. Materialize any result before the ``with`` block ends.

    Attributes:
        arcs: the materialized arcs, with ``src``, ``dst`` and any additional columns.
        n_arcs: the number of arcs.
    """

    def __init__(
        self, arcs: DataFrame, min_arcs_per_partition: int = MIN_ARCS_PER_PARTITION
    ):
        arcs_table = write_scratch_table(arcs, n=count("*"))
        self.arcs = arcs_table.rows
        self.n_arcs = arcs_table.figures["n"]
        n_partitions = min(
            get_shuffle_partitions(arcs.sparkSession),
            2 + self.n_arcs // min_arcs_per_partition,
        )
        self._hubs = (
            self._find_hubs(n_partitions)
            if self.n_arcs > min_arcs_per_partition
            else None
        )
        self._laid_out = (
            self._with_lanes(self.arcs)
            .withColumn("_lane", pmod(F.hash("dst"), "_n_lanes"))
            .drop("_n_lanes")
            .repartition(n_partitions, "src", "_lane")
            .sortWithinPartitions("src", "_lane")
            .persist()
        )

    def __enter__(self) -> SaltedArcs:
        return self

    def __exit__(self, *_) -> None:
        self._laid_out.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Return one message per arc leaving a node in ``state``: receiver ``node_id``, sender state and arc columns."""
        return self._deliver(
            self._copies(state, lit(0), col("_n_lanes") - 1), "src", "_lane"
        )

    def send_from(self, frontier: Saved, *columns: Column | str) -> DataFrame:
        """Like ``send``, for selected columns of a scratch table whose row count is recorded as ``n``.

        A small frontier is broadcast, so it reaches every salt bucket without a shuffle or a hub lookup.
        """
        state = frontier.rows.select(*columns)
        if frontier.figures["n"] > BROADCAST_ROWS:
            return self.send(state)
        return self._deliver(
            broadcast(state.withColumnRenamed("node_id", "src")), "src"
        )

    def inbox(self, state: DataFrame, only: Column | None = None) -> DataFrame:
        """Return the messages from ``send``, plus each state row with ``is_own`` set and null arc columns.

        ``only`` filters the rows that send messages. The state is read once, so steps can be chained in one plan.
        """
        max_salt = col("_n_lanes") - 1
        if only is not None:
            max_salt = when(only, max_salt).otherwise(_DEFAULT_SALT)
        joined = self._copies(state, lit(_DEFAULT_SALT), max_salt).join(
            self._laid_out, ["src", "_lane"], "left"
        )
        is_own = col("_lane") == _DEFAULT_SALT
        payload_columns = [
            name for name in joined.columns if name not in ("src", "dst", "_lane")
        ]
        return joined.filter(is_own | col("dst").isNotNull()).select(
            coalesce("dst", "src").alias("node_id"),
            is_own.alias("is_own"),
            *payload_columns,
        )

    def per_receiver(
        self,
        messages: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        arcs_per_task: int,
    ) -> DataFrame:
        """Compute ``aggregate(messages)`` in an undirected graph. No group may span more than one ``node_id``.

        A regular node's messages are shuffled once, unaggregated, however often ``aggregate`` explodes and groups
        them. A hub's would overload a task, so they are combined map-side and shuffled for each grouping.
        """
        n_tasks = partitions_for_rows(messages.sparkSession, self.n_arcs, arcs_per_task)
        if not self._hubs:
            return aggregate(messages.repartition(n_tasks, "node_id"))
        is_hub = col("node_id").isin(self._hubs.figures["ids"])
        return aggregate(
            messages.filter(~is_hub).repartition(n_tasks, "node_id")
        ).union(aggregate(messages.filter(is_hub)))

    def _find_hubs(self, n_partitions: int) -> Saved | None:
        """Return the hubs with their salt counts, or None. Each exceeds a bucket, so there are fewer hubs than buckets."""
        n_salts = ceil(
            col("degree") * (n_partitions * _SALTS_PER_PARTITION / self.n_arcs)
        ).cast("int")
        salt_counts = (
            degrees(self.arcs).select("node_id", n_salts).toDF("src", "_n_lanes")
        )
        hubs = write_scratch_table(
            salt_counts.filter(col("_n_lanes") > 1), ids=collect_list("src")
        )
        return hubs if hubs.figures["ids"] else None

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        if not self._hubs:
            return df.withColumn("_n_lanes", lit(1))
        return df.join(broadcast(self._hubs.rows), "src", "left").fillna(
            {"_n_lanes": 1}
        )

    def _copies(
        self, state: DataFrame, min_salt: Column, max_salt: Column
    ) -> DataFrame:
        state_columns = [name for name in state.columns if name != "node_id"]
        salts = explode(sequence(min_salt, max_salt)).alias("_lane")
        return self._with_lanes(state.withColumnRenamed("node_id", "src")).select(
            "src", salts, *state_columns
        )

    def _deliver(self, senders: DataFrame, *join_keys: str) -> DataFrame:
        return (
            self._laid_out.join(senders, list(join_keys))
            .drop("src", "_lane")
            .withColumnRenamed("dst", "node_id")
        )
