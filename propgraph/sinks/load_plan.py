"""Partition relationships into rounds of batches that parallel writers can load without node lock contention.

    <folder>/batches/round_no=<r>/writer_no=<w>    the relationships of one batch, with all properties
    <folder>/skipped                               the relationships with a missing endpoint

Nodes are hashed into two buckets per writer, and the buckets are paired by a round-robin schedule. In each
round, every writer loads the relationships between two buckets that no other writer uses. A final round loads
those within each bucket. So ``n`` writers need ``2n`` rounds, and a row's batch depends only on its endpoints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from propgraph.errors import IntegrityError
from propgraph.model import PropertyGraph
from propgraph.operators.frames import find_any_row
from propgraph.operators.integrity import flag_missing_endpoints
from propgraph.session import run_concurrently
from propgraph.sinks.tables import write_table

_BATCH_KEY = ("round_no", "writer_no")


def write_load_batches(graph: PropertyGraph, n_writers: int, folder: str) -> DataFrame:
    """Write the batches and the skipped relationships, verify the batches, and return their rows."""
    if n_writers < 1:
        raise ValueError("A load needs at least one writer")
    flagged = flag_missing_endpoints(
        graph.relationships(), graph.nodes().select("node_id")
    )
    loadable = (
        flagged.filter(isnull("missing"))
        .drop("missing")
        .withColumns(dict(zip(_BATCH_KEY, _assign_round_robin_batch(n_writers))))
    )
    batches, _ = run_concurrently(
        graph.spark,
        lambda: write_table(
            loadable.hint("rebalance", *_BATCH_KEY), folder, "batches", _BATCH_KEY
        ),
        lambda: write_table(flagged.filter(isnotnull("missing")), folder, "skipped"),
    )
    require_disjoint_batches(batches)
    return batches


def require_disjoint_batches(batches: DataFrame) -> None:
    """Raise if two batches in the same round reference the same node."""
    endpoints = batches.select(
        *_BATCH_KEY, explode(array("start_id", "end_id")).alias("node_id")
    )
    locks = endpoints.groupBy("round_no", "node_id").agg(
        (F.min("writer_no") != F.max("writer_no")).alias("is_shared")
    )
    if conflict := find_any_row(locks.filter("is_shared")):
        raise IntegrityError(
            f"Two writers would lock node {conflict.node_id} in round {conflict.round_no}"
        )


def _assign_round_robin_batch(n_writers: int) -> tuple[Column, Column]:
    """Return the 1-based round and writer numbers, using the circle method for round-robin scheduling.

    The last bucket is fixed and the others form a circle. Round r pairs the fixed bucket with bucket r, and
    pairs the buckets at equal distances on either side of r. That distance is the writer index.
    """
    circle_size = 2 * n_writers - 1
    buckets = [
        pmod(xxhash64(endpoint), lit(circle_size + 1)).cast("int")
        for endpoint in ("start_id", "end_id")
    ]
    low = least(*buckets)
    high = greatest(*buckets)
    # n_writers is the inverse of 2 modulo circle_size, so multiplying by it gives the midpoint of the two buckets.
    midpoint = when(high == circle_size, low).otherwise(
        (low + high) * n_writers % circle_size
    )
    distance = least(
        pmod(low - midpoint, lit(circle_size)), pmod(midpoint - low, lit(circle_size))
    )
    is_same_bucket = low == high
    return (
        when(is_same_bucket, circle_size).otherwise(midpoint) + 1,
        when(is_same_bucket, low % n_writers).otherwise(distance) + 1,
    )
