"""Joins that handle skewed keys.

A side is broadcast only if its row count is known, or if Spark estimates its size to be below
``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from propgraph.session import get_shuffle_partitions
from propgraph.workspace import materialize

TILE_ROWS = 1024
_AXES = ("_row", "_column")

# With a few numeric columns, this many rows take tens of megabytes.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is at most ``BROADCAST_ROWS``. Assumes narrow rows."""
    return broadcast(df) if n_rows <= BROADCAST_ROWS else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark might broadcast based on the compressed or pre-explode size."""
    return df.hint("merge")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, splitting hot keys in ``left`` across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and no later step relies on the join's partitioning. A ``distinct`` before the join or a ``groupBy``
    after it, on the same key, silently prevents that. Joining on a one-to-one transform of the key hides
    the partitioning from the planner, so the split is always possible and a later ``groupBy`` partially
    aggregates before its shuffle. Except in an inner join, ``right`` should have no hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_other_{key}" for key in keys]
    conditions = [
        col(key) == col(right_key) for key, right_key in zip(keys, right_keys)
    ]
    left_type = left.schema[keys[0]].dataType
    right_type = right.schema[keys[0]].dataType
    if isinstance(left_type, IntegralType) and isinstance(right_type, IntegralType):
        conditions[0] = bitwise_not(keys[0]) == bitwise_not(right_keys[0])
    elif left_type.simpleString() == right_type.simpleString():
        conditions.append(F.hash(keys[0]) == F.hash(right_keys[0]))
    else:
        raise TypeError(
            f"Join key {keys[0]!r} is {left_type} on one side and {right_type} on the other"
        )
    return left.join(
        right.withColumnsRenamed(dict(zip(keys, right_keys))), conditions, how
    ).drop(*right_keys)


def skew_left_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left join on a key that may be skewed on either side.

    Spark never splits skewed partitions on the right of a left join, but splits both sides of an inner join.
    """
    unmatched = skew_join(left, right.select(on).distinct(), on, "anti")
    return skew_join(left, right, on).unionByName(unmatched, allowMissingColumns=True)


def flag_key_exists(
    df: DataFrame, key: str, lookup: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` for whether ``key`` is in ``lookup``, a single column of distinct values."""
    flagged_keys = lookup.toDF(key).withColumn(flag_column, lit(True))
    return skew_join(df, flagged_keys, key, "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to balance the output across tasks.

    A key with a million rows on each side is small as input, so AQE leaves it to one
    task, which then produces 10^12 rows. This join splits the matches of a hot key into tiles of about
    ``tile_rows`` by ``tile_rows`` and distributes them across the cluster. Other keys are not replicated.
    """
    # Materialize the small grid table so Spark knows its size and can broadcast it to both sides.
    grids = materialize(compute_tile_grids(left, right, on, tile_rows))
    left = partition_by_tile(left, grids, on, "_row")
    right = partition_by_tile(right, grids, on, "_column")
    return left.join(right, [on, *_AXES]).drop(*_AXES)


def compute_tile_grids(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int
) -> DataFrame:
    """Compute the grid size (``_rows``, ``_columns``) of each key with over ``tile_rows`` rows on either side."""
    tagged_keys = left.select(on, lit(True).alias("_left")).union(
        right.select(on, lit(False))
    )
    grids = tagged_keys.groupBy(on).agg(
        ceil(count_if("_left") / tile_rows).alias("_rows"),
        ceil(count_if(~col("_left")) / tile_rows).alias("_columns"),
    )
    return grids.filter(greatest("_rows", "_columns") > 1)


def partition_by_tile(
    df: DataFrame, grids: DataFrame, on: str, hash_axis: str
) -> DataFrame:
    """Repartition one join side by tile, hashing rows along ``hash_axis`` and replicating them along the other."""

    def build_salt(axis: str) -> Column:
        n_tiles = greatest(f"{axis}s", lit(1))
        if axis == hash_axis:
            return pmod(xxhash64(*df.columns), n_tiles)
        return explode(sequence(lit(0), n_tiles - 1))

    salted = skew_join(df, grids, on, "left").select(
        *df.columns, *(build_salt(axis).alias(axis) for axis in _AXES)
    )
    return salted.repartition(get_shuffle_partitions(df.sparkSession), on, *_AXES)
