"""Rank and number rows without shuffling an entire group or table to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from propgraph.operators.frames import column, create_local_df
from propgraph.operators.joins import skew_join
from propgraph.session import get_shuffle_partitions, partitions_for_rows
from propgraph.workspace import materialize

COPIES_PER_TASK = 100_000
ROWS_PER_RANGE = 500_000


def top_n_per_group(
    rows: DataFrame, group_key: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``place``.

    For limits below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies the limit
    before the shuffle, so each input partition sends at most ``limit`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by ``order``. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order.
    """
    sort_columns = [
        *order,
        *(name for name in rows.columns if name not in (*key, *order)),
    ]
    if not sort_columns:
        return rows.distinct()
    max_per_key = rows.groupBy(*key).agg(
        F.max(struct(*map(column, sort_columns))).alias("_row")
    )
    return max_per_key.select(*key, "_row.*").select(*map(column, rows.columns))


def repeat_rows(
    rows: DataFrame, times: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row by the count in its ``times`` column, replacing that column with a 1-based ``copy_no``.

    Rows with more than ``per_task`` copies are split into batches that are exploded across tasks.
    """
    count = col(times).cast("bigint")
    single_batch = rows.filter(count.between(1, per_task)).withColumn(
        "_first", lit(1).cast("bigint")
    )
    multi_batch = (
        rows.filter(count > per_task)
        .withColumn("_first", explode(sequence(lit(1), count, lit(per_task))))
        .repartition(get_shuffle_partitions(rows.sparkSession), "_first", times)
    )
    copy_numbers = sequence("_first", least(count, col("_first") + (per_task - 1)))
    return (
        single_batch.union(multi_batch)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("_first", times)
    )


def in_ranges(rows: DataFrame, order: Sequence[str], n_rows: int) -> DataFrame:
    """Range-partition rows before grouping them by the leading columns of ``order``.

    ``n_rows`` is the approximate row count, used to bound the partition size. Directly after a join on another
    key, a task holds a group in memory for nearly every row it produces. After range partitioning it holds
    few groups, nearly all of them complete. The trailing columns spread a hot key across tasks.
    """
    return rows.repartitionByRange(
        partitions_for_rows(rows.sparkSession, n_rows, ROWS_PER_RANGE), *order
    )


def assign_range_segments(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order`` into roughly equal parts and add the partition id as ``segment``.

    Range bounds are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = rows.repartitionByRange(*order)
    return materialize(partitioned.withColumn("segment", spark_partition_id()))


def with_global_index(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a consecutive 0-based index sorted by ``order``. Only one summary row per partition is collected."""
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized = materialize(
        partitioned.withColumns(
            {"_segment": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    segments = sorted(
        materialized.groupBy("_segment").agg(F.count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((size for _, size, _ in segments), initial=0)
    offsets = create_local_df(
        rows.sparkSession,
        [
            (segment, start - min_serial)
            for (segment, _, min_serial), start in zip(segments, starts)
        ],
        "_segment int, _shift bigint",
    )
    index = col("_serial") + col("_shift")
    return materialized.join(broadcast(offsets), "_segment").select(
        *rows.columns, index.alias(name)
    )


def with_row_number(
    rows: DataFrame, group_key: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add a skew-safe ``row_number`` per group, computed from the global index relative to the group's first row."""
    indexed = with_global_index(rows, [group_key, *order], name)
    group_starts = indexed.groupBy(group_key).agg(F.min(name).alias("_first"))
    return (
        skew_join(indexed, group_starts, group_key)
        .withColumn(name, col(name) - col("_first") + 1)
        .drop("_first")
    )


def with_lag_or_lead(
    segmented: DataFrame,
    key: str,
    order: str,
    value: Column,
    name: str,
    *,
    following: bool = False,
) -> DataFrame:
    """Add a skew-safe ``lag`` (or ``lead``, if ``following``) of a non-null value within each key.

    The input must come from ``assign_range_segments`` on ``key`` and ``order``. Each window covers one segment,
    and a row at a segment boundary gets its value from an aggregate of the key's adjacent segment.
    """
    offset_fn, boundary_agg = (lead, min_by) if following else (lag, max_by)
    boundary_values = (
        segmented.groupBy(key, "segment")
        .agg(boundary_agg(value, order).alias("_carried"))
        .withColumn(
            "_carried",
            offset_fn("_carried").over(Window.partitionBy(key).orderBy("segment")),
        )
        .filter(col("_carried").isNotNull())
    )
    windowed = segmented.withColumn(
        name, offset_fn(value).over(Window.partitionBy(key, "segment").orderBy(order))
    )
    joined = windowed.join(boundary_values, [key, "segment"], "left")
    return joined.withColumn(name, coalesce(name, "_carried")).drop("_carried")
