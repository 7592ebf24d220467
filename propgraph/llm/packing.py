"""Bulk-synchronous best-fit bin packing of pieces into fixed-capacity sequences.

Sequential best-fit-decreasing assigns each piece, longest first, to the smallest gap (a sequence's remaining
capacity) that fits it. This implementation matches all pieces in parallel, in rounds:

1. Pending pieces and the gaps of open sequences are range-partitioned and sorted together, largest first.
2. A sweep in sort order finds each piece's successor, the nearest preceding free gap. When pieces compete for a
   gap, the first in rank gets it and the others move on to the next. This is equivalent to bracket matching:
   increment the level at a gap, decrement it at a piece, and pair adjacent rows on the same level.
3. Each gap shrinks by the size of its assigned pieces, and unmatched pieces carry over to the next round.

Sweeping a partition requires only its starting level, so each round collects one count per partition and size.
The number of rounds depends on the length distribution rather than the number of pieces; ten is typical.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from propgraph.llm.corpus import checkpoint_step
from propgraph.operators.frames import column, create_local_df
from propgraph.operators.joins import hint_shuffle_join
from propgraph.workspace import Saved, read_scratch_tables

# Pieces count as large, and are hard to combine, if at most this many fit in a sequence.
_FEW_PER_SEQUENCE = 3


class _Block(NamedTuple):
    """The gaps or the pieces of one size within one range partition. Their serial numbers are consecutive."""

    size: int
    is_gap: bool
    segment: int
    n: int
    first_serial: int


def pack_best_fit(
    pieces: DataFrame, capacity: int, *, length: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, preserving its other columns.

    A sequence holds at most ``capacity`` tokens, laid out contiguously from offset 0, longest piece first.
    Existing columns with the two output names are replaced. Pieces of equal length are interchangeable, and
    duplicate rows are packed separately. Pieces with a null or zero length use no space and get null in both
    columns. Lengths below 0 or above the capacity raise ``ValueError``. Empty input returns no rows.
    """
    size = column(length).cast("bigint")
    row_struct = struct(
        *(
            column(name)
            for name in pieces.columns
            if name.lower() not in ("sequence_id", "offset")
        )
    )
    keyed = checkpoint_step(
        pieces.select(
            row_struct.alias("row"),
            size.alias("size"),
            monotonically_increasing_id().alias("key"),
        ),
        n_misfits=count_if(~col("size").between(0, capacity)),
    )
    if keyed.figures["n_misfits"]:
        raise ValueError(
            f"{keyed.figures['n_misfits']} pieces have a length below 0 or above {capacity}"
        )

    assignments = _assign_sequences(
        keyed.rows.filter(col("size") > 0).select("key", "size"), capacity
    )
    window = Window.partitionBy("sequence_id").orderBy(desc("size"), "key")
    packed = keyed.rows.join(assignments, "key").withColumn(
        "offset", F.sum("size").over(window) - col("size")
    )
    empty_pieces = keyed.rows.filter(coalesce("size", lit(0)) == 0)
    return packed.unionByName(empty_pieces, allowMissingColumns=True).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, *, ids: str = "ids") -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, piece ``offsets`` and concatenated ``ids``."""
    piece = struct("offset", column(ids).alias("ids"))
    assigned = packed.filter(isnotnull("sequence_id"))
    sequences = assigned.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id", col("pieces.offset").alias("offsets"), concatenated.alias("ids")
    )


def _assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return the ``sequence_id`` assigned to each ``key``.

    Each state row is either a pending piece or a sequence. For a sequence, ``size`` is its remaining capacity
    and ``took`` lists the pieces assigned to it in the previous round.
    """
    checkpoints, n_sequences = [], 0
    state = pieces.withColumns(
        {"is_gap": lit(False), "took": array().cast("array<bigint>")}
    )
    while True:
        checkpoint, blocks = _range_sort(state)
        checkpoints.append(checkpoint)
        piece_counts, gap_counts = (
            _count_by_size(blocks, is_gap, capacity) for is_gap in (False, True)
        )
        if not piece_counts.any():
            break
        new_ids = range(
            n_sequences,
            n_sequences
            + _min_additional_sequences(
                _select_priority_class(piece_counts), gap_counts
            ),
        )
        n_sequences = new_ids.stop
        gap_counts[capacity] += len(new_ids)
        slots = _slots_by_gap_size(piece_counts, gap_counts)
        state = _update_gaps(
            _match_pieces_to_gaps(
                _assign_levels(checkpoint.rows, blocks, new_ids, slots)
            )
        )
    assignments = read_scratch_tables(checkpoints).select(
        col("key").alias("sequence_id"), explode("took").alias("key")
    )
    return hint_shuffle_join(assignments)


def _range_sort(state: DataFrame) -> tuple[Saved, list[_Block]]:
    """Sort and checkpoint the state, and collect its blocks (at most twice the capacity plus the partition count)."""
    order = [desc("size"), desc("is_gap"), "key"]
    position_cols = {
        "segment": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    checkpoint = checkpoint_step(
        state.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )
    blocks = (
        checkpoint.rows.groupBy("size", "is_gap", "segment")
        .agg(count("*"), F.min("serial"))
        .collect()
    )
    return checkpoint, sorted(
        map(_Block._make, blocks), key=lambda block: block.first_serial
    )


def _count_by_size(blocks: Sequence[_Block], is_gap: bool, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for block in blocks:
        if block.is_gap == is_gap:
            counts[block.size] += block.n
    return counts


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _select_priority_class(piece_counts: np.ndarray) -> np.ndarray:
    """Return the counts, by size, of the pieces to open new sequences for in this round.

    Large pieces go first, one size class at a time: those that fit once per sequence, then twice, and so on.
    If all sequences were opened at once, each would start with one large piece and none could take two.
    """
    capacity = len(piece_counts) - 1
    per_sequence = capacity // np.flatnonzero(piece_counts)[-1]
    if per_sequence > _FEW_PER_SEQUENCE:
        return piece_counts
    return np.where(
        np.arange(capacity + 1) > capacity // (per_sequence + 1), piece_counts, 0
    )


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, at least one if the longest piece fits no gap.

    Pieces of at least a given size fit only in gaps of at least that size, which bounds both token and piece counts.
    """
    capacity = len(gap_counts) - 1
    lower_bound = -(
        -_suffix_sums((piece_counts - gap_counts) * np.arange(capacity + 1)).max()
        // capacity
    )
    n_pieces = _suffix_sums(piece_counts)
    n_gaps = _suffix_sums(gap_counts)
    for size in np.flatnonzero(piece_counts):
        n_overflow = n_pieces[size] - n_gaps[size::size].sum()
        lower_bound = max(lower_bound, -(-n_overflow // (capacity // size)))
    return max(0, int(lower_bound))


def _slots_by_gap_size(piece_counts: np.ndarray, gap_counts: np.ndarray) -> list[int]:
    """Return how many pieces a gap of each size can accept this round, assuming all are as long as the longest.

    Slots are capped once there are enough for every pending piece. Gaps too small for any piece get none.
    """
    gap_sizes = np.arange(len(gap_counts))
    piece_sizes = np.flatnonzero(piece_counts)
    safe_slots = gap_sizes // piece_sizes[-1]
    max_slots = 1
    while (
        max_slots < safe_slots[-1]
        and np.minimum(safe_slots, max_slots) @ gap_counts < piece_counts.sum()
    ):
        max_slots *= 2
    return np.where(
        gap_sizes >= piece_sizes[0], safe_slots.clip(1, max_slots), 0
    ).tolist()


def _assign_levels(
    state: DataFrame, blocks: Sequence[_Block], new_ids: range, slots: Sequence[int]
) -> DataFrame:
    """Return one row per piece and per gap slot (``seat``) with its ``level``. New sequences come first."""
    spark = state.sparkSession
    capacity = len(slots) - 1
    block_starts = []
    level = len(new_ids) * slots[capacity]
    for block in blocks:
        step = slots[block.size] if block.is_gap else -1
        if step:
            block_starts.append(
                (
                    block.size,
                    block.is_gap,
                    block.segment,
                    block.first_serial,
                    level,
                    step,
                )
            )
            level += step * block.n
    schema = "size bigint, is_gap boolean, segment int, first_serial bigint, base bigint, step int"
    existing = state.join(
        broadcast(create_local_df(spark, block_starts, schema)),
        ["size", "is_gap", "segment"],
    )
    level_before = col("base") + (col("serial") - col("first_serial")) * col("step")
    existing = existing.select(
        "key", "size", "is_gap", "step", level_before.alias("before")
    )
    new_sequences = spark.range(new_ids.start, new_ids.stop).select(
        "id",
        lit(capacity),
        lit(True),
        lit(slots[capacity]),
        (col("id") - new_ids.start) * slots[capacity],
    )
    slot = explode(
        when(col("is_gap"), sequence(lit(1), "step")).otherwise(array(lit(0)))
    )
    with_slots = existing.union(new_sequences).withColumn("seat", slot)
    return with_slots.select(
        "key", "size", "is_gap", "seat", (col("before") + col("seat")).alias("level")
    )


def _match_pieces_to_gaps(with_levels: DataFrame) -> DataFrame:
    """Set each piece's ``home`` to the preceding gap on its level. A level has at most two rows of each size."""
    level_window = Window.partitionBy("level").orderBy(desc("size"), desc("is_gap"))
    previous_gap = lag(when(col("is_gap"), col("key"))).over(level_window)
    return with_levels.withColumn("home", when(~col("is_gap"), previous_gap))


def _update_gaps(matched: DataFrame) -> DataFrame:
    """Build the next round's state: shrink each gap by its assigned pieces and carry over unassigned pieces."""
    is_assigned = isnotnull("home")
    entries = matched.filter(col("seat") <= 1).select(
        (col("is_gap") | is_assigned).alias("is_gap"),
        coalesce("home", "key").alias("key"),
        when(is_assigned, -col("size")).otherwise(col("size")).alias("size"),
        when(is_assigned, col("key")).alias("piece"),
    )
    return entries.groupBy("key", "is_gap").agg(
        F.sum("size").alias("size"), collect_list("piece").alias("took")
    )
