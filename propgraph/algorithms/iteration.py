"""Iteration helpers that checkpoint state to shared storage every few steps. Only the latest state is kept."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from propgraph.algorithms.routes import SaltedArcs
from propgraph.operators.joins import broadcast_if_small
from propgraph.workspace import Saved, write_scratch_table

Step = Callable[[DataFrame], DataFrame]

# Chaining steps saves writes, but a longer lineage costs more to plan and to recompute when an executor is lost.
CHECKPOINT_INTERVAL = 4

# Below this row count, shuffling the full state is cheaper than the extra jobs needed to find the active nodes.
SMALL_STATE_ROWS = 250_000

# Update incrementally while at most 1 / _PARTIAL_STATE_RATIO of the rows have changed or are in the delta table.
_PARTIAL_STATE_RATIO = 16


def run_iterations(initial_state: DataFrame, step: Step, n_steps: int) -> DataFrame:
    """Run a fixed number of steps and return the checkpointed state. A step must read its state only once."""
    state, checkpoint = initial_state, None
    for completed in range(0, n_steps, CHECKPOINT_INTERVAL):
        checkpoint = write_scratch_table(
            _apply_steps(state, step, min(CHECKPOINT_INTERVAL, n_steps - completed)),
            replacing=checkpoint,
        )
        state = checkpoint.rows
    return state


def run_until_converged(
    initial_state: DataFrame, step: Step, shortcut: Step | None = None
) -> DataFrame:
    """Iterate until ``changed`` is false on every row and return the checkpointed state.

    A step must read its state only once, and must leave a converged state unchanged. ``shortcut`` is applied
    to each checkpoint that has not converged, and may read it any number of times.
    """
    state: DataFrame = initial_state
    checkpoint: Saved | None = None
    while True:
        checkpoint = write_scratch_table(
            _apply_steps(state, step, CHECKPOINT_INTERVAL),
            replacing=checkpoint,
            n_changed=count_if("changed"),
        )
        if not checkpoint.figures["n_changed"]:
            return checkpoint.rows.drop("changed")
        state = shortcut(checkpoint.rows) if shortcut else checkpoint.rows


def propagate_changes(
    salted_arcs: SaltedArcs,
    initial_state: DataFrame,
    step: Step,
    small_state: int = SMALL_STATE_ROWS,
) -> DataFrame:
    """Iterate like ``run_until_converged``, switching to incremental updates when few nodes change.

    Only ``changed`` nodes may send messages, and a node that receives none must keep its state.

    While many nodes change, each step processes the full state. Once few do, a step processes only those nodes
    and their neighbours, and writes to a small delta table on top of the checkpoint. The rest of the state is
    then neither shuffled nor written until the delta is large enough to be merged in.
    """
    metrics = {"n": count("*"), "n_changed": count_if("changed")}
    base = write_scratch_table(
        _apply_steps(initial_state, step, CHECKPOINT_INTERVAL), **metrics
    )
    delta = None
    while n_changed := (delta or base).figures["n_changed"]:
        state = _upsert_state(base.rows, delta)
        n_rows = base.figures["n"]
        if (
            n_rows < small_state
            or _PARTIAL_STATE_RATIO * (delta.figures["n"] if delta else n_changed)
            > n_rows
        ):
            base = write_scratch_table(
                _apply_steps(state, step, CHECKPOINT_INTERVAL),
                replacing=base,
                **metrics,
            )
            if delta:
                delta.discard()
            delta = None
        else:
            senders = (delta or base).rows.filter("changed").select("node_id")
            active = write_scratch_table(
                senders.union(salted_arcs.send(senders).select("node_id")).distinct(),
                n=count("*"),
            )
            updates = step(state.join(_node_ids(active), "node_id", "semi"))
            if delta:
                updates = updates.unionByName(
                    delta.rows.join(_node_ids(active), "node_id", "anti")
                )
            delta = write_scratch_table(updates, replacing=delta, **metrics)
            active.discard()
    return _upsert_state(base.rows, delta).drop("changed")


def _node_ids(table: Saved) -> DataFrame:
    return broadcast_if_small(table.rows.select("node_id"), table.figures["n"])


def _upsert_state(state: DataFrame, delta: Saved | None) -> DataFrame:
    """Upsert ``delta`` into ``state``, replacing all rows with a matching ``node_id``."""
    return (
        state.join(_node_ids(delta), "node_id", "anti").unionByName(delta.rows)
        if delta
        else state
    )


def _apply_steps(state: DataFrame, step: Step, n_steps: int) -> DataFrame:
    for _ in range(n_steps):
        state = step(state)
    return state
