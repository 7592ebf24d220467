"""Table diffs and row version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    bool_or,
    col,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from propgraph.functions.lists import string_array_literal
from propgraph.operators.frames import column
from propgraph.operators.joins import skew_join
from propgraph.operators.ordering import assign_range_segments, with_lag_or_lead
from propgraph.workspace import materialize

_OLD, _NEW, _BOTH = 1, 2, 3


def diff_tables(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed``, with their ``changed_columns``.

    All non-key columns must have the same type. Duplicate keys are allowed: a column has changed if its set
    of values for the key differs. Rows are first compared by a 64-bit hash, so column values are shuffled
    only for the few keys with an unmatched row.
    """
    value_columns = [name for name in old.columns if name != key]
    sides_agg = bit_or("_sides").alias("_sides")
    tagged = old.withColumn("_sides", lit(_OLD)).unionByName(
        new.withColumn("_sides", lit(_NEW))
    )
    keyed = tagged.filter(col(key).isNotNull())
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(
        *map(column, value_columns), *(column(name).isNull() for name in value_columns)
    )
    unmatched = (
        keyed.groupBy(key, row_hash).agg(sides_agg).filter(col("_sides") != _BOTH)
    )
    candidate_keys = materialize(unmatched.select(key).distinct())
    cells = (
        skew_join(keyed, candidate_keys, key, "semi")
        .select(
            key,
            "_sides",
            posexplode(array(*map(column, value_columns))).alias("_place", "_value"),
        )
        .groupBy(key, "_place", "_value")
        .agg(sides_agg)
    )
    changed_columns = [
        when(bool_or((col("_place") == index) & (col("_sides") != _BOTH)), name)
        for index, name in enumerate(value_columns)
    ]
    compared = cells.groupBy(key).agg(
        bit_or("_sides").alias("_found"),
        array_compact(array(*changed_columns)).alias("_differing"),
    )
    side_mask = col("_found")
    return compared.filter(size("_differing") > 0).select(
        key,
        when(side_mask == _OLD, "removed")
        .when(side_mask == _NEW, "added")
        .otherwise("changed")
        .alias("change"),
        when(side_mask == _BOTH, col("_differing"))
        .otherwise(string_array_literal())
        .alias("changed_columns"),
    )


def build_version_history(
    changes: DataFrame, key: str, time_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history for each key, with ``valid_from`` and ``valid_to`` (null if current).

    ``changes`` must have an ``is_delete`` flag and at most one row per key and timestamp. A delete closes
    the current version, and a change that leaves ``value_columns`` the same is ignored.
    """
    states = changes.select(
        key, time_column, struct("is_delete", *value_columns).alias("_state")
    )
    state = col("_state")
    transitions = with_lag_or_lead(
        assign_range_segments(states, [key, time_column]),
        key,
        time_column,
        state,
        "_before",
    )
    transitions = transitions.filter(~state.eqNullSafe(col("_before")))
    versions = with_lag_or_lead(
        transitions, key, time_column, col(time_column), "valid_to", following=True
    )
    return versions.filter(~state["is_delete"]).select(
        key,
        col(time_column).alias("valid_from"),
        "valid_to",
        *(state[name].alias(name) for name in value_columns)
    )
