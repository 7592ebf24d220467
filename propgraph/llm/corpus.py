"""Shared utilities for corpus operators: content keys, text expressions and checkpointing."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from propgraph import files
from propgraph.operators.frames import column
from propgraph.operators.joins import broadcast_if_small, skew_join
from propgraph.workspace import Saved, write_scratch_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def checkpoint_step(
    rows: DataFrame, *, replacing: Saved | None = None, **metrics: Column
) -> Saved:
    """Checkpoint a corpus-sized intermediate result with ``workspace.write_scratch_table``.

    Uses stronger compression (zstd). Because a checkpointed step is never recomputed, Spark is configured to
    delete its shuffle files immediately instead of waiting for the next garbage collection.
    """
    conf = rows.sparkSession.conf
    was_enabled = conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_scratch_table(rows, replacing=replacing, codec="zstd", **metrics)
    finally:
        if not was_enabled:
            conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(column(name), lit(""))


def content_key(text: Column) -> Column:
    """Return ``text_key``, 128 bits of a text's SHA-256. Unlike an id, it is non-null and unique to that text."""
    return unhex(substring(sha2(text, 256), 1, 32)).alias("text_key")


def join_by_text(
    docs: DataFrame, text: str, lookup: Saved, how: str = "left"
) -> DataFrame:
    """Join documents to ``lookup`` on ``text_key``, nesting their original columns in a ``doc`` struct.

    The struct prevents name collisions between caller and operator columns. ``lookup`` must carry its entry
    count as the metric ``n``; if it is small, it is broadcast to avoid shuffling the documents.
    """
    keyed_docs = docs.select(struct("*").alias("doc"), content_key(text_or_empty(text)))
    return skew_join(
        keyed_docs,
        broadcast_if_small(lookup.rows, lookup.figures["n"] or 0),
        "text_key",
        how,
    )


def group_one_per_partition(
    rows: DataFrame, group_column: str, n_groups: int
) -> GroupedData:
    """Group by an integer id below ``n_groups``, one group per partition. Hashing would spread groups unevenly."""
    return rows.repartitionById(n_groups, group_column).groupBy(group_column)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
