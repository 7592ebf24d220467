"""Exact substring deduplication of a corpus, using a depth-limited radix sort of its suffixes.

A full suffix array sorts entire suffixes. To find repeats of a given length, it is enough to sort by that many
leading bytes: the groups of suffixes that still tie are exactly the repeated windows.

The first sort pass is a shuffle. It is keyed on each suffix's anchor (see ``suffix_sort``), since keying on leading
bytes would shuffle every suffix individually and skew the buckets of common words. Suffixes are shuffled as runs,
and text is shuffled only for groups still unresolved after that pass. The remaining passes run within tasks.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from propgraph.llm.corpus import (
    content_key,
    group_one_per_partition,
    checkpoint_step,
    text_or_empty,
)
from propgraph.llm.suffix_sort import (
    PIECE_SCHEMA,
    RANK_BYTES,
    RUN_SCHEMA,
    SPAN_SCHEMA,
    cut_runs,
    find_runs,
    remove_spans,
    sort_bucket,
)
from propgraph.operators.frames import column
from propgraph.operators.joins import skew_join
from propgraph.workspace import Saved, read_scratch_tables

BUCKET_SUFFIXES = 1 << 19


def remove_repeats(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    min_bytes: int = 400,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove repeated substrings and return each document's id, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also occurs
    elsewhere, in the same document or another. Occurrences may overlap but never cross documents. Every
    occurrence is removed, so a duplicate row loses its entire text if it is long enough. Spans are maximal byte
    ranges with exclusive ends and may split a multi-byte character. Null text is treated as empty, and long texts
    are never truncated. Null ids are passed through. Other columns are ignored, and empty input returns no rows.

    Each task sorts about ``bucket_suffixes`` suffixes. This setting affects only performance.
    """
    if min_bytes < RANK_BYTES:
        raise ValueError(f"Repeats must be at least {RANK_BYTES} bytes long")
    content = text_or_empty(text)
    texts = docs.select(
        column(id_column).alias("id"),
        content_key(content),
        content.cast("binary").alias("data"),
    )
    spans = _repeated_spans(texts.drop("id"), min_bytes, bucket_suffixes)
    spans_by_text = spans.groupBy("text_key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_bytes bigint, spans array<struct<start int, end int>>, kept binary"
    cleaned = skew_join(texts, spans_by_text, "text_key", "left").mapInArrow(
        remove_spans, schema
    )
    return cleaned.withColumnRenamed("id", id_column)


def _repeated_spans(texts: DataFrame, depth: int, bucket_suffixes: int) -> DataFrame:
    """Return ``SPAN_SCHEMA`` rows that together cover all repeated windows.

    A line that appears in a third of all documents, each time in a different context, gives one anchor too many
    suffixes for a task. Such skewed anchors are repartitioned by a longer anchor, and finally by the whole window.
    """
    span_tables = []
    pieces = texts.withColumn("start", lit(0))
    for anchor_bytes in sorted(
        {max(RANK_BYTES, depth * quarters // 4) for quarters in (1, 3, 4)}
    ):
        runs = _runs_with_shared_anchor(pieces, depth, anchor_bytes)
        distinct_runs = _deduplicate_runs(runs.rows)
        duplicates = skew_join(
            runs.rows,
            distinct_runs.rows.filter(col("copies") > 1).select("digest"),
            "digest",
            "semi",
        )
        end = col("start") + col("n_suffixes") * col("times") + (depth - 1)
        span_tables.append(
            checkpoint_step(
                duplicates.select("text_key", "start", end.alias("end")), replacing=runs
            )
        )

        unresolved = _unresolved_runs(
            distinct_runs, bucket_suffixes if anchor_bytes < depth else None
        )
        non_skewed = _extract_pieces(
            texts, unresolved.rows.filter(~col("crowded")), depth
        )
        span_tables.append(
            checkpoint_step(
                _sort_in_buckets(
                    non_skewed,
                    depth,
                    1 + (unresolved.figures["n_light"] or 0) // bucket_suffixes,
                )
            )
        )
        if not unresolved.figures["n_crowded"]:
            unresolved.discard()
            break
        pieces = _extract_pieces(texts, unresolved.rows.filter("crowded"), depth)
    return read_scratch_tables(span_tables)


def _runs_with_shared_anchor(pieces: DataFrame, depth: int, anchor_bytes: int) -> Saved:
    """Return the runs that share an anchor with another run. Suffixes of other runs need no further sorting."""
    runs = checkpoint_step(
        pieces.mapInArrow(partial(find_runs, depth, anchor_bytes), RUN_SCHEMA)
    )
    shared_anchors = (
        runs.rows.groupBy("anchor")
        .agg(F.sum("times").alias("n"))
        .filter(col("n") > 1)
        .select("anchor")
    )
    return checkpoint_step(
        skew_join(runs.rows, shared_anchors, "anchor", "semi"), replacing=runs
    )


def _deduplicate_runs(runs: DataFrame) -> Saved:
    """Deduplicate runs with identical bytes and count their ``copies``, so only one representative is sorted."""
    first_location = F.min(
        struct("text_key", "start", "n_suffixes", "anchor_at")
    ).alias("place")
    distinct_runs = runs.groupBy("anchor", "digest").agg(
        F.sum("times").alias("copies"), first_location
    )
    return checkpoint_step(
        distinct_runs.select("anchor", "digest", "copies", "place.*")
    )


def _unresolved_runs(distinct_runs: Saved, max_suffixes: int | None) -> Saved:
    """Return the runs whose anchors need more sort passes, flagging anchors too large for a task as ``crowded``."""
    is_skewed = F.sum("n_suffixes") > max_suffixes if max_suffixes else lit(False)
    is_unresolved = (count("*") > 1) & (F.min("copies") == 1)
    anchors = distinct_runs.rows.groupBy("anchor").agg(
        is_unresolved.alias("is_open"), is_skewed.alias("crowded")
    )
    return checkpoint_step(
        skew_join(
            distinct_runs.rows.drop("digest", "copies"),
            anchors.filter("is_open").drop("is_open"),
            "anchor",
        ),
        replacing=distinct_runs,
        n_light=F.sum(when(~col("crowded"), col("n_suffixes"))),
        n_crowded=count_if("crowded"),
    )


def _extract_pieces(texts: DataFrame, runs: DataFrame, depth: int) -> DataFrame:
    """Extract the text covered by each run as ``PIECE_SCHEMA`` rows."""
    run = struct("start", "n_suffixes", "anchor_at", "anchor")
    runs_by_text = runs.groupBy("text_key").agg(collect_list(run).alias("runs"))
    return (
        texts.dropDuplicates(["text_key"])
        .join(runs_by_text, "text_key")
        .mapInArrow(partial(cut_runs, depth), PIECE_SCHEMA)
    )


def _sort_in_buckets(pieces: DataFrame, depth: int, n_buckets: int) -> DataFrame:
    def sort(bucket: pa.Table) -> pa.Table:
        return sort_bucket(depth, bucket)

    bucketed = pieces.withColumn("bucket", pmod("anchor", lit(n_buckets)).cast("int"))
    return group_one_per_partition(bucketed, "bucket", n_buckets).applyInArrow(
        sort, SPAN_SCHEMA
    )
