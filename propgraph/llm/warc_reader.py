"""Read WARC archives in parallel byte-range splits, validating record boundaries by chaining offsets.

A task that starts mid-file can only scan for a record's magic bytes, but a payload may contain the same bytes
or even a nested archive. Each task therefore emits every candidate in its split along with the next record's
offset. A candidate is a valid record only if it is reachable by following these offsets from offset 0.

The chain is resolved by pointer jumping at two levels. Each task jumps to the last candidate within its split.
Spark then jumps across splits, in a number of iterations logarithmic in the number of splits per file.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propgraph.errors import MalformedRowError
from propgraph.llm.batches import SLICE_BYTES
from propgraph.llm.corpus import checkpoint_step
from propgraph.llm.warc_format import (
    BLANK_LINE,
    Record,
    Split,
    digest,
    resolve_arrow_path,
)
from propgraph.operators.frames import find_any_row
from propgraph.session import get_shuffle_partitions

SPLIT_BYTES = 8 << 20

RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, url string, fields map<string, string>, "
    "payload binary, payload_bytes bigint, payload_digest string"
)

_HTTP_LENGTH = re.compile(rb"(?i)\r\ncontent-length: *([0-9]{1,18})\b")


@dataclass(frozen=True)
class Archives:
    """The reachable ``records`` of each file, plus the ``path`` and ``offset`` of each broken chain in ``damage``."""

    records: DataFrame
    damage: DataFrame

    def whole(self) -> DataFrame:
        """Return the records, raising ``MalformedRowError`` if any record chain stops before the end of its file."""
        corruption = find_any_row(self.damage)
        if corruption:
            raise MalformedRowError(
                f"{corruption.path} holds no WARC record at offset {corruption.offset}"
            )
        return self.records


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = SPLIT_BYTES
) -> Archives:
    """Read WARC archives from a directory or glob, either uncompressed or with one gzip member per record.

    Records follow ``RECORD_SCHEMA``; ``fields`` holds the WARC header keyed by lowercase name. The payload is
    the content block without any HTTP header, and its size and Base32 SHA-1 are computed on read. Revisit
    records have a null payload and use their declared size and digest. A record may span any number of
    splits. Empty files and directories yield no records.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where(col("length") > 0)
    )
    archives = checkpoint_step(
        listing, longest=F.max("length"), n_bytes=F.sum("length")
    )
    n_partitions = max(
        get_shuffle_partitions(spark),
        (archives.figures["n_bytes"] or 0) // (16 * split_bytes),
    )
    start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = archives.rows.withColumn("start", start).withColumn(
        "end", least("length", col("start") + split_bytes)
    )
    candidates = splits.repartition(n_partitions).mapInArrow(
        _find_candidates, "path string, offset bigint, exit bigint"
    )
    byte_ranges = _resolve_split_entries(
        checkpoint_step(candidates).rows,
        -(-(archives.figures["longest"] or 0) // split_bytes),
    )

    end_offsets = byte_ranges.groupBy("path").agg(F.max("exit").alias("offset"))
    end_offsets = archives.rows.join(end_offsets, "path", "left").fillna({"offset": 0})
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    records = byte_ranges.repartition(n_partitions).mapInArrow(
        lambda batches: _read_byte_ranges(batches, arrow_schema), RECORD_SCHEMA
    )
    return Archives(
        records,
        end_offsets.where(col("offset") < col("length")).select("path", "offset"),
    )


def _find_candidates(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its ``exit``: the first offset in its chain that is not a candidate in this split."""
    for split in (row for batch in splits for row in batch.to_pylist()):
        fs, path = resolve_arrow_path(split["path"])
        with fs.open_input_file(path) as file:
            candidates = list(Split(file, split["start"], split["end"]).candidates())
        if candidates:
            starts, next_offsets = np.array(candidates, np.int64).T
            next_indices = np.searchsorted(starts, next_offsets).clip(
                max=len(starts) - 1
            )
            pointers = np.where(
                starts[next_indices] == next_offsets,
                next_indices,
                np.arange(len(starts)),
            )
            for _ in range(len(starts).bit_length()):
                pointers = pointers[pointers]
            paths = pa.repeat(split["path"], len(starts))
            yield pa.record_batch(
                {"path": paths, "offset": starts, "exit": next_offsets[pointers]}
            )


def _resolve_split_entries(candidates: DataFrame, n_splits: int) -> DataFrame:
    """Return the ``offset`` where a file's record chain enters each split and the ``exit`` where it leaves.

    Only offset 0 and exit offsets can be entry points. After iteration r, ``jump`` points 2^r entries ahead and
    the first 2^r entries of each chain are marked ``reached``.
    """
    join_keys = ["path", "offset"]
    is_first = col("offset") == 0
    exits = candidates.select("path", "exit").toDF(*join_keys).distinct()
    entries = candidates.where(is_first).union(
        candidates.join(exits, join_keys, "semi")
    )
    state = checkpoint_step(
        entries.withColumns({"jump": col("exit"), "reached": is_first})
    )
    for _ in range(max(0, n_splits - 1).bit_length()):
        targets = (
            state.rows.where("reached")
            .select("path", "jump", lit(True))
            .toDF(*join_keys, "is_target")
        )
        next_jumps = state.rows.select(*join_keys, "jump").toDF(
            "path", "jump", "further"
        )
        joined = state.rows.join(targets, join_keys, "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        is_reached = col("reached") | isnotnull("is_target")
        next_state = joined.select(
            *join_keys,
            "exit",
            col("further").alias("jump"),
            is_reached.alias("reached"),
        )
        state = checkpoint_step(next_state, replacing=state)
    return state.rows.where("reached").select(*join_keys, "exit")


def _read_byte_ranges(
    byte_ranges: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in byte_ranges for row in batch.to_pylist()):
        fs, path = resolve_arrow_path(byte_range["path"])
        offset = byte_range["offset"]
        end = byte_range["exit"]
        with fs.open_input_file(path) as file:
            split = Split(file, offset, end)
            while offset < end:
                rows, n_bytes = [], 0
                while offset < end and n_bytes < SLICE_BYTES:
                    record, next_offset = split.record_at(offset)
                    rows.append(
                        {
                            "path": byte_range["path"],
                            "offset": offset,
                            **_extract_record_metadata(record),
                        }
                    )
                    offset, n_bytes = next_offset, n_bytes + len(record.block)
                yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_record_metadata(record: Record) -> dict[str, object]:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    metadata = {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
    }
    if metadata["record_type"] != "revisit":
        return metadata | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
        }
    length_match = _HTTP_LENGTH.search(http_header)
    declared_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    n_bytes = int(length_match[1]) if length_match else None
    return metadata | {
        "payload_bytes": n_bytes,
        "payload_digest": declared_digest or None,
    }
