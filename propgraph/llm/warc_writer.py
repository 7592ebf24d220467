"""Write web pages to WARC archives, deduplicating identical payloads."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct

from propgraph import files
from propgraph.llm.batches import slice_by_bytes
from propgraph.llm.corpus import content_key, checkpoint_step, text_or_empty
from propgraph.llm.warc_format import (
    BLANK_LINE,
    digest,
    resolve_arrow_path,
    serialize_record,
)
from propgraph.operators.frames import column
from propgraph.operators.joins import skew_join

# WARC extension fields: the record's page id and, for revisit records, the original page's id.
PAGE_ID = "Page-ID"
ORIGINAL_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page and return each archive's ``path``, ``n_records`` and ``n_bytes``.

    ``folder`` must be new or empty. The payload is the full HTML in UTF-8, or empty if null. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the highest (id, URL), with nulls lowest, is
    written as a ``response`` and the rest as ``revisit`` records without a payload. Duplicate rows produce
    duplicate records. A null id is omitted from the header, and a null URL becomes ``about:blank``. Set
    ``gzip_level=None`` to disable compression. Other columns are ignored, and empty input leaves an empty folder.

    Each task writes its archive to a hidden temporary file and renames it on completion, so task retries
    never leave partial or duplicate archives.
    """
    spark = pages.sparkSession
    if files.list_directory(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    fs, output_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(output_path)

    content = text_or_empty(html)
    page = struct(column(id_column).alias("id"), column(url).alias("url")).alias("page")
    payloads = pages.select(
        page, content_key(content), content.cast("binary").alias("payload")
    )
    payload_groups = payloads.filter(
        octet_length("payload") >= min_revisit_bytes
    ).groupBy("text_key")
    originals = payload_groups.agg(
        F.max("page").alias("original"), count("*").alias("n")
    ).filter(col("n") > 1)
    records = skew_join(
        payloads, checkpoint_step(originals.drop("n")).rows, "text_key", "left"
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, fs.makeQualified(output_path).toString(), date, gzip_level
    )
    archives = records.drop("text_key").mapInArrow(
        write_partition, "path string, n_records bigint, n_bytes bigint"
    )
    return checkpoint_step(archives).rows


def _write_archive(
    folder: str, date: str, gzip_level: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for chunk in slice_by_bytes(batch["payload"])
        for row in batch[chunk].to_pylist()
    )
    first_row = next(rows, None)
    if first_row is None:
        return
    task_context = TaskContext.get()
    fs, path = resolve_arrow_path(folder)
    filename = f"part-{task_context.partitionId():05d}.warc" + (
        "" if gzip_level is None else ".gz"
    )
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
    n_records = n_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for row in chain([first_row], rows):
            n_records += 1
            n_bytes += stream.write(
                serialize_record(*_build_record(date, **row), gzip_level)
            )
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {
            "path": [f"{folder}/{filename}"],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
        }
    )


def _build_record(
    date: str, page: dict, payload: bytes, original: dict | None
) -> tuple[dict[str, object], bytes]:
    """Build a page's WARC fields and content block. Revisits keep the HTTP header, which declares the payload size."""
    payload_digest = digest(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: _page_id(page),
    }
    if original in (None, page):
        return fields, http_header + BLANK_LINE + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original, payload_digest),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_ID: _page_id(original),
    }
    return fields | revisit_fields, http_header + BLANK_LINE


def _record_id(date: str, page: dict, payload_digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, page['id'], page['url'], payload_digest))).urn}>"


def _percent_encode(text: str) -> str:
    """Percent-encode spaces and control characters, which could terminate a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), text)


def _target_uri(page: dict) -> str:
    return _percent_encode(page["url"] or "about:blank")


def _page_id(page: dict) -> str | None:
    return None if page["id"] is None else _percent_encode(str(page["id"]))
