"""Tests for WARC archives: lossless round trips, records nested in payloads, and synthetic corrupt files."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from propgraph import MalformedRowError
from propgraph.llm.jobs import archive_round_trip
from propgraph.llm.warc_reader import read_warc
from propgraph.llm.warc_writer import write_warc
from tests.llm.corpora import random_text, read_sample_rows, table, write_corpus
from tests.support import to_multiset


def make_resource_record(payload):
    return b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:%d\r\n\r\n%b\r\n\r\n" % (
        len(payload),
        payload,
    )


def stored_member(record):
    """Wrap a record in an uncompressed gzip member, so nested members stay visible in the raw bytes."""
    return gzip.compress(record, compresslevel=0)


def test_round_trip_preserves_pages_and_duplicates_refer_to_max_id(
    spark, medium_data, tmp_path
):
    pages = read_sample_rows(medium_data, "pages")
    pages += [
        (1000, "a", "é"),
        (1001, None, "é"),
        (1001, None, "é"),
        (None, "c", "é"),
        (1002, "x\r\n\r\ny", None),
    ]
    pages += [
        (1003, "", ""),
        (None, None, "alone"),
        (-1, "d", pages[0][2]),
        (1004, "e", random_text(1, 300_000)),
    ]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in pages
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        type_and_target = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_target,
            )
        )
    archive_dir = tmp_path / "my archives"
    assert to_multiset(
        archive_round_trip(spark, write_corpus(tmp_path, pages=pages), str(archive_dir))
    ) == to_multiset(expected)

    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    )
    assert warc_bytes.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)
    headers = [
        row.fields for row in read_warc(spark, str(archive_dir)).records.collect()
    ]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert {
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    } <= response_ids


@pytest.mark.parametrize("gzip_level", [None, 0])
def test_payloads_are_preserved_across_split_boundaries(spark, tmp_path, gzip_level):
    embedded_records = make_resource_record(b"decoy").decode() * 3
    pages = [
        (
            page_id,
            f"http://a.org/{page_id}",
            f"{embedded_records}🎭{random_text(page_id, 9 * page_id)}{embedded_records}",
        )
        for page_id in range(40)
    ]
    pages += [(98, "small", "copy"), (99, "small", "copy")]
    manifest_df = write_warc(
        table(spark, pages, "pages"),
        str(tmp_path),
        gzip_level=gzip_level,
        min_revisit_bytes=5,
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(pages)
    records_df = read_warc(spark, str(tmp_path), split_bytes=701).whole()
    assert to_multiset(records_df.select("url", "payload")) == to_multiset(
        (url, html.encode()) for _, url, html in pages
    )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, pages, "pages"), str(tmp_path))


@pytest.mark.parametrize(
    "wrap, split_bytes", [(bytes, 7), (bytes, 300), (stored_member, 50)]
)
def test_nested_archives_are_not_parsed_as_records(spark, tmp_path, wrap, split_bytes):
    inner_archive = b"".join(
        wrap(make_resource_record(b"inner %d" % i)) for i in range(12)
    )
    # Without its trailing blank line, the inner archive's record chain continues into the outer archive's.
    payloads = [
        b"first",
        inner_archive,
        b"",
        inner_archive[:-4],
        b"WARC/1.0\r\nContent-Length: 99999999\r\n\r\n\x1f\x8b\x08",
        b"last",
    ]
    (tmp_path / "nested.warc").write_bytes(
        b"".join(wrap(make_resource_record(payload)) for payload in payloads)
    )
    records_df = read_warc(spark, str(tmp_path), split_bytes=split_bytes).whole()
    assert [
        row.payload for row in sorted(records_df.collect(), key=lambda row: row.offset)
    ] == payloads


def test_corruption_is_reported_with_path_and_offset(spark, tmp_path):
    valid_record = make_resource_record(b"good")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-5])
    (tmp_path / "cut.warc.gz").write_bytes(
        stored_member(valid_record) + stored_member(valid_record)[:-5]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    (tmp_path / "empty.warc").write_bytes(b"")
    archives = read_warc(spark, str(tmp_path))
    corrupt_offsets = {
        row.path.rpartition("/")[2]: row.offset for row in archives.damage.collect()
    }
    assert corrupt_offsets == {
        "cut.warc": len(valid_record),
        "cut.warc.gz": len(stored_member(valid_record)),
        "junk.warc": 0,
    }
    assert archives.records.count() == 2
    with pytest.raises(MalformedRowError):
        archives.whole()


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert archive_round_trip(spark, write_corpus(tmp_path)).collect() == []
