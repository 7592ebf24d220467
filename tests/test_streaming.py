"""Tests for streaming jobs over three micro-batches with late and duplicate events and a mid-stream restart."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from propgraph.cli import main
from propgraph.sources.tables import Catalogue
from propgraph.streaming.catalogue import GenreDiscovery, LatestRatings
from propgraph.streaming.credits import (
    DailyChangeCounts,
    EndpointValidator,
    PersonDegrees,
    RelationshipExport,
)
from propgraph.streaming.job import stream_table
from tests.support import (
    to_multiset,
    settings,
    stop_before_publishing,
    write_parquet,
    write_tables,
)

ANA, BO, ABSENT = 200000001, 200000002, 200000009
FIRST = 100000001
SECOND = 100000002
UNKNOWN = 100000009


def timestamp_at(hours):
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def credit(
    change_id, tconst, ordering, nconst, category, hours, *, delay=0, delete=False
):
    return (
        change_id,
        tconst,
        ordering,
        nconst,
        category,
        None,
        delete,
        timestamp_at(hours),
        timestamp_at(hours + delay),
    )


INITIAL_CREDIT = credit(1, "tt1", "1", "nm1", "actor", 1)
CREDIT_DELIVERIES = [
    [
        INITIAL_CREDIT,
        INITIAL_CREDIT,
        credit(2, "tt1", "2", "nm1", "director", 2),
        credit(3, "tt2", "1", "nm1", "self", 3, delay=1),
    ],
    [
        credit(4, "tt1", "1", "nm2", "actor", 24),
        credit(5, "tt2", "1", "nm1", "self", 25, delete=True),
        credit(6, "tt2", "2", "nmx", "writer", 26),
    ],
    [
        INITIAL_CREDIT,
        credit(7, "tt2", "1", "nm9", "actor", 23.9, delay=50),
        credit(8, "tt9", "1", "nm2", "gaffer", 27),
    ],
]


def run_with_restart(spark, tmp_path, job_factory, table, batches, failing_sink):
    """Stream one file per micro-batch, fail the second batch before ``failing_sink`` commits, then restart."""
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()

    def ingest_batch(batch_index):
        write_parquet(
            landing_dir / f"{batch_index}.parquet", table, batches[batch_index]
        )
        job_factory(spark, output_dir).catch_up(
            stream_table(spark, str(landing_dir), table, max_files=1)
        )

    ingest_batch(0)
    with stop_before_publishing(
        f"{failing_sink}/_commits/batch-0000000001"
    ), pytest.raises(StreamingQueryException):
        ingest_batch(1)
    ingest_batch(2)
    return job_factory(spark, output_dir)


def test_each_change_is_exported_exactly_once(spark, tmp_path):
    job = run_with_restart(
        spark,
        tmp_path,
        RelationshipExport,
        "credit_changes",
        CREDIT_DELIVERIES,
        "quarantine",
    )
    assert to_multiset(job.result()) == to_multiset(
        [
            (1, "ACTED_IN", ANA, FIRST, False, timestamp_at(1)),
            (2, "DIRECTED", ANA, FIRST, False, timestamp_at(2)),
            (3, "ACTED_IN", ANA, SECOND, False, timestamp_at(3)),
            (4, "ACTED_IN", BO, FIRST, False, timestamp_at(24)),
            (5, "ACTED_IN", ANA, SECOND, True, timestamp_at(25)),
            (7, "ACTED_IN", ABSENT, SECOND, False, timestamp_at(23.9)),
        ]
    )
    assert to_multiset(job.quarantine.read().select("cell", "reason")) == to_multiset(
        [("nmx", "bad_key")]
    )
    assert job.quarantine.read().first().source_file.endswith("landing/1.parquet")


def test_late_changes_are_counted_by_utc_event_date(spark, tmp_path):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        job = run_with_restart(
            spark,
            tmp_path,
            DailyChangeCounts,
            "credit_changes",
            CREDIT_DELIVERIES,
            "daily_counts",
        )
    assert to_multiset(job.result()) == to_multiset(
        [
            (date(2024, 3, 1), "ACTED_IN", 3, 0, 1),
            (date(2024, 3, 1), "DIRECTED", 1, 0, 0),
            (date(2024, 3, 2), "ACTED_IN", 1, 1, 0),
            (date(2024, 3, 2), "WRITTEN", 1, 0, 0),
            (date(2024, 3, 2), "OTHER", 1, 0, 0),
        ]
    )


def test_credits_with_missing_endpoints_are_rejected(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "catalogue",
        title_basics=[{"tconst": key} for key in ("tt1", "tt01", "tt2")],
        name_basics=[{"nconst": key} for key in ("nm1", "nm1", "nm2")],
    )

    def create_job(session, output_dir):
        return EndpointValidator(
            session, output_dir, Catalogue.from_parquet(session, data_dir)
        )

    job = run_with_restart(
        spark, tmp_path, create_job, "credit_changes", CREDIT_DELIVERIES, "held_back"
    )
    assert sorted(row.change_id for row in job.accepted.read().collect()) == [
        1,
        2,
        3,
        4,
    ]
    assert to_multiset(job.result().filter("status <> 'ok'")) == to_multiset(
        [
            (6, None, SECOND, "bad_key"),
            (7, ABSENT, SECOND, "missing_person"),
            (8, BO, UNKNOWN, "missing_movie"),
        ]
    )


@pytest.mark.parametrize("marker", ["links", "degrees"])
def test_deleted_and_reassigned_credits_are_retracted(spark, tmp_path, marker):
    job = run_with_restart(
        spark, tmp_path, PersonDegrees, "credit_changes", CREDIT_DELIVERIES, marker
    )
    assert to_multiset(job.degrees.read(before=1)) == to_multiset([(ANA, 3, 2)])
    assert to_multiset(job.result()) == to_multiset([(ANA, 1, 1), (BO, 1, 1)])


def test_older_rating_does_not_overwrite_newer_rating(spark, tmp_path):
    def make_rating_change(change_id, tconst, rating, hours, delete=False):
        return (
            change_id,
            tconst,
            rating,
            "10",
            delete,
            timestamp_at(hours),
            timestamp_at(100),
        )

    batches = [
        [make_rating_change(1, "tt1", "7.5", 5), make_rating_change(2, "tt2", "6", 5)],
        [
            make_rating_change(4, "tt01", "8.5", 5),
            make_rating_change(5, "tt2", "n/a", 6, delete=True),
            make_rating_change(6, "tt1", "n/a", 9),
        ],
        [
            make_rating_change(3, "tt1", "1", 5),
            make_rating_change(7, "tt2", "2", 1),
            make_rating_change(1, "tt1", "7.5", 5),
        ],
    ]
    job = run_with_restart(
        spark, tmp_path, LatestRatings, "rating_changes", batches, "ratings"
    )
    assert to_multiset(job.result()) == to_multiset(
        [
            (FIRST, 4, timestamp_at(5), False, 8.5, 10),
            (SECOND, 5, timestamp_at(6), True, None, None),
        ]
    )
    assert job.quarantine.read().count() == 1


def test_genres_are_deduplicated_across_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for file_index, genres in enumerate(["Comedy,Comedy\r", "Short,,Comedy"]):
        lines = [
            "tconst" + "\t" * 8 + "genres",
            "tt1" + "\t" * 8 + genres,
            "tt2\ttoo short",
        ]
        (landing_dir / f"{file_index}.tsv").write_bytes("\n".join(lines).encode())
        assert main(["stream", "genre_nodes", str(landing_dir), output_dir]) == 0
    assert to_multiset(GenreDiscovery(spark, output_dir).result()) == to_multiset(
        [(2024011449, "Comedy"), (79860828, "Short"), (0, "")]
    )


def test_changes_are_deduplicated_across_restarts_files_and_empty_batches(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    batches = [
        ([1, 1, 2], [1, 2]),
        ([2, 3], [3]),
        ([], []),
        ([1, 4], [4]),
        ([4, 3, 1, 5], [5]),
    ]
    expected_ids = []
    for batch_index, (input_ids, new_ids) in enumerate(batches):
        # Write each batch to two files so that duplicates start in different partitions.
        for suffix in "ab":
            changes = [
                credit(change_id, "tt1", "1", "nm1", "actor", change_id)
                for change_id in input_ids
            ]
            write_parquet(
                landing_dir / f"{batch_index}{suffix}.parquet",
                "credit_changes",
                changes,
            )
        job = RelationshipExport(spark, output_dir)
        job.catch_up(stream_table(spark, str(landing_dir), "credit_changes"))
        expected_ids += new_ids
        assert sorted(row.change_id for row in job.result().collect()) == expected_ids
