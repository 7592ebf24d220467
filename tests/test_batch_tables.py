"""Tests for batch tables: late-arriving changes, replays, compaction and crash recovery."""

import pytest

from propgraph.operators.frames import create_local_df
from propgraph.plans.change_feeds import credits_merge, ratings_upsert
from propgraph.sinks.tables import BatchTable, CounterTable, UpsertTable
from tests.support import SimulatedCrash, to_multiset, stop_before_publishing

SCHEMA = "key string, version int, value string"


def test_upsert_keeps_highest_version_across_batches_replays_and_compactions(
    spark, tmp_path
):
    table = UpsertTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        ["version"],
        compact_every=2,
        keep_history=True,
    )
    initial_rows = [
        ("a", None, "x"),
        ("a", None, "y"),
        ("c", None, "twice"),
        ("c", None, "twice"),
    ]
    table.create(create_local_df(spark, initial_rows, SCHEMA))
    batches = [
        [("a", 5, "new"), ("a", 4, "old")],
        [("b", 1, "first")],
        [("a", 3, "late"), ("b", 2, "second")],
        [],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(create_local_df(spark, rows, SCHEMA), batch_id)
        table.merge(create_local_df(spark, [("z", 9, "replayed")], SCHEMA), batch_id)

    assert to_multiset(table.read()) == to_multiset(
        [("a", 5, "new"), ("b", 2, "second"), *initial_rows[2:]]
    )
    assert to_multiset(table.read(before=0)) == to_multiset(initial_rows)
    assert to_multiset(table.differences(2)) == to_multiset(
        [("b", 1, "first", -1), ("b", 2, "second", 1)]
    )
    superseded = [path.rpartition("/")[2] for path in table.superseded()]
    assert (
        superseded
        == ["batch-0000000000", "batch-0000000001", "snapshot-0000000000"] * 2
    )


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], bucket_rows=500
    )
    table.create(
        spark.range(50_000).selectExpr(
            "string(id) AS key", "0 AS version", "'old' AS value"
        )
    )
    table.merge(
        create_local_df(spark, [(str(key), 1, "new") for key in range(10)], SCHEMA), 0
    )
    changes_df = table.differences(0)
    assert changes_df.count() == 20
    assert sum("snapshot" in path for path in changes_df.inputFiles()) <= 10

    table.compact()
    assert len(list(tmp_path.glob("snapshot-0000000001/key_bucket=*"))) <= 10
    assert to_multiset(table.read().groupBy("value").count()) == to_multiset(
        [("old", 49_990), ("new", 10)]
    )


def test_bucket_count_grows_with_table_size(spark, tmp_path):
    table = CounterTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        ["id"],
        compact_every=1,
        bucket_rows=100,
    )
    for batch_id, n_keys in enumerate([50, 500]):
        table.merge(spark.range(n_keys).selectExpr("id", "1 AS n"), batch_id)
    assert len(list(tmp_path.glob("snapshot-0000000002/key_bucket=*"))) == 6
    assert to_multiset(table.read(only=spark.range(49, 51))) == to_multiset(
        [(49, 2), (50, 1)]
    )


@pytest.mark.parametrize(
    "new_table",
    [BatchTable, lambda *args, **kwargs: CounterTable(*args, ["key"], **kwargs)],
)
def test_writer_deletes_only_its_own_superseded_directories_and_markers(
    spark, tmp_path, new_table
):
    schema = "key string, n bigint"
    for batch_ids in (range(1), range(1, 7)):
        table = new_table(spark, str(tmp_path), schema, compact_every=2)
        for batch_id in batch_ids:
            table.merge(
                create_local_df(spark, [("always", 1), (str(batch_id), 1)], schema),
                batch_id,
            )
    assert sum(row.n for row in table.read().collect()) == 14
    assert [path.rpartition("/")[2] for path in table.superseded()] == [
        "batch-0000000000"
    ] * 2
    assert len(list(tmp_path.glob("_commits/[bs]*"))) == 3


def test_counter_table_sums_counts_and_drops_all_zero_rows(spark, tmp_path):
    schema = "key string, n bigint, m bigint"
    table = CounterTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    assert table.read().count() == 0
    for batch_id, rows in enumerate(
        [[("a", 1, 1), ("a", 1, 0), ("b", 1, 0)], [("b", -1, 0)], [("a", -2, 0)]]
    ):
        table.merge(create_local_df(spark, rows, schema), batch_id)
    assert to_multiset(table.read()) == to_multiset([("a", 0, 1)])


def test_interrupted_merge_leaves_previous_version_readable(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    table.create(create_local_df(spark, [("a", None, "before")], SCHEMA))
    with stop_before_publishing("batch-0000000000"), pytest.raises(SimulatedCrash):
        table.merge(create_local_df(spark, [("a", 1, "lost")], SCHEMA), 0)
    assert to_multiset(table.read()) == to_multiset([("a", None, "before")])
    table.merge(create_local_df(spark, [("a", 1, "after")], SCHEMA), 0)
    assert to_multiset(table.read()) == to_multiset([("a", 1, "after")])
