"""Tests for job side outputs: reports, quarantined records and auxiliary tables."""

import pytest
from pyspark.sql.functions import lit, rand

from propgraph import IntegrityError, MalformedRowError
from propgraph.cli import main
from propgraph.headers import NODE, Header
from propgraph.operators import integrity
from propgraph.operators.frames import create_local_df
from propgraph.plans import bulk_import, change_feeds, deliveries, trade_graph
from propgraph.plans.jobs import JOBS
from propgraph.sources.bulk_files import read_export
from propgraph.sources.bulk_records import read_records
from propgraph.sources.tables import SCHEMAS, read_table
from tests.support import to_multiset, query


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_deduplicated_nodes_plus_duplicates_equal_input(
    spark, awkward_data, tmp_path, written
):
    nodes = read_table(spark, awkward_data, "trade_nodes")
    deduped = trade_graph.dedupe_nodes(spark, awkward_data, str(tmp_path))
    assert to_multiset(deduped.select("node_id", "n_rows")) == to_multiset(
        nodes.groupBy("node_id").count()
    )
    assert to_multiset(deduped.drop("n_rows")) + to_multiset(
        written("duplicates")
    ) == to_multiset(nodes)
    assert to_multiset(
        integrity.deduplicate_nodes(nodes.orderBy(rand(1)).repartition(5))
    ) == to_multiset(deduped)


def test_dangling_relationships_are_flagged_with_missing_endpoint(
    spark, awkward_data, tmp_path, written
):
    trade_graph.drop_dangling_relationships(spark, awkward_data, str(tmp_path))
    node_ids = {node_id for (node_id,) in query(awkward_data, "FROM view_node_ids")}
    missing_endpoint = {
        (True, True): "none",
        (False, True): "start",
        (True, False): "end",
        (False, False): "both",
    }
    edges = query(awkward_data, "SELECT edge_id, start_id, end_id FROM trade_edges")
    expected = [
        (edge_id, missing_endpoint[start in node_ids, end in node_ids])
        for edge_id, start, end in edges
    ]
    assert to_multiset(
        written("relationships").select("edge_id", "missing")
    ) == to_multiset(expected)


def test_integrity_checks_raise_on_duplicate_ids_and_missing_nodes(spark):
    edges = create_local_df(spark, [(1, 2), (1, 3)], "start_id bigint, end_id bigint")
    integrity.require_unique(edges, "end_id")
    integrity.require_endpoints(edges, spark.range(4))
    with pytest.raises(IntegrityError, match="start_id 1 occurs 2 times"):
        integrity.require_unique(edges, "start_id")
    with pytest.raises(IntegrityError, match="node 3"):
        integrity.require_endpoints(edges, spark.range(3))


def test_strict_load_reports_first_malformed_line_and_writes_nothing(
    spark, awkward_data, tmp_path
):
    [(line_no,)] = query(
        awkward_data, "SELECT min(bad_line_no) FROM result_tsv_strict_load"
    )
    with pytest.raises(MalformedRowError, match=f"'bad_line_no': {line_no},"):
        deliveries.tsv_strict_load(spark, awkward_data, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_delta_export_writes_one_record_per_added_or_removed_relationship(
    spark, awkward_data, tmp_path
):
    delta = change_feeds.relationship_delta_export(
        spark, awkward_data, str(tmp_path)
    ).collect()
    for name, sign in (("additions", 1), ("removals", -1)):
        records = (
            read_export(spark, str(tmp_path / name))
            .relationships()
            .select("rel_type", "start_id", "end_id")
        )
        expected = [
            row[:3] for row in delta for _ in range(sign * (row.n_after - row.n_before))
        ]
        assert expected
        assert to_multiset(records) == to_multiset(expected)


def test_import_rejects_and_skips_same_records_as_dry_run(
    spark, awkward_data, tmp_path, written
):
    bulk_import.bulk_import_load(spark, awkward_data, str(tmp_path))
    excluded = (
        to_multiset(written("quarantine").select("record_no", "reason"))
        + to_multiset(written("skipped_nodes").select("record_no", "reason"))
        + to_multiset(
            written("relationships/outcome=skipped").select(
                "record_no", lit("missing_node")
            )
        )
    )
    assert excluded == to_multiset(
        query(awkward_data, "SELECT record_no, reason FROM result_bulk_import_dry_run")
    )


def test_property_with_conflicting_types_across_folders_is_read_as_string(spark):
    headers = {"A": Header.parse(":ID,code:int"), "B": Header.parse("code:string,:ID")}
    rows = [(1, "A", "f", "1,007"), (2, "B", "f", "x,2"), (3, "A", "f", "3,x")]
    parsed = read_records(
        create_local_df(spark, rows, SCHEMAS["bulk_records"]), headers, NODE
    )
    assert to_multiset(
        parsed.accepted.nodes().select("node_id", "code")
    ) == to_multiset([(1, "007"), (2, "x")])
    assert to_multiset(parsed.rejected.select("record_no", "reason")) == to_multiset(
        [(3, "bad_value")]
    )


def test_cli_lists_jobs_and_writes_result(
    spark, awkward_data, tmp_path, written, capsys
):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert main(["run", "dense_node_ids", awkward_data, str(tmp_path)]) == 0
    node_ids = sorted(
        node_id for (node_id,) in query(awkward_data, "FROM view_node_ids")
    )
    assert to_multiset(written("node_numbers").select("no", "node_id")) == to_multiset(
        enumerate(node_ids)
    )
    assert written("result").columns == ["edge_id", "start_no", "end_no", "rel_type"]
