"""Tests for stored graph refresh, id collision resolution, load planning and pattern matching."""

from collections import Counter, defaultdict

import pytest

from propgraph import (
    IntegrityError,
    Link,
    Pattern,
    PropertyGraph,
    match_pattern,
    store_graph,
)
from propgraph.operators.frames import create_local_df
from propgraph.plans import deliveries, movie_graph, refresh, trade_graph
from propgraph.sinks.load_plan import require_disjoint_batches
from propgraph.sources.tables import Catalogue, read_table
from tests.support import (
    SimulatedCrash,
    to_multiset,
    query,
    parametrize_job,
    stop_before_publishing,
)


def reference_stored_graph(data_dir):
    """Return the expected label and candidate titles per node id, and the multiset of expected relationships."""
    candidates = defaultdict(lambda: defaultdict(set))
    for node_id, label, title in query(
        data_dir, "SELECT id, label, title FROM result_movie_graph_node_scan"
    ):
        candidates[node_id][label].add(title)
    label_by_id = {
        node_id: min(labels, key=movie_graph.LABEL_PRECEDENCE.index)
        for node_id, labels in candidates.items()
    }
    relationships = query(data_dir, "FROM result_movie_graph_relationship_scan")
    valid_edges = to_multiset(
        row for row in relationships if row[1] in label_by_id and row[2] in label_by_id
    )
    return {
        node_id: (label, candidates[node_id][label])
        for node_id, label in label_by_id.items()
    }, valid_edges


def make_graph(spark, nodes, edges):
    return PropertyGraph.from_scans(
        create_local_df(spark, nodes, "node_id bigint, node_labels array<string>"),
        create_local_df(
            spark,
            edges,
            "edge_id bigint, start_id bigint, end_id bigint, rel_type string",
        ),
    )


def test_refresh_is_unaffected_by_feed_order_replays_and_crashes(
    spark, awkward_data, tmp_path
):
    def collect_graph(graph):
        scans = graph.nodes(), graph.relationships().drop("edge_id")
        return [to_multiset(df.select(sorted(df.columns))) for df in scans]

    refresh.movie_graph_refresh(spark, awkward_data, str(tmp_path / "in turn"))
    store = refresh.MovieGraphStore(spark, str(tmp_path / "reordered"))
    store.create(Catalogue.from_parquet(spark, awkward_data))
    ratings, credits = (
        read_table(spark, awkward_data, name)
        for name in ("rating_changes", "credit_changes")
    )
    store.apply(refresh.RATING_CHANGES, ratings)
    before_crash = collect_graph(store.graph())
    with stop_before_publishing(".json"), pytest.raises(SimulatedCrash):
        store.apply(refresh.CREDIT_CHANGES, credits)
    assert collect_graph(store.graph()) == before_crash
    store.apply(refresh.CREDIT_CHANGES, credits)
    store.apply(refresh.TITLES, deliveries.tsv_scan(spark, awkward_data))
    assert collect_graph(store.graph()) == collect_graph(
        refresh.MovieGraphStore(spark, str(tmp_path / "in turn")).graph()
    )


@parametrize_job(movie_graph.collision_free_ids, "awkward_data")
def test_remapped_entities_get_unused_ids(result):
    rows = result.collect()
    assert any(row.moved for row in rows)
    assert len({row.id for row in rows}) == len(rows)
    assert {row.id for row in rows if not row.moved} == {row.old_id for row in rows}


@parametrize_job(
    trade_graph.relationship_load_batches,
    "awkward_data",
    "small_data",
    "medium_data",
    "empty_data",
)
def test_load_batches_are_node_disjoint_per_round_with_bounded_makespan(
    result, data_dir
):
    rows, writers = result.collect(), defaultdict(set)
    node_exists_sql = "IN (SELECT node_id FROM trade_nodes)"
    loadable_sql = "SELECT edge_id, start_id, end_id, rel_type FROM trade_edges"
    loadable_sql += f" WHERE start_id {node_exists_sql} AND end_id {node_exists_sql}"
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        query(data_dir, loadable_sql)
    )
    for row in rows:
        assert 1 <= row.round_no <= 16 and 1 <= row.writer_no <= 8
        for node_id in row[1:3]:
            writers[row.round_no, node_id].add(row.writer_no)
    assert all(len(node_writers) == 1 for node_writers in writers.values())

    sizes = Counter(row[4:] for row in rows)
    degrees = Counter(node_id for row in rows for node_id in set(row[1:3]))
    makespan = sum(
        max(sizes[round_no, writer_no] for writer_no in range(1, 9))
        for round_no in range(1, 17)
    )
    assert makespan <= len(rows) / 6 + max(degrees.values(), default=0) + 100


def test_concurrent_batches_sharing_a_node_are_rejected(spark):
    batches = create_local_df(
        spark,
        [(1, 1, 5, 6), (1, 2, 7, 5)],
        "round_no int, writer_no int, start_id int, end_id int",
    )
    with pytest.raises(IntegrityError, match="node 5 in round 1"):
        require_disjoint_batches(batches)


def test_parallel_relationships_multiply_matches_and_forbidden_links_exclude_them(
    spark,
):
    nodes = [
        (1, ["Studio"]),
        (1, ["Company"]),
        (1, ["Company"]),
        (2, None),
        (3, []),
        (4, ["company"]),
    ]
    endpoints = {
        "OWNS": [(1, 2), (1, 2), (1, 3), (1, 4), (1, 9), (4, 2), (4, 3), (1, 1)],
        "LICENSES_TO": [(2, 3), (2, 4), (2, 9), (2, 2), (1, 2)],
        "CO_PRODUCES_WITH": [(2, 3), (3, 2)],
    }
    edges = [
        (edge_id, *row)
        for edge_id, row in enumerate(
            (*pair, name) for name in endpoints for pair in endpoints[name]
        )
    ]
    graph = make_graph(spark, nodes, edges)
    assert to_multiset(
        match_pattern(graph, trade_graph.DEALS_UNDER_ONE_OWNER)
    ) == to_multiset(
        (1, 2, 3, 8, owns_seller_id, 2, co_produces_id)
        for owns_seller_id in (0, 1)
        for co_produces_id in (13, 14)
    )
    self_loop_pattern = Pattern(
        {"a": []},
        [Link("a", "a", name="loop")],
        optional=[Link("a", "a", ["OWNS"], "own")],
    )
    assert to_multiset(match_pattern(graph, self_loop_pattern)) == to_multiset(
        [(1, 7, 7), (2, 11, None)]
    )


def test_disconnected_pattern_is_rejected():
    with pytest.raises(ValueError):
        Pattern(dict.fromkeys("abcd", ()), [Link("a", "b"), Link("c", "d")])


def test_stored_relationship_ids_are_unique(spark, awkward_data, tmp_path):
    stored_graph = movie_graph.store_catalogue(
        Catalogue.from_parquet(spark, awkward_data), str(tmp_path)
    ).graph
    ids = [row.edge_id for row in stored_graph.relationships().collect()]
    assert len(set(ids)) == len(ids) > 0
    with pytest.raises(IntegrityError, match="relationship id 7 has 2"):
        store_graph(
            make_graph(spark, [(1, ["A"])], [(7, 1, 1, "T")] * 2), str(tmp_path)
        )
