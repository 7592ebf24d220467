"""Tests for the distributed graph algorithms against brute-force reference implementations."""

import random
from functools import partial
from itertools import combinations, permutations

import pytest

from propgraph.algorithms import components
from propgraph.algorithms.centrality import sampled_betweenness
from propgraph.algorithms.cohesion import core_numbers
from propgraph.algorithms.communities import louvain_communities
from propgraph.algorithms.paths import cheapest_paths
from propgraph.algorithms.projection import find_similar_sets
from propgraph.algorithms.routes import SaltedArcs
from propgraph.algorithms.suggestions import top_common_neighbours
from propgraph.operators.frames import create_local_df
from propgraph.plans import collaboration, trade_analytics
from propgraph.session import run_concurrently
from tests import brute_force
from tests.support import (
    DEFAULT_DATA_SETS,
    to_multiset,
    query,
    parametrize_job,
    scratch_sizes,
    write_tables,
)


def node_ids(data_dir):
    return [node_id for (node_id,) in query(data_dir, "FROM view_node_ids")]


def symmetrize_edges(edges):
    return sorted({*edges, *((dst, src) for src, dst in edges)})


def make_arcs_df(spark, arcs):
    return create_local_df(spark, arcs, "src bigint, dst bigint")


@pytest.mark.parametrize("data", DEFAULT_DATA_SETS)
@pytest.mark.parametrize(
    "job, by_hand, view",
    [
        (trade_analytics.pagerank, brute_force.pagerank, "view_arcs"),
        (
            trade_analytics.strongly_connected_components,
            brute_force.components,
            "view_arcs",
        ),
        (
            trade_analytics.label_propagation,
            brute_force.label_propagation,
            "view_neighbours",
        ),
        (trade_analytics.core_numbers, brute_force.core_numbers, "view_neighbours"),
    ],
)
def test_node_metrics_match_brute_force(result, data_dir, by_hand, view):
    assert to_multiset(result) == to_multiset(
        by_hand(node_ids(data_dir), query(data_dir, f"FROM {view}"))
    )


@parametrize_job(trade_analytics.cheapest_paths)
def test_cheapest_paths_match_brute_force(result, data_dir):
    weighted_arcs = query(
        data_dir, "SELECT src, dst, fee FROM view_usable_edges WHERE fee >= 0"
    )
    assert to_multiset(result) == to_multiset(brute_force.min_cost_paths(weighted_arcs))


def test_long_cycle_does_not_need_one_iteration_per_node(spark):
    length = 500
    arcs_df = make_arcs_df(
        spark, [(node, (node + 1) % length) for node in range(length)]
    )
    expected = to_multiset((node, 0, length) for node in range(length))
    assert to_multiset(components.connected_components(arcs_df)) == expected
    assert (
        to_multiset(
            components.strongly_connected_components(
                spark.range(length).toDF("node_id"), arcs_df
            )
        )
        == expected
    )


@parametrize_job(trade_analytics.approx_betweenness, "awkward_data")
def test_betweenness_is_exact_when_every_node_is_a_source(result, awkward_data):
    expected = brute_force.betweenness(
        node_ids(awkward_data), query(awkward_data, "FROM view_neighbours")
    )
    assert dict(result.collect()) == pytest.approx(expected, abs=1e-7)


@parametrize_job(trade_analytics.approx_betweenness, "medium_data")
def test_sampled_betweenness_is_within_tolerance(result, medium_data):
    expected = brute_force.betweenness(
        node_ids(medium_data), query(medium_data, "FROM view_neighbours")
    )
    actual = dict(result.collect())
    assert actual == pytest.approx(expected, abs=0.05)
    assert sum(actual.values()) == pytest.approx(sum(expected.values()), rel=0.15)
    assert all(actual[node] == 0 for node, value in expected.items() if value == 0)


def test_tighter_tolerance_samples_more_sources(spark):
    arcs = symmetrize_edges([(0, 1), *((leaf % 2, leaf) for leaf in range(2, 400))])
    actual_df = sampled_betweenness(
        spark.range(400).toDF("node_id"), make_arcs_df(spark, arcs), tolerance=0.001
    )
    assert dict(actual_df.collect()) == pytest.approx(
        brute_force.betweenness(range(400), arcs), abs=0.001
    )


@pytest.mark.parametrize(
    "min_common, hub_degree", [(1, 25), (2, 25), (2, 2), (3, 1000)]
)
def test_suggestions_are_exact_for_any_hub_threshold(spark, min_common, hub_degree):
    rng = random.Random(3)
    edges = [
        (hub, node)
        for hub in (-1, 7, 50, 51)
        for node in rng.sample(range(120), 60)
        if node != hub
    ]
    arcs = symmetrize_edges(
        [
            *edges,
            *(tuple(rng.sample(range(120), 2)) for _ in range(90)),
            *combinations(range(8), 2),
        ]
    )
    weights = {node: rng.choice([1, 1, 2]) for node in range(-1, 120)}
    rows = [
        (src, dst, weights[src], 0 <= src < 8 and 0 <= dst < 8) for src, dst in arcs
    ]
    arcs_df = create_local_df(
        spark, rows, "src bigint, dst bigint, weight int, in_clique boolean"
    )
    expected = brute_force.suggest_links(arcs, weights, 4, min_common)
    assert to_multiset(
        top_common_neighbours(arcs_df, 4, min_common, hub_degree)
    ) == to_multiset(expected)


@pytest.mark.parametrize("min_jaccard, min_shared", [(0.5, 3), (0.3, 1), (0.8, 2)])
def test_similarity_join_finds_all_similar_pairs(spark, min_jaccard, min_shared):
    rng = random.Random(5)
    sets = [
        {0, *rng.choices(range(14), k=rng.randrange(12)), *[100 + n] * (n % 2)}
        for n in range(150)
    ]
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(150), 2)
    ]
    expected = [
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared >= min_shared and n_shared / n_union >= min_jaccard
    ]
    rows = [
        (set_id, element) for set_id, members in enumerate(sets) for element in members
    ]
    elements_df = create_local_df(spark, rows, "set_id int, element int")
    assert expected
    assert to_multiset(
        find_similar_sets(elements_df, min_jaccard, min_shared)
    ) == to_multiset(expected)


def test_louvain_recovers_planted_cliques(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    bridges = [(clique[0], (clique[0] + 9) % 48) for clique in cliques]
    arcs = symmetrize_edges(
        [*bridges, *(arc for clique in cliques for arc in permutations(clique, 2))]
    )
    rows = (
        louvain_communities(make_arcs_df(spark, arcs).selectExpr("*", "1 AS weight"))
        .orderBy("level")
        .collect()
    )
    assert {row.node_id: row.community_id for row in rows} == {
        node: clique[0] for clique in cliques for node in clique
    }


def write_casts(data_dir, casts):
    credits = [
        (f"tt{movie}", "1", f"nm{actor}", "actor", None, None)
        for movie, cast in enumerate(casts)
        for actor in cast
    ]
    return write_tables(data_dir, title_principals=credits)


def random_casts(seed):
    """Generate three overlapping casts of 40 and many small casts, half of which share one hub actor."""
    rng = random.Random(seed)
    large_casts = [rng.sample(range(start, start + 70), 40) for start in (0, 30, 90)]
    return [
        *large_casts,
        *(
            rng.sample(range(200), rng.randint(1, 4)) + [7] * (i % 2)
            for i in range(120)
        ),
    ]


def communities_by_size_threshold(spark, data_dir, *thresholds):
    def detect_communities(threshold):
        return (
            collaboration.modularity_communities(spark, data_dir, threshold)
            .orderBy("level")
            .collect()
        )

    return run_concurrently(
        spark, *(partial(detect_communities, threshold) for threshold in thresholds)
    )


def test_actor_groups_sharing_one_movie_remain_separate_communities(spark, tmp_path):
    # Each cast omits part of its group, so almost no two actors start in the same community.
    rng = random.Random(1)
    casts = [
        rng.sample(group, 100)
        for group in (range(130), range(130, 260))
        for _ in range(20)
    ]
    data_dir = write_casts(tmp_path, [range(260), *casts])
    for rows in communities_by_size_threshold(spark, data_dir, 50, 256, 512):
        actual = {row.person_id % 1000: row.community_id % 1000 for row in rows}
        assert actual == {actor: actor // 130 * 130 for actor in range(260)}
        assert rows[-1].modularity > 0.4


def test_communities_are_independent_of_cast_size_threshold(spark, tmp_path):
    data_dir = write_casts(tmp_path, random_casts(2))
    pairwise_result, aggregated_result = communities_by_size_threshold(
        spark, data_dir, 100, 10
    )
    assert to_multiset(aggregated_result) == to_multiset(pairwise_result)


@pytest.mark.parametrize(
    "job", [collaboration.modularity_communities, collaboration.costar_suggestions]
)
def test_large_cast_pairs_are_never_materialized(spark, tmp_path, job):
    # Materializing all pairs would take 900 million rows. Each actor also has a separate movie with someone outside the cast.
    cast_size = 30_000
    data_dir = write_casts(
        tmp_path,
        [range(cast_size), *([actor, cast_size + actor] for actor in range(cast_size))],
    )
    with scratch_sizes() as row_counts:
        assert job(spark, data_dir).count() <= 10 * cast_size
    assert max(row_counts) <= 3 * cast_size


@pytest.mark.parametrize("min_common", [1, 2])
def test_suggestions_are_exact_with_two_hundred_hubs(spark, min_common):
    rng = random.Random(4)
    arcs = symmetrize_edges(
        [(hub, node) for hub in range(200) for node in rng.sample(range(200, 700), 12)]
    )
    weights = {node: rng.randint(1, 3) for node in range(700)}
    rows = [(src, dst, weights[src], False) for src, dst in arcs]
    arcs_df = create_local_df(
        spark, rows, "src bigint, dst bigint, weight int, in_clique boolean"
    )
    expected = brute_force.suggest_links(arcs, weights, 3, min_common)
    assert to_multiset(
        top_common_neighbours(arcs_df, 3, min_common, hub_degree=11)
    ) == to_multiset(expected)


def test_later_search_iterations_write_only_the_frontier(spark):
    # The 2000 leaves converge in one iteration. The chain needs more, and eventually beats the cost of a direct arc.
    weighted_arcs = (
        [(0, leaf, 1) for leaf in range(100, 2100)]
        + [(node, node + 1, 1) for node in range(10)]
        + [(0, 9, 50)]
    )
    arcs_df = create_local_df(
        spark, weighted_arcs, "src bigint, dst bigint, weight int"
    )
    with SaltedArcs(arcs_df) as salted_arcs, scratch_sizes() as row_counts:
        actual_df = cheapest_paths(
            salted_arcs, spark.range(1).toDF("node_id"), small_state=0
        )
    assert to_multiset(actual_df) == to_multiset(
        brute_force.min_cost_paths(weighted_arcs)
    )
    assert row_counts[0] > 2000
    assert max(row_counts[1:]) <= 10


def test_core_numbers_are_exact_with_frontier_only_iterations(spark):
    tail_edges = ((n, n + 1) for n in range(4, 15))
    leaf_edges = ((0, n) for n in range(20, 900))
    arcs = symmetrize_edges([*combinations(range(5), 2), *tail_edges, *leaf_edges])
    nodes = sorted({src for src, _ in arcs})
    with scratch_sizes() as row_counts:
        actual_df = core_numbers(
            create_local_df(spark, zip(nodes), "node_id bigint"),
            make_arcs_df(spark, arcs),
            small_state=0,
        )
    assert to_multiset(actual_df) == to_multiset(brute_force.core_numbers(nodes, arcs))
    assert row_counts[-1] < 50
