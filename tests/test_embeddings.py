"""Tests for block-partitioned embeddings: results against whole-graph matrix products, and shuffle behaviour."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from propgraph.algorithms.arcs import add_reverse_arcs
from propgraph.algorithms.blocks import BlockedGraph, partition_into_blocks, holding
from propgraph.learning.embeddings import embed_nodes
from propgraph.operators.frames import create_local_df
from tests.support import executed_plan


def make_community_edges(n_communities):
    """Generate dense communities of eight even and eight odd nodes, with a few edges between communities.

    Node IDs are random, so they do not reveal community membership.
    """
    rng = random.Random(4)
    ids = rng.sample(range(1, 10**6), 8 * n_communities)
    groups = [ids[start : start + 8] for start in range(0, len(ids), 8)]
    pairs = [
        (src, dst)
        for group in groups
        for src in group
        for dst in group
        if rng.random() < 0.7
    ]
    pairs += [rng.sample(ids, 2) for _ in groups]
    return [(2 * src, 2 * dst + 1) for src, dst in pairs]


def with_hubs(edges):
    nodes = sorted({node for edge in edges for node in edge})
    return [
        *edges,
        *((-1, node) for node in nodes),
        *((node, -2) for node in nodes[::2]),
        (-1, -2),
    ]


def make_symmetric_arcs_df(spark, edges, id_type="bigint"):
    return add_reverse_arcs(
        create_local_df(spark, edges, f"src {id_type}, dst {id_type}")
    )


def reference_embeddings(arcs_df, dimensions, hops, seed):
    hash_words_col = array(
        *(xxhash64("src", lit(seed), lit(word_index)) for word_index in range(2))
    )
    hashes_by_node = dict(arcs_df.select("src", hash_words_col).collect())
    node_index = {node: i for i, node in enumerate(hashes_by_node)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for src, dst in arcs_df.collect():
        adjacency[node_index[dst], node_index[src]] += 1

    def normalize_rows(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    bits = [
        [hash_words[dim // 64] >> dim % 64 & 1 for dim in range(dimensions)]
        for hash_words in hashes_by_node.values()
    ]
    layer = np.array(bits) * 2 - 1
    for _ in range(hops):
        previous_layer = layer
        layer = normalize_rows(adjacency / np.sqrt(adjacency.sum(axis=0)) @ layer)
    return dict(zip(node_index, normalize_rows(previous_layer + layer)))


@pytest.mark.parametrize(
    "as_id, id_type, dimensions, hops", [(int, "bigint", 32, 4), (str, "string", 70, 5)]
)
def test_block_embeddings_match_whole_graph_reference(
    spark, as_id, id_type, dimensions, hops
):
    edges = [
        *with_hubs(make_community_edges(12)),
        (-1, -1),
        (-3, -3),
        (-3, -4),
        (-4, -3),
        (-4, -5),
        (-6, -7),
    ]
    arcs_df = make_symmetric_arcs_df(
        spark, [tuple(map(as_id, edge)) for edge in edges], id_type
    )
    actual = embed_nodes(arcs_df, dimensions, hops, seed=7, block_arcs=128).collect()
    expected = reference_embeddings(arcs_df, dimensions, hops, seed=7)
    assert sorted(node for node, _ in actual) == sorted(expected)
    for node, embedding in actual:
        assert embedding == pytest.approx(expected[node], abs=1e-6)


def test_shuffles_fewer_vectors_than_nodes_across_all_hops(spark, monkeypatch):
    original_deliver = BlockedGraph.deliver
    vector_counts = []

    def count_and_deliver(blocks, rows, *keys, **derived_columns):
        if "vector" in rows.columns:
            vector_counts.append(rows.count())
        return original_deliver(blocks, rows, *keys, **derived_columns)

    monkeypatch.setattr(BlockedGraph, "deliver", count_and_deliver)
    embeddings_df = embed_nodes(
        make_symmetric_arcs_df(spark, make_community_edges(100)),
        side=col("node_id") % 2 == 0,
        block_arcs=2048,
    )
    assert 0 < sum(vector_counts) < embeddings_df.count()


def test_copartitioned_dataframes_cogroup_without_extra_shuffle(spark):
    blocks = BlockedGraph(spark.range(0), n_blocks=12, n_tasks=3)
    with holding() as persist:
        dfs = [
            persist(blocks.deliver(spark.range(n).withColumn("block", col("id") % 12)))
            for n in (20, 30, 40)
        ]
        cogrouped = (
            dfs[0].groupBy("block").cogroup(dfs[1].union(dfs[2]).groupBy("block"))
        )
        plan = executed_plan(
            cogrouped.applyInArrow(
                lambda _, right: right.select(["block"]), "block bigint"
            )
        )
    assert "ENSURE_REQUIREMENTS" not in plan
    assert not any(df.storageLevel.useMemory for df in dfs)


def test_hub_edges_are_split_across_blocks(spark):
    edges = with_hubs(make_community_edges(150))
    arcs_df = make_symmetric_arcs_df(spark, edges)
    partitioned_edges = (
        partition_into_blocks(arcs_df, block_arcs=512)
        .contents(arcs_df)
        .dropna(subset="dst")
        .collect()
    )
    assert {(row.src, row.dst) for row in partitioned_edges} == {
        tuple(sorted(edge)) for edge in edges
    }
    assert (
        max(Counter(row.block for row in partitioned_edges).values())
        < 3 * 512
        < sum(-1 in edge for edge in edges)
    )
