"""Tests for operator correctness and partition balance on skewed input, where one key has a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from propgraph.algorithms.projection import top_cooccurring_partners
from propgraph.algorithms.routes import SaltedArcs
from propgraph.operators import joins, ordering
from propgraph.plans.change_feeds import rating_history
from propgraph.plans.movie_graph import nodes_movie
from propgraph.plans.sql import load_statement
from propgraph.workspace import write_scratch_table
from tests.support import assert_matches_sql, to_multiset, executed_plan, settings

# Scale Spark's thresholds down to the test data size, and disable auto-broadcast joins to simulate large tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}
N_ROWS = 30_000


@pytest.fixture(autouse=True)
def cluster_like(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id"))
    return spark.range(0, N_ROWS, 1, 16).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def max_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    "how, key_type",
    [("inner", "bigint"), ("left", "string"), ("semi", "string"), ("anti", "int")],
)
def test_skew_join_with_aggregate_splits_hot_key(spark, skewed, how, key_type):
    left = skewed.withColumn("key", col("key").cast(key_type))
    right = (
        spark.range(0, N_ROWS, 2)
        .select(col("id").cast(key_type).alias("key"))
        .groupBy("key")
        .count()
    )
    joined = joins.skew_join(left, right, "key", how)
    assert "skew=true" in executed_plan(joined)
    assert to_multiset(joined) == to_multiset(left.join(right, "key", how))


def test_skew_join_splits_hot_key_when_followed_by_group_by(spark, skewed):
    right = spark.range(N_ROWS).toDF("key").distinct()
    assert "skew=true" in executed_plan(
        joins.skew_join(skewed, right, "key").groupBy("key").max("value")
    )


def test_skew_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError):
        joins.skew_join(skewed, spark.range(1).select(lit("0").alias("key")), "key")


def test_skew_left_join_splits_hot_key_on_right_side(spark, skewed):
    left = spark.range(N_ROWS).toDF("key")
    joined = joins.skew_left_join(left, skewed, "key")
    assert to_multiset(joined) == to_multiset(left.join(skewed, "key", "left"))
    assert max_partition_fraction(joined) < 0.1


def test_tiled_join_distributes_hot_key_pairs_across_partitions(skewed):
    left = skewed.filter(col("value") % 40 == 0)
    right = skewed.filter(col("value") % 60 == 0).toDF("key", "other")
    joined = joins.tiled_join(left, right, "key", tile_rows=16)
    assert to_multiset(joined) == to_multiset(left.join(right, "key"))
    assert max_partition_fraction(joined) < 0.1


def test_partition_by_tile_distributes_unmatched_hot_key(skewed):
    grids = joins.compute_tile_grids(
        skewed, skewed.filter("key > 0"), "key", tile_rows=100
    )
    partitioned = joins.partition_by_tile(skewed, grids, "key", "_row")
    assert partitioned.count() == N_ROWS
    assert max_partition_fraction(partitioned) < 0.1


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = executed_plan(ordering.top_n_per_group(skewed, "key", ["value"], 3))
    assert "row_number(), 3, Partial" in plan


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = spark.range(4).withColumn(
        "n", element_at(lit([0, 1, 100, 10_001]), col("id").cast("int") + 1)
    )
    copies = ordering.repeat_rows(counts, "n", per_task=100)
    assert to_multiset(copies) == to_multiset(
        (row.id, copy_no) for row in counts.collect() for copy_no in range(1, row.n + 1)
    )
    assert max_partition_fraction(copies) < 0.1


def test_global_index_and_row_number_match_window_semantics(skewed):
    df = skewed.dropna()
    indexed = ordering.with_global_index(df, ["key", "value"], "position").select(
        "position", struct("key", "value")
    )
    assert to_multiset(indexed) == to_multiset(enumerate(sorted(df.collect())))
    expected = df.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert to_multiset(
        ordering.with_row_number(df, "key", ["value"], "rank")
    ) == to_multiset(expected)


@pytest.mark.parametrize("following, shift", [(False, lag), (True, lead)])
def test_lag_and_lead_cross_segment_boundaries(skewed, following, shift):
    df = skewed.dropna()
    segmented = ordering.assign_range_segments(df, ["key", "value"])
    assert segmented.filter("key = 0").select("segment").distinct().count() > 8
    # Drop entire segments to verify that values propagate across the gaps.
    filtered = segmented.filter(~col("segment").isin(2, 3))
    actual = ordering.with_lag_or_lead(
        filtered, "key", "value", col("value"), "next_door", following=following
    )
    expected = filtered.withColumn(
        "next_door", shift("value").over(Window.partitionBy("key").orderBy("value"))
    )
    assert to_multiset(actual.select(*expected.columns)) == to_multiset(expected)


def test_rating_history_matches_sql_when_movie_spans_segments(spark, awkward_data):
    assert_matches_sql(
        rating_history(spark, awkward_data),
        awkward_data,
        load_statement("rating_history"),
    )


def test_title_scan_and_shuffle_are_reused_by_both_join_branches(spark, small_data):
    plan = executed_plan(nodes_movie(spark, small_data))
    assert (
        sum("FileScan" in line and "title_basics" in line for line in plan.splitlines())
        == 1
    )


@pytest.fixture
def routes(skewed):
    with SaltedArcs(
        skewed.dropna().toDF("src", "dst"), min_arcs_per_partition=100
    ) as salted_arcs:
        yield salted_arcs


def test_salted_arcs_split_supernode_and_shuffle_only_node_state(spark, routes):
    state = spark.range(N_ROWS).select(
        col("id").alias("node_id"), (col("id") + 1).alias("note")
    )
    messages = routes.send(state)
    assert to_multiset(messages) == to_multiset(
        routes.arcs.select("dst", col("src") + 1)
    )
    assert max_partition_fraction(messages) < 0.1
    assert executed_plan(routes.send(state)).count("ENSURE_REQUIREMENTS") == 1


@pytest.mark.parametrize("bound, n_shuffles", [(N_ROWS, 0), (N_ROWS - 1, 1)])
def test_frontier_joins_all_salts_and_is_shuffled_only_if_large(
    spark, routes, monkeypatch, bound, n_shuffles
):
    monkeypatch.setattr("propgraph.algorithms.routes.BROADCAST_ROWS", bound)
    frontier = write_scratch_table(spark.range(N_ROWS).toDF("node_id"), n=count("*"))
    messages = routes.send_from(frontier, "node_id", (col("node_id") + 1).alias("note"))
    assert to_multiset(messages) == to_multiset(
        routes.arcs.select("dst", col("src") + 1)
    )
    assert max_partition_fraction(messages) < 0.1
    assert executed_plan(messages).count("ENSURE_REQUIREMENTS") == n_shuffles


def test_salted_arcs_send_same_messages_after_cache_is_cleared(spark, routes):
    state = spark.range(N_ROWS).toDF("node_id")
    expected = to_multiset(routes.send(state))
    spark.catalog.clearCache()
    assert to_multiset(routes.send(state)) == expected


def test_inbox_contains_all_state_rows_and_messages_from_selected_nodes(spark, routes):
    state = spark.range(6).select(col("id").alias("node_id"), col("id").alias("note"))
    messages = routes.arcs.filter("src < 5").select("dst", lit(False), "src")
    state_rows = to_multiset((node, True, node) for node in range(6))
    assert (
        to_multiset(routes.inbox(state, only=col("note") < 5))
        == to_multiset(messages) + state_rows
    )


def test_top_cooccurring_partners_avoids_pair_explosion_in_large_group(spark):
    # Generating all pairs for group 0 would yield 900 million rows. Each member also shares a small group with the next id.
    ids = spark.range(N_ROWS)
    members = ids.select(
        explode(array(lit(0), col("id") + 2)).alias("group"), col("id").alias("member")
    )
    partners = ids.select(explode(array(lit(0), col("id") + 1)), "id").toDF(
        "group", "partner"
    )

    def rank_partners(member):
        top_partner = [(member + 1, 2)] if member + 1 < N_ROWS else []
        return [
            *top_partner,
            *(
                (partner, 1)
                for partner in range(4)
                if partner not in (member, member + 1)
            ),
        ][:2]

    expected = [
        (member, rank, *row)
        for member in range(N_ROWS)
        for rank, row in enumerate(rank_partners(member), 1)
    ]
    assert to_multiset(top_cooccurring_partners(members, partners, 2)) == to_multiset(
        expected
    )
