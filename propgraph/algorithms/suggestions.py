"""Link prediction: for each node, find the non-neighbours with which it has the most common neighbours.

Enumerating all two-hop paths would pair up all neighbours of a hub, and all members of a large group that
forms an implicit clique (``crowds``). Those nodes are grouped into blocks instead: one per hub, and one per set
of other nodes in the same large groups. A node's profile records how much of each block is adjacent to it.

- Paths are enumerated only through nodes whose block is not fully adjacent to either endpoint. The rest of
  the score is derived from the two profiles.
- For a pair with no such path, the score depends only on the two profiles. All nodes with the same profile
  therefore share one ranking of these candidates, and each reads only enough extra rows from it to skip
  itself and its explicit neighbours.

The result is exact for any number of hubs and large groups.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    when,
)

from propgraph.algorithms.arcs import add_reverse_arcs
from propgraph.operators.frames import union_all
from propgraph.operators.joins import hint_shuffle_join, skew_join, tiled_join
from propgraph.operators.ordering import repeat_rows, top_n_per_group, with_row_number
from propgraph.session import run_concurrently
from propgraph.workspace import materialize, write_scratch_table


def top_common_neighbours(
    arcs: DataFrame,
    limit: int,
    min_common: int = 1,
    hub_degree: int | None = None,
    crowds: DataFrame | None = None,
) -> DataFrame:
    """Return up to ``limit`` suggestions per node, as ``node_id``, ``place`` (rank), ``suggested_id`` and ``score``.

    Args:
        arcs: an undirected graph. The integer ``weight`` is what ``src`` contributes to the score of each
            pair of its neighbours. For each ``src``, the arcs flagged ``in_clique`` lead to mutually
            adjacent nodes, so paths between those nodes need not be enumerated.
        min_common: the minimum number of common neighbours for a candidate.
        hub_degree: the degree above which a node is a hub; defaults to the square root of the arc count.
        crowds: large-group memberships, as ``member`` and ``group``. The members of a group have weight 1
            and are treated as neighbours whether or not an arc connects them.
    """
    arcs_table = write_scratch_table(arcs, n=count("*"))
    if hub_degree is None:
        hub_degree = math.isqrt(arcs_table.figures["n"])
    node_blocks = _assign_blocks(arcs_table.rows, crowds, hub_degree)
    arcs = skew_join(
        arcs_table.rows, node_blocks.withColumnRenamed("node_id", "src"), "src", "left"
    ).fillna({"is_hub": False})
    if crowds is None:
        shares = _explicit_block_shares(arcs)
    else:
        arcs = _drop_intra_clique_arcs(arcs, node_blocks)
        shares = _explicit_block_shares(arcs).union(_implicit_block_shares(node_blocks))
    nodes, profiles = _build_profiles(shares, node_blocks)

    candidates, overlaps = run_concurrently(
        arcs.sparkSession,
        lambda: _two_hop_candidates(arcs, nodes, profiles, min_common),
        lambda: write_scratch_table(
            _overlapping_profiles(profiles, limit, min_common), n=count("*")
        ),
    )
    order = [desc("score"), "dst"]
    top_candidates = top_n_per_group(candidates, "src", order, limit)
    if overlaps.figures["n"]:
        # A pair in both tables has its full score in the two-hop table. If it misses the top N there, it does overall.
        candidates = top_candidates.drop("place").union(
            _block_only_candidates(arcs, nodes, overlaps.rows, limit)
        )
        top_candidates = top_n_per_group(
            candidates.groupBy("src", "dst").agg(F.max("score").alias("score")),
            "src",
            order,
            limit,
        )
    return top_candidates.select(
        col("src").alias("node_id"), "place", col("dst").alias("suggested_id"), "score"
    )


def _assign_blocks(
    arcs: DataFrame, crowds: DataFrame | None, hub_degree: int
) -> DataFrame:
    """Return each hub and large-group member with its groups (``crowds``), ``is_hub`` and ``block``.

    A block is a struct of ``rank`` (blocks with the most neighbours sort first), ``id`` (its lowest
    node id), ``n`` (its node count) and the total ``weight`` of its nodes.
    """
    if crowds is None:
        crowds = arcs.select("src", "dst").toDF("member", "group").limit(0)
    hubs = (
        arcs.groupBy(col("src").alias("node_id"), "weight")
        .count()
        .filter(col("count") > hub_degree)
    )
    node_groups = crowds.groupBy(col("member").alias("node_id")).agg(
        sort_array(collect_list("group")).alias("crowds")
    )
    is_hub = isnotnull("count")
    group_ids = coalesce("crowds", array())
    block_key = struct(
        group_ids.alias("crowds"), when(is_hub, col("node_id")).alias("hub")
    ).alias("likeness")
    keyed_nodes = hubs.join(node_groups, "node_id", "full").select(
        "node_id", "weight", "count", block_key
    )
    block = struct(
        (-count("*") - coalesce(F.max("count"), lit(0))).alias("rank"),
        F.min("node_id").alias("id"),
        count("*").alias("n"),
        F.sum(coalesce("weight", lit(1))).alias("weight"),
    )
    node_blocks = skew_join(
        keyed_nodes,
        keyed_nodes.groupBy("likeness").agg(block.alias("block")),
        "likeness",
    )
    node_blocks = node_blocks.withColumn("is_hub", isnotnull("likeness.hub"))
    return materialize(
        node_blocks.select("node_id", "likeness.crowds", "is_hub", "block")
    )


def _drop_intra_clique_arcs(arcs: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Drop the arcs whose endpoints share a large group."""
    joined = skew_join(
        arcs,
        node_blocks.select("node_id", "crowds").toDF("dst", "dst_crowds"),
        "dst",
        "left",
    )
    return joined.filter(
        ~coalesce(arrays_overlap("crowds", "dst_crowds"), lit(False))
    ).drop("dst_crowds")


def _block_share(count_col: str, weight_col: str, is_whole: Column) -> Column:
    """Build a struct describing the part of a ``block`` adjacent to a node, or null if there is no block."""
    fields = {
        "rank": "block.rank",
        "id": "block.id",
        "n": count_col,
        "weight": weight_col,
    }
    share = struct(
        *(col(source).alias(name) for name, source in fields.items()),
        is_whole.alias("is_whole"),
    )
    return when(isnotnull("block"), share).alias("share")


def _explicit_block_shares(arcs: DataFrame) -> DataFrame:
    """Aggregate arcs by node and adjacent block into ``node_id``, the arc count ``n`` and the block ``share``."""
    arc_counts = arcs.groupBy("dst", "block", "is_hub").agg(
        count("*").alias("n"), F.sum("weight").alias("weight")
    )
    return arc_counts.select(
        col("dst").alias("node_id"), "n", _block_share("n", "weight", col("is_hub"))
    )


def _implicit_block_shares(node_blocks: DataFrame) -> DataFrame:
    """Return share rows for the blocks that are fully adjacent to a node through a common large group."""
    block_groups = node_blocks.select(
        "block", explode("crowds").alias("group")
    ).distinct()
    adjacent_blocks = tiled_join(
        block_groups.select("group", col("block.id").alias("own")),
        block_groups,
        "group",
    ).drop("group")
    members = node_blocks.select("node_id", col("block.id").alias("own"))
    implied = tiled_join(members, materialize(adjacent_blocks.distinct()), "own")
    return implied.select(
        "node_id", lit(0), _block_share("block.n", "block.weight", lit(True))
    )


def _build_profiles(
    shares: DataFrame, node_blocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each ``node_id`` with its explicit ``degree`` and ``profile``, and each profile's ``crowds`` and ``shares``."""
    grouped = shares.groupBy("node_id")
    node_summaries = grouped.agg(
        F.sum("n").alias("degree"), sort_array(collect_list("share")).alias("shares")
    )
    node_summaries = node_summaries.join(
        node_blocks.select("node_id", "crowds"), "node_id", "left"
    )
    profile_key = struct(coalesce("crowds", array()).alias("crowds"), "shares").alias(
        "contents"
    )
    node_summaries = materialize(
        node_summaries.select("node_id", "degree", profile_key)
    )
    aggregations = (
        F.min("node_id").alias("profile"),
        count("*").alias("size"),
        F.max("degree").alias("max_degree"),
    )
    profiles = materialize(node_summaries.groupBy("contents").agg(*aggregations))
    nodes = skew_join(
        node_summaries, profiles.select("contents", "profile"), "contents"
    ).drop("contents")
    return nodes, profiles.select("profile", "size", "max_degree", "contents.*")


def _with_block_scores(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the count (``n_implied``) and total weight (``implied``) of the common neighbours derived from blocks.

    Each pair has a ``profile`` and an ``other_profile``. Pairs that share a large group are already
    neighbours and are dropped.
    """
    profile_lookup = profiles.select("profile", "crowds", "shares")
    joined = skew_join(pairs, profile_lookup, "profile")
    joined = skew_join(
        joined,
        profile_lookup.toDF("other_profile", "other_crowds", "other_shares"),
        "other_profile",
    )

    def sum_overlap(field: str) -> Column:
        def block_overlap(_: Column, left: Column, right: Column) -> Column:
            contributes = (
                left.isNotNull()
                & right.isNotNull()
                & (left["is_whole"] | right["is_whole"])
            )
            return when(contributes, least(left[field], right[field])).otherwise(0)

        by_block = (
            map_from_arrays(f"{name}.id", name) for name in ("shares", "other_shares")
        )
        terms = map_values(map_zip_with(*by_block, block_overlap))
        return aggregate(terms, lit(0).cast("bigint"), lambda acc, term: acc + term)

    disjoint_pairs = joined.filter(~arrays_overlap("crowds", "other_crowds"))
    return disjoint_pairs.select(
        *pairs.columns,
        sum_overlap("n").alias("n_implied"),
        sum_overlap("weight").alias("implied"),
    )


def _two_hop_candidates(
    arcs: DataFrame, nodes: DataFrame, profiles: DataFrame, min_common: int
) -> DataFrame:
    """Return ``src``, ``dst`` and the full ``score`` for non-neighbours connected by an enumerated two-hop path."""
    non_hub_arcs = skew_join(
        arcs.filter(~col("is_hub")),
        nodes.select(col("node_id").alias("dst"), "profile"),
        "dst",
    )
    non_hub_arcs = materialize(
        non_hub_arcs.select("src", "dst", "profile", "in_clique", "weight")
    )
    # Start each path at an endpoint outside the centre node's clique; if both are outside, start at the lower id.
    left = (
        non_hub_arcs.toDF("centre", "one", "profile", "in_clique", "weight")
        .filter(~col("in_clique"))
        .drop("in_clique")
    )
    right = non_hub_arcs.drop("weight").toDF(
        "centre", "other", "other_profile", "in_clique"
    )
    paths = (
        tiled_join(left, right, "centre")
        .filter(col("in_clique") | (col("one") < col("other")))
        .select(
            least("one", "other").alias("src"),
            greatest("one", "other").alias("dst"),
            least("profile", "other_profile").alias("profile"),
            greatest("profile", "other_profile").alias("other_profile"),
            "weight",
        )
    )
    # Aggregate the arcs together with the paths to exclude existing neighbours without another shuffle.
    existing_edges = arcs.filter(col("src") < col("dst")).select(
        "src", "dst", lit(True).alias("is_tied")
    )
    passthrough_columns = (
        F.max(name).alias(name) for name in ("is_tied", "profile", "other_profile")
    )
    pairs = (
        union_all([paths, existing_edges])
        .groupBy("src", "dst")
        .agg(
            *passthrough_columns,
            count("*").alias("n_walked"),
            F.sum("weight").alias("walked"),
        )
        .filter(isnull("is_tied"))
    )
    return add_reverse_arcs(
        _with_block_scores(pairs, profiles)
        .filter(col("n_walked") + col("n_implied") >= min_common)
        .select("src", "dst", (col("walked") + col("implied")).alias("score"))
    )


def _block_only_candidates(
    arcs: DataFrame, nodes: DataFrame, overlaps: DataFrame, limit: int
) -> DataFrame:
    """Return at least the top ``limit`` non-neighbours ``dst`` of each ``src``, by block-derived ``score``."""
    members = materialize(
        skew_join(nodes, overlaps.select("profile").distinct(), "profile", "semi")
    )
    arcs = skew_join(arcs, members.select(col("node_id").alias("src")), "src", "semi")

    # All nodes of the other profile have the same score, so only its lowest ids are needed.
    candidates = members.select("profile", "node_id").toDF("other_profile", "dst")
    ranked_by_id = with_row_number(candidates, "other_profile", ["dst"], "place")
    profile_candidates = skew_join(
        _explode_ranks(overlaps, "n_offered"), ranked_by_id, ["other_profile", "place"]
    )
    profile_candidates = materialize(
        profile_candidates.select(
            "profile", "dst", "score", (-col("score")).alias("negated")
        )
    )
    rankings = with_row_number(
        profile_candidates, "profile", ["negated", "dst"], "place"
    )

    sources = members.select(
        col("node_id").alias("src"),
        "profile",
        (col("degree") + limit + 1).alias("depth"),
    )
    pairs = skew_join(_explode_ranks(sources, "depth"), rankings, ["profile", "place"])
    return (
        pairs.filter(col("src") != col("dst"))
        .select("src", "dst", "score")
        .join(arcs, ["src", "dst"], "anti")
    )


def _overlapping_profiles(
    profiles: DataFrame, limit: int, min_common: int
) -> DataFrame:
    """Pair each ``profile`` with every candidate ``other_profile`` and the maximum number of nodes needed from it."""

    # Prefix filter: skip the highest-degree blocks while their cumulative node count is below min_common.
    def reaches_min_common(_: Column, index: Column) -> Column:
        leading_counts = (
            when(index >= i, get("shares", i)["n"]).otherwise(0)
            for i in range(min_common)
        )
        return sum(leading_counts, lit(0)) >= min_common

    block_id = explode(F.filter("shares", reaches_min_common)["id"]).alias("id")
    by_block = profiles.select("profile", "size", "max_degree", block_id)
    other_profiles = by_block.select(
        "id", col("profile").alias("other_profile"), "size"
    )
    n_candidates = least(col("max_degree") + limit + 1, "size").alias("n_offered")
    profile_pairs = (
        tiled_join(by_block.drop("size"), other_profiles, "id")
        .select("profile", "other_profile", n_candidates)
        .distinct()
    )
    scored = _with_block_scores(profile_pairs, profiles).filter(
        col("n_implied") >= min_common
    )
    return scored.drop("n_implied").withColumnRenamed("implied", "score")


def _explode_ranks(df: DataFrame, max_rank_col: str) -> DataFrame:
    """Repeat each row once per rank (``place``), from 1 to the value of ``max_rank_col``."""
    return hint_shuffle_join(
        repeat_rows(df, max_rank_col).withColumnRenamed("copy_no", "place")
    )
