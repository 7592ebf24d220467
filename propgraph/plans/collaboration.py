"""Collaboration analysis: projections and graph algorithms on the bipartite person-movie graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, desc, lit

from propgraph.algorithms import components
from propgraph.algorithms.arcs import add_reverse_arcs
from propgraph.algorithms.communities import louvain_communities
from propgraph.algorithms.paths import distances_through_groups
from propgraph.algorithms.projection import (
    LARGE_GROUP_THRESHOLD,
    largest_groups,
    shared_group_counts,
    find_similar_sets,
    split_by_group_size,
    top_cooccurring_partners,
    label_equivalent_members,
)
from propgraph.algorithms.suggestions import top_common_neighbours
from propgraph.model import RelationshipTable
from propgraph.operators.joins import skew_join, tiled_join
from propgraph.plans.catalogue import CAST_TYPES, get_person_movie_pairs, get_credits
from propgraph.sinks.tables import write_table
from propgraph.sources.tables import Catalogue
from propgraph.workspace import materialize, resolve_output_folder


def costar_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every pair of co-stars with their shared movie count.

    The pairs are written to ``<output>/costars`` as ACTED_WITH relationships starting at the smaller id.
    """
    costars = RelationshipTable.declare(
        shared_group_counts(_load_cast_pairs(spark, data_dir), "person_id", "movie_id"),
        start_column="src",
        end_column="dst",
        rel_type="ACTED_WITH",
        properties={"n_movies": "n_groups"},
        connects=("Person", "Person"),
    )
    costars_df = write_table(
        costars.rows, resolve_output_folder(spark, "costar_pairs", output), "costars"
    )
    return costars_df.select("start_id", "end_id", "n_movies").toDF(
        "person_a", "person_b", "n_movies"
    )


def director_top_actors(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return each director's top actors, ranked by shared movie count."""
    credits_df = materialize(
        get_credits(
            Catalogue.from_parquet(spark, data_dir), ["DIRECTED", "ACTED_IN"]
        ).distinct()
    )

    def select_credits(rel_type: str, person_alias: str) -> DataFrame:
        return (
            credits_df.filter(col("rel_type") == rel_type)
            .select("movie_id", "person_id")
            .toDF("group", person_alias)
        )

    top_actors_df = top_cooccurring_partners(
        select_credits("DIRECTED", "member"),
        select_credits("ACTED_IN", "partner"),
        limit,
    )
    return top_actors_df.toDF("director_id", "place", "actor_id", "n_movies")


def similar_movies_by_people(
    spark: SparkSession, data_dir: str, *, min_jaccard: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Find all movie pairs with high Jaccard similarity of cast and crew, such as sequels and duplicate entries."""
    people_df = get_person_movie_pairs(Catalogue.from_parquet(spark, data_dir)).toDF(
        "element", "set_id"
    )
    return find_similar_sets(people_df, min_jaccard, min_shared).toDF(
        "movie_a", "movie_b", "n_shared", "jaccard"
    )


def costar_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 5,
    min_common: int = 2,
    crowd_size: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """For each actor, suggest people they have never acted with, ranked by number of common co-stars."""
    small_casts_df, large_casts_df = split_by_group_size(
        _load_cast_pairs(spark, data_dir).toDF("member", "group"), crowd_size
    )
    # The co-stars in a person's largest cast form a clique, so they are never suggested to each other.
    memberships_df = skew_join(
        small_casts_df,
        largest_groups(small_casts_df, small_casts_df.groupBy("group").count()),
        "member",
    ).select(
        "group",
        col("member").alias("src"),
        (col("group") == col("largest")).alias("in_clique"),
    )
    arcs_df = (
        tiled_join(
            materialize(memberships_df),
            small_casts_df.withColumnRenamed("member", "dst"),
            "group",
        )
        .filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(bool_or("in_clique").alias("in_clique"), lit(1).alias("weight"))
    )
    suggestions_df = top_common_neighbours(
        arcs_df, limit, min_common, crowds=large_casts_df
    )
    return suggestions_df.toDF("person_id", "place", "suggested_id", "n_common")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the person-movie graph, with one edge per credit."""
    edges_df = (
        get_credits(Catalogue.from_parquet(spark, data_dir))
        .select("person_id", "movie_id")
        .toDF("src", "dst")
    )
    return components.connected_components(edges_df).withColumnRenamed("node_id", "id")


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's co-star distance from the actor with the most movies, and a shortest-path predecessor."""
    cast_df = _load_cast_pairs(spark, data_dir).toDF("member", "group")
    movie_counts_df = cast_df.groupBy("member").count()
    distances_df = distances_through_groups(
        cast_df, movie_counts_df.orderBy(desc("count"), "member").limit(1)
    )
    return (
        movie_counts_df.drop("count")
        .join(distances_df, "member", "left")
        .toDF("person_id", "distance", "via_person_id")
    )


def modularity_communities(
    spark: SparkSession, data_dir: str, crowd_size: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Detect hierarchical Louvain communities in the co-star graph, weighted by shared movie count.

    Returns one row per actor and level, where level 1 is the finest. Actors without co-stars form singletons.
    Actors with identical movie sets start in the same community, but each moves independently. Edges of casts
    larger than ``crowd_size`` are counted without being materialized, which gives the same result.
    """
    cast_df = _load_cast_pairs(spark, data_dir).toDF("member", "group")
    small_casts_df, large_casts_df = split_by_group_size(cast_df, crowd_size)
    arcs_df = add_reverse_arcs(
        shared_group_counts(small_casts_df, "member", "group")
    ).withColumnRenamed("n_groups", "weight")
    communities_df = louvain_communities(
        arcs_df,
        large_casts_df,
        label_equivalent_members(cast_df).toDF("node_id", "label"),
    )
    return communities_df.withColumnRenamed("node_id", "person_id")


def _load_cast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_person_movie_pairs(Catalogue.from_parquet(spark, data_dir), CAST_TYPES)
    )
