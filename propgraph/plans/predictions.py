"""Machine learning jobs: rating, genre and link prediction, clustering, embeddings and entity resolution.

The prediction jobs hold out part of the labelled data, so their output can also be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, least, lit, pmod, xxhash64

from propgraph.algorithms.arcs import undirected_arcs
from propgraph.functions.cells import parse_int
from propgraph.learning.embeddings import embed_nodes
from propgraph.learning.links import suggest_links
from propgraph.learning.matching import match_persons
from propgraph.learning.regression import regress_on_features
from propgraph.learning.segments import cluster_by_category_shares
from propgraph.learning.voting import predict_labels_by_vote
from propgraph.model import NodeTable, PropertyGraph
from propgraph.operators.frames import explode_variants
from propgraph.operators.joins import skew_join
from propgraph.operators.parsing import with_valid_ids
from propgraph.plans.catalogue import (
    CREDIT_TYPES,
    MOVIE_KEY,
    PERSON_KEY,
    PERSON_PROPERTIES,
    get_person_movie_pairs,
    get_credits,
    explode_genres,
    get_movie_genres,
    get_movie_ids,
    get_movie_ratings,
)
from propgraph.plans.trade_graph import read_trade_graph
from propgraph.sinks.export import export_graph
from propgraph.sources.tables import Catalogue
from propgraph.workspace import materialize, resolve_output_folder

_LOWEST_RATING, _HIGHEST_RATING = 1.0, 10.0


def predict_movie_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict movie ratings from title type, decade, runtime, genres and credits.

    Returns the unrated movies and the holdout set (rated, id divisible by 5) with its ``actual`` ratings.
    """
    catalogue = Catalogue.from_parquet(spark, data_dir)
    ratings = get_movie_ratings(catalogue).select("movie_id", "rating")
    titles = with_valid_ids(catalogue["title_basics"], MOVIE_KEY)
    title_features = {
        "title_type": col("title_type"),
        "decade": floor(parse_int(col("start_year")) / 10),
        "length": floor(parse_int(col("runtime_minutes")) / 20),
    }
    hashed_features = (
        {"kind": lit(kind), "trait": xxhash64(value)}
        for kind, value in title_features.items()
    )
    features = (
        explode_variants(titles, *hashed_features, keep=["movie_id"])
        .union(
            titles.select("movie_id", explode_genres()).select(
                "movie_id", lit("genre"), xxhash64("genre")
            )
        )
        .union(get_credits(catalogue).select("movie_id", "rel_type", "person_id"))
        .distinct()
    )
    predictions = regress_on_features(
        features.withColumnRenamed("movie_id", "item_id"),
        ratings.filter(~_is_held_out()).toDF("item_id", "target"),
        [*title_features, "genre", *CREDIT_TYPES],
    ).fillna((_LOWEST_RATING + _HIGHEST_RATING) / 2, "predicted")
    return (
        get_movie_ids(catalogue)
        .join(predictions.withColumnRenamed("item_id", "movie_id"), "movie_id")
        .join(ratings, "movie_id", "left")
        .select(
            "movie_id",
            col("rating").cast("float").alias("actual"),
            least(
                greatest("predicted", lit(_LOWEST_RATING)), lit(_HIGHEST_RATING)
            ).alias("predicted"),
        )
    )


def predict_missing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a movie's genre from the genres that its cast and crew have worked in.

    Returns the movies without genres and the holdout set (labelled, id divisible by 5), flagged ``held_out``.
    """
    catalogue = Catalogue.from_parquet(spark, data_dir)
    genres = materialize(get_movie_genres(catalogue))
    labelled_movies = (
        genres.select("movie_id").distinct().withColumn("held_out", lit(True))
    )
    movies = (
        get_movie_ids(catalogue).join(labelled_movies, "movie_id", "left").fillna(False)
    )
    return predict_labels_by_vote(
        materialize(
            movies.filter(~col("held_out") | _is_held_out()).toDF("item_id", "held_out")
        ),
        materialize(get_person_movie_pairs(catalogue).toDF("contributor", "item_id")),
        genres.filter(~_is_held_out()).toDF("item_id", "label"),
    ).toDF("movie_id", "held_out", "predicted_genre")


def predict_links(
    spark: SparkSession, data_dir: str, *, limit: int = 10, hold_out: bool = True
) -> DataFrame:
    """Predict the most likely missing links for each node of the trade graph.

    With ``hold_out``, edges whose endpoint ids are congruent modulo 10 are hidden from the model, so that
    its recall can be measured on them.
    """
    graph = read_trade_graph(spark, data_dir)
    arcs = undirected_arcs(graph)
    if hold_out:
        arcs = arcs.filter(pmod("src", lit(10)) != pmod("dst", lit(10)))
    return suggest_links(graph.node_ids(), arcs, limit)


def cluster_people_by_genre(
    spark: SparkSession, data_dir: str, n_segments: int = 8
) -> DataFrame:
    """Cluster persons by the genre distribution of their movies, and report each one's distance to its cluster."""
    catalogue = Catalogue.from_parquet(spark, data_dir)
    person_genres = skew_join(
        get_person_movie_pairs(catalogue), get_movie_genres(catalogue), "movie_id"
    )
    counts = (
        person_genres.groupBy("person_id", "genre")
        .count()
        .toDF("item_id", "category", "count")
    )
    return cluster_by_category_shares(counts, n_segments).withColumnRenamed(
        "item_id", "person_id"
    )


def node_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a unit vector for each credited person and movie, and export it as the list property ``embedding``."""
    person_movie_pairs = materialize(
        get_person_movie_pairs(Catalogue.from_parquet(spark, data_dir))
    )
    arcs = explode_variants(
        person_movie_pairs,
        {"label": lit("Person"), "src": "person_id", "dst": "movie_id"},
        {"label": lit("Movie"), "src": "movie_id", "dst": "person_id"},
    )
    vectors = embed_nodes(arcs, keep=["label"], side=col("label") == "Person")
    embeddings = vectors.select("label", col("node_id").alias("id"), "embedding")

    def build_node_table(label: str) -> NodeTable:
        nodes = embeddings.filter(col("label") == label)
        return NodeTable.declare(
            nodes, id_column="id", labels=[label], properties=["embedding"]
        )

    export_graph(
        PropertyGraph([build_node_table("Movie"), build_node_table("Person")]),
        resolve_output_folder(spark, "embeddings", output),
    )
    return embeddings


def match_persons_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons who are likely duplicates of a person with a smaller id, with the evidence for each match."""
    catalogue = Catalogue.from_parquet(spark, data_dir)
    names = with_valid_ids(catalogue["name_basics"], PERSON_KEY)
    persons = names.select("person_id", *(field.value() for field in PERSON_PROPERTIES))
    return match_persons(persons, get_person_movie_pairs(catalogue))


def _is_held_out() -> Column:
    return col("movie_id") % 5 == 0
