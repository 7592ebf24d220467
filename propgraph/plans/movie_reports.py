"""Exact aggregate reports on persons, movies and genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    size,
    struct,
    when,
)

from propgraph.algorithms.projection import shared_group_counts
from propgraph.functions.lists import collect_known_values
from propgraph.operators.frames import explode_variants
from propgraph.operators.joins import skew_join
from propgraph.operators.ordering import top_n_per_group
from propgraph.plans.catalogue import (
    CREDIT_TYPES,
    get_person_movie_pairs,
    get_credits,
    get_movie_genres,
    get_movie_ids,
    get_movie_ratings,
    get_movie_years,
    get_person_ids,
)
from propgraph.sources.tables import Catalogue
from propgraph.workspace import materialize


def multi_type_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person-movie pairs with multiple relationship types, such as directors who also act."""
    return (
        get_credits(Catalogue.from_parquet(spark, data_dir))
        .groupBy("person_id", "movie_id")
        .agg(
            collect_known_values(col("rel_type"), CREDIT_TYPES).alias("rel_types"),
            count("*").alias("n_relationships"),
        )
        .filter((col("n_relationships") > 1) & (size("rel_types") > 1))
    )


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credited person's movie count, active years, mean rating and highest-rated movie."""
    catalogue = Catalogue.from_parquet(spark, data_dir)
    movies = get_movie_years(catalogue).join(
        get_movie_ratings(catalogue), "movie_id", "full"
    )
    rating = col("rating")
    best_movie = F.min(when(rating.isNotNull(), struct(-rating, "movie_id")))
    return (
        skew_join(get_person_movie_pairs(catalogue), movies, "movie_id", "left")
        .groupBy("person_id")
        .agg(
            count("*").alias("n_movies"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            avg(rating).alias("mean_rating"),
            best_movie["movie_id"].alias("best_movie_id"),
        )
    )


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie counts, total votes and vote-weighted rating by genre and decade."""
    catalogue = Catalogue.from_parquet(spark, data_dir)
    movies = (
        get_movie_years(catalogue)
        .dropna()
        .join(get_movie_ratings(catalogue), "movie_id", "left")
    )
    year = col("year").cast("bigint")
    total_votes = F.sum("votes")
    return (
        skew_join(get_movie_genres(catalogue), movies, "movie_id")
        .groupBy("genre", (year - pmod(year, 10)).alias("decade"))
        .agg(
            count("*").alias("n_movies"),
            count("rating").alias("n_rated"),
            coalesce(total_votes, lit(0)).alias("total_votes"),
            when(
                total_votes > 0, F.sum(col("rating") * col("votes")) / total_votes
            ).alias("weighted_rating"),
        )
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, *, limit: int = 10, min_votes: int = 100
) -> DataFrame:
    """Return the highest-rated movies per genre among those with at least ``min_votes`` votes."""
    catalogue = Catalogue.from_parquet(spark, data_dir)
    eligible_movies = get_movie_ratings(catalogue).filter(col("votes") >= min_votes)
    genre_movies = skew_join(get_movie_genres(catalogue), eligible_movies, "movie_id")
    return top_n_per_group(
        genre_movies, "genre", [desc("rating"), desc("votes"), "movie_id"], limit
    ).select(
        "genre",
        "place",
        "movie_id",
        col("rating").cast("float").alias("average_rating"),
        col("votes").alias("num_votes"),
    )


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring genre pairs with the Jaccard similarity of their movie sets."""
    genres = materialize(get_movie_genres(Catalogue.from_parquet(spark, data_dir)))
    genre_counts = genres.groupBy("genre").count()
    pairs = shared_group_counts(genres, "genre", "movie_id").toDF(
        "genre_a", "genre_b", "n_movies"
    )
    for side in "ab":
        pairs = skew_join(
            pairs, genre_counts.toDF(f"genre_{side}", f"size_{side}"), f"genre_{side}"
        )
    union_size = col("size_a") + col("size_b") - col("n_movies")
    return pairs.select(
        "genre_a",
        "genre_b",
        "n_movies",
        (col("n_movies") / union_size).alias("jaccard"),
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution of persons and movies, counting only credits where both endpoints exist."""
    catalogue = Catalogue.from_parquet(spark, data_dir)
    persons = get_person_ids(catalogue)
    movies = get_movie_ids(catalogue)
    valid_credits = skew_join(
        skew_join(get_credits(catalogue), persons, "person_id", "semi"),
        movies,
        "movie_id",
        "semi",
    )
    endpoints = explode_variants(
        valid_credits,
        {"label": lit("Person"), "id": "person_id", "weight": lit(1)},
        {"label": lit("Movie"), "id": "movie_id", "weight": lit(1)},
    )
    return (
        endpoints.union(persons.select(lit("Person"), "person_id", lit(0)))
        .union(movies.select(lit("Movie"), "movie_id", lit(0)))
        .groupBy("label", "id")
        .agg(F.sum("weight").alias("degree"))
        .groupBy("label", "degree")
        .agg(count("*").alias("n_nodes"), F.min("id").alias("least_id"))
    )
