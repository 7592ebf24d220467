"""Sketch-based estimates for sizing a build or an import. Merging sketches avoids shuffling raw rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from propgraph.operators.joins import skew_join
from propgraph.plans.catalogue import get_credits, get_movie_genres
from propgraph.sources.tables import Catalogue

# 2^14 HyperLogLog registers give a standard error below 1 percent, and small sets are counted exactly.
_SKETCH_BITS = 14

# Limits the relative rank error of quantiles to 1/10,000.
_QUANTILE_ACCURACY = 10_000

# Input partitions are pre-aggregated into this many groups, so that no task merges every partition's sketch.
_MERGE_GROUPS = 256


def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies with credits in each genre and estimate the number of distinct credited persons.

    Credits are pre-aggregated into one HyperLogLog sketch per movie before the join with genres.
    """
    catalogue = Catalogue.from_parquet(spark, data_dir)
    sketches = (
        get_credits(catalogue)
        .groupBy("movie_id")
        .agg(hll_sketch_agg("person_id", _SKETCH_BITS).alias("crew"))
    )
    return (
        skew_join(get_movie_genres(catalogue), sketches, "movie_id")
        .groupBy("genre")
        .agg(
            count("*").alias("n_movies"),
            hll_sketch_estimate(hll_union_agg("crew")).alias("n_people"),
        )
    )


def approx_degree_quantiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the number of relationships per person for each relationship type."""
    degrees = (
        get_credits(Catalogue.from_parquet(spark, data_dir))
        .groupBy("rel_type", "person_id")
        .count()
    )
    quantiles = percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), quantiles)
    return (
        degrees.groupBy("rel_type")
        .agg(count("*").alias("n_persons"), by_percentile.alias("degrees"))
        .select("*", explode("degrees").alias("percentile", "degree"))
        .select("rel_type", "percentile", "n_persons", "degree")
    )


def approx_supernodes(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find persons with at least ``share`` of all credits in a single pass, without grouping by person.

    A frequent-items sketch that tracks m items has an error of at most 3.5/m of the total. With m = 16/share,
    the error is below ``share / 4``. A threshold of ``0.75 * share`` therefore includes everyone at or above
    ``share`` and excludes everyone below ``share / 2``.
    """
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    return (
        get_credits(Catalogue.from_parquet(spark, data_dir))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(person_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
        # Combining zero sketches raises an error. Group by a constant so that empty input produces no groups.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("n").alias("n_total"),
        )
        .select(inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "n_total")
        .toDF("person_id", "n_credits", "n_total")
        .filter(col("n_credits") >= 0.75 * share * col("n_total"))
    )
