"""Segment items by their category distribution using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructField, StructType

from propgraph.operators.joins import skew_join
from propgraph.operators.ordering import with_global_index
from propgraph.workspace import materialize, write_scratch_table

_SPARSE_VECTOR_TYPE = 0


def cluster_by_category_shares(
    counts: DataFrame, n_segments: int, seed: int = 0
) -> DataFrame:
    """Return each item's ``segment`` and its squared ``distance`` from that segment's centroid.

    ``counts`` has ``item_id``, ``category`` and a positive ``count``; each item's counts are normalized to sum to 1.
    Every category has its own dimension. The vectors are sparse, so only the centroids grow with the category count.
    """
    counts = materialize(counts)
    dimensions = write_scratch_table(
        with_global_index(
            counts.select("category").distinct(), ["category"], "dimension"
        ),
        n=count("*"),
    )
    if not dimensions.figures["n"]:
        return counts.select(
            "item_id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    share_vectors = _build_share_vectors(
        skew_join(counts, dimensions.rows, "category"), dimensions.figures["n"]
    )
    model = KMeans(k=n_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
        share_vectors
    )
    return _with_distances(
        materialize(
            model.transform(share_vectors).select("item_id", "segment", "total")
        ),
        counts,
    )


def _build_share_vectors(counts: DataFrame, n_dimensions: int) -> DataFrame:
    """Return each item's ``total`` count and a sparse ``features`` vector of its shares, indexed by ``dimension``."""
    entries = sort_array(collect_list(struct("dimension", "count"))).alias("entries")
    vector = struct(
        lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        lit(n_dimensions).alias("size"),
        col("entries.dimension").cast("array<int>").alias("indices"),
        transform("entries.count", lambda n: n / col("total")).alias("values"),
    )
    items = counts.groupBy("item_id").agg(F.sum("count").alias("total"), entries)
    scratch_table = write_scratch_table(
        items.select("item_id", "total", vector.alias("features"))
    )
    # No SQL function builds a sparse vector, so write a struct in its storage layout and read it back as VectorUDT.
    schema = StructType(
        [*scratch_table.rows.schema.fields[:-1], StructField("features", VectorUDT())]
    )
    return counts.sparkSession.read.schema(schema).parquet(scratch_table.path)


def _with_distances(assignments: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute squared centroid distances from sparse rows: |x - m|^2 = |m|^2 + sum(x * (x - 2m)) over nonzero x."""
    share, mean = col("share"), col("mean")
    shares = skew_join(counts, assignments, "item_id").withColumn(
        "share", col("count") / col("total")
    )
    # The sizes and norms have one row per segment, so both are safe to broadcast.
    sizes = assignments.groupBy("segment").agg(count("*").alias("size"))
    centroids = materialize(
        shares.groupBy("category", "segment")
        .agg(F.sum(share).alias("summed"))
        .join(broadcast(sizes), "segment")
        .select("category", "segment", (col("summed") / col("size")).alias("mean"))
    )
    squared_norms = centroids.groupBy("segment").agg(F.sum(mean**2).alias("norm"))
    return (
        skew_join(shares, centroids, ["category", "segment"])
        .groupBy("item_id", "segment")
        .agg(F.sum(share * (share - 2 * mean)).alias("own"))
        .join(broadcast(squared_norms), "segment")
        .select(
            "item_id",
            "segment",
            greatest(col("norm") + col("own"), lit(0.0)).alias("distance"),
        )
    )
