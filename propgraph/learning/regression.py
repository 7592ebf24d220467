"""Predict a numeric target from high-cardinality categorical features, such as an item's contributors."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_pop, when

from propgraph.operators.joins import skew_join
from propgraph.operators.ordering import in_ranges
from propgraph.workspace import materialize, write_scratch_table

# Pseudo-count of items used to smooth each feature's target encoding towards the global mean.
_PRIOR_ITEMS = 3
_RIDGE = 0.01


def regress_on_features(
    features: DataFrame, labels: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return ``item_id`` and ``predicted`` for each unlabelled item. Predictions are null if there are no labels.

    ``features`` has distinct rows of ``item_id``, ``kind`` and a bigint ``trait``, and ``labels`` has
    ``item_id`` and ``target``. Features use leave-one-out target encoding to prevent target leakage: each is
    encoded as the mean deviation of the *other* labelled items that have it. Ridge regression is then fitted
    on the mean encoding of each kind.
    """
    training = write_scratch_table(
        labels, mean=avg("target"), spread=stddev_pop("target")
    )
    mean = training.figures["mean"]
    if not training.figures["spread"]:
        unlabelled = (
            features.select("item_id").distinct().join(training.rows, "item_id", "anti")
        )
        return unlabelled.withColumn("predicted", lit(mean).cast("double"))

    deviations = training.rows.select(
        "item_id", (col("target") - mean).alias("deviation")
    )
    joined = materialize(skew_join(features, deviations, "item_id", "left"))
    totals = (
        joined.dropna()
        .groupBy("trait", "kind")
        .agg(F.sum("deviation").alias("total"), count("*").alias("n"))
    )
    leave_one_out_sum = col("total") - coalesce("deviation", lit(0.0))
    leave_one_out_count = col("n") - col("deviation").isNotNull().cast("int")
    encoding = coalesce(
        leave_one_out_sum / (leave_one_out_count + _PRIOR_ITEMS), lit(0.0)
    )
    encoded = skew_join(joined, totals, ["trait", "kind"], "left").select(
        *joined.columns, encoding.alias("effect")
    )
    item_encodings = materialize(
        in_ranges(encoded, ["item_id", "trait"], joined.count())
        .groupBy("item_id", "deviation")
        .agg(
            *(
                avg(when(col("kind") == kind, col("effect"))).alias(kind)
                for kind in kinds
            )
        )
        .fillna(0.0, list(kinds))
    )

    examples = VectorAssembler(inputCols=list(kinds), outputCol="features").transform(
        item_encodings
    )
    has_label = col("deviation").isNotNull()
    model = LinearRegression(
        labelCol="deviation", regParam=_RIDGE, solver="normal"
    ).fit(examples.filter(has_label))
    return model.transform(examples.filter(~has_label)).select(
        "item_id", (mean + col("prediction")).alias("predicted")
    )
