"""Tests for regression on features when the items do not fit in a single partition."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from propgraph.learning import regression
from propgraph.operators import ordering


def test_feature_effects_are_averaged_in_bounded_partitions(spark, monkeypatch):
    # Skewed input: item 0 has a third of the feature rows.
    id_col = col("id")
    features_df = spark.range(6000).select(
        when(id_col < 2000, 0).otherwise(id_col % 401).alias("item_id"),
        lit("person").alias("kind"),
        (id_col % 2000).alias("trait"),
    )
    train_df = spark.range(300).select(
        id_col.alias("item_id"), (id_col % 7 / 2).alias("target")
    )
    expected = dict(
        regression.regress_on_features(features_df, train_df, ["person"]).collect()
    )
    partition_sizes = []

    def in_ranges_spy(*args):
        partitioned_df = ordering.in_ranges(*args)
        partition_sizes.extend(
            size
            for _, size in partitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return partitioned_df

    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 250)
    monkeypatch.setattr(regression, "in_ranges", in_ranges_spy)
    assert dict(
        regression.regress_on_features(features_df, train_df, ["person"]).collect()
    ) == pytest.approx(expected)
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) <= 500
