"""Link prediction for undirected graphs based on triadic closure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, ceil, col, lit, log1p, when

from propgraph.algorithms.arcs import join_source_state
from propgraph.algorithms.cohesion import triangle_counts
from propgraph.algorithms.suggestions import top_common_neighbours
from propgraph.workspace import materialize, write_scratch_table

# Pseudo-count of neighbour pairs used to smooth each node's closure rate towards the mean.
_PRIOR_PAIRS = 20

# Weights are summed as fixed-point integers, so equal scores tie exactly regardless of summation order.
_EVIDENCE_UNIT = 1e-9


def suggest_links(nodes: DataFrame, arcs: DataFrame, limit: int) -> DataFrame:
    """Predict up to ``limit`` new neighbours per node, as ``node_id``, ``place``, ``suggested_id`` and ``score``.

    The model estimates each node's closure rate: the probability that two of its neighbours are linked. Common
    neighbours are assumed independent, so a pair's score is the sum of -ln(1 - rate) over them, and the link
    probability is 1 - exp(-score).
    """
    arcs = materialize(arcs)
    degree = col("degree")
    triangles = write_scratch_table(
        triangle_counts(nodes, arcs), mean=avg(when(degree > 1, col("clustering")))
    )
    prior = _PRIOR_PAIRS * (triangles.figures["mean"] or 0)
    closure_rate = (col("n_triangles") + round(prior, 3) + 0.5) / (
        degree / 2 * (degree - 1) + _PRIOR_PAIRS + 1
    )
    weights = triangles.rows.select(
        "node_id", ceil(-log1p(-closure_rate) / _EVIDENCE_UNIT).alias("weight")
    )
    suggestions = top_common_neighbours(
        join_source_state(arcs, weights).withColumn("in_clique", lit(False)), limit
    )
    return suggestions.withColumn("score", col("score") * _EVIDENCE_UNIT)
