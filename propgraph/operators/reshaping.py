"""Graph table transformations: reindexing ids and merging parallel relationships."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_if,
    lit,
    posexplode_outer,
    sort_array,
    when,
)

from propgraph.operators.frames import column
from propgraph.operators.ordering import repeat_rows, with_global_index

_PARALLEL_EDGE_KEY = ("start_id", "end_id", "rel_type")


def index_nodes(nodes_df: DataFrame) -> DataFrame:
    """Assign a contiguous zero-based index ``no`` to the distinct node ids in ascending order."""
    return with_global_index(nodes_df.select("node_id").distinct(), ["node_id"], "no")


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, a 1-based index over identical rows. Uses counts to avoid sorting large duplicate groups."""
    return repeat_rows(
        df.groupBy(*map(column, df.columns)).agg(count("*").alias("_n_copies")),
        "_n_copies",
    )


def merge_parallel(
    relationships_df: DataFrame, aggregates: Sequence[Column], list_column: str
) -> DataFrame:
    """Aggregate to one row per start, end and type, with ``n_merged``, the aggregates and the union of ``list_column``.

    Arrays are exploded and collected into a set, so the aggregation buffer holds only distinct elements,
    regardless of group size. The other columns are set to null for all but a row's first element.
    """
    is_first = coalesce("_index", lit(0)) == 0
    scalar_columns = [
        name
        for name in relationships_df.columns
        if name not in (*_PARALLEL_EDGE_KEY, list_column)
    ]
    return (
        relationships_df.select(
            "*", posexplode_outer(column(list_column)).alias("_index", "_element")
        )
        .withColumns({name: when(is_first, column(name)) for name in scalar_columns})
        .groupBy(*_PARALLEL_EDGE_KEY)
        .agg(
            count_if(is_first).alias("n_merged"),
            *aggregates,
            sort_array(collect_set("_element")).alias(list_column),
        )
    )
