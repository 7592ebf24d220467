"""Profile the columns of raw text tables. Each table is scanned once, regardless of its column count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from propgraph.functions.cells import (
    NULL_MARKER,
    is_missing,
    parse_double,
    parse_int,
    parse_long,
)
from propgraph.functions.lists import string_array_literal
from propgraph.operators.frames import column, create_local_df, union_all

# Ordered from narrowest to widest: each type accepts every value that the previous one accepts.
_NUMERIC_TYPES = {"int": parse_int, "bigint": parse_long, "double": parse_double}


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer each column's narrowest type, both treating the null marker as a string and ignoring it."""
    cell = col("cell")
    candidate_ranks = (
        when(parse(cell).isNotNull(), rank)
        for rank, parse in enumerate(_NUMERIC_TYPES.values())
    )
    # Spaces, signs, decimal points and digits all sort before the colon, so most text skips numeric parsing.
    numeric_rank = when(cell < ":", coalesce(*candidate_ranks))
    rank = when(~is_missing(cell), coalesce(numeric_rank, lit(len(_NUMERIC_TYPES))))
    widest_type = coalesce(
        get(string_array_literal(_NUMERIC_TYPES), F.max(rank)), lit("string")
    )
    types_df = (
        _unpivot_tables(tables)
        .groupBy("column_no")
        .agg(
            when(bool_or(cell == NULL_MARKER), "string")
            .otherwise(widest_type)
            .alias("inferred_type"),
            widest_type.alias("type_without_marker"),
        )
    )
    return _with_column_names(types_df, tables)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's missing-value counts by kind, distinct count, maximum length and most frequent value."""
    cell, n_cells = col("cell"), col("n_cells")
    is_present = ~is_missing(cell)

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, n_cells).otherwise(0))

    most_frequent = F.min(when(is_present, struct((-n_cells).alias("negated"), cell)))
    frequencies_df = (
        _unpivot_tables(tables)
        .groupBy("column_no", "cell")
        .agg(F.sum(n_cells).alias("n_cells"))
    )
    profiles_df = frequencies_df.groupBy("column_no").agg(
        F.sum(n_cells).alias("n_rows"),
        count_cells_where(cell.isNull()).alias("n_null"),
        count_cells_where(cell == "").alias("n_empty"),
        count_cells_where(cell == NULL_MARKER).alias("n_marker"),
        count_if(is_present).alias("n_distinct"),
        F.max(when(is_present, length(cell))).alias("max_length"),
        most_frequent["cell"].alias("top_value"),
        coalesce(-most_frequent["negated"], lit(0)).alias("top_count"),
    )
    return _with_column_names(profiles_df, tables)


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-weight row per column so that empty tables are also profiled.

    Columns are indexed across all tables, because an integer is cheaper to group and shuffle than two names.
    """
    dfs, n_columns = [], 0
    for table in tables.values():
        cells_df = table.select(
            posexplode(array(*map(column, table.columns))).alias("place", "cell")
        )
        dfs.append(
            cells_df.select(
                (col("place") + n_columns).alias("column_no"),
                "cell",
                lit(1).alias("n_cells"),
            )
        )
        n_columns += len(table.columns)
    placeholder_rows = [(column_no, None, 0) for column_no in range(n_columns)]
    return union_all(
        [
            *dfs,
            create_local_df(
                dfs[0].sparkSession,
                placeholder_rows,
                "column_no int, cell string, n_cells int",
            ),
        ]
    )


def _with_column_names(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Replace ``column_no`` with ``table_name`` and ``column_name``."""
    table_names, column_names = zip(
        *(
            (table_name, column_name)
            for table_name, table in tables.items()
            for column_name in table.columns
        )
    )
    return df.select(
        get(string_array_literal(table_names), "column_no").alias("table_name"),
        get(string_array_literal(column_names), "column_no").alias("column_name"),
        "*",
    ).drop("column_no")
