"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, first, inline, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from propgraph.functions.lists import ARRAY_DELIMITER


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame whose size is known to the optimizer and that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def find_any_row(df: DataFrame) -> Row | None:
    """Return an arbitrary row, or None if there are none.

    When no rows are expected, this is faster than ``first``, which scans incrementally over several jobs.
    """
    return df.agg(first(F.struct("*"))).first()[0]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null.

    Scalars become single-element arrays where the schema expects an array, and arrays become delimited
    strings where it expects a scalar.
    """

    def coerce_field(field: StructField) -> Column:
        if field.name not in df.columns:
            return lit(None)
        value = column(field.name)
        is_array = isinstance(df.schema[field.name].dataType, ArrayType)
        if is_array == isinstance(field.dataType, ArrayType):
            return value
        if is_array:
            return array_join(value.cast("array<string>"), ARRAY_DELIMITER)
        return when(value.isNotNull(), array(value))

    return df.select(
        *(
            coerce_field(field).try_cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push the filter below a generator, so these columns come from a one-row generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def explode_variants(
    df: DataFrame, *variants: dict[str, Column | str], keep: Sequence[str] = ()
) -> DataFrame:
    """Emit one row per input row and variant, avoiding the repeated scans that a union would need."""
    structs = [
        F.struct(
            *(
                (col(value) if isinstance(value, str) else value).alias(name)
                for name, value in variant.items()
            )
        )
        for variant in variants
    ]
    return df.select(*keep, inline(array(*structs)))
