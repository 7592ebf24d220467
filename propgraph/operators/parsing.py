"""Parse raw text rows into typed rows and quarantine the rows that fail validation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    input_file_name,
    lit,
    struct,
    to_json,
    when,
)

from propgraph import files
from propgraph.errors import MalformedRowError
from propgraph.functions.cells import is_missing, parse_float, parse_int, parse_text
from propgraph.operators.frames import column, with_columns_no_pushdown, create_local_df
from propgraph.session import run_concurrently

REJECTED_SCHEMA = "table_name string, source_file string, column_name string, cell string, reason string, row string"

T = TypeVar("T")
R = TypeVar("R")


@dataclass(frozen=True)
class Field:
    """Specification for parsing the raw column ``source`` into the typed column ``name``.

    ``if_malformed`` and ``if_missing`` are the rejection reasons for malformed and missing values.
    If a reason is not set, the value becomes null and the row is not rejected.
    """

    name: str
    source: str
    parse: Callable[[Column], Column] = parse_text
    if_malformed: str | None = None
    if_missing: str | None = None

    @classmethod
    def key(cls, name: str, source: str, parse: Callable[[Column], Column]) -> Field:
        """Create a required id field."""
        return cls(name, source, parse, "bad_key", "missing_key")

    @classmethod
    def integer(cls, name: str, source: str) -> Field:
        """Create a nullable 32-bit integer field."""
        return cls(name, source, parse_int, "bad_int")

    @classmethod
    def decimal(cls, name: str, source: str) -> Field:
        """Create a nullable 32-bit float field."""
        return cls(name, source, parse_float, "bad_float")

    @classmethod
    def verbatim(cls, name: str, source: str | None = None) -> Field:
        """Create a passthrough field that preserves empty strings and the null marker."""
        return cls(name, source or name, lambda cell: cell)

    @property
    def is_checked(self) -> bool:
        """Whether the field can reject a row."""
        return bool(self.if_malformed or self.if_missing)

    def value(self) -> Column:
        """Return the typed column, with null for missing or malformed values."""
        return self.parse(column(self.source)).alias(self.name)


@dataclass(frozen=True)
class ValidationResult(Generic[T]):
    """The data built from an input's valid rows, together with its rejected rows."""

    accepted: T
    rejected: DataFrame

    def quarantine(self, output: str, *, strict: bool = False) -> T:
        """Write the rejected rows to ``<output>/quarantine`` and return the accepted data.

        In strict mode, any rejected row raises ``MalformedRowError`` before anything is written.
        """
        if strict:
            for row in self.rejected.take(1):
                raise MalformedRowError(f"Malformed row: {row.asDict()}")
        rejected_df = self.rejected.limit(0) if strict else self.rejected
        rejected_df.write.mode("overwrite").parquet(files.join(output, "quarantine"))
        return self.accepted

    def process(
        self, action: Callable[[T], R], output: str, *, strict: bool = False
    ) -> R:
        """Run ``action`` on the accepted data and return its result, quarantining rejected rows concurrently.

        In strict mode, the action starts only after verifying that no rows were rejected.
        """
        if strict:
            return action(self.quarantine(output, strict=True))
        spark = self.rejected.sparkSession
        result, _ = run_concurrently(
            spark, lambda: action(self.accepted), lambda: self.quarantine(output)
        )
        return result


def validate_cells(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate the raw rows against ``fields`` and append three result columns.

    ``typed`` is a struct of the parsed values. ``is_valid`` is true if every cell passes validation, and
    ``problems`` lists the ``column_name``, ``cell`` and ``reason`` of each failure.
    """
    checked_fields = [field for field in fields if field.is_checked]
    temp_columns = {
        field: f"_value_{index}" for index, field in enumerate(checked_fields)
    }
    parsed_df = (
        with_columns_no_pushdown(
            raw_df,
            {temp_column: field.value() for field, temp_column in temp_columns.items()},
        )
        if temp_columns
        else raw_df
    )

    is_valid, errors = lit(True), []
    for field, temp_column in temp_columns.items():
        cell = column(field.source)
        reason_if_null = when(is_missing(cell), field.if_missing).otherwise(
            field.if_malformed
        )
        reason = when(col(temp_column).isNull(), reason_if_null)
        is_valid &= reason.isNull()
        error = struct(
            lit(field.source).alias("column_name"),
            cell.alias("cell"),
            reason.alias("reason"),
        )
        errors.append(when(reason.isNotNull(), error))
    typed_columns = [
        (
            col(temp_columns[field]).alias(field.name)
            if field in temp_columns
            else field.value()
        )
        for field in fields
    ]
    return parsed_df.select(
        *map(column, raw_df.columns),
        struct(*typed_columns).alias("typed"),
        is_valid.alias("is_valid"),
        array_compact(array(*errors)).alias("problems"),
    )


def parse_rows(
    raw_df: DataFrame,
    table_name: str,
    fields: Sequence[Field],
    passthrough: Sequence[str] = (),
) -> ValidationResult[DataFrame]:
    """Parse a raw table into ``fields``, followed by the raw columns in ``passthrough``.

    Rejected rows have the same schema for every table, so they can share one quarantine table:
    ``table_name``, ``source_file``, the first invalid ``column_name`` with its ``cell`` and
    ``reason``, and the full ``row`` as JSON.
    """
    passthrough_columns = list(map(column, passthrough))
    if not any(field.is_checked for field in fields):
        typed_df = raw_df.select(
            *(field.value() for field in fields), *passthrough_columns
        )
        return ValidationResult(
            typed_df, create_local_df(raw_df.sparkSession, [], REJECTED_SCHEMA)
        )
    validated_df = validate_cells(raw_df, fields)
    rejected_df = validated_df.filter(~col("is_valid")).select(
        lit(table_name).alias("table_name"),
        source_file(raw_df),
        inline(F.slice("problems", 1, 1)),
        row_as_json(raw_df),
    )
    return ValidationResult(
        validated_df.filter("is_valid").select("typed.*", *passthrough_columns),
        rejected_df,
    )


def source_file(raw_df: DataFrame) -> Column:
    """Return each row's input file name, or null. It is lost in a shuffle unless first stored as a column."""
    if "source_file" in raw_df.columns:
        return col("source_file")
    return when(input_file_name() != "", input_file_name()).alias("source_file")


def row_as_json(raw_df: DataFrame) -> Column:
    """Serialize all columns of a raw row into a JSON string column named ``row``."""
    return to_json(
        struct(*map(column, raw_df.columns)), {"ignoreNullFields": "false"}
    ).alias("row")


def with_valid_ids(raw_df: DataFrame, *keys: Field) -> DataFrame:
    """Add the parsed id columns and drop rows with a missing or malformed key. For jobs without a quarantine."""
    df = with_columns_no_pushdown(raw_df, {key.name: key.value() for key in keys})
    for key in keys:
        df = df.filter(col(key.name).isNotNull())
    return df
