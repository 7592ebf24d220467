"""Read tab-separated input from files or from a table of raw lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    nullif,
    raise_error,
    size,
    split,
    struct,
    to_json,
    when,
)

from propgraph.errors import SchemaError
from propgraph.functions.cells import NULL_MARKER, parse_text
from propgraph.functions.lists import string_array_literal
from propgraph.operators.frames import column, with_columns_no_pushdown
from propgraph.operators.parsing import ValidationResult
from propgraph.workspace import materialize


def read_tsv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read the declared columns of a TSV file, or a folder of TSV files, as raw strings.

    ``columns`` maps each output column to its name in the header row. Columns may appear in any order and
    extra columns are allowed, but all files under ``path`` must share a header. Only one line is read
    eagerly; there is no schema inference. Quoting is disabled and only LF or CRLF ends a line, so a cell may
    contain any other character. Empty cells and cells missing from short lines are null.
    """
    return _parse_tsv_files(spark, path, columns).select(*map(column, columns))


def load_tsv(
    spark: SparkSession, path: str, columns: Mapping[str, str], table_name: str
) -> ValidationResult[DataFrame]:
    """Load TSV files like ``read_tsv``, for jobs that reuse the table and must account for every line.

    The files are scanned once into a columnar scratch table that also records each row's ``source_file``.
    Lines whose field count differs from the header's are rejected with reason ``ragged_line``.
    """
    parsed_df = materialize(_parse_tsv_files(spark, path, columns))
    error_cols = {"table_name": lit(table_name), "source_file": col("source_file")}
    error_cols |= dict.fromkeys(("column_name", "cell"), lit(None).cast("string"))
    error_cols |= {
        "reason": lit("ragged_line"),
        "row": to_json(struct(col("_ragged").alias("line"))),
    }
    rejected_df = parsed_df.filter(isnotnull("_ragged")).select(
        *(value.alias(name) for name, value in error_cols.items())
    )
    return ValidationResult(
        parsed_df.filter(isnull("_ragged")).drop("_ragged"), rejected_df
    )


def read_tsv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV file with schema inference, which requires a second pass over the data."""
    # Disable quoting, or a title starting with a quote would consume the rest of its line.
    return spark.read.csv(
        path, sep="\t", header=True, quote="", inferSchema=True, nullValue=NULL_MARKER
    )


def is_data_line(columns: Sequence[str]) -> Column:
    """Check that ``line_text`` is neither empty nor a header (a line whose first field is the first column's name)."""
    line, first_col = col("line_text"), columns[0]
    return ~line.isin("", "\r", first_col, f"{first_col}\r") & ~line.startswith(
        f"{first_col}\t"
    )


def split_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter raw ``line_text`` rows to data lines, and add ``n_fields`` and one column per named field.

    A single trailing carriage return is stripped. Short lines are padded with nulls, extra fields are
    dropped, and missing values become null.
    """
    fields = col("_fields")
    split_df = with_columns_no_pushdown(
        lines_df.filter(is_data_line(columns)),
        {"_fields": _split_fields(col("line_text"))},
    )
    return split_df.select(
        *lines_df.columns,
        size(fields).alias("n_fields"),
        *(
            parse_text(get(fields, index)).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def _split_fields(line: Column) -> Column:
    return split(
        when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line), "\t"
    )


def _parse_tsv_files(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return the declared columns, ``source_file`` and ``_ragged`` (the raw line, if its field count is wrong)."""
    line, fields = col("value"), col("_fields")
    lines_df = spark.read.text(path, lineSep="\n").select(
        line, col("_metadata.file_path").alias("source_file")
    )
    lines_df = lines_df.filter(~line.isin("", "\r"))
    header_line = next(
        (row.value.removesuffix("\r") for row in lines_df.take(1)),
        "\t".join(columns.values()),
    )
    header = header_line.split("\t")
    required_cols = list(columns.values())
    missing_cols = [name for name in required_cols if name not in header]
    if missing_cols:
        raise SchemaError(
            f"{path} lacks the columns {missing_cols}; its header has {header}"
        )

    split_df = with_columns_no_pushdown(
        lines_df.filter(~line.isin(header_line, f"{header_line}\r")),
        {"_fields": _split_fields(line)},
    )
    is_mismatched_header = array_contains(fields, required_cols[0]) & (
        size(array_except(string_array_literal(header), fields)) == 0
    )
    header_error = raise_error(
        concat("source_file", lit(f" does not have the header {header}"))
    )
    return split_df.filter(
        when(is_mismatched_header, header_error).otherwise(True)
    ).select(
        *(
            nullif(get(fields, header.index(source)), lit("")).alias(name)
            for name, source in columns.items()
        ),
        "source_file",
        when(size(fields) != len(header), line).alias("_ragged"),
    )
