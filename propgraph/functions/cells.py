"""Parse raw text cells into typed values.

Every parser returns null for a missing or malformed cell and never raises, regardless of the session's ANSI
setting. ``operators.parsing`` distinguishes the two cases and quarantines the malformed rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, trim, when

# Sentinel for a missing value in the source files.
NULL_MARKER = "\\N"

# A plain cast would also accept padded integers, "NaN" or "1d", so validate with a regex first.
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_missing(cell: Column) -> Column:
    """Return true if the cell is null, empty or the null marker."""
    return cell.isNull() | cell.isin("", NULL_MARKER)


def parse_text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is missing."""
    return when(~cell.isin("", NULL_MARKER), cell)


def parse_flag(cell: Column) -> Column:
    """Parse a boolean flag: true for exactly ``1``, false for any other non-missing value."""
    return parse_text(cell) == "1"


def parse_int(cell: Column) -> Column:
    """Parse a 32-bit integer: digits with an optional sign and no padding."""
    return when(cell.rlike(_INTEGER), cell.try_cast("int"))


def parse_long(cell: Column) -> Column:
    """Parse a 64-bit integer: digits with an optional sign and no padding."""
    return when(cell.rlike(_INTEGER), cell.try_cast("bigint"))


def parse_float(cell: Column) -> Column:
    """Parse a finite 32-bit float, allowing an exponent and surrounding spaces."""
    return _parse_finite_decimal(cell, "float")


def parse_double(cell: Column) -> Column:
    """Parse a finite 64-bit float, allowing an exponent and surrounding spaces."""
    return _parse_finite_decimal(cell, "double")


def _parse_finite_decimal(cell: Column, data_type: str) -> Column:
    value = cell.try_cast(data_type)
    return when(cell.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def normalize_name(cell: Column) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Return null if the result is empty."""
    name = lower(regexp_replace(trim(parse_text(cell)), " {2,}", " "))
    return nullif(name, lit(""))
