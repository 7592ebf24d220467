"""Column expressions to quote and split RFC 4180 CSV fields, for records whose schema varies by row.

An unquoted empty field represents null, and a quoted empty field represents an empty string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEEDS_QUOTES = r'\A(?:\z|[\x00-\x20]|[^",\r\n]*+(?:[",\r\n]|(?<=[\x00-\x20])))'


def quote_field(text: Column) -> Column:
    """Quote and escape a CSV field if it is empty, padded or contains a comma, quote or line break."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def split_record(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).when(field != "", field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.rlike(_RECORD), transform(fields, unquote))
