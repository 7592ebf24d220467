"""List cells: parsing them, flattening them for export, and label sets."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    from_json,
    lit,
    map_from_arrays,
    replace,
    rtrim,
    sort_array,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from propgraph.functions.cells import NULL_MARKER, is_missing

# Separates list elements and labels inside one CSV field.
ARRAY_DELIMITER = "|"

# The JSON list quoting that flattening removes, as (text, replacement) in the order applied.
_LIST_QUOTING = (('["', ""), ('"]', ""), ('"|"', "|"))

_PADDING = "".join(map(chr, range(0x21)))

# Possessive quantifiers keep the match iterative, so lists of any length fit the JVM's stack.
_JSON_SPACE = r"[ \t\n\r]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_ITEM = rf"(?:{_JSON_STRING}|null){_JSON_SPACE}"
_JSON_LIST = rf"\A{_JSON_SPACE}\[{_JSON_SPACE}(?:{_JSON_ITEM}(?:,{_JSON_SPACE}{_JSON_ITEM})*+)?\]{_JSON_SPACE}\z"


def parse_list(cell: Column) -> Column:
    """The pieces of a comma list, in order; null for a missing cell.

    Trailing empty pieces and null markers are dropped, and then U+0000 to U+0020 are trimmed from
    each piece. So an inner empty piece survives, and so does a null marker with padding.
    """
    body = rtrim(cell, lit(","))
    pieces = array_remove(split(body, ","), NULL_MARKER)
    trimmed = transform(pieces, lambda piece: trim(piece, lit(_PADDING)))
    return (
        when(is_missing(cell), None)
        .when(body == "", string_array_literal())
        .otherwise(trimmed)
    )


def parse_json_list(cell: Column) -> Column:
    """The strings of a standard JSON array of strings and nulls; null for any other text.

    Unlike ``parse_list`` this keeps elements that hold commas whole and decodes escapes. The text is
    matched first because ``from_json`` also takes numbers, single quotes and trailing text.
    """
    return when(cell.rlike(_JSON_LIST), array_compact(from_json(cell, "array<string>")))


def parse_json_list_or_text(cell: Column) -> Column:
    """A JSON list's strings, or else the whole cell as the only element; null for a missing cell."""
    return when(~is_missing(cell), coalesce(parse_json_list(cell), array(cell)))


def flatten_list(values: Column) -> Column:
    """One delimited text for a list, without JSON list quoting; empty for a null or empty list."""
    text = array_join(values.cast("array<string>"), ARRAY_DELIMITER, "null")
    for quoting, replacement in _LIST_QUOTING:
        text = replace(text, lit(quoting), lit(replacement))
    return coalesce(text, lit(""))


def split_list(text: Column) -> Column:
    """The elements of a flattened list, empty ones included; null for null or empty text."""
    return when(text != "", split(text, "\\" + ARRAY_DELIMITER))


def element_problem(element: Column) -> Column:
    """Why flattening could split or alter a list element; null if it is safe."""
    text = element.cast("string")
    return (
        when(text.isNull(), "null_element")
        .when(text == "", "empty_text")
        .when(text.contains(ARRAY_DELIMITER), "delimiter")
        .when(text.contains('"'), "quote")
    )


def string_array_literal(values: Iterable[str] = ()) -> Column:
    """A literal list of strings, typed even when it is empty."""
    return array(*map(lit, values)).cast("array<string>")


def normalize_labels(labels: Column) -> Column:
    """The distinct non-null labels in code point order; empty for a null list."""
    return coalesce(
        sort_array(array_except(labels, array(lit(None)))), string_array_literal()
    )


def label_text(labels: Column) -> Column:
    """A label set as one delimited text, the same for any order or repetition of its labels."""
    return array_join(normalize_labels(labels), ARRAY_DELIMITER)


def collect_known_values(value: Column, choices: Iterable[str]) -> Column:
    """Aggregate: those of the ``choices`` that occur in the group, sorted.

    Unlike ``collect_set`` it has a fixed-width buffer, which keeps it in a compiled hash aggregate.
    """
    return array_compact(
        array(*(when(bool_or(value == one), one) for one in sorted(set(choices))))
    )


def translate(value: Column, mapping: Mapping[str, str]) -> Column:
    """The entry of a small mapping for the value; null if it has none."""
    return try_element_at(
        map_from_arrays(
            string_array_literal(mapping), string_array_literal(mapping.values())
        ),
        value,
    )
