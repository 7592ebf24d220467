"""Typed headers of bulk-import CSV, such as ``:ID,name:string,years:int[],:LABEL``.

A header cell knows how its values are written to and read from a field.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import date_format, forall, lower, transform, when
from pyspark.sql.types import ArrayType, StructField

from propgraph.errors import SchemaError
from propgraph.functions.cells import parse_double, parse_int, parse_long
from propgraph.functions.lists import flatten_list, split_list

NODE = "node"
RELATIONSHIP = "relationship"

# Maps each non-property header cell to its graph column.
KEY_COLUMNS = {
    ":ID": "node_id",
    ":LABEL": "node_labels",
    ":START_ID": "start_id",
    ":END_ID": "end_id",
    ":TYPE": "rel_type",
}

# Maps Spark types to header types. An importer's "int" is 32-bit, so bigint needs "long".
_TYPE_NAMES = {
    "tinyint": "int",
    "smallint": "int",
    "int": "int",
    "bigint": "long",
    "float": "float",
    "double": "float",
    "boolean": "boolean",
    "string": "string",
    "date": "date",
    "timestamp": "datetime",
}

# Parsers for types whose input can be malformed. Other types are booleans or remain strings.
_PARSERS: dict[str, Callable[[Column], Column]] = {
    **dict.fromkeys(("ID", "START_ID", "END_ID", "long"), parse_long),
    **dict.fromkeys(("byte", "short", "int"), parse_int),
    **dict.fromkeys(("float", "double"), parse_double),
    "date": lambda text: text.try_cast("date"),
    "datetime": lambda text: text.try_cast("timestamp"),
}

_DATETIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


@dataclass(frozen=True)
class HeaderCell:
    """A ``name:type`` header cell. Key cells such as ``:ID`` have an empty name."""

    name: str
    type: str
    is_list: bool = False

    @classmethod
    def parse(cls, text: str) -> HeaderCell:
        """Parse a header cell, defaulting to a string property if it has no type."""
        name, _, type_name = (
            text.rpartition(":") if ":" in text else (text, "", "string")
        )
        return cls(name, type_name.removesuffix("[]"), type_name.endswith("[]"))

    @classmethod
    def for_property(cls, field: StructField) -> HeaderCell:
        """Build the cell for a property column. Raise ``SchemaError`` for an unsupported name or type."""
        is_list = isinstance(field.dataType, ArrayType)
        element_type = (
            field.dataType.elementType if is_list else field.dataType
        ).simpleString()
        if not re.fullmatch(r'[^,:"\r\n]+', field.name):
            raise SchemaError(f"Property name {field.name!r} cannot stand in a header")
        if element_type not in _TYPE_NAMES:
            raise SchemaError(
                f"Property {field.name!r} holds {element_type}, which has no header type"
            )
        return cls(field.name, _TYPE_NAMES[element_type], is_list)

    def __str__(self) -> str:
        return f"{self.name}:{self.full_type}"

    @property
    def full_type(self) -> str:
        """The type as written in a header, with a ``[]`` suffix for a list."""
        return f"{self.type}[]" if self.is_list else self.type

    @property
    def is_key(self) -> bool:
        """Whether the cell represents an id, node labels or a relationship type rather than a property."""
        return str(self) in KEY_COLUMNS

    @property
    def column(self) -> str:
        """The graph column that holds the cell's values."""
        return KEY_COLUMNS.get(str(self), self.name or str(self))

    @property
    def is_checked(self) -> bool:
        """Whether values of this type are validated during parsing."""
        return self.type in _PARSERS

    @property
    def is_free_text(self) -> bool:
        """Whether serialized values can be empty or contain arbitrary characters, and so may need quoting."""
        return self.is_list or self.type in ("string", "LABEL", "TYPE")

    def write(self, value: Column) -> Column:
        """Serialize a value to an unquoted field. Null scalars stay null, and lists are flattened."""
        if self.is_list:
            return flatten_list(
                transform(value, _format_iso_datetime)
                if self.type == "datetime"
                else value
            )
        return (
            _format_iso_datetime(value)
            if self.type == "datetime"
            else value.cast("string")
        )

    def read(self, text: Column, *, non_finite: bool = False) -> Column:
        """Parse an unquoted field. Return null if it is malformed, or empty for a non-string type."""
        if self.is_list or self.type == "LABEL":
            values = transform(
                split_list(text), lambda element: self._read_one(element, non_finite)
            )
            return (
                when(forall(values, lambda value: value.isNotNull()), values)
                if self.is_checked
                else values
            )
        return (
            text
            if self.type in ("string", "TYPE")
            else when(text != "", self._read_one(text, non_finite))
        )

    def _read_one(self, text: Column, non_finite: bool) -> Column:
        if self.type == "boolean":
            return lower(text) == "true"
        if non_finite and self.type in ("float", "double"):
            return when(text.isin(*_NON_FINITE), text.try_cast("double")).otherwise(
                parse_double(text)
            )
        return _PARSERS[self.type](text) if self.is_checked else text


ID, LABEL, START_ID, END_ID, TYPE = map(HeaderCell.parse, KEY_COLUMNS)

# Required cells for each record kind.
REQUIRED_CELLS = {NODE: (ID,), RELATIONSHIP: (START_ID, END_ID, TYPE)}


@dataclass(frozen=True)
class Header:
    """The header cells for the records in one folder, in field order."""

    cells: tuple[HeaderCell, ...]

    @classmethod
    def parse(cls, line: str) -> Header:
        """Parse a header line of unquoted cells."""
        return cls(
            tuple(
                map(
                    HeaderCell.parse,
                    line.removeprefix("\ufeff").rstrip("\r\n").split(","),
                )
            )
        )

    @classmethod
    def around(cls, kind: str, properties: list[HeaderCell]) -> Header:
        """Build an export header: ids first, then properties, then the labels or relationship type."""
        return cls(
            (ID, *properties, LABEL)
            if kind == NODE
            else (START_ID, END_ID, *properties, TYPE)
        )

    def __str__(self) -> str:
        return ",".join(map(str, self.cells))

    @property
    def places(self) -> dict[HeaderCell, int]:
        """The field index of each cell, using the first occurrence of duplicates.

        Named key cells are treated as unnamed. ``personId:ID`` also maps to the string node property ``personId``.
        """
        field_indices = {}
        for index, cell in enumerate(self.cells):
            unnamed_cell = replace(cell, name="")
            field_indices.setdefault(
                unnamed_cell if unnamed_cell.is_key else cell, index
            )
            if unnamed_cell == ID and cell.name:
                field_indices.setdefault(HeaderCell(cell.name, "string"), index)
        return field_indices

    @property
    def kind(self) -> str:
        """The record kind: ``NODE`` or ``RELATIONSHIP``."""
        return NODE if ID in self.places else RELATIONSHIP


def _format_iso_datetime(moment: Column) -> Column:
    return date_format(moment, _DATETIME_FORMAT)
