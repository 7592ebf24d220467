"""Decode third-party bulk-import records using the header of each record's folder.

All folders are decoded in one pass: a row's folder determines which field maps to each column.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, get, lit, size, struct, when

from propgraph.errors import SchemaError
from propgraph.functions.csv_fields import split_record
from propgraph.functions.lists import split_list
from propgraph.headers import (
    END_ID,
    KEY_COLUMNS,
    NODE,
    RELATIONSHIP,
    REQUIRED_CELLS,
    Header,
    HeaderCell,
)
from propgraph.manifest import max_file_groups
from propgraph.model import PropertyGraph
from propgraph.operators.frames import with_columns_no_pushdown, union_all
from propgraph.operators.parsing import ValidationResult

_REQUIRED_HEADER_CELLS = {cell for cells in REQUIRED_CELLS.values() for cell in cells}

# Column names used by the graph and its store. Property columns must not collide with these.
_RESERVED_COLUMNS = (
    *KEY_COLUMNS.values(),
    "edge_id",
    "n_rows",
    "missing",
    "reason",
    "outcome",
)


def collect_headers(headers_df: DataFrame) -> dict[str, Header]:
    """Collect and parse ``folder`` and ``header_line`` rows. Headers define the schema, so their number is capped."""
    limit = max_file_groups(headers_df.sparkSession)
    rows = headers_df.select("folder", "header_line").take(limit + 1)
    if len(rows) > limit:
        raise SchemaError(f"A delivery may have at most {limit} folders")
    return {folder: Header.parse(line) for folder, line in sorted(rows)}


def property_columns(
    headers: Iterable[Header], existing_columns: Sequence[str] = ()
) -> dict[str, str]:
    """Map each property name in the headers to a unique column name.

    Spark column names are case-insensitive, so a name that is in ``existing_columns``, is reserved, or differs
    from another only by case gets a numeric suffix, as in ``Name_2``. Lowercase names take precedence.
    """
    names = dict.fromkeys(
        cell.column for header in headers for cell in header.places if not cell.is_key
    )
    used = {name.lower() for name in (*_RESERVED_COLUMNS, *existing_columns)}
    for name in sorted(names, key=lambda name: name != name.lower()):
        names[name] = next(
            col
            for col in chain([name], (f"{name}_{n}" for n in count(2)))
            if col.lower() not in used
        )
        used.add(names[name].lower())
    return names


def decode_records(
    records: DataFrame,
    headers: Mapping[str, Header],
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decode ``record_text`` using the header of its ``folder``, adding ``typed`` and ``reason`` columns.

    ``typed`` is a struct of the graph's key columns and the properties listed in ``columns``. ``reason`` is
    ``no_header``, ``bad_record`` (malformed quoting or a wrong field count), ``bad_value`` or null.
    """
    folder, fields = F.col("folder"), F.col("_fields")
    positions = {
        cell: {}
        for kind in (NODE, RELATIONSHIP)
        for cell in Header.around(kind, []).cells
    }
    for name, header in headers.items():
        for cell, position in header.places.items():
            positions.setdefault(cell, {})[name] = position
    raw_values = {
        cell: get(fields, lookup_by_folder(by_folder, folder))
        for cell, by_folder in positions.items()
    }
    value_cols = {cell: f"_value_{index}" for index, cell in enumerate(positions)}

    split_df = with_columns_no_pushdown(
        records, {"_fields": split_record(F.col("record_text"))}
    )
    decoded = with_columns_no_pushdown(
        split_df, {col: cell.read(raw_values[cell]) for cell, col in value_cols.items()}
    )

    has_bad_value = lit(False)
    for cell, col in value_cols.items():
        if cell in _REQUIRED_HEADER_CELLS:
            has_bad_value |= (
                F.col(col).isNull() | (raw_values[cell] == "")
            ) & folder.isin(list(positions[cell]))
        elif cell.is_checked:
            has_bad_value |= F.col(col).isNull() & (raw_values[cell] != "")
    n_expected_fields = lookup_by_folder(
        {name: len(header.cells) for name, header in headers.items()}, folder
    )
    reason = (
        when(n_expected_fields.isNull(), "no_header")
        .when(fields.isNull() | (size(fields) != n_expected_fields), "bad_record")
        .when(has_bad_value, "bad_value")
    )

    typed = [
        F.col(col).alias(cell.column) for cell, col in value_cols.items() if cell.is_key
    ]
    for name, target in (columns or {}).items():
        raw = {
            cell: raw_values[cell]
            for cell in positions
            if not cell.is_key and cell.column == name
        }
        typed.append(
            (
                F.col(value_cols[next(iter(raw))])
                if len(raw) == 1
                else _coerce_to_text(raw)
            ).alias(target)
        )
    return decoded.select(
        *records.columns, struct(*typed).alias("typed"), reason.alias("reason")
    )


def read_records(
    records: DataFrame,
    headers: Mapping[str, Header],
    kind: str,
    keep: Sequence[str] = ("record_no",),
) -> ValidationResult[PropertyGraph]:
    """Read and validate a delivery's nodes or relationships, retaining the ``keep`` columns as extra properties."""
    usable_headers = _filter_usable_headers(headers, kind)
    columns = property_columns(usable_headers.values(), keep)
    decoded = decode_records(
        records.filter(F.col("folder").isin(list(usable_headers))),
        usable_headers,
        columns,
    )

    typed, reason = F.col("typed"), F.col("reason")
    # A record can match its header and still be invalid if the header lacks a required cell.
    for cell in REQUIRED_CELLS[kind]:
        missing_reason = "missing_node" if cell == END_ID else "bad_value"
        reason = coalesce(reason, when(typed[cell.column].isNull(), missing_reason))
    names = [
        *(cell.column for cell in Header.around(kind, []).cells),
        *columns.values(),
    ]
    valid_df = decoded.filter(reason.isNull()).select(
        *keep, *(typed[name].alias(name) for name in names)
    )
    graph = (
        PropertyGraph.from_scans(valid_df)
        if kind == NODE
        else PropertyGraph.from_scans(None, valid_df)
    )
    return ValidationResult(
        graph,
        decoded.filter(reason.isNotNull()).select(
            *records.columns, reason.alias("reason")
        ),
    )


def read_all_records(
    records: DataFrame,
    headers: Mapping[str, Header],
    keep: Sequence[str] = ("record_no",),
) -> ValidationResult[PropertyGraph]:
    """Read and validate a delivery's full graph. Records in folders without a usable header are also rejected."""
    results = [
        read_records(records, headers, kind, keep) for kind in (NODE, RELATIONSHIP)
    ]
    usable_folders = [
        *_filter_usable_headers(headers, NODE),
        *_filter_usable_headers(headers, RELATIONSHIP),
    ]
    no_header_df = records.filter(~F.col("folder").isin(usable_folders)).withColumn(
        "reason", lit("no_header")
    )
    graph = PropertyGraph.combining([result.accepted for result in results])
    return ValidationResult(
        graph, union_all([*(result.rejected for result in results), no_header_df])
    )


def lookup_by_folder(value_by_folder: Mapping[str, int], folder: Column) -> Column:
    """Map each row's folder to its integer value, using one ``isin`` check per distinct value."""
    folders_by_value = defaultdict(list)
    for name, value in value_by_folder.items():
        folders_by_value[value].append(name)
    cases = (
        when(folder.isin(names), value) for value, names in folders_by_value.items()
    )
    return coalesce(*cases, lit(None).cast("int"))


def _filter_usable_headers(
    headers: Mapping[str, Header], kind: str
) -> dict[str, Header]:
    id_cell = REQUIRED_CELLS[kind][0]
    return {
        name: header
        for name, header in headers.items()
        if header.kind == kind and id_cell in header.places
    }


def _coerce_to_text(raw: Mapping[HeaderCell, Column]) -> Column:
    """Coerce a property whose type varies by folder to a string, or a string array if it is a list in any folder."""
    if not any(cell.is_list for cell in raw):
        return coalesce(*raw.values())
    arrays = (
        split_list(col) if cell.is_list else when(col.isNotNull(), array(col))
        for cell, col in raw.items()
    )
    return coalesce(*arrays)
