"""Read third-party bulk-import files, which may use any line ending and contain malformed records."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    element_at,
    lit,
    replace,
    size,
    split,
    url_decode,
)

from propgraph import files
from propgraph.errors import MalformedRowError
from propgraph.headers import Header
from propgraph.model import PropertyGraph
from propgraph.operators.frames import find_any_row
from propgraph.operators.parsing import ValidationResult
from propgraph.sources.bulk_records import (
    lookup_by_folder,
    collect_headers,
    read_all_records,
    read_records,
)
from propgraph.sources.csv_records import assemble_records, scan_lines
from propgraph.workspace import materialize

HEADER_FILE_NAME = "header.csv"


def read_folder_tree(
    spark: SparkSession, root: str, header_name: str = HEADER_FILE_NAME
) -> ValidationResult[PropertyGraph]:
    """Read all folders under ``root`` and return the graph together with the rejected records.

    Each folder's ``header_name`` file defines the schema of its other files. Rows get the extra properties
    ``folder``, ``file_name`` and ``line_no`` (the record's first line). Rejected records have these plus a ``reason``.
    As usual in Spark, names starting with an underscore or a dot are treated as hidden.
    """
    fs, root_path = files.resolve_hadoop_path(spark, root)
    root_depth = len(
        [
            segment
            for segment in fs.makeQualified(root_path).toString().split("/")
            if segment
        ]
    )

    def split_path(path: Column) -> Column:
        """Split a file URI into decoded path segments relative to the root."""
        return F.slice(
            split(url_decode(replace(path, lit("+"), lit("%2B"))), "/+"),
            root_depth + 1,
            1 << 20,
        )

    def get_folder(path: Column) -> Column:
        return array_join(
            F.slice(split_path(path), 1, size(split_path(path)) - 1), "/"
        ).alias("folder")

    header_files = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=header_name
    )
    header_lines = header_files.select(
        get_folder(col("_metadata.file_path")), col("value").alias("header_line")
    )
    headers = collect_headers(header_lines)

    path = col("path")
    data_files = spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
    lines = scan_lines(data_files.filter(col("_metadata.file_name") != header_name))
    records = assemble_records(
        lines,
        lookup_by_folder(
            {name: len(header.cells) for name, header in headers.items()},
            get_folder(path),
        ),
    )
    df = records.select(
        get_folder(path),
        element_at(split_path(path), -1).alias("file_name"),
        "line_no",
        "record_text",
    )
    return read_all_records(
        materialize(df), headers, keep=["folder", "file_name", "line_no"]
    )


def read_file_groups(
    spark: SparkSession, locations: Iterable[tuple[str, str]]
) -> PropertyGraph:
    """Read a graph from (header file, data path) pairs, where a data path is a file, folder or glob.

    Groups with identical headers are read as one table. Raises ``MalformedRowError`` if a record does not
    match its header.
    """
    paths_by_header = defaultdict(list)
    for header_path, data_path in locations:
        paths_by_header[Header.parse(files.read_text(spark, header_path))].append(
            data_path
        )

    graphs = []
    for header, paths in paths_by_header.items():
        lines = scan_lines(
            spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        )
        records = materialize(
            assemble_records(lines, lit(len(header.cells)))
        ).withColumn("folder", lit(""))
        result = read_records(records, {"": header}, header.kind, keep=[])
        if rejected_row := find_any_row(result.rejected.drop("folder")):
            raise MalformedRowError(
                f"A record does not fit the header {header}: {rejected_row.asDict()}"
            )
        graphs.append(result.accepted)
    return PropertyGraph.combining(graphs)
