"""Ingest the film awards graph, supplied by a third party as bulk-import CSV folders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit

from propgraph.headers import NODE, RELATIONSHIP, Header
from propgraph.operators.frames import conform_to_schema, union_all
from propgraph.operators.integrity import flag_missing_endpoints
from propgraph.operators.joins import skew_join
from propgraph.session import run_concurrently
from propgraph.sinks.store import store_graph
from propgraph.sinks.tables import write_table
from propgraph.sources.bulk_records import (
    collect_headers,
    decode_records,
    read_all_records,
    read_records,
)
from propgraph.sources.bulk_tree import read_folder_tree
from propgraph.sources.tables import read_table
from propgraph.workspace import materialize, resolve_output_folder

_LOCATION_COLUMNS = ("record_no", "folder", "file_name")

_AWARD_RECORD_SCHEMA = (
    "folder string, file_name string, line_no bigint, kind string, node_id bigint, node_labels array<string>, "
    "personId string, start_id bigint, end_id bigint, rel_type string, name string, year int, prize double, "
    "televised boolean, sponsors array<string>, editions array<int>, won boolean, score double, works array<string>"
)
_NODE_PROPERTIES = ("personId", "name", "prize", "televised", "sponsors", "editions")
_RELATIONSHIP_PROPERTIES = ("won", "score", "works")


def read_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, Header]]:
    """Read the bulk-import records and the header of each folder."""
    headers = collect_headers(read_table(spark, data_dir, "bulk_headers"))
    return read_table(spark, data_dir, "bulk_records"), headers


def bulk_read_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read typed nodes from the bulk-import folders, quarantining records that do not match their header."""
    parsed = read_records(*read_delivery(spark, data_dir), NODE)
    return conform_to_schema(
        parsed.quarantine(resolve_output_folder(spark, "bulk_nodes", output)).nodes(),
        "record_no bigint, node_id bigint, node_labels array<string>, name string, year int, prize double, "
        "televised boolean, sponsors array<string>, editions array<int>",
    )


def bulk_read_relationships(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read typed relationships from the bulk-import folders, quarantining records that do not match their header."""
    parsed = read_records(*read_delivery(spark, data_dir), RELATIONSHIP)
    return conform_to_schema(
        parsed.quarantine(
            resolve_output_folder(spark, "bulk_relationships", output)
        ).relationships(),
        "record_no bigint, start_id bigint, end_id bigint, rel_type string, year int, won boolean, "
        "score double, works array<string>",
    )


def bulk_import_dry_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every record that an import would reject or skip, with its reason, to ``<output>/report``.

    Records are rejected for ``no_header``, ``bad_record`` or ``bad_value``. Among the remaining records,
    a node that repeats an earlier record's id is reported as ``duplicate_node``, and a dangling
    relationship as ``missing_node``.
    """
    records_df, headers = read_delivery(spark, data_dir)
    decoded_df = decode_records(records_df, headers)
    keyed_df = materialize(
        decoded_df.select(
            *_LOCATION_COLUMNS,
            "reason",
            "typed.node_id",
            "typed.start_id",
            "typed.end_id"
        )
    )
    valid_df = keyed_df.filter(col("reason").isNull())
    is_node_folder = col("folder").isin(
        [name for name, header in headers.items() if header.kind == NODE]
    )
    nodes_df = valid_df.filter(is_node_folder)
    relationships_df = valid_df.filter(~is_node_folder)

    id_stats_df = nodes_df.groupBy("node_id").agg(
        F.min("record_no").alias("first_no"), count("*").alias("n_records")
    )
    duplicates_df = skew_join(
        nodes_df, id_stats_df.filter(col("n_records") > 1), "node_id"
    )
    dangling_df = flag_missing_endpoints(
        relationships_df, nodes_df.select("node_id")
    ).filter(col("missing").isNotNull())
    violation_dfs = [
        keyed_df.filter(col("reason").isNotNull()),
        duplicates_df.filter(col("record_no") > col("first_no")).withColumn(
            "reason", lit("duplicate_node")
        ),
        dangling_df.withColumn("reason", lit("missing_node")),
    ]
    report_df = union_all(
        df.select(*_LOCATION_COLUMNS, "reason") for df in violation_dfs
    )
    return write_table(
        report_df, resolve_output_folder(spark, "import_dry_run", output), "report"
    )


def bulk_import_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the import: store the graph and return the counts of rows read, stored and skipped.

    Rejected records are quarantined. Nodes are deduplicated by id, keeping the first in load order.
    """
    output = resolve_output_folder(spark, "imported_graph", output)
    parsed = read_all_records(*read_delivery(spark, data_dir))
    dedup_priority = bitwise_not("record_no")
    return parsed.process(
        lambda graph: store_graph(graph, output, dedup_priority), output
    ).tally


def import_folder_tree(spark: SparkSession, root: str, output: str) -> list[DataFrame]:
    """Parse a directory tree, then write and return its ``nodes``, ``relationships`` and ``quarantine`` tables.

    Duplicate ids and dangling relationships are kept. Use ``store_graph`` to apply the import rules to them.
    """
    parsed = read_folder_tree(spark, root)
    graph = parsed.accepted
    tables = {
        "nodes": graph.nodes(),
        "relationships": graph.relationships(),
        "quarantine": parsed.rejected,
    }
    return run_concurrently(
        spark, *(partial(write_table, df, output, name) for name, df in tables.items())
    )


def import_award_records(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Import the award files and return every record and rejected line with its source file and starting line."""
    nodes_df, relationships_df, rejected_df = import_folder_tree(
        spark, root, resolve_output_folder(spark, "imported_tree", output)
    )
    dfs_by_kind = {
        NODE: nodes_df.drop(*_RELATIONSHIP_PROPERTIES),
        RELATIONSHIP: relationships_df.drop(*_NODE_PROPERTIES),
        "rejected": rejected_df,
    }
    records_df = union_all(
        conform_to_schema(df.withColumn("kind", lit(kind)), _AWARD_RECORD_SCHEMA)
        for kind, df in dfs_by_kind.items()
    )
    return records_df.withColumnRenamed("personId", "person_key")
