"""Build property graphs from tables with Spark, and import and export them in bulk."""

from propgraph.errors import IntegrityError, MalformedRowError, SchemaError
from propgraph.manifest import Manifest
from propgraph.model import NodeTable, PropertyGraph, RelationshipTable
from propgraph.operators.parsing import Field
from propgraph.operators.patterns import Link, Pattern, match_pattern
from propgraph.session import build_session
from propgraph.sinks.export import export_graph
from propgraph.sinks.load_plan import write_load_batches
from propgraph.sinks.store import load_graph, store_graph
from propgraph.sources.bulk_files import read_export
from propgraph.sources.bulk_tree import read_file_groups, read_folder_tree
from propgraph.sources.delimited import read_tsv
from propgraph.specs import Lookup, NodeSpec, RelationshipSpec, TypeByCell, build_graph

__all__ = [
    "Field",
    "IntegrityError",
    "Link",
    "Lookup",
    "MalformedRowError",
    "Manifest",
    "NodeSpec",
    "NodeTable",
    "Pattern",
    "PropertyGraph",
    "RelationshipSpec",
    "RelationshipTable",
    "SchemaError",
    "TypeByCell",
    "build_graph",
    "build_session",
    "export_graph",
    "load_graph",
    "match_pattern",
    "read_export",
    "read_file_groups",
    "read_folder_tree",
    "read_tsv",
    "store_graph",
    "write_load_batches",
]
