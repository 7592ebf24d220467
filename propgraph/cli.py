"""Build, check, export and analyse property graphs with Spark."""

import argparse
import inspect
import shlex
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from propgraph import files
from propgraph.errors import IntegrityError, MalformedRowError, SchemaError
from propgraph.manifest import Manifest
from propgraph.operators.integrity import label_priority
from propgraph.plans.jobs import JOBS
from propgraph.plans.movie_graph import (
    export_catalogue,
    movie_graph_specs,
    store_catalogue,
)
from propgraph.session import build_session
from propgraph.sinks.store import StoreResult, store_graph
from propgraph.sinks.tables import write_table
from propgraph.sources.bulk_files import read_export
from propgraph.sources.bulk_tree import read_folder_tree
from propgraph.sources.tables import Catalogue
from propgraph.specs import Spec
from propgraph.streaming.catalogue import GenreDiscovery, LatestRatings
from propgraph.streaming.credits import (
    DailyChangeCounts,
    EndpointValidator,
    PersonDegrees,
    RelationshipExport,
)
from propgraph.streaming.job import stream_lines, stream_table
from propgraph.workspace import release_scratch

# Maps each stream name to its job class and Parquet source table; None means the source is plain text files.
STREAMS = {
    "relationship_export": (RelationshipExport, "credit_changes"),
    "daily_credit_changes": (DailyChangeCounts, "credit_changes"),
    "endpoint_check": (EndpointValidator, "credit_changes"),
    "person_degree": (PersonDegrees, "credit_changes"),
    "latest_ratings": (LatestRatings, "rating_changes"),
    "genre_nodes": (GenreDiscovery, None),
}

# Limits console output only. The full counts are in the ``tally`` table under the output directory.
_MAX_SUMMARY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, 1 on a data error."""
    parser = _parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        width = max(map(len, JOBS))
        for name, job in JOBS.items():
            print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if arguments.command == "stream" and (arguments.job == "endpoint_check") != bool(
        arguments.catalogue
    ):
        parser.error("endpoint_check, and no other stream, needs --catalogue")

    spark = build_session()
    try:
        arguments.handler(spark, arguments)
    except (IntegrityError, MalformedRowError, SchemaError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        release_scratch(spark)
    return 0


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    manifest = export_catalogue(
        spark,
        arguments.input,
        arguments.output,
        specs=_specs(arguments),
        strict=arguments.strict,
        run_id=arguments.run_id,
        folders_per_write=arguments.folders_per_write,
        verify=arguments.verify,
    )
    print(shlex.join(manifest.importer_arguments()))


def _store(spark: SparkSession, arguments: argparse.Namespace) -> None:
    catalogue = Catalogue.from_tsv(spark, arguments.input)
    _show_counts(
        store_catalogue(
            catalogue,
            arguments.output,
            specs=_specs(arguments),
            strict=arguments.strict,
        )
    )


def _import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if files.exists(spark, Manifest.path(arguments.input)):
        graph = read_export(spark, arguments.input)
    else:
        graph = read_folder_tree(spark, arguments.input).quarantine(arguments.output)
    _show_counts(store_graph(graph, arguments.output, label_priority(arguments.prefer)))


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = (
        {"output": arguments.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    write_table(
        job(spark, arguments.input, **options), arguments.output, "result"
    ).show()


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_class, table = STREAMS[arguments.job]
    static_inputs = (
        [Catalogue.from_parquet(spark, arguments.catalogue)]
        if arguments.catalogue
        else []
    )
    job = job_class(spark, arguments.output, *static_inputs)
    stream = (
        stream_table(spark, arguments.input, table)
        if table
        else stream_lines(spark, arguments.input)
    )
    if arguments.every:
        job.start(stream, processingTime=arguments.every).awaitTermination()
    else:
        job.catch_up(stream)
        job.result().show()


def _specs(arguments: argparse.Namespace) -> list[Spec]:
    return movie_graph_specs(
        titles_where=arguments.titles_where,
        decode_roles=arguments.decode_roles,
        extended=arguments.extended,
    )


def _show_counts(result: StoreResult) -> None:
    result.tally.orderBy("kind", "name").show(_MAX_SUMMARY_ROWS, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="propgraph", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the batch jobs")

    export = commands.add_parser(
        "export", help="turn the catalogue files into CSV folders for a bulk importer"
    )
    _add_catalogue_arguments(export)
    export.add_argument(
        "--run-id",
        help="names the input, so that a stopped export of it can be resumed",
    )
    export.add_argument(
        "--folders-per-write",
        type=int,
        help="write this many folders per pass (default: all)",
    )
    export.add_argument(
        "--verify",
        action="store_true",
        help="count the records in the written files again",
    )
    export.set_defaults(handler=_export)

    store = commands.add_parser(
        "store",
        help="store the catalogue's graph as Parquet, under an importer's rules",
    )
    _add_catalogue_arguments(store)
    store.set_defaults(handler=_store)

    load = commands.add_parser(
        "import", help="store an exported graph as Parquet, under an importer's rules"
    )
    load.add_argument(
        "input",
        help="an export's folder, or any tree of folders that each have a header.csv",
    )
    load.add_argument(
        "--prefer",
        action="append",
        default=[],
        metavar="LABELS",
        help="label text that wins a shared id; repeatable",
    )
    load.set_defaults(handler=_import)

    run = commands.add_parser(
        "run", help="run a batch job and write its result to OUTPUT/result"
    )
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that the list command shows"
    )
    run.add_argument("input", help="folder with the job's Parquet tables")
    run.set_defaults(handler=_run)

    stream = commands.add_parser(
        "stream", help="process the files that have landed in a folder"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("input", help="folder in which files land")
    stream.add_argument(
        "--catalogue",
        help="folder with the catalogue's Parquet tables, for endpoint_check",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every e.g. '1 minute'",
    )
    stream.set_defaults(handler=_stream)

    for command in (export, store, load, run, stream):
        command.add_argument("output", help="folder to write below")
    return parser


def _add_catalogue_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "input", help="folder with the four tab-separated catalogue files"
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="stop at a malformed row, do not quarantine it",
    )
    command.add_argument(
        "--titles-where",
        metavar="SQL",
        help="take only the titles that meet this condition",
    )
    command.add_argument(
        "--decode-roles",
        action="store_true",
        help="read role lists as JSON, not as comma lists",
    )
    command.add_argument(
        "--extended", action="store_true", help="add TitleType, OF_TYPE and KNOWN_FOR"
    )
