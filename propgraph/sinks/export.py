"""Write a property graph as CSV folders for a bulk importer."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from propgraph import files
from propgraph.errors import IntegrityError, SchemaError
from propgraph.headers import NODE, RELATIONSHIP
from propgraph.manifest import FileGroup, Manifest, csv_root
from propgraph.model import PropertyGraph
from propgraph.session import run_concurrently
from propgraph.sinks.records import RecordPlan
from propgraph.sources.bulk_files import count_records

# Multiline CSV files are not splittable, so cap the file size to limit the work per read task.
MAX_RECORDS_PER_FILE = 2_000_000

_RUN_FILE = "_run.txt"


def export_graph(
    graph: PropertyGraph,
    destination: str,
    *,
    run_id: str | None = None,
    folders_per_write: int | None = None,
    verify: bool = False,
    on_progress: Callable[[Sequence[FileGroup]], None] | None = None,
) -> Manifest:
    """Export a graph to ``<destination>/csv``, one folder per label combination and relationship type.

    Overwrites any existing export, complete or partial. A folder's header is written only after its data
    is committed, and the manifest only after every folder is complete.

    Args:
        run_id: identifies the input, for example by its delivery date. An interrupted export with the same
            id and plan is resumed: completed folders are kept and only the rest are written.
        folders_per_write: number of folders to write per pass over the graph. By default an export with a
            ``run_id`` commits the folders of one source table at a time, and one without writes all at once.
        verify: read the files back and check their record counts against the counts written. A resumed
            export is always verified.
        on_progress: called with the file groups of each completed pass.
    """
    spark = graph.spark
    _validate_destination(spark, destination)
    plan = RecordPlan(graph)
    run_file = files.join(csv_root(destination), _RUN_FILE)
    run_signature = f"{run_id}\n{Manifest(destination, tuple(plan.groups)).to_json()}"
    resuming = (
        run_id is not None
        and files.exists(spark, run_file)
        and files.read_text(spark, run_file) == run_signature
    )
    if resuming and files.exists(spark, Manifest.path(destination)):
        return Manifest.load(spark, destination)

    completed = [
        group
        for group in plan.groups
        if resuming and files.exists(spark, group.header_path(destination))
    ]
    pending = [group for group in plan.groups if group not in completed]
    write_passes = [pending] if run_id is None else plan.by_scan(pending)
    if folders_per_write and pending:
        write_passes = [
            pending[start : start + folders_per_write]
            for start in range(0, len(pending), folders_per_write)
        ]
    if run_id is not None and not resuming:
        _write_records(plan.records([]), destination, replace_all=True)
        files.publish_text(spark, run_file, run_signature)
    for pass_index, pass_groups in enumerate(write_passes):
        groups = _write_groups(
            plan,
            pass_groups,
            destination,
            replace_all=pass_index == 0 and run_id is None,
        )
        _write_headers(spark, destination, groups)
        completed += groups
        if on_progress:
            on_progress(groups)

    if verify or resuming:
        completed = _verify_record_counts(spark, destination, completed)
    manifest = Manifest(
        destination,
        tuple(sorted(completed, key=lambda group: (group.kind != NODE, group.name))),
    )
    files.publish_text(spark, Manifest.path(destination), manifest.to_json())
    return manifest


def append_batch(graph: PropertyGraph, destination: str, batch: int) -> None:
    """Append a graph's records to the export folders as ``batch=<batch>`` partitions.

    Appending the same batch again overwrites it, so replays are idempotent. The tables must declare
    their labels and types, because headers have to be the same for every batch.
    """
    if any(table.labels is None for table in graph.node_tables) or any(
        table.rel_type is None for table in graph.relationship_tables
    ):
        raise SchemaError("Only tables with declared labels and types can be appended")
    spark, plan = graph.spark, RecordPlan(graph)
    new_groups = [
        group
        for group in plan.groups
        if not files.exists(spark, group.header_path(destination))
    ]
    _write_headers(spark, destination, new_groups)
    _write_records(
        plan.records(plan.groups).withColumn("batch", lit(batch)),
        destination,
        replace_all=False,
    )


def _validate_destination(spark: SparkSession, destination: str) -> None:
    expected = (f"kind={NODE}", f"kind={RELATIONSHIP}")
    root = csv_root(destination)
    unexpected = [
        name
        for name in files.list_directory(spark, root)
        if name not in expected and name[0] not in "_."
    ]
    if unexpected:
        raise FileExistsError(
            f"{root} holds {unexpected[0]!r}, which is no part of an export"
        )


def _write_groups(
    plan: RecordPlan,
    groups: Sequence[FileGroup],
    destination: str,
    *,
    replace_all: bool,
) -> list[FileGroup]:
    """Write the groups' data in one pass, collecting any record counts that are missing from the plan."""
    records = plan.records(groups)
    observation = Observation()
    count_exprs = [
        count_if(
            (col("name") == group.folder_name) & (col("kind") == group.kind)
        ).alias(str(index))
        for index, group in enumerate(groups)
        if group.n_records is None
    ]
    if count_exprs:
        records = records.observe(observation, *count_exprs)
    _write_records(records, destination, replace_all=replace_all)
    counts = observation.get if count_exprs else {}
    return [
        replace(group, n_records=counts.get(str(index), group.n_records))
        for index, group in enumerate(groups)
    ]


def _write_records(records: DataFrame, destination: str, *, replace_all: bool) -> None:
    """Write serialized records, overwriting the whole dataset if ``replace_all``, otherwise only their partitions."""
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*(name for name in records.columns if name != "record"))
        .text(csv_root(destination), lineSep="\n")
    )


def _write_headers(
    spark: SparkSession, destination: str, groups: Sequence[FileGroup]
) -> None:
    writes = (
        partial(
            files.publish_text,
            spark,
            group.header_path(destination),
            f"{group.header}\n",
        )
        for group in groups
    )
    run_concurrently(spark, *writes)


def _verify_record_counts(
    spark: SparkSession, destination: str, groups: Sequence[FileGroup]
) -> list[FileGroup]:
    """Return the groups with the record counts read from their files. Raise if one differs from the expected count."""
    verified = []
    for group, n_actual in zip(groups, count_records(spark, destination, groups)):
        if group.n_records not in (None, n_actual):
            raise IntegrityError(
                f"{group.folder(destination)} holds {n_actual} records instead of {group.n_records}"
            )
        verified.append(replace(group, n_records=n_actual))
    return verified
