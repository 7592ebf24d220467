"""The movie graph: three node tables and eight relationship tables built from the film catalogue."""

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from propgraph import files
from propgraph.errors import IntegrityError
from propgraph.functions.lists import parse_json_list_or_text
from propgraph.manifest import Manifest
from propgraph.model import PropertyGraph
from propgraph.operators.collisions import (
    ENTITY_COLUMNS,
    EntityIdentity,
    resolve_id_collisions,
    remap_entity_ids,
)
from propgraph.operators.frames import find_any_row
from propgraph.operators.graph_schema import describe_properties
from propgraph.operators.integrity import (
    label_priority,
    find_label_mismatches,
    find_duplicate_ids,
    require_unique,
)
from propgraph.operators.parsing import ValidationResult, Field
from propgraph.plans.catalogue import (
    CAST,
    CREDITS,
    CREW,
    GENRES,
    IN_GENRE,
    KNOWN_FOR,
    MOVIES,
    OF_TYPE,
    PERSONS,
    ROLES_FIELD,
    TITLE_TYPES,
)
from propgraph.session import run_concurrently
from propgraph.sinks.export import export_graph
from propgraph.sinks.store import StoreResult, store_graph
from propgraph.sinks.tables import write_table
from propgraph.sources.tables import Catalogue
from propgraph.specs import Spec, build_graph
from propgraph.workspace import materialize, resolve_output_folder

NODE_SPECS = (MOVIES, PERSONS, GENRES)
RELATIONSHIP_SPECS = (IN_GENRE, CREDITS)
MOVIE_GRAPH = (*NODE_SPECS, *RELATIONSHIP_SPECS)

# Determines which node keeps an id that collides across labels, highest priority first.
LABEL_PRECEDENCE = ("Movie", "Genre", "Person")

# Maps graph column names to the column names used in job output.
_NODE_COLUMN_RENAMES = {
    "node_id": "id",
    "endDate": "end_date",
    "isAdult": "is_adult",
    "averageRating": "average_rating",
    "numVotes": "num_votes",
}
_CREDIT_COLUMN_RENAMES = {
    "edge_id": "id",
    "start_id": "person_id",
    "end_id": "movie_id",
}


def movie_graph_specs(
    *,
    titles_where: str | None = None,
    decode_roles: bool = False,
    extended: bool = False,
) -> list[Spec]:
    """Return the ``MOVIE_GRAPH`` specs with the given options applied.

    Args:
        titles_where: a SQL predicate that filters titles, such as ``title_type = 'movie'``. Credits of
            excluded titles become dangling relationships and are skipped when importing or storing.
        decode_roles: parse role lists as JSON, preserving roles that contain commas or escape sequences.
        extended: add TitleType nodes and the OF_TYPE and KNOWN_FOR relationships.
    """
    roles = (
        replace(ROLES_FIELD, parse=parse_json_list_or_text)
        if decode_roles
        else ROLES_FIELD
    )
    specs = [
        *NODE_SPECS,
        IN_GENRE,
        replace(CREDITS, properties_by_type={"ACTED_IN": [roles]}),
    ]
    if extended:
        specs += [TITLE_TYPES, OF_TYPE, KNOWN_FOR]
    if titles_where:
        specs = [
            spec.restricted(titles_where) if spec.table == MOVIES.table else spec
            for spec in specs
        ]
    return specs


def build_catalogue_graph(
    catalogue: Catalogue, specs: Sequence[Spec]
) -> ValidationResult[PropertyGraph]:
    """Build a graph from a catalogue and return it with the rejected rows and input lines."""
    result = build_graph(catalogue, specs)
    return (
        result
        if catalogue.rejected is None
        else replace(result, rejected=result.rejected.union(catalogue.rejected))
    )


def export_catalogue(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    specs: Sequence[Spec] = MOVIE_GRAPH,
    strict: bool = False,
    run_id: str | None = None,
    **export_options,
) -> Manifest:
    """Run the end-to-end export, converting the four catalogue files to CSV folders for bulk import.

    Malformed rows are written to ``<output>/quarantine``; in strict mode the first one fails the job before
    any existing export is modified. See ``export_graph`` for ``run_id`` and ``export_options``. A run with
    a different input folder or different specs restarts from scratch, even with the same ``run_id``.
    """
    if run_id is not None:
        # Strip the memory addresses of the specs' functions, which differ between processes.
        run_id = re.sub(
            r" at 0x[0-9a-fA-F]+>", ">", repr((run_id, input_folder, list(specs)))
        )
    result = build_catalogue_graph(Catalogue.from_tsv(spark, input_folder), specs)
    export = partial(export_graph, destination=output, run_id=run_id, **export_options)
    return result.process(export, output, strict=strict)


def store_catalogue(
    catalogue: Catalogue,
    output: str,
    *,
    specs: Sequence[Spec] = MOVIE_GRAPH,
    strict: bool = False,
) -> StoreResult:
    """Build and store the movie graph, dropping duplicate nodes and dangling relationships."""
    result = build_catalogue_graph(catalogue, specs)
    priority = label_priority(LABEL_PRECEDENCE)
    return result.process(
        lambda graph: store_graph(graph, output, priority), output, strict=strict
    )


def movie_graph_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the movie graph, and count the rows read, stored and skipped per label and type."""
    output = resolve_output_folder(spark, "movie_graph", output)
    return store_catalogue(Catalogue.from_parquet(spark, data_dir), output).tally


def build_spec_graph(
    spark: SparkSession, data_dir: str, spec: Spec, output: str | None
) -> PropertyGraph:
    """Build the graph for one spec from the catalogue, writing rejected rows to ``<output>/quarantine``."""
    return spec.build(Catalogue.from_parquet(spark, data_dir)).quarantine(
        resolve_output_folder(spark, spec.table, output)
    )


def nodes_movie(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build typed Movie nodes with their ratings, quarantining rows with a malformed key or number."""
    return _format_node_output(
        build_spec_graph(spark, data_dir, MOVIES, output).nodes()
    )


def nodes_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one Genre node per distinct genre name, using the hash of the name as its id."""
    return _format_node_output(
        GENRES.build(Catalogue.from_parquet(spark, data_dir)).accepted.nodes()
    )


def nodes_person(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build typed Person nodes, quarantining rows with a malformed key or year."""
    return _format_node_output(
        build_spec_graph(spark, data_dir, PERSONS, output).nodes()
    )


def rels_in_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build movie-to-genre IN_GENRE relationships, quarantining titles that have genres but a malformed key."""
    return (
        build_spec_graph(spark, data_dir, IN_GENRE, output)
        .relationships()
        .toDF("id", "movie_id", "genre_id", "rel_type")
    )


def rels_acted_in(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build ACTED_IN relationships with their roles, quarantining cast rows with a malformed key."""
    return (
        build_spec_graph(spark, data_dir, CAST, output)
        .relationships()
        .withColumnsRenamed(_CREDIT_COLUMN_RENAMES)
    )


def rels_crew(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build relationships for the six crew types, quarantining crew rows with a malformed key."""
    return (
        build_spec_graph(spark, data_dir, CREW, output)
        .relationships()
        .withColumnsRenamed(_CREDIT_COLUMN_RENAMES)
    )


def movie_graph_node_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movie graph nodes in one table, with null for properties that a label does not define."""
    nodes = build_graph(
        Catalogue.from_parquet(spark, data_dir), NODE_SPECS
    ).accepted.nodes()
    labelled = nodes.withColumn("node_labels", col("node_labels")[0]).withColumnRenamed(
        "node_labels", "label"
    )
    return _format_node_output(labelled)


def movie_graph_relationship_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movie graph relationships in one table; ``roles`` is null except for ACTED_IN."""
    graph = build_graph(
        Catalogue.from_parquet(spark, data_dir), RELATIONSHIP_SPECS
    ).accepted
    return graph.relationships().select("rel_type", "start_id", "end_id", "roles")


def movie_graph_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie graph property with its header type and populated row count per label or type."""
    return describe_properties(
        build_graph(Catalogue.from_parquet(spark, data_dir), MOVIE_GRAPH).accepted
    )


def id_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate node ids across the movie graph.

    A duplicate is classified as a ``collision`` if different entities share the id, a ``conflict`` if rows
    of the same entity differ, and a ``repeat`` otherwise.
    """
    nodes = build_graph(
        Catalogue.from_parquet(spark, data_dir), NODE_SPECS
    ).accepted.nodes()
    count_columns = {"n_movies": "Movie", "n_genres": "Genre", "n_persons": "Person"}
    problem = (
        when(col("labels_differ") | (col("n_genres") > 1), "collision")
        .when(col("rows_differ"), "conflict")
        .otherwise("repeat")
    )
    return find_duplicate_ids(nodes, count_columns).select(
        col("node_id").alias("id"), *count_columns, problem.alias("problem")
    )


def misattached_relationship_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids for which an import would silently attach relationships to a node with the wrong label.

    All labels share one id space. If a movie's id collides with that of a person or a genre, their
    relationships attach to the movie instead of being detected as dangling.
    """
    graph = build_graph(Catalogue.from_parquet(spark, data_dir), MOVIE_GRAPH).accepted
    return find_label_mismatches(graph, label_priority(LABEL_PRECEDENCE))


def collision_free_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve id collisions by remapping lower-priority entities, so that no rows are skipped or misattached.

    Writes ``nodes/<label>``, ``relationships`` and the ``new_ids`` table under ``output``. Returns every referenced
    movie, person and genre with its old id, its current id and the counts of written rows that use the current id.
    """
    output = resolve_output_folder(spark, "collision_free_graph", output)
    # Genre hashes can collide, so each IN_GENRE relationship includes the genre name to disambiguate them.
    identity = EntityIdentity(
        node_names={"Genre": "name"}, end_names={"Genre": "genre_name"}
    )
    in_genre = replace(IN_GENRE, properties=[Field.verbatim("genre_name", "genre")])
    result = build_graph(
        Catalogue.from_parquet(spark, data_dir), [*NODE_SPECS, in_genre, CREDITS]
    )
    counts_before = result.process(
        lambda graph: materialize(identity.census(graph)), output
    )
    id_mapping = write_table(
        resolve_id_collisions(counts_before, LABEL_PRECEDENCE), output, "new_ids"
    )
    counts_after = identity.census(
        _write_tables(remap_entity_ids(result.accepted, identity, id_mapping), output)
    )

    expected = counts_before.withColumnRenamed("id", "old_id").join(
        id_mapping, ENTITY_COLUMNS, "left"
    )
    expected = expected.withColumn("id", coalesce("new_id", "old_id"))
    entities = materialize(
        expected.join(
            counts_after.withColumn("is_written", lit(True)),
            counts_after.columns,
            "full",
        )
    )
    if mismatch := find_any_row(
        entities.filter(isnull("old_id") | isnull("is_written"))
    ):
        raise IntegrityError(
            f"Rows of {mismatch.label} {mismatch.id} were lost or tied to another entity"
        )
    require_unique(entities, "id")
    is_remapped = isnotnull("new_id").alias("moved")
    return entities.select(
        "label",
        "old_id",
        col("name").alias("genre_name"),
        "id",
        is_remapped,
        "n_rows",
        "n_ends",
    )


def _write_tables(graph: PropertyGraph, output: str) -> PropertyGraph:
    """Write all rows of a graph built from declared tables, and return a graph backed by the written data."""
    folder = files.join(output, "nodes")
    relationships, *nodes = run_concurrently(
        graph.spark,
        partial(
            write_table, graph.relationships(), output, "relationships", ["rel_type"]
        ),
        *(
            partial(write_table, table.rows, folder, *table.labels)
            for table in graph.node_tables
        ),
    )
    return PropertyGraph(
        [replace(table, rows=df) for table, df in zip(graph.node_tables, nodes)],
        [replace(table, source=relationships) for table in graph.relationship_tables],
    )


def _format_node_output(nodes: DataFrame) -> DataFrame:
    return nodes.drop("node_labels").withColumnsRenamed(_NODE_COLUMN_RENAMES)
