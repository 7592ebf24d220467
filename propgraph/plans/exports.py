"""Export the trade graph and subsets of the movie graph. Results are read back from the exported files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit

from propgraph.functions.ids import unit_hash
from propgraph.functions.lists import normalize_labels, parse_list
from propgraph.model import NodeTable, PropertyGraph
from propgraph.operators.frames import conform_to_schema, explode_variants
from propgraph.operators.integrity import reject_unsafe_lists, require_endpoints
from propgraph.operators.joins import skew_join
from propgraph.operators.ordering import greatest_per_key
from propgraph.operators.parsing import ValidationResult, with_valid_ids
from propgraph.plans.catalogue import (
    CAST,
    CREDITS,
    MOVIE_KEY,
    MOVIES,
    PERSON_KEY,
    PERSONS,
    ROLES_FIELD,
    parse_credits,
)
from propgraph.plans.trade_graph import read_trade_graph
from propgraph.sinks.export import export_graph
from propgraph.sources.bulk_files import label_field, read_export
from propgraph.sources.tables import SCHEMAS, Catalogue, read_table
from propgraph.specs import NodeSpec
from propgraph.workspace import materialize, resolve_output_folder


def export_nodes_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the trade graph's nodes, one folder per label combination, and return the written records."""
    output = resolve_output_folder(spark, "node_export", output)
    export_graph(
        PropertyGraph.from_scans(read_table(spark, data_dir, "trade_nodes")), output
    )
    exported = read_export(spark, output, split_lists=False).nodes()
    return conform_to_schema(
        exported.withColumn("label_text", label_field()),
        "node_id bigint, label_text string, name string, founded int, score double, active boolean, "
        "aliases string, award_years string, notes string",
    ).fillna("", ["aliases", "award_years"])


def export_relationships_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the trade graph's relationships, one folder per type, and return the written records."""
    output = resolve_output_folder(spark, "relationship_export", output)
    export_graph(
        PropertyGraph.from_scans(None, read_table(spark, data_dir, "trade_edges")),
        output,
    )
    return conform_to_schema(
        read_export(spark, output, split_lists=False).relationships(),
        "start_id bigint, end_id bigint, rel_type string, since_year int, fee int, stake double, "
        "territories string",
    ).fillna("", "territories")


def export_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the whole trade graph and return its file groups in load order, nodes first."""
    output = resolve_output_folder(spark, "trade_export", output)
    return export_graph(read_trade_graph(spark, data_dir), output).to_frame(spark)


def export_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the trade graph losslessly and rebuild it from the exported files alone.

    Rows with a list element that the format cannot represent are quarantined. Returns the nodes of the
    rebuilt graph with their out-degrees.
    """
    output = resolve_output_folder(spark, "round_trip", output)
    nodes, edges = (
        reject_unsafe_lists(read_table(spark, data_dir, name), name)
        for name in ("trade_nodes", "trade_edges")
    )
    validated = ValidationResult(
        PropertyGraph.from_scans(nodes.accepted, edges.accepted),
        nodes.rejected.union(edges.rejected),
    )
    validated.process(lambda graph: export_graph(graph, output), output)

    rebuilt = read_export(spark, output)
    by_start_node = rebuilt.relationships().groupBy(col("start_id").alias("node_id"))
    out_degrees = by_start_node.agg(count("*").alias("n_outgoing"))
    typed = conform_to_schema(rebuilt.nodes(), SCHEMAS["trade_nodes"]).withColumn(
        "node_labels", normalize_labels(col("node_labels"))
    )
    return skew_join(typed, out_degrees, "node_id", "left").fillna(0, "n_outgoing")


def export_acted_in_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ACTED_IN with each role list flattened to one field, and return the written records."""
    output = resolve_output_folder(spark, "cast_export", output)
    export_graph(CAST.build(Catalogue.from_parquet(spark, data_dir)).accepted, output)
    exported = read_export(spark, output, split_lists=False).relationships()
    return exported.select("start_id", "end_id", "roles", "rel_type")


def graph_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = 0
) -> DataFrame:
    """Export all credits of a sample of movies for a trial import, and count the exported relationships.

    Movies are sampled by a hash of their id, so selection is deterministic and independent of other movies.
    """
    output = resolve_output_folder(spark, "graph_sample", output)
    all_credits = _credits_with_roles(Catalogue.from_parquet(spark, data_dir))
    sampled_credits = all_credits.filter(unit_hash("movie_id", seed=seed) < fraction)
    export_graph(CREDITS.declare(sampled_credits), output)
    return (
        read_export(spark, output)
        .relationships()
        .groupBy(
            "rel_type",
            col("start_id").alias("person_id"),
            col("end_id").alias("movie_id"),
        )
        .agg(count("*").alias("n_relationships"))
    )


def build_genre_subgraph(catalogue: Catalogue, genre: str) -> PropertyGraph:
    """Build the subgraph of a genre's movies, credits and persons, without duplicate nodes or dangling credits."""
    titles = with_valid_ids(
        catalogue["title_basics"].filter(col("genres").contains(genre)), MOVIE_KEY
    )
    genre_titles = titles.filter(array_contains(parse_list(col("genres")), genre))
    movies = _build_distinct_nodes(genre_titles, MOVIES)

    movie_ids = movies.rows.select(col("node_id").alias("movie_id"))
    genre_credits = materialize(
        skew_join(_credits_with_roles(catalogue), movie_ids, "movie_id", "semi")
    )
    all_persons = with_valid_ids(catalogue["name_basics"], PERSON_KEY)
    credited_persons = skew_join(
        all_persons, genre_credits.select("person_id").distinct(), "person_id", "semi"
    )
    persons = _build_distinct_nodes(credited_persons, PERSONS)

    person_ids = persons.rows.select(col("node_id").alias("person_id"))
    valid_credits = skew_join(genre_credits, person_ids, "person_id", "semi")
    return PropertyGraph(
        [movies, persons], CREDITS.declare(valid_credits).relationship_tables
    )


def genre_subgraph_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    genre: str = "Documentary"
) -> DataFrame:
    """Export one genre's subgraph, check for dangling relationships, and return each node's degree."""
    output = resolve_output_folder(spark, "genre_subgraph", output)
    export_graph(
        build_genre_subgraph(Catalogue.from_parquet(spark, data_dir), genre), output
    )
    exported = read_export(spark, output)
    nodes = exported.nodes()
    relationships = exported.relationships()
    require_endpoints(relationships, nodes.select("node_id"))
    endpoints = explode_variants(
        relationships,
        {"label": lit("Person"), "id": "start_id", "weight": lit(1)},
        {"label": lit("Movie"), "id": "end_id", "weight": lit(1)},
    )
    zero_weight_nodes = nodes.select(col("node_labels")[0], "node_id", lit(0))
    return (
        endpoints.union(zero_weight_nodes)
        .groupBy("label", "id")
        .agg(F.sum("weight").alias("degree"))
    )


def _credits_with_roles(catalogue: Catalogue) -> DataFrame:
    return parse_credits(catalogue["title_principals"]).select(
        "rel_type", "person_id", "movie_id", ROLES_FIELD.value()
    )


def _build_distinct_nodes(df: DataFrame, spec: NodeSpec) -> NodeTable:
    """Build one node per id from raw rows. Malformed values become null properties and the node is kept."""
    key = spec.key.name
    properties = [field.name for field in spec.properties]
    deduplicated = greatest_per_key(
        df.select(key, *(field.value() for field in spec.properties)), [key], []
    )
    return NodeTable.declare(
        materialize(deduplicated),
        id_column=key,
        labels=[spec.label],
        properties=properties,
    )
