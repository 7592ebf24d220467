"""Store a graph as Parquet using bulk-import integrity rules, and reconcile the row counts.

<folder>/nodes                            one row per id
<folder>/skipped_nodes                    dropped duplicate nodes, with the skip reason
<folder>/relationships/outcome=stored     further partitioned by type
<folder>/relationships/outcome=skipped    with the skip reason
<folder>/tally                            read, stored and skipped counts per label text and type
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from propgraph import files
from propgraph.errors import IntegrityError
from propgraph.functions.lists import ARRAY_DELIMITER, label_text
from propgraph.headers import NODE, RELATIONSHIP
from propgraph.model import PropertyGraph
from propgraph.operators import integrity
from propgraph.operators.frames import (
    find_any_row,
    explode_variants,
    create_local_df,
    union_all,
)
from propgraph.operators.joins import skew_join
from propgraph.session import run_concurrently
from propgraph.sinks.tables import write_table
from propgraph.workspace import Saved, write_scratch_table

_COUNTS_SCHEMA = "kind string, name string, n_stored bigint, n_skipped bigint"

# Each bigint bitmap word covers 2^6 consecutive ids, one per bit.
_WORD_SHIFT = 6


@dataclass(frozen=True)
class StoreResult:
    """The stored graph, the skipped rows, and the row counts per label text and relationship type."""

    graph: PropertyGraph
    skipped_nodes: DataFrame
    skipped_relationships: DataFrame
    tally: DataFrame


def store_graph(
    graph: PropertyGraph, folder: str, preference: Column | None = None
) -> StoreResult:
    """Store one node per id and the relationships between stored nodes, overwriting any existing store.

    Nodes are deduplicated by id, keeping the row with the highest ``preference``. Relationship ids are regenerated
    unless every table provides its own. Each written table is read back to verify that node and relationship
    ids are unique, there are no dangling relationships, and every row is either stored or skipped.
    """
    nodes = write_scratch_table(graph.nodes(), n=count("*"))
    observation = Observation()
    relationships = graph.relationships()
    if not all(table.has_own_ids for table in graph.relationship_tables):
        relationships = relationships.drop("edge_id")
    (nodes_df, skipped_nodes), rels_df = run_concurrently(
        graph.spark,
        lambda: write_nodes(nodes.rows, folder, preference),
        lambda: write_relationships(relationships, nodes, folder, observation),
    )
    nodes.discard()
    n_read = {NODE: nodes.figures["n"], RELATIONSHIP: observation.get["n"]}
    tally = write_table(
        verify_store(nodes_df, rels_df, skipped_nodes, n_read, _declared_names(graph)),
        folder,
        "tally",
    )
    skipped_relationships = rels_df.filter(col("outcome") == "skipped").drop("outcome")
    return StoreResult(
        build_stored_graph(nodes_df, rels_df),
        skipped_nodes,
        skipped_relationships,
        tally,
    )


def load_graph(spark: SparkSession, folder: str) -> PropertyGraph:
    """Load a graph written by ``store_graph``. Filtering by relationship type uses partition pruning."""
    nodes = spark.read.parquet(files.join(folder, "nodes"))
    relationships_path = files.join(folder, "relationships")
    if "outcome=stored" not in files.list_directory(spark, relationships_path):
        return PropertyGraph.from_scans(nodes.drop("n_rows"))
    # Partition type inference would otherwise read numeric-looking relationship types as numbers.
    schema = (
        spark.read.parquet(relationships_path)
        .withColumn("rel_type", col("rel_type").cast("string"))
        .schema
    )
    return build_stored_graph(
        nodes, spark.read.schema(schema).parquet(relationships_path)
    )


def write_nodes(
    nodes: DataFrame, folder: str, preference: Column | None
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and write materialized nodes, returning the stored and skipped rows as written.

    Only rows with duplicate ids are shuffled.
    """
    duplicate_ids = write_scratch_table(
        nodes.groupBy("node_id").count().filter(col("count") > 1).select("node_id")
    )
    duplicates = write_scratch_table(
        skew_join(nodes, duplicate_ids.rows, "node_id", "semi")
    )
    deduped = integrity.deduplicate_nodes(duplicates.rows, preference)
    unique_nodes = skew_join(nodes, duplicate_ids.rows, "node_id", "anti").withColumn(
        "n_rows", lit(1)
    )
    dropped = integrity.find_dropped_duplicates(duplicates.rows, deduped).withColumn(
        "reason", lit("duplicate_node")
    )
    stored_nodes, skipped_nodes = run_concurrently(
        nodes.sparkSession,
        lambda: write_table(unique_nodes.unionByName(deduped), folder, "nodes"),
        lambda: write_table(dropped, folder, "skipped_nodes"),
    )
    duplicate_ids.discard()
    duplicates.discard()
    return stored_nodes, skipped_nodes


def write_relationships(
    relationships: DataFrame, nodes: Saved, folder: str, metrics: Observation
) -> DataFrame:
    """Write stored and skipped relationships in a single write, and return all of them as written.

    The row count is recorded as ``n`` in ``metrics``. ``nodes`` must carry its own row count as metric ``n``.
    An ``edge_id`` column is generated if absent.
    """
    missing = col("missing")
    df = integrity.flag_missing_endpoints(
        relationships, nodes.rows.select("node_id"), nodes.figures["n"]
    )
    if "edge_id" not in df.columns:
        df = df.withColumn("edge_id", monotonically_increasing_id())
    outcome = when(missing.isNull(), "stored").otherwise("skipped")
    df = df.withColumns(
        {"reason": concat(lit("missing_"), missing), "outcome": outcome}
    ).drop("missing")
    return write_table(
        df.observe(metrics, count("*").alias("n")),
        folder,
        "relationships",
        ["outcome", "rel_type"],
    )


def build_stored_graph(nodes: DataFrame, relationships: DataFrame) -> PropertyGraph:
    """Build a graph from the tables written by ``write_nodes`` and ``write_relationships``."""
    stored_df = relationships.filter(col("outcome") == "stored").drop(
        "outcome", "reason"
    )
    # An empty-string partition value is read back as null.
    return PropertyGraph.from_scans(
        nodes.drop("n_rows"), stored_df.fillna("", "rel_type")
    )


def verify_store(
    nodes: DataFrame,
    relationships: DataFrame,
    skipped_nodes: DataFrame,
    n_read: dict[str, int],
    declared_names: list[tuple[str, str]],
) -> DataFrame:
    """Validate the written tables, reconcile them with the input row counts, and return the counts per group.

    Groups in ``declared_names`` are included even if they have no rows.
    """
    spark = nodes.sparkSession
    is_stored = col("outcome") == "stored"

    def count_outcomes(
        df: DataFrame, kind: str, key: str, name: Column, stored: Column
    ) -> DataFrame:
        counts_df = df.groupBy(key).agg(
            count_if(stored).alias("n_stored"), count_if(~stored).alias("n_skipped")
        )
        return counts_df.select(
            lit(kind).alias("kind"),
            name.cast("string").alias("name"),
            "n_stored",
            "n_skipped",
        )

    labels = label_text(col("node_labels"))
    n_total = col("n_stored") + col("n_skipped")
    count_dfs = [
        create_local_df(
            spark, [(*name, 0, 0) for name in declared_names], _COUNTS_SCHEMA
        ),
        count_outcomes(nodes, NODE, "node_labels", labels, lit(True)),
        count_outcomes(skipped_nodes, NODE, "node_labels", labels, lit(False)),
        count_outcomes(
            relationships,
            RELATIONSHIP,
            "rel_type",
            coalesce("rel_type", lit("")),
            is_stored,
        ),
    ]
    sum_exprs = (F.sum(name).alias(name) for name in ("n_stored", "n_skipped"))
    totals = union_all(count_dfs).groupBy("kind", "name").agg(*sum_exprs)
    tally, violation = run_concurrently(
        spark,
        lambda: write_scratch_table(
            totals,
            **{kind: F.sum(when(col("kind") == kind, n_total)) for kind in n_read},
        ),
        lambda: _find_integrity_violation(_id_occurrences(nodes, relationships)),
    )
    if violation:
        raise IntegrityError(violation)
    for kind, n_rows in n_read.items():
        if (tally.figures[kind] or 0) != n_rows:
            raise IntegrityError(
                f"Of {n_rows} {kind} rows, {tally.figures[kind]} are stored or skipped"
            )
    return tally.rows.select(
        "kind", "name", n_total.alias("n_read"), "n_stored", "n_skipped"
    )


def _id_occurrences(nodes: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return one row per use of an ``id``, either as a primary key or as a stored relationship's endpoint."""

    def id_cols(key: Column, is_node: bool, is_primary_key: bool) -> dict[str, Column]:
        return {
            "id": key.cast("bigint"),
            "is_node": lit(is_node),
            "is_held": lit(is_primary_key),
        }

    refs = (
        id_cols(when(col("outcome") == "stored", col(name)), True, False)
        for name in ("start_id", "end_id")
    )
    node_ids = explode_variants(nodes, id_cols(col("node_id"), True, True))
    return node_ids.union(
        explode_variants(relationships, id_cols(col("edge_id"), False, True), *refs)
    ).dropna()


def _build_id_bitmaps(occurrences: DataFrame) -> DataFrame:
    """Return one row per bitmap word, flagged ``is_faulty`` unless each of its ids is a primary key exactly once.

    A word's bits represent consecutive ids. The check is exact for any ids, and for dense ids it leaves
    far fewer groups to keep in memory and shuffle than grouping by id.
    """
    key = col("id")
    is_primary_key = col("is_held")
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        key.bitwiseAND(2**_WORD_SHIFT - 1).cast("int"),
    )
    primary_key_bits = bit_or(when(is_primary_key, bit).otherwise(0))
    is_faulty = (bit_count(primary_key_bits) != count_if(is_primary_key)) | (
        primary_key_bits != bit_or(bit)
    )
    return occurrences.groupBy("is_node", shiftright(key, _WORD_SHIFT)).agg(
        is_faulty.alias("is_faulty")
    )


def _find_integrity_violation(occurrences: DataFrame) -> str | None:
    """Describe a duplicate or missing id, if any. Per-id counts are computed only if the bitmap check fails."""
    if find_any_row(_build_id_bitmaps(occurrences).filter("is_faulty")) is None:
        return None
    key = col("id")
    violations = (
        occurrences.groupBy("is_node", key)
        .agg(count_if("is_held").alias("n"))
        .filter(col("n") != 1)
    )
    kind = when(col("is_node"), "node").otherwise("relationship")
    return violations.agg(
        F.min(format_string("The %s id %d has %d stored rows", kind, key, "n"))
    ).first()[0]


def _declared_names(graph: PropertyGraph) -> list[tuple[str, str]]:
    labels = [
        (NODE, ARRAY_DELIMITER.join(table.labels))
        for table in graph.node_tables
        if table.labels is not None
    ]
    return labels + [
        (RELATIONSHIP, rel.rel_type)
        for rel in graph.relationship_tables
        if rel.rel_type is not None
    ]
