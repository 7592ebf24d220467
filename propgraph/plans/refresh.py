"""Incrementally refresh the stored movie graph from title, credit and rating deliveries.

    <folder>/_versions/<n>.json        commit marker listing the tables of version n; written last
    <folder>/version-<n>/...           the tables written by version n, and its quarantine
    <folder>/credits, <folder>/ratings the latest change per credit slot and per movie

A version rewrites only the tables that its delivery can affect and references the rest from the previous
version. Published tables are immutable, so readers see a consistent snapshot even if a refresh fails.
"""

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    when,
)
from pyspark.sql.types import StructType

from propgraph import files
from propgraph.headers import NODE, RELATIONSHIP
from propgraph.model import PropertyGraph
from propgraph.operators.frames import union_all
from propgraph.operators.integrity import label_priority
from propgraph.operators.joins import skew_join
from propgraph.operators.parsing import with_valid_ids
from propgraph.plans.catalogue import (
    CREDITS,
    GENRES,
    IN_GENRE,
    MOVIE_KEY,
    MOVIES,
    RATING_PROPERTIES,
)
from propgraph.plans.change_feeds import (
    credit_table,
    parse_rating_changes,
    rating_table,
    get_initial_ratings,
)
from propgraph.plans.deliveries import TITLE_COLUMNS, tsv_scan
from propgraph.plans.movie_graph import LABEL_PRECEDENCE, MOVIE_GRAPH
from propgraph.session import run_concurrently
from propgraph.sinks.store import (
    build_stored_graph,
    verify_store,
    write_nodes,
    write_relationships,
)
from propgraph.sinks.tables import write_table
from propgraph.sources.tables import Catalogue, read_table
from propgraph.specs import build_graph
from propgraph.workspace import materialize, resolve_output_folder, write_scratch_table

DELIVERY_KINDS = TITLES, CREDIT_CHANGES, RATING_CHANGES = "titles", "credits", "ratings"

_RATING_COLUMNS = [field.name for field in RATING_PROPERTIES]


class MovieGraphStore:
    """Versioned storage for the movie graph under a folder. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._slots = credit_table(spark, folder)
        self._ratings = rating_table(spark, folder)

    def versions(self) -> list[int]:
        """List the published versions, oldest first."""
        names = files.list_directory(self.spark, files.join(self.folder, "_versions"))
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def graph(self, version: int | None = None) -> PropertyGraph:
        """Load the graph at the given version, by default the latest."""
        tables = self._tables(version)
        return build_stored_graph(
            self._read(tables["nodes"]), self._read(tables["relationships"])
        )

    def create(self, catalogue: Catalogue) -> None:
        """Store the catalogue's graph as version 0. Does nothing if a version already exists."""
        if self.versions():
            return
        build_result = build_graph(catalogue, MOVIE_GRAPH)
        ratings, _, _ = run_concurrently(
            self.spark,
            lambda: write_table(
                catalogue["title_ratings"], self._folder_of(0), "title_ratings"
            ),
            lambda: self._slots.create(
                catalogue["title_principals"].withColumn("is_delete", lit(False))
            ),
            lambda: self._ratings.create(
                get_initial_ratings(catalogue["title_ratings"]).accepted
            ),
        )
        tables = {"title_ratings": self._entry(0, "title_ratings", ratings)}
        self._publish(
            tables,
            build_result.rejected,
            build_result.accepted.nodes(),
            build_result.accepted.relationships(),
        )

    def apply(self, kind: str, delivery: DataFrame) -> None:
        """Apply a delivery and publish a new version. Delivery order and replays do not affect the result.

        ``titles`` is a full snapshot of raw rows that replaces all titles. ``credits`` and ``ratings`` are change
        feed rows. Previously skipped nodes and relationships are re-evaluated and stored once they are valid.
        """
        if kind not in DELIVERY_KINDS:
            raise ValueError(f"A delivery is one of {DELIVERY_KINDS}")
        handlers = dict(
            zip(
                DELIVERY_KINDS,
                (self._replace_titles, self._merge_credits, self._merge_ratings),
            )
        )
        handlers[kind](self._tables(), delivery)

    def _replace_titles(self, tables: dict, titles: DataFrame) -> None:
        # Until the first ratings delivery, ratings come from the catalogue and are joined on the raw string key.
        raw_tables = {
            "title_basics": titles,
            **{
                name: self._read(tables[name])
                for name in tables.keys() & {"title_ratings"}
            },
        }
        movie_spec = (
            MOVIES if "title_ratings" in raw_tables else replace(MOVIES, lookups=())
        )
        build_result = build_graph(raw_tables, [movie_spec, GENRES, IN_GENRE])
        nodes = (
            build_result.accepted.nodes()
            if "title_ratings" in raw_tables
            else self._rated(build_result.accepted.nodes())
        )
        persons = self._all_nodes(tables).filter(
            array_contains("node_labels", "Person")
        )
        credits = self._all_relationships(tables).filter(
            col("rel_type") != IN_GENRE.rel_type
        )
        relationships = union_all([build_result.accepted.relationships(), credits])
        self._publish(
            tables, build_result.rejected, union_all([persons, nodes]), relationships
        )

    def _merge_credits(self, tables: dict, changes: DataFrame) -> None:
        self._slots.merge(changes, self._slots.next_batch())
        affected_movie_ids = materialize(
            with_valid_ids(changes, MOVIE_KEY).select("movie_id").distinct()
        )
        active_credits = with_valid_ids(
            self._slots.read().filter(~col("is_delete")), MOVIE_KEY
        )
        affected_credits = materialize(
            skew_join(active_credits, affected_movie_ids, "movie_id", "semi").drop(
                "movie_id"
            )
        )
        rebuilt = CREDITS.build({CREDITS.table: affected_credits}).accepted
        existing = self._all_relationships(tables)
        credit_movie_id = when(col("rel_type") != IN_GENRE.rel_type, col("end_id"))
        existing = existing.withColumn("movie_id", credit_movie_id)
        unaffected = skew_join(existing, affected_movie_ids, "movie_id", "anti").drop(
            "movie_id"
        )
        rejected = CREDITS.build(
            {CREDITS.table: changes.filter(~col("is_delete"))}
        ).rejected
        self._publish(
            tables, rejected, None, union_all([rebuilt.relationships(), unaffected])
        )

    def _merge_ratings(self, tables: dict, changes: DataFrame) -> None:
        parsed = parse_rating_changes(changes)
        self._ratings.merge(parsed.accepted, self._ratings.next_batch())
        tables.pop("title_ratings", None)
        self._publish(
            tables, parsed.rejected, self._rated(self._all_nodes(tables)), None
        )

    def _rated(self, nodes: DataFrame) -> DataFrame:
        """Return all nodes, with the current ratings joined onto the Movie nodes."""
        current_ratings = (
            self._ratings.read()
            .filter(~col("is_delete"))
            .select("movie_id", "average_rating", "num_votes")
        )
        joined = skew_join(
            nodes.drop(*_RATING_COLUMNS),
            current_ratings.toDF("node_id", *_RATING_COLUMNS),
            "node_id",
            "left",
        )
        is_movie = array_contains("node_labels", MOVIES.label)
        return joined.withColumns(
            {name: when(is_movie, col(name)) for name in _RATING_COLUMNS}
        )

    def _publish(
        self,
        tables: dict,
        rejected: DataFrame,
        nodes: DataFrame | None,
        relationships: DataFrame | None,
    ) -> None:
        """Write, verify and commit the next version. Pass None to reuse the previous nodes or relationships."""
        version = len(self.versions())
        folder = self._folder_of(version)
        written = {}
        input_counts = {}
        # Sort the columns so that deduplication keeps the same row per id regardless of delivery order.
        candidates = (
            self._read(tables["nodes"]).select("node_id") if nodes is None else nodes
        )
        staged = write_scratch_table(
            candidates.select(*sorted(candidates.columns)), n=count("*")
        )

        def refresh_nodes() -> None:
            if nodes is not None:
                accepted, skipped = write_nodes(
                    staged.rows, folder, label_priority(LABEL_PRECEDENCE)
                )
                written.update(nodes=accepted, skipped_nodes=skipped)
                input_counts[NODE] = staged.figures["n"]

        def refresh_relationships() -> None:
            if relationships is not None:
                observation = Observation()
                written["relationships"] = write_relationships(
                    relationships.drop("edge_id"), staged, folder, observation
                )
                input_counts[RELATIONSHIP] = observation.get["n"]

        run_concurrently(
            self.spark,
            refresh_nodes,
            refresh_relationships,
            lambda: write_table(rejected, folder, "quarantine"),
        )
        staged.discard()
        tables = tables | {
            name: self._entry(version, name, df) for name, df in written.items()
        }
        verify_store(
            *(
                self._read(tables[name])
                for name in ("nodes", "relationships", "skipped_nodes")
            ),
            input_counts,
            [],
        )
        files.publish_text(
            self.spark, self._marker(version), json.dumps(tables, indent=2)
        )

    def _all_nodes(self, tables: dict) -> DataFrame:
        accepted = self._read(tables["nodes"])
        skipped = self._read(tables["skipped_nodes"])
        return accepted.drop("n_rows").unionByName(skipped.drop("reason"))

    def _all_relationships(self, tables: dict) -> DataFrame:
        return self._read(tables["relationships"]).drop("outcome", "reason")

    def _folder_of(self, version: int) -> str:
        return files.join(self.folder, f"version-{version:06d}")

    def _marker(self, version: int) -> str:
        return files.join(self.folder, "_versions", f"{version:06d}.json")

    def _tables(self, version: int | None = None) -> dict:
        if not (published := self.versions()):
            raise FileNotFoundError(f"{self.folder} holds no movie graph")
        return json.loads(
            files.read_text(
                self.spark, self._marker(published[-1] if version is None else version)
            )
        )

    @staticmethod
    def _entry(version: int, name: str, df: DataFrame) -> dict:
        return {"version": version, "name": name, "schema": df.schema.jsonValue()}

    def _read(self, entry: dict) -> DataFrame:
        path = files.join(self._folder_of(entry["version"]), entry["name"])
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            path
        )


def movie_graph_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the movie graph, apply the three deliveries, and report the changes per node."""
    store = MovieGraphStore(
        spark, resolve_output_folder(spark, "refreshed_graph", output)
    )
    store.create(Catalogue.from_parquet(spark, data_dir))
    store.apply(TITLES, materialize(tsv_scan(spark, data_dir).select(*TITLE_COLUMNS)))
    store.apply(CREDIT_CHANGES, read_table(spark, data_dir, "credit_changes"))
    store.apply(RATING_CHANGES, read_table(spark, data_dir, "rating_changes"))

    initial, latest = store.graph(0), store.graph()
    label = col("node_labels")[0]
    before = initial.nodes().select("node_id", label.alias("old_label"))
    after = latest.nodes().select(
        "node_id", label.alias("label"), "title", *_RATING_COLUMNS
    )
    endpoint_changes = _count_endpoint_changes(
        initial.relationships(),
        latest.relationships(),
        ["rel_type", "start_id", "end_id", "roles"],
    )
    diff = (
        before.join(after, "node_id", "full")
        .join(endpoint_changes, "node_id", "left")
        .fillna(0, endpoint_changes.columns[1:])
    )
    return diff.withColumnsRenamed(
        {"node_id": "id", "averageRating": "average_rating", "numVotes": "num_votes"}
    )


def _count_endpoint_changes(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Count the endpoints of added, removed and unchanged relationships per ``node_id``, using a multiset diff."""
    tagged = old.select(*key_columns, lit(False).alias("is_new")).union(
        new.select(*key_columns, lit(True))
    )
    n_old = count_if(~col("is_new"))
    n_new = count_if("is_new")
    n_unchanged = least(n_old, n_new)
    count_exprs = {
        "n_added": n_new - n_unchanged,
        "n_removed": n_old - n_unchanged,
        "n_kept": n_unchanged,
    }
    change_counts = tagged.groupBy(*key_columns).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    endpoints = change_counts.withColumn(
        "node_id", explode(array("start_id", "end_id"))
    )
    return endpoints.groupBy("node_id").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
