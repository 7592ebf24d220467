"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from propgraph import files
from propgraph.operators.frames import union_all
from propgraph.session import run_concurrently
from propgraph.sources.delimited import load_tsv

# Source file name for each film catalogue table.
CATALOGUE_FILES = {
    "title_basics": "title.basics.tsv",
    "title_ratings": "title.ratings.tsv",
    "name_basics": "name.basics.tsv",
    "title_principals": "title.principals.tsv",
}

# Maps each catalogue table's columns to their names in the source header. All columns are strings.
CATALOGUE_COLUMNS = {
    "title_basics": {
        "tconst": "tconst",
        "title_type": "titleType",
        "primary_title": "primaryTitle",
        "original_title": "originalTitle",
        "is_adult": "isAdult",
        "start_year": "startYear",
        "end_year": "endYear",
        "runtime_minutes": "runtimeMinutes",
        "genres": "genres",
    },
    "title_ratings": {
        "tconst": "tconst",
        "average_rating": "averageRating",
        "num_votes": "numVotes",
    },
    "name_basics": {
        "nconst": "nconst",
        "primary_name": "primaryName",
        "birth_year": "birthYear",
        "death_year": "deathYear",
        "primary_profession": "primaryProfession",
        "known_for_titles": "knownForTitles",
    },
    "title_principals": {
        "tconst": "tconst",
        "ordering": "ordering",
        "nconst": "nconst",
        "category": "category",
        "job": "job",
        "characters": "characters",
    },
}

SCHEMAS = {
    **{
        table: ", ".join(f"{name} string" for name in columns)
        for table, columns in CATALOGUE_COLUMNS.items()
    },
    "title_lines": "line_no bigint, file_name string, line_text string",
    "credit_changes": (
        "change_id bigint, tconst string, ordering string, nconst string, category string, "
        "characters string, is_delete boolean, changed_at timestamp, arrived_at timestamp"
    ),
    "rating_changes": (
        "change_id bigint, tconst string, average_rating string, num_votes string, "
        "is_delete boolean, changed_at timestamp, arrived_at timestamp"
    ),
    "trade_nodes": (
        "node_id bigint, node_labels array<string>, name string, founded int, score double, "
        "active boolean, aliases array<string>, award_years array<int>, notes string"
    ),
    "trade_edges": (
        "edge_id bigint, start_id bigint, end_id bigint, rel_type string, since_year int, fee int, "
        "stake double, territories array<string>"
    ),
    "bulk_headers": "folder string, header_line string",
    "bulk_records": "record_no bigint, folder string, file_name string, record_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


class Catalogue(Mapping[str, DataFrame]):
    """The four raw film catalogue tables, keyed by name and opened lazily on first access.

    For a catalogue loaded from TSV files, ``rejected`` holds the malformed lines excluded from the tables.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], rejected: DataFrame | None = None
    ):
        self._open_table = cache(open_table)
        self.rejected = rejected

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(CATALOGUE_FILES)

    def __len__(self) -> int:
        return len(CATALOGUE_FILES)

    @classmethod
    def from_tsv(cls, spark: SparkSession, data_dir: str) -> Catalogue:
        """Load the catalogue from its source TSV files, scanning each once. Each path may also be a folder."""
        paths = {
            name: files.join(data_dir, file_name)
            for name, file_name in CATALOGUE_FILES.items()
        }
        loaders = (
            partial(load_tsv, spark, path, CATALOGUE_COLUMNS[name], name)
            for name, path in paths.items()
        )
        results = dict(zip(paths, run_concurrently(spark, *loaders)))
        return cls(
            lambda name: results[name].accepted,
            union_all(result.rejected for result in results.values()),
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Catalogue:
        """Load the catalogue from Parquet tables containing the unmodified source values."""
        return cls(lambda name: read_table(spark, data_dir, name))
