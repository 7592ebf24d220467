"""Data quality reports on the raw catalogue, for review before it is mapped to a graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, inline, lit

from propgraph.operators.frames import explode_variants, union_all
from propgraph.operators.joins import flag_key_exists
from propgraph.operators.parsing import validate_cells, source_file, row_as_json
from propgraph.operators.profiling import infer_types, profile_columns
from propgraph.plans.catalogue import (
    MOVIE_KEY,
    PERSON_KEY,
    PERSON_PROPERTIES,
    RATING_PROPERTIES,
    TITLE_PROPERTIES,
    get_credits,
    get_movie_ids,
    get_person_ids,
)
from propgraph.sinks.tables import write_table
from propgraph.sources.tables import CATALOGUE_COLUMNS, Catalogue, read_table
from propgraph.workspace import resolve_output_folder

_FIELDS_BY_TABLE = {
    "title_basics": (MOVIE_KEY, *TITLE_PROPERTIES),
    "title_ratings": (MOVIE_KEY, *RATING_PROPERTIES),
    "name_basics": (PERSON_KEY, *PERSON_PROPERTIES),
    "title_principals": (MOVIE_KEY, PERSON_KEY),
}


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each catalogue column, showing where the null marker masks a numeric type."""
    return infer_types(
        {name: read_table(spark, data_dir, name) for name in CATALOGUE_COLUMNS}
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each catalogue column: missing count, distinct count, maximum length and most frequent value."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in CATALOGUE_COLUMNS}
    )


def malformed_cell_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report missing or malformed keys and malformed numbers, with a row count for each.

    The full invalid rows are written to ``<output>/quarantine``, partitioned by table.
    """
    catalogue = Catalogue.from_parquet(spark, data_dir)
    invalid_rows = union_all(
        validate_cells(catalogue[name], fields)
        .filter(~col("is_valid"))
        .select(
            lit(name).alias("table_name"),
            source_file(catalogue[name]),
            col(fields[0].source).alias("row_key"),
            "problems",
            row_as_json(catalogue[name]),
        )
        for name, fields in _FIELDS_BY_TABLE.items()
    )
    output = resolve_output_folder(spark, "malformed_cells", output)
    return (
        write_table(invalid_rows, output, "quarantine", ["table_name"])
        .select("table_name", "row_key", inline("problems"))
        .fillna("", "cell")
        .groupBy("table_name", "column_name", "row_key", "cell", "reason")
        .agg(count("*").alias("n_rows"))
    )


def missing_endpoint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credited persons and movies that are missing from the catalogue, with counts of affected credits."""
    catalogue = Catalogue.from_parquet(spark, data_dir)
    flagged = flag_key_exists(
        get_credits(catalogue), "person_id", get_person_ids(catalogue), "has_person"
    )
    flagged = flag_key_exists(
        flagged, "movie_id", get_movie_ids(catalogue), "has_movie"
    )
    endpoints = explode_variants(
        flagged.filter(~col("has_person") | ~col("has_movie")),
        {
            "label": lit("Person"),
            "id": "person_id",
            "exists": "has_person",
            "other_exists": "has_movie",
        },
        {
            "label": lit("Movie"),
            "id": "movie_id",
            "exists": "has_movie",
            "other_exists": "has_person",
        },
    )
    return (
        endpoints.filter(~col("exists"))
        .groupBy("label", "id")
        .agg(
            count("*").alias("n_credits"),
            count_if(~col("other_exists")).alias("n_both_missing"),
        )
    )
