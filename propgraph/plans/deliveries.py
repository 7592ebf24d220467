"""Load and diff incremental deliveries of the title file, which arrive as raw text lines."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    to_json,
    xxhash64,
)

from propgraph import files
from propgraph.errors import MalformedRowError
from propgraph.functions.cells import parse_text
from propgraph.model import NodeTable, PropertyGraph
from propgraph.operators.changes import diff_tables
from propgraph.operators.frames import union_all
from propgraph.operators.joins import skew_join
from propgraph.operators.parsing import validate_cells, source_file
from propgraph.plans.catalogue import (
    GENRES,
    IN_GENRE,
    MOVIE_KEY,
    MOVIES,
    TITLE_PROPERTIES,
)
from propgraph.session import run_concurrently
from propgraph.sinks.export import export_graph
from propgraph.sinks.tables import write_table
from propgraph.sources.delimited import is_data_line, split_lines
from propgraph.sources.tables import CATALOGUE_COLUMNS, read_table
from propgraph.specs import build_graph
from propgraph.workspace import materialize, resolve_output_folder

TITLE_COLUMNS = tuple(CATALOGUE_COLUMNS["title_basics"])


def tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data lines of a title delivery into named columns, with each line's field count."""
    return split_lines(read_table(spark, data_dir, "title_lines"), TITLE_COLUMNS).drop(
        "file_name", "line_text"
    )


def tsv_strict_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load a title delivery into ``<output>/titles``, skipping any file that contains a malformed line.

    Returns one row per file, including the first malformed line of each rejected file. In strict mode,
    a malformed line raises ``MalformedRowError`` instead and nothing is loaded.
    """
    lines = read_table(spark, data_dir, "title_lines")
    validated = validate_cells(
        split_lines(lines, TITLE_COLUMNS), [MOVIE_KEY, *TITLE_PROPERTIES]
    )
    error_details = struct(
        col("line_no").alias("bad_line_no"),
        col("problems")[0]["column_name"].alias("bad_column"),
        col("line_text").alias("bad_line"),
    )
    failures = (
        validated.filter(~col("is_valid"))
        .groupBy("file_name")
        .agg(F.min(error_details).alias("first"))
    )
    failures = materialize(failures.select("file_name", "first.*"))
    if strict:
        for failure in failures.orderBy("bad_line_no").take(1):
            raise MalformedRowError(f"Malformed line: {failure.asDict()}")

    valid_rows = skew_join(validated, failures.select("file_name"), "file_name", "anti")
    typed = valid_rows.select(
        "file_name", "line_no", "typed.*", "title_type", "original_title", "genres"
    )
    loaded = write_table(
        typed, resolve_output_folder(spark, "title_load", output), "titles"
    )

    line_flags = [
        lines.select("file_name", is_data_line(TITLE_COLUMNS).alias("is_data")),
        loaded.select("file_name", lit(True).alias("is_loaded")),
    ]
    counts = (
        count_if("is_data").alias("n_lines"),
        count_if("is_loaded").alias("n_loaded"),
    )
    return (
        union_all(line_flags)
        .groupBy("file_name")
        .agg(*counts)
        .join(failures, "file_name", "left")
    )


def title_delivery_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the titles added, removed or changed by a new delivery to ``<output>/differences``."""
    differences = diff_tables(*_read_old_and_new_titles(spark, data_dir), "tconst")
    return write_table(
        differences, resolve_output_folder(spark, "title_diff", output), "differences"
    )


def title_delta_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the Movie nodes, IN_GENRE relationships and Genre nodes affected by a title delivery.

    Deleting ``<output>/removals`` from the loaded graph and inserting ``<output>/additions`` is equivalent to a
    full import. A movie has changed if the rows with its id differ in any way; rows are matched by parsed id,
    regardless of key formatting. Removals and additions are quarantined separately. Returns the record count
    per folder.
    """
    output = resolve_output_folder(spark, "title_delta", output)
    # Fall back to the raw key for rows without a valid id, so that they still get quarantined.
    entity_key = coalesce(
        MOVIE_KEY.value().cast("string"), concat_ws(":", lit("key"), "tconst")
    ).alias("entity")
    old_titles, new_titles = _read_old_and_new_titles(spark, data_dir)

    def get_net_changes(extract: Callable[[DataFrame], DataFrame]) -> DataFrame:
        signed = (
            extract(old_titles)
            .withColumn("net", lit(-1))
            .union(extract(new_titles).withColumn("net", lit(1)))
        )
        return (
            signed.groupBy(*signed.columns[:-1])
            .agg(F.sum("net").alias("net"))
            .filter(col("net") != 0)
        )

    row_hash = xxhash64(to_json(struct(*TITLE_COLUMNS))).alias("fingerprint")
    changed_keys, genre_changes = run_concurrently(
        spark,
        lambda: materialize(
            get_net_changes(lambda titles: titles.select(entity_key, row_hash))
            .select("entity")
            .distinct()
        ),
        lambda: materialize(
            get_net_changes(
                lambda titles: GENRES.build({GENRES.table: titles}).accepted.nodes()
            )
        ),
    )

    def filter_changed_rows(df: DataFrame) -> DataFrame:
        keyed = df.select("*", source_file(df), entity_key)
        return materialize(
            skew_join(keyed, changed_keys, "entity", "semi").drop("entity")
        )

    ratings = filter_changed_rows(read_table(spark, data_dir, "title_ratings"))

    def export_delta(side: str, titles: DataFrame, sign: int) -> DataFrame:
        folder = files.join(output, side)
        result = build_graph(
            {"title_basics": filter_changed_rows(titles), "title_ratings": ratings},
            [MOVIES, IN_GENRE],
        )
        genre_graph = PropertyGraph(
            [
                NodeTable(
                    genre_changes.filter(col("net") == sign).drop("net"),
                    (GENRES.label,),
                )
            ]
        )
        result = replace(
            result, accepted=PropertyGraph.combining([result.accepted, genre_graph])
        )
        manifest = result.process(partial(export_graph, destination=folder), folder)
        return manifest.to_frame(spark).select(
            lit(side).alias("side"), "kind", "name", "n_records"
        )

    export_tasks = partial(export_delta, "removals", old_titles, -1), partial(
        export_delta, "additions", new_titles, 1
    )
    return union_all(run_concurrently(spark, *export_tasks))


def _read_old_and_new_titles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the old and new title tables, normalizing missing values to null."""
    parsed_columns = (parse_text(col(name)).alias(name) for name in TITLE_COLUMNS)
    new_titles = split_lines(read_table(spark, data_dir, "title_lines"), TITLE_COLUMNS)
    return read_table(spark, data_dir, "title_basics").select(
        *parsed_columns
    ), new_titles.select(*TITLE_COLUMNS)
