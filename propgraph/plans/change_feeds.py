"""Apply the credit and rating change feeds, handling late, duplicate and out-of-order changes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    unix_micros,
    when,
    xxhash64,
)

from propgraph import files
from propgraph.operators.changes import build_version_history
from propgraph.operators.joins import skew_join
from propgraph.operators.ordering import greatest_per_key, repeat_rows
from propgraph.operators.parsing import ValidationResult, Field, parse_rows
from propgraph.plans.catalogue import CREDITS, MOVIE_KEY, parse_credits
from propgraph.session import run_concurrently
from propgraph.sinks.export import export_graph
from propgraph.sinks.tables import UpsertTable, write_table
from propgraph.sources.tables import read_table
from propgraph.workspace import materialize, resolve_output_folder

# Ordering columns that determine the latest change for each key.
CHANGE_ORDER = ("changed_at", "change_id")

# A credit's key: the title and the position in its credits, as raw strings.
CREDIT_KEY_COLUMNS = ("tconst", "ordering")

_RATING_FIELDS = (
    Field.decimal("average_rating", "average_rating"),
    Field.integer("num_votes", "num_votes"),
)
_RELATIONSHIP_KEY = ("rel_type", "person_id", "movie_id")


def rating_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the upsert table of ratings by movie. Deleted ratings remain as tombstones with ``is_delete`` set."""
    schema = (
        "movie_id bigint, change_id bigint, changed_at timestamp, is_delete boolean, "
        "average_rating float, num_votes int"
    )
    return UpsertTable(
        spark, files.join(folder, "ratings"), schema, ["movie_id"], CHANGE_ORDER
    )


def credit_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the upsert table of raw credits by key. Deleted credits remain as tombstones with ``is_delete`` set."""
    schema = (
        "tconst string, ordering string, nconst string, category string, characters string, "
        "change_id bigint, changed_at timestamp, is_delete boolean"
    )
    return UpsertTable(
        spark, files.join(folder, "credits"), schema, CREDIT_KEY_COLUMNS, CHANGE_ORDER
    )


def parse_rating_changes(changes_df: DataFrame) -> ValidationResult[DataFrame]:
    """Parse rating changes into typed rows. A delete requires only its key; its values are ignored."""
    masked_columns = {
        field.source: when(~col("is_delete"), col(field.source))
        for field in _RATING_FIELDS
    }
    fields = [MOVIE_KEY, *_RATING_FIELDS]
    return parse_rows(
        changes_df.withColumns(masked_columns),
        "rating_changes",
        fields,
        [*CHANGE_ORDER, "is_delete"],
    )


def get_initial_ratings(raw_df: DataFrame) -> ValidationResult[DataFrame]:
    """Return the initial snapshot for ``rating_table``: each movie's catalogue rating with the most votes."""
    parsed = parse_rows(raw_df, "title_ratings", [MOVIE_KEY, *_RATING_FIELDS])
    most_voted_df = greatest_per_key(
        parsed.accepted, ["movie_id"], ["num_votes", "average_rating"]
    )
    return ValidationResult(
        most_voted_df.withColumn("is_delete", lit(False)), parsed.rejected
    )


def merge_by_arrival(table: UpsertTable, changes_df: DataFrame, n_batches: int) -> None:
    """Merge a feed in roughly equal batches ordered by ``arrived_at``, then compact the table.

    Each completed batch writes a commit marker named after its row count and checksum. A rerun after an
    interruption skips those batches, and a run on an updated feed applies the new changes.
    """
    arrival_micros = unix_micros("arrived_at")
    quantiles = [batch / n_batches for batch in range(1, n_batches)]
    boundaries = (
        (
            changes_df.select(percentile_approx(arrival_micros, quantiles)).first()[0]
            or []
        )
        if quantiles
        else []
    )
    batch_expr = sum(
        ((arrival_micros > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    fingerprint_aggs = (count("*"), F.sum(xxhash64("change_id").cast("decimal(38, 0)")))
    for batch, n_changes, checksum in sorted(
        changes_df.groupBy(batch_expr.alias("batch")).agg(*fingerprint_aggs).collect()
    ):
        marker_path = files.join(table.folder, "_receipts", f"{n_changes}_{checksum}")
        if not files.exists(table.spark, marker_path):
            table.merge(changes_df.filter(batch_expr == batch), table.next_batch())
            files.publish_text(table.spark, marker_path, "")
    table.compact()


def ratings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the rating feed into the table ``<output>/ratings`` and return the current ratings.

    The table is initialized with each movie's most-voted catalogue rating. The job is idempotent and
    can be rerun on the same feed or one with appended changes.
    """
    output = resolve_output_folder(spark, "ratings", output)
    table = rating_table(spark, output)
    initial_ratings = get_initial_ratings(read_table(spark, data_dir, "title_ratings"))
    changes = parse_rating_changes(read_table(spark, data_dir, "rating_changes"))
    run_concurrently(
        spark,
        lambda: table.create(initial_ratings.accepted),
        lambda: write_table(
            initial_ratings.rejected.union(changes.rejected), output, "quarantine"
        ),
    )
    table.merge(changes.accepted, table.next_batch())
    table.compact()
    return (
        table.read()
        .filter(~col("is_delete"))
        .select("movie_id", "average_rating", "num_votes", "change_id")
    )


def credits_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, *, n_batches: int = 2
) -> DataFrame:
    """Merge the credit feed into the table ``<output>/credits`` in batches and return the current credits.

    The table is initialized with the catalogue's credits. The latest change for a key replaces all its rows.
    """
    table = credit_table(spark, resolve_output_folder(spark, "credits", output))
    table.create(
        read_table(spark, data_dir, "title_principals").withColumn(
            "is_delete", lit(False)
        )
    )
    merge_by_arrival(table, read_table(spark, data_dir, "credit_changes"), n_batches)
    return table.read().filter(~col("is_delete")).drop("changed_at", "is_delete")


def compute_relationship_delta(
    principals_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return the relationships whose count is altered by the changes, with ``n_before`` and ``n_after``.

    Only the credits with changed keys, and then those of the affected relationships, are aggregated.
    """
    latest_df = greatest_per_key(
        changes_df.drop("characters", "arrived_at"), CREDIT_KEY_COLUMNS, CHANGE_ORDER
    )
    removed_df = parse_credits(
        skew_join(
            principals_df,
            changes_df.select(*CREDIT_KEY_COLUMNS).distinct(),
            CREDIT_KEY_COLUMNS,
            "semi",
        )
    )
    added_df = parse_credits(latest_df.filter(~col("is_delete")))
    deltas_df = removed_df.select(*_RELATIONSHIP_KEY, lit(-1).alias("step")).union(
        added_df.select(*_RELATIONSHIP_KEY, lit(1))
    )
    net_deltas_df = materialize(
        deltas_df.groupBy(*_RELATIONSHIP_KEY)
        .agg(F.sum("step").alias("net"))
        .filter(col("net") != 0)
    )
    previous_counts_df = (
        skew_join(
            parse_credits(principals_df), net_deltas_df, _RELATIONSHIP_KEY, "semi"
        )
        .groupBy(*_RELATIONSHIP_KEY)
        .agg(count("*").alias("n_before"))
    )
    counts_df = net_deltas_df.join(
        previous_counts_df, list(_RELATIONSHIP_KEY), "left"
    ).fillna(0, "n_before")
    return counts_df.select(
        *_RELATIONSHIP_KEY, "n_before", (col("n_before") + col("net")).alias("n_after")
    )


def relationship_delta_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the credit feed's relationship delta to ``<output>/additions`` and ``<output>/removals``."""
    output = resolve_output_folder(spark, "relationship_delta", output)
    principals_df, changes_df = (
        read_table(spark, data_dir, name)
        for name in ("title_principals", "credit_changes")
    )
    delta_df = materialize(compute_relationship_delta(principals_df, changes_df))

    def export_delta(name: str, count_column: str, baseline_column: str) -> None:
        df = repeat_rows(
            delta_df.withColumn("surplus", col(count_column) - col(baseline_column)),
            "surplus",
        )
        export_graph(
            replace(CREDITS, properties_by_type={}).declare(df),
            files.join(output, name),
        )

    run_concurrently(
        spark,
        lambda: export_delta("additions", "n_after", "n_before"),
        lambda: export_delta("removals", "n_before", "n_after"),
    )
    return delta_df


def rating_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each movie's rating with its validity interval (SCD Type 2) to ``<output>/history``."""
    changes_df = parse_rating_changes(
        read_table(spark, data_dir, "rating_changes")
    ).accepted
    deduplicated_df = greatest_per_key(
        changes_df, ["movie_id", "changed_at"], ["change_id"]
    )
    history_df = build_version_history(
        deduplicated_df, "movie_id", "changed_at", ["average_rating", "num_votes"]
    )
    return write_table(
        history_df, resolve_output_folder(spark, "rating_history", output), "history"
    )
