"""Streaming jobs for credit changes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    unix_seconds,
    when,
)

from propgraph import files
from propgraph.operators.frames import with_columns_no_pushdown, conform_to_schema
from propgraph.operators.joins import flag_key_exists
from propgraph.operators.parsing import REJECTED_SCHEMA, Field, source_file
from propgraph.plans.catalogue import (
    CREDIT_TYPE,
    CREDITS,
    MOVIE_KEY,
    PERSON_KEY,
    parse_credits,
    get_movie_ids,
    get_person_ids,
)
from propgraph.plans.change_feeds import credit_table
from propgraph.session import run_concurrently
from propgraph.sinks.export import append_batch
from propgraph.sinks.tables import BatchTable, CounterTable, UpsertTable
from propgraph.sources.bulk_files import find_file_groups, read_exported_groups
from propgraph.sources.tables import SCHEMAS, Catalogue
from propgraph.streaming.job import StreamJob, deduplicate_changes
from propgraph.workspace import write_scratch_table

_SECONDS_PER_DAY = 86_400
_LATE_THRESHOLD_MICROS = 3_600_000_000

# Reuse the credit-to-relationship mapping, with the change metadata as properties.
_CREDIT_CHANGES_SPEC = replace(
    CREDITS,
    table="credit_changes",
    properties=[
        Field.verbatim(name) for name in ("change_id", "is_delete", "changed_at")
    ],
    properties_by_type={},
)


class RelationshipExport(StreamJob):
    """Append each credit change exactly once, as a typed CSV record, to the folder for its relationship type.

    Changes with a known category but unparseable keys are written to the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.quarantine = BatchTable(
            spark, files.join(output, "quarantine"), REJECTED_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_changes(stream_df.select("*", source_file(stream_df)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        build_result = _CREDIT_CHANGES_SPEC.build(
            {_CREDIT_CHANGES_SPEC.table: batch_df}
        )
        run_concurrently(
            self.spark,
            lambda: append_batch(build_result.accepted, self.output, batch_id),
            lambda: self.quarantine.merge(build_result.rejected, batch_id),
        )

    def result(self) -> DataFrame:
        exported_df = read_exported_groups(
            self.spark, find_file_groups(self.spark, self.output)
        ).relationships()
        return conform_to_schema(
            exported_df.withColumnsRenamed(
                {"start_id": "person_id", "end_id": "movie_id"}
            ),
            "change_id bigint, rel_type string, person_id bigint, movie_id bigint, is_delete boolean, "
            "changed_at timestamp",
        )


class DailyChangeCounts(StreamJob):
    """Count credit changes by UTC event date and relationship type.

    A change is late if it arrives more than an hour after its event time. It still counts toward its event date.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "change_day date, rel_type string, n_upserts bigint, n_deletes bigint, n_late bigint"
        # Counts increase monotonically, so the highest counts for a day and type are the latest.
        self.counts = UpsertTable(
            spark,
            files.join(output, "daily_counts"),
            schema,
            ["change_day", "rel_type"],
            ["n_upserts", "n_deletes"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Derive the date from epoch seconds so it is independent of the session time zone.
        event_date = date_from_unix_date(
            floor(unix_seconds("changed_at") / _SECONDS_PER_DAY).cast("int")
        )
        delay_micros = unix_micros("arrived_at") - unix_micros("changed_at")
        return (
            deduplicate_changes(
                stream_df.select(
                    "change_id", "category", "is_delete", "changed_at", "arrived_at"
                )
            )
            .groupBy(
                event_date.alias("change_day"),
                coalesce(CREDIT_TYPE.value(), lit("OTHER")).alias("rel_type"),
            )
            .agg(
                count_if(~col("is_delete")).alias("n_upserts"),
                count_if("is_delete").alias("n_deletes"),
                count_if(delay_micros > _LATE_THRESHOLD_MICROS).alias("n_late"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class EndpointValidator(StreamJob):
    """Route incoming credits to ``accepted`` if their person and movie exist, and to ``held_back`` otherwise.

    Both tables store the full change record so held-back changes can be replayed. The catalogue ids are
    snapshotted on the job's first run and never refreshed.
    """

    def __init__(self, spark: SparkSession, output: str, catalogue: Catalogue):
        super().__init__(spark, output)
        schema = f"{SCHEMAS['credit_changes']}, person_id bigint, movie_id bigint, status string"
        self.catalogue = catalogue
        self.persons = BatchTable(
            spark, files.join(output, "person_ids"), "person_id bigint", ["person_id"]
        )
        self.movies = BatchTable(
            spark, files.join(output, "movie_ids"), "movie_id bigint", ["movie_id"]
        )
        self.accepted = BatchTable(spark, files.join(output, "accepted"), schema)
        self.held_back = BatchTable(spark, files.join(output, "held_back"), schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_changes(stream_df.filter(~col("is_delete")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.persons.create(get_person_ids(self.catalogue)),
            lambda: self.movies.create(get_movie_ids(self.catalogue)),
        )
        keyed_df = with_columns_no_pushdown(
            batch_df, {key.name: key.value() for key in (PERSON_KEY, MOVIE_KEY)}
        )
        persons_df, movies_df = (
            table.read(only=keyed_df.select(*table.key).distinct())
            for table in (self.persons, self.movies)
        )
        flagged_df = flag_key_exists(
            flag_key_exists(keyed_df, "person_id", persons_df, "has_person"),
            "movie_id",
            movies_df,
            "has_movie",
        )
        has_person = col("has_person")
        has_movie = col("has_movie")
        status = (
            when(col("person_id").isNull() | col("movie_id").isNull(), "bad_key")
            .when(~has_person & ~has_movie, "missing_both")
            .when(~has_person, "missing_person")
            .when(~has_movie, "missing_movie")
            .otherwise("ok")
        )
        staged = write_scratch_table(flagged_df.withColumn("status", status))
        is_valid = col("status") == "ok"
        run_concurrently(
            self.spark,
            lambda: self.accepted.merge(staged.rows.filter(is_valid), batch_id),
            lambda: self.held_back.merge(staged.rows.filter(~is_valid), batch_id),
        )
        staged.discard()

    def result(self) -> DataFrame:
        return (
            self.accepted.read()
            .union(self.held_back.read())
            .select("change_id", "person_id", "movie_id", "status")
        )


class PersonDegrees(StreamJob):
    """Incrementally maintain each person's count of active credits and of distinct movies in those credits.

    Each batch propagates as deltas through three tables: the latest change per credit slot, active slots per
    person and movie, and totals per person. This avoids recounting the credits of high-degree persons.
    """

    _LINK = ["person_id", "movie_id"]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.slots = credit_table(spark, output)
        self.links = CounterTable(
            spark,
            files.join(output, "links"),
            "person_id bigint, movie_id bigint, n_slots bigint",
            self._LINK,
        )
        self.degrees = CounterTable(
            spark,
            files.join(output, "degrees"),
            "person_id bigint, n_credits bigint, n_movies bigint",
            ["person_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slots.merge(batch_df, batch_id)
        self.links.merge(self._link_changes(batch_id), batch_id)
        self.degrees.merge(self._degree_changes(batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.degrees.read()

    def _link_changes(self, batch_id: int) -> DataFrame:
        slot_deltas_df = self.slots.differences(batch_id).filter(~col("is_delete"))
        return parse_credits(slot_deltas_df).select(
            *self._LINK, col("sign").alias("n_slots")
        )

    def _degree_changes(self, batch_id: int) -> DataFrame:
        link_deltas_df = self.links.changes(batch_id).withColumnRenamed(
            "n_slots", "n_credits"
        )
        previous_links_df = self.links.read(
            before=batch_id, only=link_deltas_df.select(*self._LINK)
        )
        previous_count = coalesce("n_slots", lit(0))
        was_linked = (previous_count > 0).cast("int")
        is_linked = (previous_count + col("n_credits") > 0).cast("int")
        return link_deltas_df.join(previous_links_df, self._LINK, "left").withColumn(
            "n_movies", is_linked - was_linked
        )
