"""Streaming jobs for rating changes and title files."""

from pyspark.sql import DataFrame, SparkSession

from propgraph import files
from propgraph.operators.parsing import REJECTED_SCHEMA
from propgraph.plans.catalogue import GENRES
from propgraph.plans.change_feeds import parse_rating_changes, rating_table
from propgraph.plans.deliveries import TITLE_COLUMNS
from propgraph.session import run_concurrently
from propgraph.sinks.tables import BatchTable
from propgraph.sources.delimited import split_lines
from propgraph.streaming.job import StreamJob


class LatestRatings(StreamJob):
    """Upsert the latest rating change for each movie. Older changes never overwrite newer ones.

    Changes with a malformed key or value are written to the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.ratings = rating_table(spark, output)
        self.quarantine = BatchTable(
            spark, files.join(output, "quarantine"), REJECTED_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = parse_rating_changes(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.ratings.merge(changes.accepted, batch_id),
            lambda: self.quarantine.merge(changes.rejected, batch_id),
        )

    def result(self) -> DataFrame:
        return self.ratings.read()


class GenreDiscovery(StreamJob):
    """Append a Genre node to the ``genres`` table the first time a genre appears in a title file."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.genres = BatchTable(
            spark, files.join(output, "genres"), "id bigint, name string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        graph = GENRES.build(
            {GENRES.table: split_lines(batch_df, TITLE_COLUMNS)}
        ).accepted
        genres_df = graph.nodes().withColumnRenamed("node_id", "id")
        self.genres.merge(
            genres_df.join(self.genres.read(before=batch_id), "name", "anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self.genres.read()
