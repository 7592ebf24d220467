"""Shared streaming components: file sources, deduplication and exactly-once batch processing.

Changes and their duplicates can arrive arbitrarily late, and no change may be lost, so the deduplication
state for change ids never expires. ``build_session`` keeps that state on disk in Spark's RocksDB state store.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from propgraph import files
from propgraph.sources.tables import SCHEMAS
from propgraph.workspace import write_scratch_table

MAX_FILES_PER_BATCH = 1000


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the declared schema for ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )


def stream_lines(
    spark: SparkSession, source_dir: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream text files from ``source_dir`` as ``line_text`` rows."""
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        .text(source_dir, lineSep="\n")
        .toDF("line_text")
    )


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate a change stream by ``change_id``, regardless of how far apart duplicates arrive.

    Streaming deduplication has no map-side combine, so duplicates are first dropped per input partition to
    stop a heavily duplicated change from overloading one task. State for that first stage expires after an
    hour of processing time; only the second stage retains ids indefinitely.
    """
    salted_df = changes_df.withColumns(
        {"_salt": spark_partition_id(), "_processed_at": current_timestamp()}
    )
    partially_deduped_df = salted_df.withWatermark(
        "_processed_at", "1 hour"
    ).dropDuplicatesWithinWatermark(["change_id", "_salt"])
    return partially_deduped_df.drop("_salt", "_processed_at").dropDuplicates(
        ["change_id"]
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their offsets, state and results under ``output``.

    On restart, Spark replays the unfinished batch with the same batch id. ``apply`` keys each write by
    that id, so a replay neither loses nor duplicates data.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Add the job's stateful streaming operators, if any. ``apply`` receives their new and updated rows."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the outputs with one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the outputs."""

    def start(self, stream_df: DataFrame, **trigger_kwargs) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        transformed_df = self.transform(stream_df)
        writer = (
            transformed_df.writeStream.outputMode("update")
            .option("checkpointLocation", files.join(self.output, "checkpoint"))
            .foreachBatch(
                self.apply if transformed_df is stream_df else self._stage_and_apply
            )
        )
        return (writer.trigger(**trigger_kwargs) if trigger_kwargs else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _stage_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage and apply the batch, so stateful operators run exactly once even if ``apply`` rereads or skips it."""
        staged = write_scratch_table(batch_df)
        try:
            # The streaming session disables adaptive query execution, which joins need to handle skewed keys.
            self.apply(
                self.spark.read.schema(batch_df.schema).parquet(staged.path), batch_id
            )
        finally:
            staged.discard()
