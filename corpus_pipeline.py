"""Five-stage pipeline that turns raw documents into packed training sequences. Part of ``propgraph.llm``.

Each stage takes a Spark session, the output of the previous stage, and the directory of the input tables.
All stages but the last preserve the input columns. The first stage drops null and empty texts and the second
drops duplicate rows, but every stage also handles such rows, and an empty table, when run independently.
"""

from pyspark.sql import DataFrame, SparkSession

from propgraph.llm.contamination import drop_contaminated
from propgraph.llm.corpus import read_corpus, checkpoint_step
from propgraph.llm.jaccard import drop_near_duplicates
from propgraph.llm.jobs import DOCUMENT_OWNERSHIP, plan_sequences
from propgraph.llm.language import filter_by_language_score, train_language_model
from propgraph.llm.secrets import redact_secrets


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents that match no known language."""
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except copied examples, and recompute ``n_chars`` for changed texts. Drops no rows."""
    return redact_secrets(docs, DOCUMENT_OWNERSHIP, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return plan_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage to read."""
    docs = read_corpus(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        checkpoint = checkpoint_step(stage(spark, docs, sf_dir), replacing=checkpoint)
        docs = checkpoint.rows
    return docs
