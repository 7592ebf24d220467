"""Jobs that run each corpus operator on its default table with production settings and return a compact report.

Each job takes a SparkSession and a directory containing these Parquet tables:

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
* ``benchmark``: ``item_id``, ``text``
* ``pages``: ``page_id``, ``url``, ``html``
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from propgraph.llm.contamination import find_contamination
from propgraph.llm.corpus import read_corpus
from propgraph.llm.jaccard import cluster_by_jaccard
from propgraph.llm.language import identify_languages, train_language_model
from propgraph.llm.licenses import scan_licenses
from propgraph.llm.merkle import fingerprint_documents
from propgraph.llm.packing import pack_best_fit
from propgraph.llm.repeats import remove_repeats
from propgraph.llm.secrets import DETECTORS, Ownership, scan_secrets
from propgraph.llm.tokens import tokenize_into_pieces
from propgraph.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from propgraph.llm.warc_reader import read_warc
from propgraph.llm.warc_writer import ORIGINAL_PAGE_ID, PAGE_ID, write_warc
from propgraph.workspace import resolve_output_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Treat each source as an owner and each of its documents as a repository.
DOCUMENT_OWNERSHIP = Ownership(owner="source", repository="doc_id")

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document, with the position and wording differences of each match."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_by_jaccard(read_corpus(spark, data_dir, "documents"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte passages and report each document's removal counts and a digest of the remaining text."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% split marked ``held_out``.

    Documents with a null id are excluded from both the training and holdout splits.
    """
    docs = read_corpus(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    with_holdout_flag = predictions.withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    return with_holdout_flag.select(
        "doc_id", "held_out", col("language").alias("lang_pred"), "score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for non-tentative kinds, plus the spans of all findings.

    Spans are formatted as ``kind:start:end`` and cover the whole match, so an assignment starts at its keyword.
    ``verdicts`` has one entry per span, such as ``live`` or ``example``.
    """
    base_kinds = [detector.kind for detector in DETECTORS if not detector.tentative]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        formatted = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(
        read_corpus(spark, data_dir, "documents"), DOCUMENT_OWNERSHIP
    ).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        array_join("findings.verdict", ",").alias("verdicts"),
        *(
            size(filter_findings("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words match 13-word benchmark windows, and summarize the matched items."""
    hits = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    n_items = size("items").cast("bigint").alias("n_items")
    digest = sha2(item_ids_csv, 256).alias("items_sha256")
    return hits.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk within packed 4096-token sequences."""
    return plan_sequences(read_corpus(spark, data_dir, "documents"))


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_pieces(
        docs, tokenizer_file, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by ``URL_RULES``, falling back to models trained on those rules."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def archive_round_trip(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list their records."""
    output_dir = resolve_output_folder(spark, "archives", destination)
    write_warc(read_corpus(spark, data_dir, "pages"), output_dir)
    page_id, refers_to = (
        col("fields")[name.lower()].cast("bigint")
        for name in (PAGE_ID, ORIGINAL_PAGE_ID)
    )
    records = read_warc(spark, output_dir).whole()
    return records.select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's Merkle tree for comparison with a later crawl."""
    return fingerprint_documents(read_corpus(spark, data_dir, "documents"))


JOBS = {
    job.__name__: job
    for job in (
        license_report,
        near_duplicate_classes,
        repeated_passage_report,
        language_predictions,
        secret_report,
        contamination_report,
        packing_plan,
        url_verdicts,
        archive_round_trip,
        document_fingerprints,
    )
}
