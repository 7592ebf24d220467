"""Small test corpora. All texts, addresses and credentials are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propgraph.operators.frames import create_local_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Appended to every input to test for name collisions with the operators' own columns.
CONFLICTING_COLUMNS = (
    "id doc text_key key node label size start length spans score findings words data payload tree offset "
    "sequence_id stays masked host verdict language"
).split()


def random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


def edge_case_documents():
    """Return documents with null and duplicate IDs, duplicate rows, and null, empty, blank, non-ASCII and very long texts."""
    duplicate_text = random_text("twice", 90)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n"),
        (-4, "\x00 🎭 É é İ ΟΔΟΣ. 東京\u00a0x\r\n"),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-5, random_text("same id", 90)),
        (None, random_text("no id", 90)),
        (None, duplicate_text.upper()),
        (None, None),
        (2**62, random_text("long", 60_000).replace("a ", "a\n")),
    ]


def _pad_rows_with_schema(table_name, rows):
    """Pad rows with nulls to the table's width, append the conflicting columns, and return the rows and schema."""
    n_columns = len(StructType.fromDDL(SCHEMAS[table_name]))
    schema = ", ".join(
        [SCHEMAS[table_name], *(f"`{column}` string" for column in CONFLICTING_COLUMNS)]
    )
    return [
        (*row, *[None] * (n_columns - len(row)), *CONFLICTING_COLUMNS) for row in rows
    ], schema


def table(spark, rows, table_name="documents"):
    return create_local_df(spark, *_pad_rows_with_schema(table_name, rows)).repartition(
        3
    )


def write_corpus(output_dir, **rows_by_table):
    """Write the corpus tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        rows, ddl = _pad_rows_with_schema(table_name, rows_by_table.get(table_name, []))
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def read_sample_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]
