"""Helpers for writing test tables, comparing results and inspecting query plans."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propgraph import files, workspace
from propgraph.plans.sql import inline_dependencies
from propgraph.sources.tables import SCHEMAS

DEFAULT_DATA_SETS = ("awkward_data", "small_data", "empty_data")


def write_parquet(path, table_name, rows):
    """Write rows (tuples, or dicts with a subset of columns) to one Parquet file with an input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def _run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def query(data_dir, sql):
    """Return the rows of a DuckDB query, which may reference the shared views."""
    return _run_sql(data_dir, inline_dependencies(sql))[1]


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value * (1 + 1e-11):.8g}"
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


class CollectedResult:
    """A DataFrame's column names and rows, collected once for reuse."""

    def __init__(self, df):
        self.columns = df.columns
        self._rows = df.collect()

    def collect(self):
        return self._rows


def parametrize_job(job, *data_sets):
    """Parametrize a test to receive the job's ``result`` and ``data_dir`` for each named data set."""
    return pytest.mark.parametrize(
        "job, data", [(job, data) for data in data_sets or DEFAULT_DATA_SETS]
    )


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to eight significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the query result on the query's columns, ignoring row order."""
    columns, expected = _run_sql(data_dir, sql)
    assert [name for name in df.columns if name in columns] == columns
    assert to_multiset(
        [row[name] for name in columns] for row in df.collect()
    ) == to_multiset(expected)


def executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("\n+- == Initial Plan ==", 1)[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def read_export_lines(destination):
    """Return the header line and sorted data lines for each directory of a CSV export."""
    return {
        str(directory.relative_to(destination / "csv")): (
            (directory / "_header.csv").read_text().strip(),
            sorted(
                line
                for part_file in directory.glob("part-*")
                for line in part_file.read_text().splitlines()
            ),
        )
        for directory in destination.glob("csv/kind=*/*")
    }


@contextmanager
def scratch_sizes():
    """Yield a list that records the row count of each scratch table written inside the context."""
    row_counts = []
    original_saved_cls = workspace.Saved

    def record_row_count(rows, figures, path):
        row_counts.append(
            sum(
                pq.read_metadata(part_file).num_rows
                for part_file in Path(path).glob("part-*")
            )
        )
        return original_saved_cls(rows, figures, path)

    with patch.object(workspace, "Saved", record_row_count):
        yield row_counts


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def stop_before_publishing(suffix):
    """Simulate a crash after a job writes data, just before it publishes the marker ending in ``suffix``."""
    original_publish = files.publish_text

    def publish_or_crash(spark, path, text):
        if path.endswith(suffix):
            raise SimulatedCrash(path)
        original_publish(spark, path, text)

    with patch.object(files, "publish_text", publish_or_crash):
        yield
