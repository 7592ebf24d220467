"""Parse untrusted CSV files into RFC 4180 records, in parallel within each file.

A sequential parser would accept the record starting at a line if it is well formed and has the expected field
count, and otherwise reject only that line. Quoted fields may contain line breaks, so record boundaries appear
to depend on all preceding lines. However, a record that starts on a line with an even quote count must end on
that line, and one that starts on a line with an odd count ends on the next such line. Each span (``stretch``)
between two odd-quote lines can therefore be validated independently. Adjacent spans overlap by one line, so in
a run of valid spans the first, third and so on are records.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from propgraph.functions.csv_fields import split_record
from propgraph.operators.joins import flag_key_exists
from propgraph.workspace import materialize, write_scratch_table

_STRETCHES_PER_TASK = 1_000_000


def scan_lines(text_df: DataFrame) -> DataFrame:
    """Return ``path``, ``line`` and per-file ordering columns for text files read with ``lineSep="\\\\n"``."""
    position_cols = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    return text_df.select(*position_cols, "value").toDF(
        "path", "chunk", "serial", "line"
    )


def assemble_records(lines_df: DataFrame, n_fields: Column) -> DataFrame:
    """Return ``path``, 1-based ``line_no`` and ``record_text`` for each record and each line outside any record.

    ``lines_df`` is the output of ``scan_lines``. ``n_fields`` is the expected field count, derived from ``path``;
    where it is null, lines are not merged. Records may end in LF or CRLF, and embedded line breaks are preserved.
    """
    has_odd_quotes = (
        octet_length("line") - octet_length(replace("line", lit('"')))
    ) % 2 == 1
    staged = write_scratch_table(lines_df.withColumn("is_odd", has_odd_quotes))
    counters = {"line_no": lit(1), "stretch": col("is_odd").cast("int")}
    numbered_df = _with_running_totals(
        staged.rows, "serial", counters, F.sum, lambda offset, x: offset + x
    )
    numbered_df = write_scratch_table(
        numbered_df.drop("chunk", "serial"), replacing=staged
    ).rows

    record_spans_df = materialize(
        _select_record_spans(_validate_line_spans(numbered_df, n_fields))
    )
    flagged_df = numbered_df
    for flag, span_id in {
        "in_own": col("stretch"),
        "ends_last": col("stretch") - 1,
    }.items():
        keyed_df = flagged_df.withColumn(
            "key", struct("path", span_id.alias("stretch"))
        )
        flagged_df = flag_key_exists(
            keyed_df, "key", record_spans_df.select(struct("path", "stretch")), flag
        )
    record_id = when(col("in_own"), col("stretch")).when(
        col("is_odd") & col("ends_last"), col("stretch") - 1
    )
    assigned_df = flagged_df.withColumn("record", record_id)

    text = array_join(sort_array(collect_list(struct("line_no", "line")))["line"], "\n")
    multiline_df = (
        assigned_df.filter(isnotnull("record"))
        .groupBy("path", "record")
        .agg(F.min("line_no"), text)
        .drop("record")
    )
    records_df = (
        assigned_df.filter(isnull("record"))
        .select("path", "line_no", "line")
        .union(multiline_df)
    )
    return records_df.select(
        "path", "line_no", _strip_trailing_cr("line").alias("record_text")
    )


def _strip_trailing_cr(name: str) -> Column:
    return regexp_replace(name, r"\r\z", "")


def _validate_line_spans(numbered_df: DataFrame, n_fields: Column) -> DataFrame:
    """Flag each span between consecutive odd-quote lines with ``is_sound``, true if it forms a valid record.

    Each line is parsed independently, after adding quotes to balance any field left open at either end.
    """

    def parse_fragment(span_id: Column, prefix: str, suffix: str) -> Column:
        fields = split_record(
            concat(
                lit(prefix),
                col("line") if suffix else _strip_trailing_cr("line"),
                lit(suffix),
            )
        )
        values = {
            "stretch": span_id,
            "n_commas": array_size(fields) - 1,
            "closes": lit(not suffix),
        }
        return struct(*(value.alias(name) for name, value in values.items()))

    current_span = col("stretch")
    boundary_fragments = array(
        parse_fragment(current_span, "", '"'), parse_fragment(current_span - 1, '"', "")
    )
    fragments_df = numbered_df.select(
        "path",
        inline(
            when(col("is_odd"), boundary_fragments).otherwise(
                array(parse_fragment(current_span, '"', '"'))
            )
        ),
    )
    is_well_formed = bool_or("closes") & (count("n_commas") == count("*"))
    is_valid = is_well_formed & (F.sum("n_commas") + 1).eqNullSafe(n_fields)
    return (
        fragments_df.filter(current_span > 0)
        .groupBy("path", "stretch")
        .agg(is_valid.alias("is_sound"))
    )


def _select_record_spans(spans_df: DataFrame) -> DataFrame:
    """Return the valid spans at an odd offset from the most recent invalid span."""
    chunked_df = materialize(
        spans_df.withColumn("chunk", floor(col("stretch") / _STRETCHES_PER_TASK))
    )
    invalid_span_cols = {
        "last_unsound": when(col("is_sound"), 0).otherwise(col("stretch"))
    }
    running_max_df = _with_running_totals(
        chunked_df, "stretch", invalid_span_cols, F.max, greatest
    )
    return running_max_df.filter(
        (col("stretch") - col("last_unsound")) % 2 == 1
    ).select("path", "stretch")


def _with_running_totals(
    rows: DataFrame,
    order: str,
    values: Mapping[str, Column],
    total: Callable,
    combine: Callable,
) -> DataFrame:
    """Add per-file running aggregates, starting at 0. Each window spans only one ``chunk``, or one row per chunk."""
    prior_chunks_window = (
        Window.partitionBy("path")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_window = (
        Window.partitionBy("path", "chunk")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    chunk_totals_df = rows.groupBy("path", "chunk").agg(
        *(total(value).alias(name) for name, value in values.items())
    )
    offset_cols = {
        f"_{name}": coalesce(total(name).over(prior_chunks_window), lit(0))
        for name in values
    }
    joined_df = rows.join(
        chunk_totals_df.withColumns(offset_cols).drop(*values), ["path", "chunk"]
    )
    running_cols = {
        name: combine(col(f"_{name}"), total(value).over(chunk_window))
        for name, value in values.items()
    }
    return joined_df.withColumns(running_cols).drop(*offset_cols)
