"""Benchmark decontamination by winnowing, using only DataFrame functions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
The minimum k-gram hash in each span of words is selected as its fingerprint. The selection depends only on
the span, so a span shared by a document and a benchmark item produces the same fingerprint in both.

Document fingerprints are joined with benchmark fingerprints. Each hit is extended to the benchmark windows
that selected that fingerprint, and these are compared word for word. As a result, no window is missed, hash
collisions cause no false positives, and only the words around hits are shuffled.
"""

from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from propgraph.llm.corpus import (
    ascii_lower,
    content_key,
    join_by_text,
    let,
    checkpoint_step,
    text_or_empty,
)
from propgraph.operators.frames import column, with_columns_no_pushdown, union_all
from propgraph.operators.joins import skew_join

# A word is a run of ASCII alphanumerics and non-ASCII characters. Separators are listed individually because
# Java checks single characters with one table lookup but tests ranges sequentially, which is many times slower.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Number of fingerprints (three numbers each) to broadcast at once. Larger indexes need multiple passes.
BLOCK_FINGERPRINTS = 4_000_000

_POSITION_MASK = (1 << 32) - 1


class _WinnowingScheme(NamedTuple):
    """Settings for winnowing ``gram``-word hashes to find every window of ``shortest`` to ``longest`` words."""

    gram: int
    shortest: int
    longest: int

    @property
    def choices(self) -> int:
        return self.shortest - self.gram + 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
    block_fingerprints: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Return each document's id, ``n_words``, ``n_hit``, ``spans``, ``items`` and ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of an item,
    or the whole item if it is shorter. Matching ignores ASCII case. ``spans`` holds the maximal runs of document
    words covered by matching windows, as word indices with exclusive ends, and ``n_hit`` counts those words.
    ``items`` holds the sorted distinct ids of the matched items; items with a null id match but are not listed.
    A document is contaminated if at least one word, and at least ``min_percent`` percent of its words, match.

    Null texts are treated as empty in both inputs, and texts are never truncated. Duplicate items have no effect,
    and duplicate documents get the same result. Other columns are ignored. An empty benchmark matches nothing,
    and an empty ``docs`` returns no rows. ``gram`` and ``block_fingerprints`` affect only performance.
    """
    hits = _hits_by_text(docs, benchmark, text, window, gram, block_fingerprints).drop(
        "n_words"
    )
    content = text_or_empty(text)
    n_words = regexp_count(content, lit(WORD_PATTERN)).cast("bigint").alias("n_words")
    keyed_docs = docs.select(
        column(id_column).alias("id"), content_key(content), n_words
    )
    doc_hits = skew_join(keyed_docs, hits, "text_key", "left").select(
        col("id").alias(id_column),
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "items")),
    )
    return doc_hits.withColumn("contaminated", _is_contaminated(min_percent))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Extra columns may have any name.
    """
    hits = _hits_by_text(docs, benchmark, text, window, gram, BLOCK_FINGERPRINTS)
    contaminated_keys = checkpoint_step(
        hits.filter(_is_contaminated(min_percent)).select("text_key"), n=count("*")
    )
    return join_by_text(docs, text, contaminated_keys, "anti").select("doc.*")


def winnow(texts: DataFrame, gram: int, grams_per_span: int) -> DataFrame:
    """Explode rows with a ``words`` array into one row per ``fingerprint``, with its start index in ``place``.

    A span is ``grams_per_span`` consecutive k-grams of ``gram`` words. Each span selects the k-gram with the minimum
    hash (leftmost on ties) and emits it unless the previous span selected it too. Spans are rows rather than array
    elements because Spark generates code for row expressions but interprets expressions inside a lambda.
    """

    def gram_hash(position: Column) -> Column:
        return xxhash64(*(get("hashes", position + offset) for offset in range(gram)))

    def rank(position: Column) -> Column:
        """Store the position in the low 32 bits, so the minimum hash also identifies its position."""
        return gram_hash(position).bitwiseAND(~_POSITION_MASK).bitwiseOR(position)

    span = col("span")
    last_span = size("words") - (gram + grams_per_span - 1)
    hashed = texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    spans = hashed.withColumn(
        "span", explode(when(last_span >= 0, sequence(lit(0), last_span)))
    )
    ranked = spans.withColumns(
        {f"rank_{step}": rank(span + (step - 1)) for step in range(grams_per_span + 1)}
    )
    ranks = [col(f"rank_{step}") for step in range(grams_per_span + 1)]
    minima = with_columns_no_pushdown(
        ranked,
        {"before": reduce(least, ranks[:-1]), "chosen": reduce(least, ranks[1:])},
    )
    new_minima = minima.filter((span == 0) | (col("chosen") != col("before")))
    position = col("chosen").bitwiseAND(_POSITION_MASK).cast("int")
    return new_minima.select(
        *texts.columns,
        gram_hash(position).alias("fingerprint"),
        position.alias("place"),
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def _is_contaminated(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _hits_by_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str,
    window: int,
    gram: int,
    block_size: int,
) -> DataFrame:
    """Return ``text_key``, ``n_words``, ``n_hit``, ``spans`` and ``items`` for each distinct text with a match."""
    windows, schemes = _benchmark_windows(benchmark, window, gram)
    texts = docs.select(
        content_key(text_or_empty(text)),
        _extract_words(text_or_empty(text)).alias("words"),
    )
    candidates = []
    for scheme in schemes:
        index = checkpoint_step(_fingerprint_windows(windows, scheme), n=count("*"))
        n_blocks = max(1, ceil(index.figures["n"] / block_size))
        for block_id in range(n_blocks):
            index_block = index.rows.filter(
                pmod("fingerprint", lit(n_blocks)) == block_id
            )
            candidates.append(_extend_hits(texts, broadcast(index_block), scheme))

    matches = skew_join(
        union_all(candidates), windows.select("passage", "item_id"), "passage"
    )
    hits = matches.groupBy("text_key").agg(
        F.max("n_words").alias("n_words"),
        collect_set(struct("start", "length")).alias("windows"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    hit_positions = transform(
        "windows", lambda hit: sequence(hit["start"], hit["start"] + hit["length"] - 1)
    )
    hits = hits.withColumn("places", sort_array(array_distinct(flatten(hit_positions))))
    n_hit = size("places").cast("bigint").alias("n_hit")
    return hits.select(
        "text_key",
        "n_words",
        n_hit,
        _merge_into_spans(col("places")).alias("spans"),
        "items",
    )


def _benchmark_windows(
    benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, list[_WinnowingScheme]]:
    """Return each item's distinct windows (``passage``, ``length``) and the one or two schemes that cover them.

    Items shorter than ``gram`` words use a separate scheme, so they do not make all fingerprints less selective.
    """
    items = benchmark.select(
        "item_id", _extract_words(text_or_empty("text")).alias("words")
    ).filter(size("words") > 0)
    length = least(size("words"), lit(window))
    starts = items.withColumn(
        "start", explode(sequence(lit(1), size("words") - length + 1))
    )
    passage = array_join(F.slice("words", "start", length), " ")
    windows = checkpoint_step(
        starts.select(
            "item_id", passage.alias("passage"), length.alias("length")
        ).distinct(),
        lengths=collect_set("length"),
    )
    lengths = sorted(windows.figures["lengths"]) or [window]
    buckets = [[n for n in lengths if n >= gram], [n for n in lengths if n < gram]]
    return windows.rows, [
        _WinnowingScheme(min(gram, bucket[0]), bucket[0], bucket[-1])
        for bucket in buckets
        if bucket
    ]


def _fingerprint_windows(windows: DataFrame, scheme: _WinnowingScheme) -> DataFrame:
    """Return the ``fingerprint`` of each window's prefix, its ``offset`` in the window, and the window ``length``."""
    scheme_windows = windows.filter(
        col("length").between(scheme.shortest, scheme.longest)
    )
    prefix = F.slice(split("passage", " "), 1, scheme.shortest)
    fingerprints = winnow(
        scheme_windows.select("length", prefix.alias("words")),
        scheme.gram,
        scheme.choices,
    )
    return fingerprints.select(
        "fingerprint", col("place").alias("offset"), "length"
    ).distinct()


def _extend_hits(
    texts: DataFrame, index: DataFrame, scheme: _WinnowingScheme
) -> DataFrame:
    """Extend each hit to a candidate ``passage`` aligned with the benchmark window, or null if out of bounds."""
    hits = winnow(texts, scheme.gram, scheme.choices).join(index, "fingerprint")
    start = col("place") - col("offset")
    n_words = size("words")
    in_bounds = (start >= 0) & (start + col("length") <= n_words)
    passage = when(
        in_bounds, array_join(F.slice("words", start + 1, "length"), " ")
    ).alias("passage")
    return hits.select(
        "text_key",
        n_words.cast("bigint").alias("n_words"),
        start.alias("start"),
        "length",
        passage,
    )


def _merge_into_spans(positions: Column) -> Column:
    """Merge sorted distinct positions into contiguous spans with exclusive ends."""

    def build_spans(values: Column) -> Column:
        starts = F.filter(
            values, lambda position, i: ~get(values, i - 1).eqNullSafe(position - 1)
        )
        lasts = F.filter(
            values, lambda position, i: ~get(values, i + 1).eqNullSafe(position + 1)
        )
        return zip_with(
            starts,
            lasts,
            lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
        )

    return let(positions, build_spans)
