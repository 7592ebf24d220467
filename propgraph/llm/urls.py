"""URL filtering with explicit rules and a character language model fallback. Uses only DataFrame functions.

Two variable-order character Markov models are trained, one on rule-allowed URLs and one on rule-blocked URLs.
Witten-Bell smoothing interpolates each context with shorter ones, based on how often it was observed.
A URL's score is the per-character mean of log P(blocked model) - log P(allowed model). A holdout set of
rule-labelled URLs is used to calibrate the score into a probability.

The models are DataFrames that are joined and never collected, so they can grow with the input.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    isnotnull,
    left,
    length,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from propgraph.llm.corpus import (
    ascii_lower,
    content_key,
    checkpoint_step,
    text_or_empty,
)
from propgraph.operators.frames import column
from propgraph.operators.joins import hint_shuffle_join, skew_join

VERDICTS = ALLOW, BLOCK = "allow", "block"

# One in N distinct rule-labelled URLs is held out of training and used for calibration.
HOLDOUT_MODULUS = 5

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-6


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to paths starting with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    id_column: str = "page_id",
    url: str = "url",
    max_context: int = 4,
    block_probability: float = 0.5,
) -> DataFrame:
    """Classify each page by URL and return its id, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``p_block``.

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from the host to ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. The longest matching rule applies, with ties broken by
    rule order. Pages that match no rule are blocked if ``p_block`` exceeds ``block_probability``.

    Null URLs are scored as empty strings, and long URLs are never truncated. URLs are deduplicated before
    training. If the holdout scores do not separate the two verdicts, ``p_block`` is null and unmatched pages
    are allowed. Null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict is one of {VERDICTS}")
    url_col = text_or_empty(url)
    host = ascii_lower(regexp_extract(url_col, _HOST_AND_PATH, 1))
    path = regexp_extract(url_col, _HOST_AND_PATH, 2)
    parsed = pages.select(column(id_column), url_col, content_key(url_col), host, path)
    parsed = parsed.toDF("id", "url", "text_key", "host", "path").withColumn(
        "ruling", _match_rule(rules)
    )

    is_holdout = pmod(xxhash64("url"), lit(HOLDOUT_MODULUS)) == 0
    urls = parsed.select(
        "text_key",
        "url",
        col("ruling.verdict").alias("label"),
        is_holdout.alias("held_out"),
    )
    urls = checkpoint_step(urls.distinct())
    scores = checkpoint_step(_score_urls(urls.rows, max_context), replacing=urls).rows
    scores = scores.select(
        "text_key", "score", _calibrate_scores(scores).alias("p_block")
    )

    model_verdict = when(col("p_block") > block_probability, BLOCK).otherwise(ALLOW)
    verdict = coalesce("ruling.verdict", model_verdict).alias("verdict")
    scored = skew_join(parsed, scores, "text_key")
    return scored.select(
        col("id").alias(id_column),
        "host",
        "path",
        "ruling.rule",
        verdict,
        "score",
        "p_block",
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if none matches."""
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule string, verdict string>"))


def _score_urls(urls: DataFrame, max_context: int) -> DataFrame:
    """Compute each URL's ``score``. An n-gram is a character or end marker preceded by its full context."""
    padded = concat(lit(_START * max_context), ascii_lower(col("url")), lit(_END))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_context + 1}}}))."), 1)
    url_ngrams = urls.select(
        "text_key", "label", "held_out", explode(ngrams).alias("gram")
    )
    train_filters = {
        verdict: ~col("held_out") & (col("label") == verdict) for verdict in VERDICTS
    }
    counts = url_ngrams.groupBy("gram").agg(
        *(count_if(train_filters[verdict]).alias(verdict) for verdict in VERDICTS)
    )
    counts = checkpoint_step(counts)
    ratios = checkpoint_step(
        _log_ratios(counts.rows, max_context), replacing=counts
    ).rows
    # Use a left join: Spark estimates the n-grams' size from the URLs and might broadcast them in an inner join.
    scored = skew_join(url_ngrams, ratios, "gram", "left")
    return scored.groupBy("text_key", "label", "held_out").agg(
        avg("log_ratio").alias("score")
    )


def _log_ratios(counts: DataFrame, max_context: int) -> DataFrame:
    """Compute the ``log_ratio`` of each distinct n-gram from its per-verdict counts."""
    suffixes = counts.withColumn("order", explode(sequence(lit(0), lit(max_context))))
    suffixes = suffixes.withColumn("ending", right("gram", col("order") + 1))
    suffix_counts = suffixes.groupBy("ending").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )

    # Each context has one row per next character, so the alphabet size bounds each window partition.
    context_window = Window.partitionBy(left("ending", length("ending") - 1))

    def build_context_stats(verdict: str) -> Column:
        total = F.sum(verdict).over(context_window)
        n_types = count_if(col(verdict) > 0).over(context_window)
        return struct(
            col(verdict).alias("n"), total.alias("total"), n_types.alias("n_types")
        ).alias(verdict)

    def estimate_probability(verdict: str) -> Column:
        def interpolate(backoff_prob: Column, stats: Column) -> Column:
            smoothed = try_divide(
                stats["n"] + stats["n_types"] * backoff_prob,
                stats["total"] + stats["n_types"],
            )
            return coalesce(smoothed, backoff_prob)

        return aggregate(col("levels")[verdict], lit(_UNSEEN_PROBABILITY), interpolate)

    ngram_suffixes = hint_shuffle_join(suffixes.drop(*VERDICTS))
    joined = skew_join(
        ngram_suffixes,
        suffix_counts.select("ending", *map(build_context_stats, VERDICTS)),
        "ending",
    )
    levels = joined.groupBy("gram").agg(
        sort_array(collect_list(struct("order", *VERDICTS))).alias("levels")
    )
    return levels.select(
        "gram",
        log(estimate_probability(BLOCK) / estimate_probability(ALLOW)).alias(
            "log_ratio"
        ),
    )


def _calibrate_scores(scores: DataFrame) -> Column:
    """Estimate P(block | score) from the holdout set, assuming equal priors and normal scores with shared variance."""
    holdout = scores.filter(col("held_out") & isnotnull("label"))
    moments = holdout.groupBy("label").agg(
        avg("score").alias("mean"), var_pop("score").alias("variance")
    )
    moments_by_verdict = {row.label: row for row in moments.collect()}
    allowed = moments_by_verdict.get(ALLOW)
    blocked = moments_by_verdict.get(BLOCK)
    if not allowed or not blocked or blocked.mean <= allowed.mean:
        return lit(None).cast("double")
    slope = (blocked.mean - allowed.mean) / max(
        (blocked.variance + allowed.variance) / 2, _MIN_VARIANCE
    )
    return 1 / (1 + exp(-slope * (col("score") - (blocked.mean + allowed.mean) / 2)))
