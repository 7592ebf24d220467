"""Tests for URL filtering: rule matching, model scores against a reference, and accuracy on unmatched URLs."""

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from propgraph.llm.jobs import URL_RULES, url_verdicts
from propgraph.llm.urls import ALLOW, BLOCK, HOLDOUT_MODULUS, Rule, classify_urls
from tests.llm.corpora import random_text, read_sample_rows, table, write_corpus
from tests.support import to_multiset, executed_plan


def char_ngrams(url):
    padded = f"\x02\x02\x02\x02{url.encode().lower().decode()}\x03"
    return [padded[start : start + 5] for start in range(len(url) + 1)]


def fit_witten_bell(urls):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in char_ngrams(url)):
        for start in range(5):
            counts_by_context[ngram[start:4]][ngram[4]] += 1

    def probability(ngram):
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        counts = counts_by_context[ngram[:-1]]
        return (
            (counts[ngram[-1]] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    return probability


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    long_path = "/es/" + "🎭x" * 50_000
    cases = {
        "https://WWW.Example.com/en/a?q=/x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://wwww.example.com/en/": (
            "wwww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://É.net/fr/\nz://com/": ("É.net", "/fr/\nz://com/", "net/fr/", BLOCK),
        f"://net{long_path}": ("net", long_path, "net/es/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = [*enumerate(cases), (0, next(iter(cases))), (None, None), (1, "")]
    rows = url_verdicts(spark, write_corpus(tmp_path, pages=pages)).collect()
    assert to_multiset(
        (*row[:4], row.rule and row.verdict) for row in rows
    ) == to_multiset((page_id, *cases[url]) for page_id, url in pages)
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}


def test_scores_are_mean_log_likelihood_ratios_of_smoothed_models(spark, medium_data):
    pages_df = table(
        spark,
        [*read_sample_rows(medium_data, "pages"), (-1, "HTTP://🎭.org/É")],
        "pages",
    )
    folds = pages_df.select(
        "page_id", "url", pmod(xxhash64("url"), lit(HOLDOUT_MODULUS))
    ).collect()
    classified_df = classify_urls(pages_df, URL_RULES)
    rows_by_id = {row.page_id: row for row in classified_df.collect()}
    allow_model, block_model = (
        fit_witten_bell(
            {
                url
                for page_id, url, fold in folds
                if fold
                and rows_by_id[page_id].rule
                and rows_by_id[page_id].verdict == verdict
            }
        )
        for verdict in (ALLOW, BLOCK)
    )
    expected = {
        page_id: fmean(
            math.log(block_model(ngram) / allow_model(ngram))
            for ngram in char_ngrams(url)
        )
        for page_id, url, _ in folds
    }
    assert {page_id: row.score for page_id, row in rows_by_id.items()} == pytest.approx(
        expected
    )
    assert not re.search("Python|Arrow|Pandas", executed_plan(classified_df))


def test_classifier_generalizes_to_unmatched_urls(spark):
    alphabets = {ALLOW: "abcdefgh", BLOCK: "fghijk-7"}
    cases = [
        (host, verdict)
        for verdict in alphabets
        for host in (verdict, verdict, "org")
        for _ in range(150)
    ]
    pages = [
        (
            page_id,
            f"http://{random_text(page_id, 4, alphabets[verdict]).replace(' ', '.')}.{host}/",
        )
        for page_id, (host, verdict) in enumerate(cases)
    ]
    classified_df = classify_urls(
        table(spark, pages, "pages"),
        [Rule(verdict, verdict, "/") for verdict in alphabets],
    )
    unmatched_rows = classified_df.where("rule IS NULL").collect()
    assert len(unmatched_rows) == 300
    assert fmean(row.verdict == cases[row.page_id][1] for row in unmatched_rows) >= 0.97
    assert (
        fmean(
            (row.p_block - (cases[row.page_id][1] == BLOCK)) ** 2
            for row in unmatched_rows
        )
        <= 0.03
    )


def test_defaults_to_allow_without_training_examples(spark, tmp_path):
    [row] = classify_urls(table(spark, [(1, "http://a.org/")], "pages"), []).collect()
    assert (row.rule, row.verdict, row.p_block) == (None, ALLOW, None)
    assert url_verdicts(spark, write_corpus(tmp_path)).collect() == []
