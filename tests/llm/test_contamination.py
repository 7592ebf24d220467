"""Test decontamination against a brute-force n-gram lookup at every word position."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, split

from propgraph.llm.contamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
    winnow,
)
from propgraph.llm.jobs import contamination_report
from tests.llm.corpora import edge_case_documents, random_text, read_sample_rows, table
from tests.support import to_multiset, executed_plan


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        match_mask, matched_ids = bytearray(len(words)), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    match_mask[start : start + length] = b"x" * length
                    matched_ids |= item_ids
        n_matched = match_mask.count(b"x")
        spans = [run.span() for run in re.finditer(b"x+", match_mask)]
        yield doc_id, len(words), n_matched, spans, sorted(
            matched_ids - {None}
        ), n_matched > 0 and 20 * n_matched >= len(words)


def make_contaminated_corpus():
    question = random_text("question", 40).split()
    items = [
        (1, " ".join(question)),
        (1, " ".join(question)),
        (2, " ".join(question[5:18])),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (None, random_text("no id", 13)),
        (5, "É"),
        (6, "two Words"),
        (7, random_text("nine", 9)),
        (8, "la " * 15),
    ]
    texts = [
        ", ".join(question[start : start + length]).upper()
        for start in range(8)
        for length in (12, 13)
    ]
    texts += [
        " ".join(question[:13]) + " " + random_text(seed, seed) for seed in (247, 248)
    ]
    texts += [
        "two-words two\nwords",
        "words two",
        f"x {random_text('nine', 9)} y",
        random_text("nine", 8),
    ]
    texts += ["la " * 12, "la " * 5000]
    return [*enumerate(texts), *edge_case_documents()], items


@pytest.mark.parametrize("options", [{}, {"gram": 3, "block_fingerprints": 15}])
def test_matches_reference_on_injected_passages_short_items_and_edge_cases(
    spark, options
):
    rows, items = make_contaminated_corpus()
    result_df = find_contamination(
        table(spark, rows), table(spark, items, "benchmark"), **options
    )
    assert to_multiset(result_df) == to_multiset(reference_contamination(rows, items))


def test_word_pattern_uses_explicit_separators_instead_of_ranges(spark):
    rows = [(code, f"Two{chr(code)}words") for code in (*range(258), 0xFFFF, 0x1F3AD)]
    items = [(1, "two words")]
    result_df = find_contamination(table(spark, rows), table(spark, items, "benchmark"))
    assert to_multiset(result_df) == to_multiset(reference_contamination(rows, items))
    assert "-" not in WORD_PATTERN


def test_finds_all_windows_when_hashes_tie(spark):
    rng = random.Random(6)
    rows, items = (
        [(row_id, " ".join(rng.choices("ab", k=60))) for row_id in range(n)]
        for n in (150, 10)
    )
    result_df = find_contamination(
        table(spark, rows), table(spark, items, "benchmark"), gram=2
    )
    assert to_multiset(result_df) == to_multiset(reference_contamination(rows, items))


def test_winnowing_covers_every_window_at_expected_density(spark):
    words_df = spark.range(1).select(
        split(lit(random_text(1, 5007)), " ").alias("words")
    )
    positions = [row.place for row in winnow(words_df, 8, 6).select("place").collect()]
    assert all(
        0 < current - previous <= 6
        for previous, current in zip([-1, *positions], [*positions, 5000])
    )
    assert len(positions) == pytest.approx(5000 * 2 / 7, rel=0.1)


def test_sample_corpus_matches_reference_without_python_udfs(spark, medium_data):
    reference_rows = reference_contamination(
        read_sample_rows(medium_data, "documents"),
        read_sample_rows(medium_data, "benchmark"),
    )
    expected = [
        (
            *counts,
            len(items),
            sha256(",".join(sorted(map(str, items))).encode()).hexdigest(),
            contaminated,
        )
        for *counts, _, items, contaminated in reference_rows
    ]
    report_df = contamination_report(spark, medium_data)
    assert any(row[-1] for row in expected)
    assert to_multiset(report_df) == to_multiset(expected)
    assert not re.search("Python|Arrow|Pandas", executed_plan(report_df))


def test_only_contaminated_rows_are_dropped(spark):
    rows, items = make_contaminated_corpus()
    clean_rows = [
        row
        for row, report in zip(rows, reference_contamination(rows, items))
        if not report[-1]
    ]
    assert to_multiset(
        drop_contaminated(table(spark, rows), table(spark, items, "benchmark"))
    ) == to_multiset(table(spark, clean_rows))


def test_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], "benchmark")
        ).collect()
        == []
    )
    result_df = find_contamination(
        table(spark, [(1, "a")]), table(spark, [], "benchmark")
    )
    assert to_multiset(result_df) == to_multiset([(1, 1, 0, [], [], False)])
