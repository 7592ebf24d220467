"""Tests for repeated passage removal against a reference that counts every sliding window."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from propgraph.llm.jobs import repeated_passage_report
from propgraph.llm.repeats import remove_repeats
from propgraph.llm.suffix_sort import repeated_suffixes
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_documents,
    random_text,
    read_sample_rows,
    table,
)
from tests.support import to_multiset


def reference_remove_repeats(rows, window_size):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(data[start : start + window_size])
        for data in texts
        for start in range(len(data) - window_size + 1)
    )
    for row, data in zip(rows, texts):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if window_counts[hash(data[start : start + window_size])] > 1:
                repeat_mask[start : start + window_size] = b"x" * window_size
        deduplicated = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        yield row[0], len(data), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], deduplicated


@given(
    st.lists(
        st.sampled_from([b"a" * 30, b"\0" * 25, b"\xff", b"ab" * 20]), max_size=12
    ),
    st.integers(1, 90),
)
def test_suffix_sort_finds_exactly_the_repeated_windows(parts, depth):
    data = b"".join(parts) + b"." * depth
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    actual = repeated_suffixes(
        data, np.arange(len(windows)), np.zeros(len(windows)), depth
    )
    assert sorted(actual) == [
        start for start, window in enumerate(windows) if windows.count(window) > 1
    ]


def test_handles_threshold_lengths_overlaps_and_edge_cases(spark):
    passage = random_text("passage", 300)
    multibyte_text = random_text("foreign", 80, "äöü東京🎭")
    texts = [f"{seed}{passage[:size]}{seed}" for seed, size in ((1, 399), (2, 399))]
    texts += [f"{seed}{passage[500:900]}{seed}" for seed in (3, 4)]
    texts += [
        "a" * 400,
        "b" * 401,
        "xy" * 3000,
        f"é{multibyte_text}è",
        f"ĩ{multibyte_text}ê",
        passage[1000:1200],
        passage[1200:1400],
    ]
    texts += [
        passage[1000:1400],
        random_text(5, 100) + random_text(6, 50) + random_text(5, 100),
    ]
    texts += [
        apply_random_edits(random_text("family", 400), seed, 4) for seed in range(30)
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    rows.append((99, rows[-1][1][261_800:263_000]))
    assert to_multiset(remove_repeats(table(spark, rows))) == to_multiset(
        reference_remove_repeats(rows, 400)
    )


@pytest.mark.parametrize("bucket_suffixes", [1 << 19, 60])
def test_skewed_suffix_bucket_is_repartitioned_until_it_fits_a_task(
    spark, bucket_suffixes
):
    rng = random.Random(1)
    line = random_text("line", 10)[:40]

    def random_context():
        return "".join(rng.choices("ab", k=rng.randrange(30)))

    rows = [
        (doc_id, random_context() + line + random_context()) for doc_id in range(300)
    ]
    actual_df = remove_repeats(
        table(spark, rows), min_bytes=48, bucket_suffixes=bucket_suffixes
    )
    assert to_multiset(actual_df) == to_multiset(reference_remove_repeats(rows, 48))


def test_sample_corpus_report_matches_reference(spark, small_data):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_remove_repeats(
            read_sample_rows(small_data, "documents"), 400
        )
    ]
    assert to_multiset(repeated_passage_report(spark, small_data)) == to_multiset(
        expected
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []
