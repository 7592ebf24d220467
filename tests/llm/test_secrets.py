"""Tests for secret scanning against Python's ``re`` module. All credentials here are fake."""

import random
import re
from hashlib import sha1, sha256

from propgraph.llm.jobs import secret_report
from tests.llm.corpora import edge_case_documents, read_sample_rows, table, write_corpus
from tests.support import to_multiset, executed_plan

BASE_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def fake_secret(seed):
    return sha1(str(seed).encode()).hexdigest()


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            BASE_SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        doc_id,
        *(sum(span[2] == kind for span in spans) for kind in BASE_SECRET_PATTERNS),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def test_base_pattern_spans_match_reference(spark, small_data, tmp_path):
    rng = random.Random(4)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "passwd",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
        "🎭",
        "AKIA",
        "ZZ99ZZ",
    ]
    parts += [fake_secret(1)[:16], fake_secret(2)[:31], "secret="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(600)]
    texts += ["token=secret = abcdefgh", f"🎭 token={fake_secret(3)} " * 3000]
    rows = [
        *enumerate(texts),
        *edge_case_documents(),
        *read_sample_rows(small_data, "documents"),
    ]
    report_df = secret_report(spark, write_corpus(tmp_path, documents=rows))
    assert to_multiset(row[:5] for row in report_df.collect()) == to_multiset(
        reference_report(*row[:2]) for row in rows
    )
    assert not re.search("Python|Arrow|Pandas", executed_plan(report_df))


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert secret_report(spark, write_corpus(tmp_path)).collect() == []
