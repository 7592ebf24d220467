"""Test that license scanning distinguishes all templates and resolves close matches by wording."""

import pytest

from propgraph.llm.jobs import license_report
from propgraph.llm.license_templates import GRANTS, TEMPLATES, TEXTS, Template
from propgraph.llm.licenses import scan_licenses
from tests.llm.corpora import edge_case_documents, random_text, read_sample_rows, table
from tests.support import to_multiset, executed_plan

ENGLISH_TEXT = "This is the source of the program that we use for the work of our office, and it is free of any cost. "


def scan(spark, texts, **options):
    return (
        scan_licenses(table(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("around", ["", random_text(1, 200) + " ", ENGLISH_TEXT * 9])
def test_detects_every_template_at_exact_offsets(spark, around):
    rows = scan(
        spark, [f"🎭 {around}{template.wording}\n{around}" for template in TEMPLATES]
    )
    for template, row in zip(TEMPLATES, rows):
        assert [
            (finding.license, finding.form, finding.status) for finding in row.findings
        ] == [(*template[:2], "exact")]
        [finding], text = row.findings, f"🎭 {around}{template.wording}"
        assert text[finding.start : finding.end] == template.wording.strip().rstrip(".")
        assert finding.reduction > 0


def test_wording_differences_confirm_or_reject_best_match(spark):
    cases = {
        "Released under the MIT Licence.": (["MIT"], "reworded", ["licensed ->"]),
        "# LICENSED\n# under the mit\n# license": (["MIT"], "exact", []),
        "This is not licensed under the MIT License.": ([], "altered", ["-> not"]),
        "Licensed under the Apache License, Version 1.1": ([], "altered", ["2.0 ->"]),
        TEXTS["MIT"].replace("any person", "anybody"): (
            ["MIT"],
            "reworded",
            ["any person -> anybody"],
        ),
        TEXTS["MIT"].replace("hereby", "hereby not"): ([], "altered", ["-> not"]),
    }
    actual = [
        (
            row.licenses,
            *((finding.status, finding.differences) for finding in row.findings),
        )
        for row in scan(spark, cases)
    ]
    assert actual == [
        (licenses, (status, differences))
        for licenses, status, differences in cases.values()
    ]


def test_detects_notice_regardless_of_compression_gain(spark):
    # Synthetic prefixes after which a notice can compress worse with its own template than without it.
    texts = [
        "Blehaor iner erth from as, ther it anes ly ndanre ererat.",
        "And therhean is the is esndha.\nThenwhan moron a this tionhe. idiot\nNt onor. The of it.",
        "Threednt asouened. Reorin, hainha.\nAnd therhean is the is esndha.",
    ]
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    rows = scan(
        spark, [f"{text}\n{notice}" for text in texts for notice in notices.values()]
    )
    assert [row.licenses for row in rows] == [[name] for name in notices] * len(texts)


def test_detects_alterations_through_final_clause(spark):
    # The altered clauses are synthetic test data.
    cases = {
        TEXTS["Zlib"]
        .replace("must be plainly", "must not be plainly")
        .replace("may not", "may"): ["-> not", "not ->"],
        TEXTS["MIT"].replace("In no event", "In any event"): ["no -> any"],
        TEXTS["ISC"].replace("disclaims", "never disclaims"): ["-> never"],
        TEXTS["BSD-2-Clause"].replace("even if advised", "not if advised"): [
            "even -> not"
        ],
    }
    actual = [
        (
            row.licenses,
            *((finding.status, finding.differences) for finding in row.findings),
        )
        for row in scan(spark, cases)
    ]
    assert actual == [([], ("altered", differences)) for differences in cases.values()]

    clause_end = "portions of the Software."
    [row] = scan(
        spark,
        [
            TEXTS["MIT"].replace(
                clause_end,
                f"{clause_end} The Software shall be used for Good, not Evil.",
            )
        ],
    )
    assert (row.licenses, [finding.status for finding in row.findings]) == (
        [],
        ["altered"],
    )


@pytest.mark.parametrize("around", ["", ENGLISH_TEXT * 9])
def test_standalone_grant_is_partial_match(spark, around):
    rows = scan(spark, [f"{around}{grant}\n{around}" for grant in GRANTS.values()])
    actual = [
        (row.licenses, [finding.status for finding in row.findings]) for row in rows
    ]
    assert actual == [([name], ["partial"]) for name in GRANTS]


def test_standalone_grant_does_not_consume_next_statement(spark):
    rows = scan(spark, [f"{GRANTS[name]}\n{TEXTS[name]}" for name in GRANTS])
    actual = [
        [(finding.license, finding.status) for finding in row.findings] for row in rows
    ]
    assert actual == [[(name, "partial"), (name, "exact")] for name in GRANTS]


def test_detects_all_statements_in_long_block(spark):
    lines = "Licensed under CC BY-NC 4.0.\nAll rights reserved.\n" * 300
    [row] = scan(spark, [random_text(2, 30_000) + "\n" + lines + TEXTS["BSD-3-Clause"]])
    assert [finding.license for finding in row.findings] == [
        "CC-BY-NC-4.0",
        "All-Rights-Reserved",
    ] * 300 + ["BSD-3-Clause"]


def test_edge_cases_and_incidental_cue_words_have_no_findings(spark):
    rows = [
        *edge_case_documents(),
        (
            1,
            "She lost her driving licence and asked permission to copyright the story.",
        ),
    ]
    scanned_df = scan_licenses(table(spark, rows))
    assert to_multiset(scanned_df) == to_multiset(
        (doc_id, [], []) for doc_id, _ in rows
    )
    assert scan(spark, []) == []


def test_custom_templates_require_matching_cue(spark):
    custom_templates = [
        Template("House", "notice", "For the eyes of the harbour office only")
    ]
    with pytest.raises(ValueError, match="cue"):
        scan(spark, [], templates=custom_templates)
    [row] = scan(
        spark,
        ["Memo. For the eyes of the harbour office only!"],
        templates=custom_templates,
        cue="harbour",
    )
    assert row.licenses == ["House"]


def test_detects_sample_corpus_notices_without_shuffle(spark, medium_data):
    notices = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "MIT": "under the mit license",
    }
    expected = [
        (doc_id, [name for name, notice in notices.items() if notice in text.lower()])
        for doc_id, text, *_ in read_sample_rows(medium_data, "documents")
    ]
    report_df = license_report(spark, medium_data)
    assert to_multiset(report_df.select("doc_id", "licenses")) == to_multiset(expected)
    assert "Exchange" not in executed_plan(report_df)
