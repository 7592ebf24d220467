"""Test Merkle trees: root hash equality, similarity, and edit locations."""

import re

import pytest
from pyspark.sql.functions import col, lit

from propgraph.llm.__main__ import main
from propgraph.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from propgraph.operators.frames import create_local_df
from tests.llm.corpora import edge_case_documents, random_text, table, write_corpus
from tests.support import to_multiset, executed_plan

LINES = [f"{random_text(seed, 8)} 🎭\n" for seed in range(200)]


def build_merkle_trees(spark, versions):
    texts_df = create_local_df(spark, versions, "doc_id bigint, old string, new string")
    return texts_df.select(
        "doc_id", *(merkle_tree(col(name)).alias(name) for name in ("old", "new"))
    )


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    texts = [text for _, text in edge_case_documents()] + [
        "a\nb",
        "a\nb\n",
        "a\n\nb",
        "\na\nb",
        "b\na",
        "ab",
        "a\n" * 30_000,
    ]
    fingerprints_df = fingerprint_documents(table(spark, enumerate(texts)))
    rows = fingerprints_df.collect()
    distinct_texts = {text or "" for text in texts}
    assert len({(texts[doc_id] or "", tree.root) for doc_id, tree in rows}) == len(
        distinct_texts
    )
    assert len({tree.root for _, tree in rows}) == len(distinct_texts)
    for doc_id, tree in rows:
        assert sum(
            leaf.length for section in tree.sections for leaf in section.paragraphs
        ) == len(texts[doc_id] or "")
    assert not re.search("Python|Arrow|Pandas", executed_plan(fingerprints_df))
    assert fingerprint_documents(table(spark, [])).collect() == []


def test_insertion_changes_only_its_own_branch(spark):
    _, old, new = build_merkle_trees(
        spark, [(1, "".join(LINES), "".join([*LINES[:50], "new\n", *LINES[50:]]))]
    ).first()
    assert len(old.sections) > 10
    assert (
        len(
            {section.digest for section in old.sections}
            - {section.digest for section in new.sections}
        )
        <= 1
    )


def test_similarity_is_fraction_of_characters_in_shared_sentences(spark):
    cases = {
        ("aaa\nb", "aaa\nccc"): 8 / 12,
        ("a", "b"): 0,
        ("a", None): 0,
        (None, ""): 1,
        ("a\nb", "a\nb"): 1,
    }
    cases["One. Two.", "One. Three."] = 8 / 20
    trees_df = build_merkle_trees(
        spark, [(doc_id, *texts) for doc_id, texts in enumerate(cases)]
    )
    actual = dict(
        trees_df.select("doc_id", tree_similarity(col("old"), col("new"))).collect()
    )
    assert actual == pytest.approx(dict(enumerate(cases.values())))


def test_edits_are_located_in_both_texts(spark):
    old = "".join(LINES)
    new = "".join(
        [
            *LINES[:20],
            "inserted\n",
            *LINES[20:90],
            "changed\n",
            *LINES[91:150],
            *LINES[151:],
        ]
    )

    def make_span(change_type, text, line):
        return change_type, text.index(line), text.index(line) + len(line)

    edits = [make_span("added", new, line) for line in ("inserted\n", "changed\n")]
    edits += [make_span("removed", old, LINES[index]) for index in (90, 150)]
    versions = [(1, old, new), (1, old, new), (None, old, old), (1, None, "x")]
    expected = [(1, edits), (1, edits), (None, []), (1, [("added", 0, 1)])]
    assert to_multiset(
        locate_edits(build_merkle_trees(spark, versions))
    ) == to_multiset(expected)
    assert locate_edits(build_merkle_trees(spark, [])).collect() == []


def test_cli_writes_trees_that_can_be_reloaded_and_compared(spark, tmp_path):
    main(
        [
            "document_fingerprints",
            write_corpus(tmp_path, documents=[(1, "a\nb\n")]),
            str(tmp_path / "out"),
        ]
    )
    versions_df = spark.read.parquet(str(tmp_path / "out/result")).withColumn(
        "new", merkle_tree(lit("a\n"))
    )
    assert to_multiset(locate_edits(versions_df, old="tree")) == to_multiset(
        [(1, [("removed", 2, 4)])]
    )
