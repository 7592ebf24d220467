"""Tests that each pipeline stage takes effect and clean documents pass through. The credential is fake."""

import corpus_pipeline
from propgraph.llm.corpus import read_corpus
from propgraph.workspace import materialize
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_documents,
    random_text,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = random_text("question", 30)
    secret = "token=k3Jx9Qm2Lp7Zr5Tw"
    texts = [
        random_text(0, 200),
        "1234 !!!",
        apply_random_edits(random_text(0, 200), 1, 2),
        f"{random_text(3, 50)} {question}",
    ]
    texts += [f"{random_text(4, 50)} {secret}", f"{random_text(5, 900)} {question}"]
    rows = [(*row, "en", "a", 0) for row in [*enumerate(texts), *edge_case_documents()]]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, question)])

    docs_df = read_corpus(spark, data_dir, "documents")
    rows_by_stage = {}
    input_dtypes = docs_df.dtypes
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows_by_stage[stage_name] = docs_df.collect()

    def get_regular_doc_ids(stage_name):
        return sorted(
            {row.doc_id for row in rows_by_stage[stage_name]} & set(range(len(texts)))
        )

    assert list(map(get_regular_doc_ids, rows_by_stage)) == [
        [0, 2, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
    ]
    assert [len(rows) for rows in rows_by_stage.values()][:4] == [12, 9, 8, 8]
    redacted_rows = set(rows_by_stage["secrets"]) - set(
        rows_by_stage["decontamination"]
    )
    assert [(row.doc_id, row.text) for row in redacted_rows] == [
        (4, f"{random_text(4, 50)} token=<SECRET>")
    ]
    assert sum(row.piece == 0 for row in rows_by_stage["packing"]) == 8


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
