"""Test language identification: held-out accuracy, backoff, and undetermined languages."""

from statistics import fmean
from zlib import crc32

import pytest
from pyspark.sql.functions import col

from propgraph.llm.jobs import language_predictions
from propgraph.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import (
    edge_case_documents,
    random_text,
    read_sample_rows,
    table,
    write_corpus,
)
from tests.support import to_multiset


def is_held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2


def identify(spark, model, texts):
    predictions_df = table(spark, enumerate(texts)).select(
        "doc_id", model.identify(col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_accuracy_on_held_out_documents(spark, medium_data):
    languages = {
        doc_id: language
        for doc_id, _, language, *_ in read_sample_rows(medium_data, "documents")
    }
    rows = language_predictions(spark, medium_data).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, is_held_out(doc_id)) for doc_id in languages
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        fmean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        >= 0.97
    )


def test_held_out_labels_do_not_leak_and_edge_cases_get_predictions(
    spark, small_data, tmp_path
):
    rows = read_sample_rows(small_data, "documents") + [
        (*row, None) for row in edge_case_documents()
    ]
    relabelled_rows = [
        (*row[:2], "leak" if is_held_out(row[0]) else row[2]) for row in rows
    ]
    baseline = language_predictions(
        spark, write_corpus(tmp_path / "first", documents=rows)
    ).collect()
    assert to_multiset(
        language_predictions(
            spark, write_corpus(tmp_path / "second", documents=relabelled_rows)
        )
    ) == to_multiset(baseline)
    assert len(baseline) == len(rows)
    assert {
        row.doc_id for row in baseline if (row.lang_pred, row.score) == ("und", 0)
    } >= {-1, -2, -3, None}


def test_prefers_known_words_and_backs_off_for_unknown_words(spark):
    examples = [
        (1, "abab abab abab cd", "one"),
        (2, "abab cdcd cdcd cdcd", "two"),
        (3, "zz", None),
        (4, None, "six"),
    ]
    model = train_language_model(table(spark, examples))
    predictions = identify(
        spark,
        model,
        ["ABAB!", "cd", "dcdcdc", "qaq", "abab 東京", "東京", "zz", "12 ́ ?", None],
    )
    assert model.languages == ["one", "two"]
    assert predictions[0] == ("one", pytest.approx(3 / 4))
    assert [language for language, _ in predictions[1:4]] == ["one", "two", "one"]
    assert predictions[4:] == [
        ("one", pytest.approx(3 / 8)),
        ("one", 0),
        ("one", 0),
        ("und", 0),
        ("und", 0),
    ]


def test_model_respects_max_features_and_filter_preserves_columns(spark):
    alphabets = {"one": "abcdef", "two": "defghi"}
    examples = [
        (1, random_text(language, 5000, alphabet), language)
        for language, alphabet in alphabets.items()
    ]
    model = train_language_model(table(spark, examples), max_features=100)
    assert all(0 < len(features) <= 100 for features, _ in model.tables.value)

    valid_rows = [
        (1, random_text(1, 20, "abcdef")),
        (None, random_text(2, 50_000, "defghi")),
        (5, "abc" * 1_000_000),
    ]
    filtered_df = filter_by_language_score(
        table(spark, [*valid_rows, (2, None), (3, "1234"), (4, "東京 大阪")]), model
    )
    assert to_multiset(filtered_df) == to_multiset(table(spark, valid_rows))


def test_recognizes_words_outside_broadcast_vocabulary(spark):
    examples = [(1, "abab abab abab xyz", "one"), (2, "cdcd cdcd cdcd", "two")]
    model = train_language_model(table(spark, examples), max_features=2)
    filtered_df = filter_by_language_score(table(spark, [(1, "xyz"), (2, "qq")]), model)
    assert [row.doc_id for row in filtered_df.collect()] == [1]
    with pytest.raises(ValueError, match="identify_languages"):
        model.identify(col("text"))


@pytest.mark.parametrize("max_features", [0, 100])
def test_predictions_are_independent_of_broadcast_size(spark, max_features):
    train_df = table(
        spark,
        [
            (1, random_text(1, 900, "abcdef"), "one"),
            (2, random_text(2, 700, "bcdefg"), "two"),
        ],
    )
    texts = [
        *random_text(1, 40, "abcdef").split(),
        *(random_text(seed, 3, "abcdefgxy") for seed in range(200)),
    ]
    texts += [None, "", "12 ?", "東京", "abc 東京", "abc 東京", "fed fed fed"]
    expected = identify(spark, train_language_model(train_df), texts)
    model = train_language_model(train_df, max_features=max_features)
    rows = sorted(identify_languages(table(spark, enumerate(texts)), model).collect())
    assert [row[1:] for row in rows] == [
        (language, pytest.approx(score, abs=1e-5)) for language, score in expected
    ]
    assert identify_languages(table(spark, []), model).collect() == []


def test_empty_training_set(spark, tmp_path):
    model = train_language_model(table(spark, []))
    assert identify(spark, model, ["word"]) == [("und", 0)]
    filtered_df = filter_by_language_score(
        table(spark, [(1, "word"), (2, "12"), (3, None)]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
    assert language_predictions(spark, write_corpus(tmp_path)).collect() == []
