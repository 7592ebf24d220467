"""Tests for the ML models: holdout accuracy, data leakage, and edge cases."""

import math
import random
import shutil
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from propgraph.learning.matching import match_persons
from propgraph.learning.segments import cluster_by_category_shares
from propgraph.learning.voting import predict_labels_by_vote
from propgraph.operators.frames import create_local_df
from propgraph.plans import collaboration, predictions, trade_analytics
from propgraph.session import run_concurrently
from tests.support import (
    to_multiset,
    query,
    parametrize_job,
    write_parquet,
    write_tables,
)


def copy_with_replaced_table(data_dir, tmp_path, table_name, sql):
    """Copy the dataset, replace one table with the result of ``sql``, and return the new path."""
    shutil.copytree(data_dir, tmp_path / "altered")
    write_parquet(
        tmp_path / "altered" / f"{table_name}.parquet", table_name, query(data_dir, sql)
    )
    return str(tmp_path / "altered")


def run_on_each(spark, job, *data_dirs):
    return run_concurrently(
        spark,
        *(
            lambda data_dir=data_dir: job(spark, data_dir).collect()
            for data_dir in data_dirs
        ),
    )


@parametrize_job(predictions.predict_missing_genre, "medium_data")
def test_genre_predictions_beat_majority_class_baseline(result, medium_data):
    genres = dict(
        query(
            medium_data,
            "SELECT movie_id, list(genre) FROM view_movie_genres GROUP BY movie_id",
        )
    )
    train_counts = Counter(
        genre
        for movie, genre_list in genres.items()
        if movie % 5
        for genre in genre_list
    )
    rows = result.collect()
    movies = [
        movie
        for (movie,) in query(medium_data, "FROM view_movie_ids")
        if movie not in genres or not movie % 5
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (movie, movie in genres) for movie in movies
    )
    assert all(row.predicted_genre in train_counts for row in rows)

    held_out, [(majority_genre, _)] = [
        row for row in rows if row.held_out
    ], train_counts.most_common(1)
    accuracy = fmean(row.predicted_genre in genres[row.movie_id] for row in held_out)
    assert (
        accuracy
        >= fmean(majority_genre in genres[row.movie_id] for row in held_out) + 0.25
    )


def test_held_out_genres_do_not_leak_into_predictions(spark, awkward_data, tmp_path):
    altered_dir = copy_with_replaced_table(
        awkward_data,
        tmp_path,
        "title_basics",
        "SELECT * REPLACE (if(movie_id % 5 = 0 AND len(genre_list) > 0, 'Leak', genres) AS genres) FROM view_titles",
    )
    original_rows, altered_rows = run_on_each(
        spark, predictions.predict_missing_genre, awkward_data, altered_dir
    )
    assert to_multiset(original_rows) == to_multiset(altered_rows)


@parametrize_job(predictions.predict_links, "medium_data")
def test_link_prediction_recovers_held_out_edges(result, medium_data):
    edges = set(query(medium_data, "FROM view_neighbours"))
    held_out = {(src, dst) for src, dst in edges if src % 10 == dst % 10}
    rankings = defaultdict(list)
    for row in sorted(result.collect(), key=lambda row: row.place):
        rankings[row.node_id].append((-row.score, row.suggested_id))
        assert row.place == len(rankings[row.node_id]) <= 10
    assert all(ranking == sorted(set(ranking)) for ranking in rankings.values())
    predicted = {(src, dst) for src, ranking in rankings.items() for _, dst in ranking}
    assert all(src != dst for src, dst in predicted)
    assert predicted & edges <= held_out
    assert len(predicted & held_out) >= 0.3 * len(held_out)


def test_held_out_edges_do_not_leak_into_predictions(spark, awkward_data, tmp_path):
    sql = "FROM trade_edges WHERE (start_id::HUGEINT - end_id) % 10 <> 0"
    altered_dir = copy_with_replaced_table(awkward_data, tmp_path, "trade_edges", sql)
    original_rows, altered_rows = run_on_each(
        spark, predictions.predict_links, awkward_data, altered_dir
    )
    assert to_multiset(original_rows) == to_multiset(altered_rows)


def test_each_rare_genre_group_forms_its_own_cluster(spark):
    common_rows = [
        (item, f"common {genre}", 1) for item in range(100) for genre in range(60)
    ]
    rare_rows = [
        (1000 * group + item, f"rare {group}", 3)
        for group in range(1, 8)
        for item in range(20)
    ]
    counts_df = create_local_df(
        spark, common_rows + rare_rows, "item_id bigint, category string, count bigint"
    )
    rows = cluster_by_category_shares(counts_df, 8).collect()
    assert (
        len({row.segment for row in rows})
        == len({(row.item_id // 1000, row.segment) for row in rows})
        == 8
    )
    assert sum(row.distance for row in rows) == pytest.approx(0, abs=1e-9)


def test_vote_includes_contributor_with_many_genres(spark):
    contributor_labels = [(item, f"genre {item % 12}") for item in range(25)]
    labels_df = create_local_df(
        spark,
        contributor_labels + [(item, "commonest") for item in range(50, 90)],
        "item_id bigint, label string",
    )
    links_df = create_local_df(
        spark,
        [(item, 1) for item in (*range(25), 99)],
        "item_id bigint, contributor bigint",
    )
    assert to_multiset(
        predict_labels_by_vote(
            create_local_df(spark, [(99,)], "item_id bigint"), links_df, labels_df
        )
    ) == to_multiset([(99, "genre 0")])


def test_unrelated_credits_do_not_affect_match_scores(spark):
    # Fictional names. Both records share the same five collaborators, who each have forty movies.
    persons = [(1, "Tobiah Ostrander", 1970, None), (2, "Tobiah Ostarnder", 1970, None)]
    persons = create_local_df(
        spark, persons, "person_id bigint, name string, birth int, death int"
    )
    links = [
        (1, 0),
        (2, 1),
        *((person, movie) for person in range(10, 15) for movie in range(40)),
    ]
    baseline_matches, matches_with_unrelated = (
        match_persons(
            persons, create_local_df(spark, rows, "person_id bigint, movie_id bigint")
        ).collect()
        for rows in (links, links + [(i, i) for i in range(100, 5000)])
    )
    assert baseline_matches == matches_with_unrelated
    assert baseline_matches[0].collaborator_overlap > 0


def test_misspelt_names_are_matched_by_dates_or_collaborators(spark, tmp_path):
    # All names are fictional. Persons 100 to 399 are duplicates of one record with different keys.
    persons = {
        1: ("Marisol Quenneville", "1950", None),
        2: ("MARISOL  Quennevile", "1950", "2001"),
        3: ("Marisol Quenneville", "1983", None),
        4: ("Tobiah Ostrander", None, None),
        5: ("Tobiah Ostarnder", "1970", None),
        6: ("Tobiah Ostrander", None, None),
        7: ("Zoë Álvarez-Núñez", "1960", "2010"),
        8: ("Zoe Alvarez-Nunez", "1960", "2010"),
        9: ("Zoe Alvarez-Nunez", "1960", "1999"),
        10: (None, "1950", None),
        11: (" ", "1950", None),
        **dict.fromkeys(range(100, 400), ("Common Name", "1900", None)),
    }
    crews = {"tt1": [4, 20, 21, 22], "tt2": [5, 20, 21, 22], "tt3": [6, 30, 31]}
    data_dir = write_tables(
        tmp_path,
        name_basics=[
            (f"nm{person_id}", *values, None, None)
            for person_id, values in persons.items()
        ],
        title_principals=[
            (tconst, "1", f"nm{person_id}", "actor", None, None)
            for tconst, crew in crews.items()
            for person_id in crew
        ],
    )
    matches = predictions.match_persons_fuzzy(spark, data_dir).collect()
    matched_pairs = sorted(
        (row.person_id - 200_000_000, row.matched_id - 200_000_000) for row in matches
    )
    assert matched_pairs == [
        (2, 1),
        (5, 4),
        (8, 7),
        *((person_id, 100) for person_id in range(101, 400)),
    ]


def test_all_records_with_duplicate_key_are_match_candidates(spark, tmp_path):
    # Fictional names. Two different people share key 1, and neither should prevent 3 and 4 from matching.
    records = [
        ("nm1", "Ilse Varnhold", "1950", "1999"),
        ("nm1", "Corvin Adeyle", "1980", None),
        ("nm2", "Corvin Adeyl", "1980", None),
        ("nm3", "Ilse Varnhold", "1950", "2020"),
        ("nm4", "Ilse Varnhold", "1950", "2020"),
    ]
    data_dir = write_tables(
        tmp_path, name_basics=[(*record, None, None) for record in records]
    )
    matches = predictions.match_persons_fuzzy(spark, data_dir).collect()
    assert sorted((row.person_id % 10, row.matched_id % 10) for row in matches) == [
        (2, 1),
        (4, 3),
    ]


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_movie_rating,
        predictions.predict_missing_genre,
        predictions.predict_links,
        predictions.cluster_people_by_genre,
        predictions.node_embeddings,
        predictions.match_persons_fuzzy,
        collaboration.modularity_communities,
        trade_analytics.approx_betweenness,
    ],
)
@pytest.mark.parametrize("data", ["empty_data"])
def test_empty_tables_produce_empty_result(result):
    assert result.collect() == []
