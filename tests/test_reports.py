"""Tests for tie-breaking and null handling in the movie reports, on a catalogue small enough to verify by hand."""

import pytest

from propgraph.plans import movie_reports
from tests.support import to_multiset, write_tables

MOVIE, PERSON = 100_000_000, 200_000_000


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    titles = [("tt1", "1999", "A"), ("tt01", "1989", "A,B"), ("tt2", "1981", "A")]
    titles += [("tt3", "x", "A"), ("tt4", "2001", "B")]
    ratings = [
        ("tt1", "9", "10"),
        ("tt1", "7", "100"),
        ("tt1", "8", "100"),
        ("tt2", "8", "300"),
        ("tt3", "8", "100"),
    ]
    ratings += [("tt4", "n/a", "500"), ("tt9", "2", "99")]
    credits = [
        ("tt2", "nm1"),
        ("tt1", "nm1"),
        ("tt1", "nm1"),
        ("tt9", "nm1"),
        ("tt4", "nm2"),
        ("tt8", "nm7"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        title_basics=[
            dict(zip(("tconst", "start_year", "genres"), title)) for title in titles
        ],
        title_ratings=ratings,
        name_basics=[{"nconst": f"nm{i}"} for i in (1, 2, 3)],
        title_principals=[
            (title, "1", person, "actor", None, None) for title, person in credits
        ],
    )


def test_person_careers_counts_distinct_movies_and_breaks_ties_by_lowest_id(
    spark, catalogue
):
    assert to_multiset(movie_reports.person_careers(spark, catalogue)) == to_multiset(
        [
            (PERSON + 1, 3, 1981, 1989, 6.0, MOVIE + 1),
            (PERSON + 2, 1, 2001, 2001, None, None),
            (PERSON + 7, 1, None, None, None, None),
        ]
    )


def test_decade_ratings_are_null_without_votes_and_exclude_movies_without_year(
    spark, catalogue
):
    assert to_multiset(
        movie_reports.genre_decade_ratings(spark, catalogue)
    ) == to_multiset(
        [
            ("A", 1980, 2, 2, 400, 8.0),
            ("B", 1980, 1, 1, 100, 8.0),
            ("B", 2000, 1, 0, 0, None),
        ]
    )


def test_rating_ties_are_broken_by_votes_then_id(spark, catalogue):
    assert to_multiset(
        movie_reports.top_movies_per_genre(spark, catalogue)
    ) == to_multiset(
        [
            ("A", 1, MOVIE + 2, 8.0, 300),
            ("A", 2, MOVIE + 1, 8.0, 100),
            ("A", 3, MOVIE + 3, 8.0, 100),
            ("B", 1, MOVIE + 1, 8.0, 100),
        ]
    )


def test_degrees_include_duplicate_credits_and_exclude_dangling_credits(
    spark, catalogue
):
    person_rows = [
        ("Person", 0, 1, PERSON + 3),
        ("Person", 1, 1, PERSON + 2),
        ("Person", 3, 1, PERSON + 1),
    ]
    movie_rows = [
        ("Movie", 0, 1, MOVIE + 3),
        ("Movie", 1, 2, MOVIE + 2),
        ("Movie", 2, 1, MOVIE + 1),
    ]
    assert to_multiset(
        movie_reports.degree_distribution(spark, catalogue)
    ) == to_multiset(person_rows + movie_rows)
