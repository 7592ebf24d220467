"""Tests for intermediate result size in person matching when many unrelated names are similar."""

from propgraph.learning.matching import match_persons
from propgraph.operators.frames import create_local_df
from tests.support import scratch_sizes


def test_similar_names_without_shared_attributes_do_not_inflate_intermediate_results(
    spark,
):
    # Fictional names that differ in their last character. Only persons 0 and 300 share a birth year or a movie.
    persons = [
        (person, f"Tobiah Ostrande{chr(0x4E00 + person)}", 1500 + person % 300, None)
        for person in range(301)
    ]
    links = [(person, person % 300) for person in range(301)]
    with scratch_sizes() as sizes:
        matches = match_persons(
            create_local_df(
                spark, persons, "person_id bigint, name string, birth int, death int"
            ),
            create_local_df(spark, links, "person_id bigint, movie_id bigint"),
        ).collect()
    assert [
        (row.person_id, row.matched_id, row.collaborator_overlap) for row in matches
    ] == [(300, 0, 1.0)]
    assert max(sizes) <= len(persons)
