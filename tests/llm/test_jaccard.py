"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from propgraph.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from propgraph.llm.jobs import near_duplicate_classes
from tests import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_documents,
    random_text,
    read_sample_rows,
    table,
)
from tests.support import to_multiset, scratch_sizes


def reference_clusters(rows, width=5, threshold="0.75"):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
            if words
        }

    shingles = [build_shingles(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap
        >= Fraction(threshold) * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    adjacency = brute_force.build_adjacency([*edges, *((b, a) for a, b in edges)])

    def get_component_id(index):
        ids = (
            rows[other][0] for other in brute_force.shortest_distances(adjacency, index)
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], len(shingles[index]), get_component_id(index), len(adjacency[index]))
        for index, row in enumerate(rows)
    ]


def make_near_duplicates():
    """Generate borderline and chained near-duplicates, many exact duplicates, and boilerplate-heavy texts."""
    base = random_text("base", 120)
    boilerplate = random_text("boilerplate", 40)
    long_text = random_text("chain", 500).split()
    texts = [apply_random_edits(base, seed, seed % 5) for seed in range(120)]
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 400, 10)]
    texts += [random_text("copied", 30)] * 150
    texts += [f"{boilerplate} {random_text(seed, seed % 15)}" for seed in range(60)]
    texts += [
        "a b",
        "A\tB",
        "a b c",
        "a b c d e f g",
        "a b c d e f g h",
        "x x x x x",
        "x " * 40,
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize("group_tokens", [1 << 18, 700])
def test_clusters_and_degrees_match_reference_regardless_of_group_size(
    spark, group_tokens
):
    rows = make_near_duplicates() + edge_case_documents()
    rows.append((1000, apply_random_edits(rows[-1][1], 1, 50)))
    assert to_multiset(
        cluster_by_jaccard(table(spark, rows), group_tokens=group_tokens)
    ) == to_multiset(reference_clusters(rows))


@pytest.mark.parametrize("width, threshold", [(1, "0.6"), (2, "0.3")])
def test_dense_random_sets(spark, width, threshold):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(14))))
        for doc_id in range(250)
    ]
    clusters_df = cluster_by_jaccard(
        table(spark, rows), width=width, threshold=float(threshold)
    )
    assert to_multiset(clusters_df) == to_multiset(
        reference_clusters(rows, width, threshold)
    )


def test_sample_corpus_matches_reference(spark, small_data):
    assert to_multiset(near_duplicate_classes(spark, small_data)) == to_multiset(
        reference_clusters(read_sample_rows(small_data, "documents"))
    )


@pytest.mark.parametrize("group_tokens", [1 << 18, 500])
def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark, group_tokens):
    rows = make_near_duplicates() + edge_case_documents()
    docs_df = table(spark, rows)
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(rows, reference_clusters(rows))
        if doc_id == component_id
    }
    deduplicated_df = drop_near_duplicates(docs_df, group_tokens=group_tokens)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df) == to_multiset(table(spark, expected))


def test_groups_sharing_only_boilerplate_are_not_compared(spark):
    # The shared passage is 4/5 of each text, giving a Jaccard similarity of 2/3. There are 2000 groups.
    rows = [
        (doc_id, f"{random_text('passage', 84)} {random_text(doc_id, 20)}")
        for doc_id in range(4000)
    ]
    with scratch_sizes() as sizes:
        clusters_df = cluster_by_jaccard(table(spark, rows), group_tokens=160)
    assert to_multiset(clusters_df) == to_multiset(
        (doc_id, 100, doc_id, 0) for doc_id, _ in rows
    )
    assert max(sizes) == len(rows)


def test_deduplicating_large_cluster_avoids_all_pairs_group_join(spark):
    # The cluster spans about 1000 groups, so an all-pairs join would produce half a million pairs.
    rows = [(doc_id, f"{random_text('family', 44)} {doc_id}") for doc_id in range(8000)]
    with scratch_sizes() as sizes:
        assert [
            row.doc_id
            for row in drop_near_duplicates(
                table(spark, rows), group_tokens=320
            ).collect()
        ] == [0]
    assert max(sizes) <= 4 * len(rows)


def test_empty_table_and_invalid_threshold(spark):
    assert cluster_by_jaccard(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        cluster_by_jaccard(table(spark, []), threshold=0)
