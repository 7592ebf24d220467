"""Tests for mapping raw tables to a graph with specs, using a small synthetic library catalogue."""

from dataclasses import replace
from functools import partial

import pytest

from propgraph import Field, Lookup, NodeSpec, RelationshipSpec, TypeByCell, build_graph
from propgraph.functions.ids import hash_id, prefixed_id
from propgraph.functions.lists import parse_list
from propgraph.operators.frames import create_local_df
from tests.support import to_multiset

BOOK_KEY = Field.key("book_id", "code", partial(prefixed_id, prefix="bk", offset=1000))
READER_KEY = Field.key(
    "reader_id", "card", partial(prefixed_id, prefix="rd", offset=2000)
)
TAG_KEY = Field("tag_id", "tag", hash_id)
TAG_LIST_FIELD = Field("tag", "tags", parse_list)

BOOKS = NodeSpec(
    label="Book",
    table="books",
    key=BOOK_KEY,
    properties=[Field.integer("pages", "page.count")],
    lookups=[Lookup("prices", [Field.decimal("price", "price")])],
)
TAGS = NodeSpec(
    label="Tag",
    table="books",
    for_each=TAG_LIST_FIELD,
    distinct=True,
    key=TAG_KEY,
    properties=[Field.verbatim("name", "tag")],
)
TAGGED = RelationshipSpec(
    rel_type="TAGGED",
    table="books",
    for_each=TAG_LIST_FIELD,
    start=BOOK_KEY,
    end=TAG_KEY,
)
LOANS = RelationshipSpec(
    rel_type=TypeByCell(
        "action",
        {"out": "BORROWED", "renew": "BORROWED", "hold": "RESERVED", "lost": "LOST"},
    ),
    table="loans",
    for_each=Field("code", "codes", parse_list),
    start=READER_KEY,
    end=BOOK_KEY,
    properties_by_type={"BORROWED": [Field("days", "days")]},
)


@pytest.fixture
def tables(spark):
    books = [
        ("bk1", "10", "a,b,a"),
        ("bk2", "\\N", "\\N"),
        ("bk3", "ten", "c"),
        ("bkx", "1", "d,d"),
        ("bky", "1", ""),
    ]
    prices = [("bk1", "9.5"), ("bk1", "8"), ("bk02", "1"), ("bk2", "free")]
    loans = [
        ("rd1", "bk1,oops,bk2", "out", "7"),
        ("rd2", "bk1", "hold", "3"),
        ("?", "bk1,bk2", "renew", "1"),
    ]
    return {
        "books": create_local_df(
            spark, books, "code string, `page.count` string, tags string"
        ),
        "prices": create_local_df(spark, prices, "code string, price string"),
        "loans": create_local_df(
            spark,
            [*loans, ("?", "bk1", "browse", None)],
            "card string, codes string, action string, days string",
        ),
    }


def rejection_reasons(result):
    return to_multiset(result.rejected.select("table_name", "cell", "reason"))


def test_lookup_joins_on_raw_key_after_validating_both_tables(tables):
    result = BOOKS.build(tables)
    assert to_multiset(result.accepted.nodes().drop("node_labels")) == to_multiset(
        [(1001, 10, 9.5), (1001, 10, 8.0), (1002, None, None)]
    )
    bad_keys = [("books", "bkx", "bad_key"), ("books", "bky", "bad_key")]
    assert rejection_reasons(result) == to_multiset(
        [*bad_keys, ("books", "ten", "bad_int"), ("prices", "free", "bad_float")]
    )


def test_distinct_list_elements_become_nodes_regardless_of_other_columns(tables):
    result = TAGS.build(tables)
    assert to_multiset(result.accepted.nodes()) == to_multiset(
        (ord(name), ["Tag"], name) for name in "abcd"
    )
    assert not rejection_reasons(result)


def test_row_with_invalid_key_is_rejected_once_and_only_if_list_is_non_empty(tables):
    result = TAGGED.build(tables)
    expected = [(1001, ord("a")), (1001, ord("b")), (1001, ord("a")), (1003, ord("c"))]
    assert to_multiset(
        result.accepted.relationships().select("start_id", "end_id")
    ) == to_multiset(expected)
    assert rejection_reasons(result) == to_multiset([("books", "bkx", "bad_key")])


def test_types_are_mapped_from_column_and_invalid_elements_are_rejected_individually(
    tables,
):
    result = LOANS.build(tables)
    assert to_multiset(result.accepted.relationships().drop("edge_id")) == to_multiset(
        [
            (2001, 1001, "BORROWED", "7"),
            (2001, 1002, "BORROWED", "7"),
            (2002, 1001, "RESERVED", None),
        ]
    )
    assert to_multiset(result.accepted.relationship_types()) == to_multiset(
        [("BORROWED",), ("RESERVED",), ("LOST",)]
    )
    assert "days" not in result.accepted.relationships("RESERVED").columns
    assert rejection_reasons(result) == to_multiset(
        [("loans", "oops", "bad_key"), ("loans", "?", "bad_key")]
    )


def test_filtered_out_rows_are_neither_accepted_nor_rejected(tables):
    result = (
        replace(BOOKS, lookups=[])
        .restricted("code < 'bk3'")
        .restricted("tags LIKE 'a%' OR true")
        .build(tables)
    )
    assert result.accepted.nodes().count() == 2
    assert not rejection_reasons(result)


def test_build_graph_deduplicates_rejections_across_node_and_relationship_specs(tables):
    assert rejection_reasons(
        build_graph(tables, [BOOKS, TAGS, TAGGED])
    ) == rejection_reasons(BOOKS.build(tables))
    assert rejection_reasons(build_graph(tables, [TAGS, TAGGED])) == rejection_reasons(
        TAGGED.build(tables)
    )
