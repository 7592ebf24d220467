"""Edge-case tests for column expressions. The malformed values are synthetic."""

import csv
import io
import struct

import pytest
from pyspark.sql.functions import col, floor

from propgraph.functions import cells, lists
from propgraph.functions.csv_fields import quote_field, split_record
from propgraph.functions.ids import hash_id, packed_id, prefixed_id, unit_hash
from propgraph.operators.frames import create_local_df
from tests.support import settings


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_local_df(spark, [(value,) for value in inputs], f"cell {data_type}")
    return [row[0] for row in df.select(column_fn(col("cell"))).collect()]


def movie_id(cell):
    return prefixed_id(cell, "tt", 100)


CASES = {
    cells.parse_text: {" ": " ", "\\n": "\\n", " \\N": " \\N"},
    cells.parse_flag: {"1": True, "0": False, "2014": False, "true": False},
    cells.parse_int: {
        **{"+90": 90, "-007": -7, "2147483647": 2**31 - 1},
        **dict.fromkeys(["2147483648", " 12 ", "12\n", "1.5", "x", "+", "١٢"]),
    },
    cells.parse_long: {"2147483648": 2**31, str(2**63): None},
    cells.parse_float: {"6.5e0": 6.5, " .5 ": 0.5, "8.": 8.0, "1e39": None},
    cells.parse_double: {
        "1e39": 1e39,
        **dict.fromkeys(["7,5", "NaN", "Infinity", "1e999", "1d", ".", "\t1"]),
    },
    cells.normalize_name: {"  ÁNA   Vel ": "ána vel", "   ": None, "a\tb": "a\tb"},
    movie_id: {
        **{
            "tt0000012": 112,
            "12": 112,
            "1tt2": 112,
            "tt-5": 95,
            "-tt5": 95,
            f"tt{2**63 - 101}": 2**63 - 1,
        },
        **dict.fromkeys(
            [
                "tt",
                "TT1",
                "tttt1",
                "tt1tt",
                "ttt1",
                "tt1 ",
                "tt1\n",
                "+tt+1",
                f"tt{2**63 - 100}",
            ]
        ),
        **dict.fromkeys(
            [
                "tt 1",
                "tt1 2",
                "tt1.0",
                "tt1e2",
                "tt1tt2",
                "tt1\x7f",
                "tt1\u0662",
                "tt:1",
            ]
        ),
    },
    lists.parse_list: {
        ",": [],
        "a,,b,": ["a", "", "b"],
        "a, \\N,\\N, c": ["a", "\\N", "c"],
        "\x00a\x0b,b\xa0, ": ["a", "b\xa0", ""],
        '["Self","Host"]': ['["Self"', '"Host"]'],
    },
    lists.parse_json_list: {
        **{
            '["Vel, Dor", null, ""]': ["Vel, Dor", ""],
            ' ["a\\"\\u00e9"]\n': ['a"é'],
            "[]": [],
        },
        **dict.fromkeys(
            ['["cut', "[1]", "['a']", '["a"] x', '["a",]', '["a\tb"]', "null"]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parsers_return_value_or_null_without_raising(spark, parse, ansi):
    expected = {None: None, "": None, "\\N": None, **CASES[parse]}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(expected, evaluate(spark, parse, expected))) == expected


def test_prefixed_id_requires_alphabetic_prefix():
    with pytest.raises(ValueError, match="letters"):
        prefixed_id(None, "1", 0)


def test_hash_id_matches_known_values(spark):
    expected = {
        "Comedy": 2024011449,
        "Short": 79860828,
        "Sci-Fi": -1824145609,
        "": 0,
        None: None,
    }
    assert evaluate(spark, hash_id, expected) == list(expected.values())


def test_hash_id_uses_utf16_code_units(spark):
    def reference_hash(text):
        acc = 0
        for (code_unit,) in struct.iter_unpack(">H", text.encode("utf-16-be")):
            acc = (31 * acc + code_unit) % 2**32
        return acc - 2**32 * (acc >= 2**31)

    texts = ["Comédie", "e\u0301", "🎭", "a\U0010ffff\uffff\x00", "long " * 2000]
    assert evaluate(spark, hash_id, texts) == [reference_hash(text) for text in texts]


def test_packed_id_packs_in_range_parts_and_falls_back_to_distinct_negative_hashes(
    spark,
):
    pairs = [
        [high, low] for high in (-1, 0, 1, 2**60 - 1, 2**60) for low in (-1, 0, 7, 8)
    ]
    ids = evaluate(
        spark,
        lambda pair: packed_id((pair[0], 60), (pair[1], 3)),
        pairs,
        "array<bigint>",
    )
    assert len(set(ids)) == len(pairs)
    assert sorted(value for value in ids if value >= 0) == [
        0,
        7,
        8,
        15,
        2**63 - 8,
        2**63 - 1,
    ]


def test_unit_hash_is_uniform(spark):
    bucket_counts = (
        spark.range(20_000).groupBy(floor(unit_hash("id") * 10)).count().collect()
    )
    assert sorted(row[0] for row in bucket_counts) == list(range(10))
    assert all(1800 < row[1] < 2200 for row in bucket_counts)


def test_flatten_list_joins_and_removes_list_quoting(spark):
    inputs = [
        None,
        [],
        ['["Self"', '"Host"]'],
        ['["Vel', 'Dor"]'],
        ["a", None, ""],
        ['a\\"b'],
    ]
    expected = ["", "", "Self|Host", "Vel|Dor", "a|null|", 'a\\"b']
    assert evaluate(spark, lists.flatten_list, inputs, "array<string>") == expected
    assert evaluate(spark, lists.flatten_list, [[2, None, -1]], "array<int>") == [
        "2|null|-1"
    ]


def test_label_text_ignores_order_duplicates_and_nulls(spark):
    inputs = [None, [None], ["b", "B", None, "b"], ["🎭", "\uffff"]]
    assert evaluate(spark, lists.label_text, inputs, "array<string>") == [
        "",
        "",
        "B|b",
        "\uffff|🎭",
    ]


def test_quote_field_quotes_only_when_required(spark):
    expected = {
        None: None,
        "": '""',
        "a b": "a b",
        "a\\": "a\\",
        " a": '" a"',
        "a\t": '"a\t"',
        'a"b': '"a""b"',
    }
    assert evaluate(spark, quote_field, expected) == list(expected.values())


def test_quoted_fields_round_trip_through_csv_reader_and_split_record(spark):
    texts = ["", "plain", "a,b", '"', '","', "a\r\nb", "\n", " pad ", "🎭\\"]
    record = ",".join(evaluate(spark, quote_field, texts))
    assert list(csv.reader(io.StringIO(record, newline=""), strict=True)) == [texts]
    assert evaluate(spark, split_record, [record]) == [texts]


def test_split_record_distinguishes_null_from_empty_and_rejects_malformed_quoting(
    spark,
):
    expected = {
        "": [None],
        ',"",': [None, "", None],
        **dict.fromkeys(['"open', 'in"side', '"a"b', "a\nb", ' "a"']),
    }
    assert evaluate(spark, split_record, expected) == list(expected.values())


def test_regex_parsers_handle_very_long_values(spark):
    n = 100_000
    assert evaluate(spark, split_record, ['"' + 'a""' * n + '"' + "," * n]) == [
        ['a"' * n] + [None] * n
    ]
    assert evaluate(spark, lists.parse_json_list, ["[" + '"\\n",' * n + "null]"]) == [
        ["\n"] * n
    ]
