"""Tests for third-party bulk-import files: line endings, named IDs, header edge cases and malformed records.

All test data is synthetic.
"""

import random
import re

import pytest
from pyspark.sql.functions import lit

from propgraph import load_graph, read_file_groups, read_folder_tree
from propgraph.cli import main
from propgraph.plans import bulk_import
from propgraph.sources import csv_records
from tests.support import to_multiset, settings, write_tables

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'


def reference_assemble_records(text, n_fields):
    """Parse sequentially, yielding the starting line number and text of each record or unparseable line."""
    record_pattern = (
        rf"({CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{n_fields - 1}}})\r?\n"
        if n_fields
        else "((?!))"
    )
    line_no = 1
    for match in re.finditer(rf"{record_pattern}|([^\n]*?)\r?\n", text):
        yield line_no, match[1] if match[2] is None else match[2]
        line_no += match[0].count("\n")


def write_tree(root, contents):
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def delivery(data_dir, headers, records):
    rows = [
        (record_no, name, "part", text)
        for record_no, (name, text) in enumerate(records)
    ]
    return write_tables(data_dir, bulk_headers=headers.items(), bulk_records=rows)


def test_records_match_sequential_parse_across_split_boundaries(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    parts = [
        "a",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        'a,"b\nc"\n',
        "a,b\n",
        '",a\n',
        'a,"\n',
        '",",\n',
    ]
    texts = {f"{i}.csv": "".join(rng.choices(parts, k=1500)) + "\n" for i in range(3)}
    texts["chain.csv"] = ',"\n' * 41
    monkeypatch.setattr(csv_records, "_STRETCHES_PER_TASK", 7)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        lines = csv_records.scan_lines(
            spark.read.text(write_tree(tmp_path, texts), lineSep="\n")
        )
        actual = csv_records.assemble_records(lines, lit(2)).collect()
    expected = [
        (name, *record)
        for name, text in texts.items()
        for record in reference_assemble_records(text, 2)
    ]
    assert to_multiset(
        (path.rpartition("/")[2], *record) for path, *record in actual
    ) == to_multiset(expected)


def test_crlf_terminates_records_but_is_preserved_inside_quotes(spark, tmp_path):
    data = '1,a,Person\r\n2,"b\r\nc\r",Person\r\n3,d,"Person"\n'
    write_tree(
        tmp_path, {"header.csv": "personId:ID,name,:LABEL\r\n", "part-0.csv": data}
    )
    graph = read_file_groups(
        spark, [(str(tmp_path / "header.csv"), str(tmp_path / "part-*"))]
    )
    persons_df = graph.nodes(["Person"]).select("node_id", "personId", "name")
    assert to_multiset(persons_df) == to_multiset(
        [(1, "1", "a"), (2, "2", "b\r\nc\r"), (3, "3", "d")]
    )


def test_imports_directory_tree_without_manifest(spark, tmp_path):
    root = write_tree(
        tmp_path / "from a+b",
        {
            "people 100%/header.csv": "personId:ID,born:int,:LABEL\r\n",
            "people 100%/a+b.csv": '01,1950,Person\r\n2,"open,Person\r\n3,x,Person\r\n4,,Person\r\n',
            "links/knows/header.csv": "personId:START_ID,other:END_ID,note,:TYPE\n",
            "links/knows/part.csv": '1,4,"two\nlines",KNOWS\n1,9,,KNOWS',
            "stray/part.csv": '1,"a\nb"\n',
        },
    )
    read_result = read_folder_tree(spark, root)
    assert to_multiset(
        read_result.accepted.nodes().select("line_no", "node_id", "personId", "born")
    ) == to_multiset([(1, 1, "01", 1950), (4, 4, "4", None)])
    assert to_multiset(read_result.rejected.drop("record_text")) == to_multiset(
        [
            ("people 100%", "a+b.csv", 2, "bad_record"),
            ("people 100%", "a+b.csv", 3, "bad_value"),
            ("stray", "part.csv", 1, "no_header"),
            ("stray", "part.csv", 2, "no_header"),
        ]
    )
    assert main(["import", root, str(tmp_path / "stored")]) == 0
    relationships_df = load_graph(spark, str(tmp_path / "stored")).relationships()
    assert to_multiset(
        relationships_df.select("folder", "start_id", "end_id", "note")
    ) == to_multiset([("links/knows", 1, 4, "two\nlines")])
    counts_df = spark.read.parquet(str(tmp_path / "stored/tally"))
    assert to_multiset(counts_df) == to_multiset(
        [("node", "Person", 2, 2, 0), ("relationship", "KNOWS", 2, 1, 1)]
    )


def test_property_case_and_type_may_differ_between_directories(spark, tmp_path):
    headers = {
        "A": ":ID,Name:string,sponsors:string",
        "B": ":ID,name:string,sponsors:string[]",
        "C": ":ID,name:int[]",
    }
    data_dir = delivery(
        tmp_path, headers, [("A", "1,upper,x|y"), ("B", "2,lower,x|y"), ("C", "3,7|8")]
    )
    nodes_df = bulk_import.bulk_read_nodes(spark, data_dir).select(
        "node_id", "name", "sponsors"
    )
    assert to_multiset(nodes_df) == to_multiset(
        [(1, None, ["x|y"]), (2, "lower", ["x", "y"]), (3, "7|8", None)]
    )


@pytest.mark.parametrize("name", ["node_id", "start_id", "record_no", "reason"])
def test_property_does_not_shadow_reserved_column(spark, tmp_path, name):
    headers = {"N": ":ID", "R": f":START_ID,:END_ID,{name}:int,:TYPE"}
    data_dir = delivery(
        tmp_path, headers, [("N", "1"), ("R", "1,2,1,T"), ("R", "1,1,5,T")]
    )
    assert to_multiset(bulk_import.bulk_import_dry_run(spark, data_dir)) == to_multiset(
        [(1, "R", "part", "missing_node")]
    )
    bulk_import.bulk_import_load(spark, data_dir, str(tmp_path / "stored"))
    relationships_df = load_graph(spark, str(tmp_path / "stored")).relationships()
    assert to_multiset(
        relationships_df.select("record_no", "start_id", f"{name}_2")
    ) == to_multiset([(2, 1, 5)])
