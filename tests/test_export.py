"""Tests for writing, overwriting, resuming and reading exports. All test data is synthetic."""

import json
import random
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from propgraph import (
    IntegrityError,
    Manifest,
    NodeTable,
    PropertyGraph,
    SchemaError,
    export_graph,
)
from propgraph.manifest import MAX_FILE_GROUPS_SETTING, build_folder_names
from propgraph.operators.frames import create_local_df
from propgraph.plans.exports import export_manifest, export_round_trip
from propgraph.sinks.export import append_batch
from propgraph.sources.bulk_files import audit_export, read_export, read_exported_groups
from propgraph.sources.bulk_tree import read_file_groups
from tests.support import SimulatedCrash, to_multiset, read_export_lines, settings

NODES = [
    (1, ["Studio", "Company"], 'Vel "V", Ltd', None),
    (2, ["Company", "Studio"], "", None),
    (2, ["Company", "Studio"], None, None),
    (3, ["Venue"], None, [1999, 2001]),
]
EDGES = [(1, 2, "OWNS", 0.5), (1, 2, "OWNS", None), (2, 9, "SPUN OFF/SOLD", None)]
EXPECTED_CONTENTS = [
    ("node", "Company|Studio", 3, 2),
    ("node", "Venue", 1, 1),
    ("relationship", "OWNS", 2, 1),
    ("relationship", "SPUN OFF/SOLD", 1, 1),
]


def make_graph(spark, nodes=NODES, edges=EDGES):
    return PropertyGraph.from_scans(
        create_local_df(
            spark,
            nodes,
            "node_id bigint, node_labels array<string>, name string, years array<int>",
        ),
        create_local_df(
            spark,
            edges,
            "start_id bigint, end_id bigint, rel_type string, stake double",
        ),
    )


def crash_after(n_writes):
    writes = []

    def on_progress(groups):
        writes.append(groups)
        if len(writes) == n_writes:
            raise SimulatedCrash

    return on_progress


def test_each_folder_has_own_header_without_unused_properties(spark, tmp_path):
    export_graph(make_graph(spark), str(tmp_path))
    assert read_export_lines(tmp_path) == {
        "kind=node/name=Company_Studio": (
            ":ID,name:string,:LABEL",
            [
                '1,"Vel ""V"", Ltd",Company|Studio',
                '2,"",Company|Studio',
                "2,,Company|Studio",
            ],
        ),
        "kind=node/name=Venue": (":ID,years:int[],:LABEL", ["3,1999|2001,Venue"]),
        "kind=relationship/name=OWNS": (
            ":START_ID,:END_ID,stake:float,:TYPE",
            ["1,2,,OWNS", "1,2,0.5,OWNS"],
        ),
        "kind=relationship/name=SPUN_OFF_SOLD": (
            ":START_ID,:END_ID,:TYPE",
            ["2,9,SPUN OFF/SOLD"],
        ),
    }


def test_manifest_lists_options_then_nodes_then_relationships(spark, tmp_path):
    manifest = export_graph(make_graph(spark), str(tmp_path))
    assert Manifest.load(spark, str(tmp_path)) == manifest
    assert (
        json.loads((tmp_path / "csv/_manifest.json").read_text())["options"][
            "array-delimiter"
        ]
        == "|"
    )

    arguments = manifest.importer_arguments()
    assert arguments[:5] == [
        "import",
        "--ignore-duplicate-nodes",
        "true",
        "--ignore-missing-nodes",
        "true",
    ]
    assert arguments[-8::2] == [
        "--nodes",
        "--nodes",
        "--relationships",
        "--relationships",
    ]
    venue_dir = tmp_path / "csv/kind=node/name=Venue"
    assert arguments[-5] == f"{venue_dir}/_header.csv,{venue_dir}/part.*"


def test_manifest_rows_point_to_written_files(spark, awkward_data, tmp_path):
    rows = (
        export_manifest(spark, awkward_data, str(tmp_path))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert [row.kind for row in rows] == sorted(row.kind for row in rows)
    assert (
        len({row.data_path.lower() for row in rows})
        == len(rows)
        == len(list(tmp_path.glob("csv/kind=*/*")))
    )
    for row in rows:
        assert Path(row.header_path).read_text() == row.header_line + "\n"
        assert list(Path(row.data_path).parent.glob(Path(row.data_path).name))


def test_audit_preserves_label_containing_delimiter(spark, tmp_path):
    export_graph(
        make_graph(spark, [(1, ["B", "A|Z"], None, None), (2, None, None, None)], []),
        str(tmp_path),
    )
    assert to_multiset(
        audit_export(spark, str(tmp_path)).select("name")
    ) == to_multiset([("A|Z|B",), ("",)])


def test_folder_names_do_not_collide():
    names = [
        "A|B",
        "A_B",
        "a_b",
        "..",
        "",
        "unnamed",
        "x" * 500,
        "x" * 501,
        "Plain|Name",
        "Café|東京",
        "東" * 500,
    ]
    folders = build_folder_names(names)
    assert len({folder.lower() for folder in folders.values()}) == len(names)
    assert (folders["Plain|Name"], folders["Café|東京"]) == ("Plain_Name", "Café_東京")
    assert max(len(f"name={folder}".encode()) for folder in folders.values()) == 255


def test_round_trip_preserves_long_and_non_ascii_labels(spark, tmp_path):
    labels = ["Café", "東" * 500, "x" * 500, "x" * 501]
    export_graph(
        make_graph(spark, [(1, [label], None, None) for label in labels], []),
        str(tmp_path),
        verify=True,
    )
    assert to_multiset(
        audit_export(spark, str(tmp_path)).select("name")
    ) == to_multiset(zip(labels))


def test_file_group_limit_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_FILE_GROUPS_SETTING, "1")
    with pytest.raises(SchemaError, match="more than 1 "):
        export_graph(make_graph(session), str(tmp_path))


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    alphabet = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "\\N",
        "#",
        "\x00",
        "\ufeff",
        "a",
        "🎭",
        "|",
    ]
    texts = [
        None,
        "x" * 100_000,
        *("".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(5000)),
    ]
    export_graph(
        make_graph(
            spark, [(n, ["Text"], text, None) for n, text in enumerate(texts)], []
        ),
        str(tmp_path),
    )
    assert [
        row.name
        for row in read_export(spark, str(tmp_path))
        .nodes()
        .orderBy("node_id")
        .collect()
    ] == texts


def test_round_trip_preserves_property_types_across_time_zones(spark, tmp_path):
    timestamp = datetime(2024, 10, 27, 0, 30, 0, 123456, timezone.utc)
    schema = (
        "node_id bigint, node_labels array<string>, `big.number` bigint, day date, at timestamp, "
        "flags array<boolean>, ratios array<double>, moments array<timestamp>"
    )
    row = (
        -1,
        ["A"],
        2**40,
        date(2024, 2, 29),
        timestamp,
        [True, False],
        [1e-300, float("inf")],
        [timestamp],
    )
    nodes = create_local_df(spark, [row], schema)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        export_graph(PropertyGraph.from_scans(nodes), str(tmp_path))
    reloaded = read_export(spark, str(tmp_path)).nodes()
    assert reloaded.dtypes == nodes.dtypes
    assert to_multiset(reloaded) == to_multiset(nodes)


def test_tables_with_the_same_labels_share_a_folder(spark, tmp_path):
    df = create_local_df(spark, [(1, "x", 5)], "id int, a string, b int")
    tables = [
        NodeTable.declare(df, id_column="id", labels=["A"], properties=["b", "a"]),
        NodeTable.declare(df, id_column="id", labels=["A"], properties=["a"]),
        NodeTable.declare(df, id_column="id", labels=["B"], properties={"a": "b"}),
        NodeTable.declare(df.limit(0), id_column="id", labels=["C"], properties=["a"]),
    ]
    export_graph(PropertyGraph(tables), str(tmp_path))
    assert read_export_lines(tmp_path) == {
        "kind=node/name=A": (":ID,b:int,a:string,:LABEL", ["1,,x,A", "1,5,x,A"]),
        "kind=node/name=B": (":ID,a:int,:LABEL", ["1,5,B"]),
        "kind=node/name=C": (":ID,a:string,:LABEL", []),
    }


@pytest.mark.parametrize(
    "expression",
    ["id AS `a:b`", "id AS `a,b`", "map(1, 2) AS lookup", "array(array(1)) AS grid"],
)
def test_export_rejects_unsupported_property_names_and_types(
    spark, tmp_path, expression
):
    nodes = spark.range(1).selectExpr(
        "id AS node_id", "array('A') AS node_labels", expression
    )
    with pytest.raises(SchemaError):
        export_graph(PropertyGraph.from_scans(nodes), str(tmp_path))


def test_export_overwrites_previous_export_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    export_graph(make_graph(spark), str(tmp_path))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        manifest = export_graph(make_graph(spark, NODES[3:], []), str(tmp_path))
    assert list(read_export_lines(tmp_path)) == ["kind=node/name=Venue"]
    assert [group.name for group in manifest.groups] == ["Venue"]

    assert export_graph(make_graph(spark, [], []), str(tmp_path)).groups == ()
    assert read_export_lines(tmp_path) == {}
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_export_does_not_overwrite_unrelated_csv_folder(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/sales.csv").write_text("keep")
    with pytest.raises(FileExistsError):
        export_graph(make_graph(spark), str(tmp_path))
    assert (tmp_path / "csv/sales.csv").read_text() == "keep"


@pytest.mark.parametrize("n_finished", [1, 3])
def test_resumed_export_keeps_committed_folders_and_rewrites_partial_folder(
    spark, tmp_path, n_finished
):
    graph = make_graph(spark)
    destination = str(tmp_path)
    with pytest.raises(SimulatedCrash):
        export_graph(
            graph,
            destination,
            run_id="a",
            folders_per_write=1,
            on_progress=crash_after(n_finished),
        )
    committed_files = set(tmp_path.rglob("part-*"))
    partial_dir = tmp_path / "csv/kind=relationship/name=SPUN_OFF_SOLD"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-00000-torn.txt").write_text('2,9,"SPUN O')
    with pytest.raises(FileNotFoundError):
        read_export(spark, destination)

    manifest = export_graph(graph, destination, run_id="a")
    final_files = set(tmp_path.rglob("part-*"))
    assert committed_files < final_files
    assert to_multiset(audit_export(spark, destination)) == to_multiset(
        EXPECTED_CONTENTS
    )
    assert export_graph(graph, destination, run_id="a") == manifest
    assert set(tmp_path.rglob("part-*")) == final_files


def test_export_with_run_id_commits_per_source_table_by_default(spark, tmp_path):
    with pytest.raises(SimulatedCrash):
        export_graph(
            make_graph(spark), str(tmp_path), run_id="a", on_progress=crash_after(1)
        )
    assert sorted(read_export_lines(tmp_path)) == [
        "kind=node/name=Company_Studio",
        "kind=node/name=Venue",
    ]
    committed_files = set(tmp_path.rglob("part-*"))
    export_graph(make_graph(spark), str(tmp_path), run_id="a")
    assert committed_files < set(tmp_path.rglob("part-*"))
    assert to_multiset(audit_export(spark, str(tmp_path))) == to_multiset(
        EXPECTED_CONTENTS
    )


def test_new_run_id_discards_output_of_interrupted_run(spark, tmp_path):
    with pytest.raises(SimulatedCrash):
        export_graph(
            make_graph(spark),
            str(tmp_path),
            run_id="a",
            folders_per_write=2,
            on_progress=crash_after(1),
        )
    stale_files = set(tmp_path.rglob("part-*"))
    export_graph(make_graph(spark), str(tmp_path), run_id="b")
    assert not stale_files & set(tmp_path.rglob("part-*"))
    assert to_multiset(audit_export(spark, str(tmp_path))) == to_multiset(
        EXPECTED_CONTENTS
    )


def test_manifest_is_not_published_on_record_count_mismatch(spark, tmp_path):
    with pytest.raises(SimulatedCrash):
        export_graph(
            make_graph(spark), str(tmp_path), run_id="a", on_progress=crash_after(1)
        )
    (tmp_path / "csv/kind=node/name=Venue/part-stray.txt").write_text("4,,Venue\n")
    with pytest.raises(IntegrityError, match="2 records instead of 1"):
        export_graph(make_graph(spark), str(tmp_path), run_id="a")
    assert not (tmp_path / "csv/_manifest.json").exists()


def test_verification_detects_truncated_files(spark, tmp_path):
    def truncate(_):
        for part_file in tmp_path.glob("csv/kind=node/name=A/part-*"):
            part_file.write_text("")

    table = NodeTable.declare(spark.range(3), id_column="id", labels=["A"])
    with pytest.raises(IntegrityError, match="0 records instead of 3"):
        export_graph(
            PropertyGraph([table]), str(tmp_path), verify=True, on_progress=truncate
        )


def test_read_export_filters_file_groups_by_name(spark, tmp_path):
    export_graph(make_graph(spark), str(tmp_path))
    graph = read_export(spark, str(tmp_path), names=["Venue", "OWNS"])
    assert (graph.nodes().count(), graph.relationships().count()) == (1, 2)


def test_append_batch_requires_declared_tables(spark, tmp_path):
    with pytest.raises(SchemaError, match="declared"):
        append_batch(make_graph(spark), str(tmp_path), 0)


def test_round_trip_job_reloads_or_quarantines_every_node(
    spark, awkward_data, tmp_path
):
    n_reloaded = export_round_trip(spark, awkward_data, str(tmp_path)).count()
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    n_nodes = spark.read.parquet(f"{awkward_data}/trade_nodes.parquet").count()
    assert (
        n_reloaded + quarantined.filter("table_name = 'trade_nodes'").count() == n_nodes
    )
    assert {row.reason for row in quarantined.collect()} == {
        "null_element",
        "empty_text",
        "delimiter",
        "quote",
    }


def test_read_file_groups_derives_schema_from_header(spark, tmp_path):
    (tmp_path / "header.csv").write_text(":LABEL,won:boolean,:ID,title\r\n")
    (tmp_path / "part-0.csv").write_text('A|B,TRUE,7,"x, y"\n')
    graph = read_file_groups(
        spark, [(str(tmp_path / "header.csv"), str(tmp_path / "part-*"))]
    )
    assert to_multiset(graph.nodes()) == to_multiset([(7, ["A", "B"], True, "x, y")])


@pytest.mark.parametrize(
    "read, message",
    [
        (read_exported_groups, "Malformed year:int: 19x9"),
        (read_file_groups, "year:int.*19x9.*bad_value"),
    ],
)
def test_read_fails_on_malformed_value(spark, tmp_path, read, message):
    (tmp_path / "header.csv").write_text(":ID,year:int,:LABEL")
    (tmp_path / "part-0.csv").write_text("1,19x9,A\n")
    with pytest.raises(Exception, match=message):
        read(
            spark, [(str(tmp_path / "header.csv"), str(tmp_path / "part-*"))]
        ).nodes().collect()
