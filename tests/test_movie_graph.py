"""End-to-end tests on four hand-written catalogue files with synthetic titles, names and data errors."""

import json
import shutil

import pytest

from propgraph import (
    MalformedRowError,
    Manifest,
    SchemaError,
    build_graph,
    export_graph,
    load_graph,
)
from propgraph.cli import main
from propgraph.plans import enrichment, movie_graph
from propgraph.sources.delimited import load_tsv, read_tsv, read_tsv_inferred
from propgraph.sources.tables import Catalogue
from tests.support import to_multiset, read_export_lines, write_tables

# Semicolons are replaced with tabs when the files are written.
FILES = {
    "title.basics.tsv": r"""
        tconst;titleType;primaryTitle;originalTitle;isAdult;startYear;endYear;runtimeMinutes;genres
        tt0000001;movie;"Unclosed, quote;x;0;1999;\N;90;Comedy,Short,Comedy
        tt0000002;short;Back\slash ;x;2014;\N;\N;\N;\N
        tt0000003;movie;Bad year;x;1;19x9;\N;\N;Sci-Fi
        tt100000002;movie;Takes a person's id;x;1;2001;2002;\N;
    """,
    "title.ratings.tsv": r"""
        tconst;averageRating;numVotes
        tt0000001;7.1;120
        tt0000001;6.5e0;\N
        tt0000009;5.0;1
    """,
    "name.basics.tsv": r"""
        nconst;primaryName;birthYear;deathYear;primaryProfession;knownForTitles
        nm0000001;Ana "Vel" Dor;1950;2020;actress;tt0000001
        nm0000002;\N;\N;\N;\N;\N
    """,
    "title.principals.tsv": r"""
        tconst;ordering;nconst;category;job;characters
        tt0000001;1;nm0000001;self;\N;["Self","Host"]
        tt0000001;2;nm0000001;director;\N;["ignored"]
        tt0000002;1;nm0000007;actor;\N;\N
        tt0000002;2;nm;writer;\N;\N
        tt0000002;3;nm;gaffer;\N;\N
    """,
}

PLAIN_RELATIONSHIP_HEADER = ":START_ID,:END_ID,:TYPE"
EXPECTED_EXPORT = {
    "kind=node/name=Movie": (
        ":ID,released:int,endDate:int,isAdult:boolean,title:string,duration:int,"
        "averageRating:float,numVotes:int,:LABEL",
        [
            '100000001,1999,,false,"""Unclosed, quote",90,6.5,,Movie',
            '100000001,1999,,false,"""Unclosed, quote",90,7.1,120,Movie',
            '100000002,,,false,"Back\\slash ",,,,Movie',
            "200000002,2001,2002,true,Takes a person's id,,,,Movie",
        ],
    ),
    "kind=node/name=Genre": (
        ":ID,name:string,:LABEL",
        ["-1824145609,Sci-Fi,Genre", "2024011449,Comedy,Genre", "79860828,Short,Genre"],
    ),
    "kind=node/name=Person": (
        ":ID,birth:int,death:int,name:string,:LABEL",
        ['200000001,1950,2020,"Ana ""Vel"" Dor",Person', "200000002,,,,Person"],
    ),
    "kind=relationship/name=IN_GENRE": (
        PLAIN_RELATIONSHIP_HEADER,
        [
            *["100000001,2024011449,IN_GENRE"] * 2,
            "100000001,79860828,IN_GENRE",
            "100000003,-1824145609,IN_GENRE",
        ],
    ),
    "kind=relationship/name=ACTED_IN": (
        ":START_ID,:END_ID,roles:string[],:TYPE",
        ["200000001,100000001,Self|Host,ACTED_IN", '200000007,100000002,"",ACTED_IN'],
    ),
    "kind=relationship/name=DIRECTED": (
        PLAIN_RELATIONSHIP_HEADER,
        ["200000001,100000001,DIRECTED"],
    ),
    **{
        f"kind=relationship/name={rel_type}": (PLAIN_RELATIONSHIP_HEADER, [])
        for rel_type in ("PRODUCED", "COMPOSED", "EDITED", "CINEMATOGRAPHED", "WRITTEN")
    },
}


@pytest.fixture(scope="module")
def catalogue_files(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("catalogue")
    for name, text in FILES.items():
        lines = [line.lstrip().replace(";", "\t") for line in text.strip().splitlines()]
        (data_dir / name).write_text("\n".join(lines) + "\n")
    return str(data_dir)


def test_export_command_writes_all_groups_and_quarantine(
    spark, catalogue_files, tmp_path, capsys
):
    assert main(["export", catalogue_files, str(tmp_path)]) == 0
    assert read_export_lines(tmp_path) == EXPECTED_EXPORT
    stdout = capsys.readouterr().out
    assert (stdout.count("--nodes "), stdout.count("--relationships ")) == (3, 8)

    rejected = (
        spark.read.parquet(str(tmp_path / "quarantine")).orderBy("table_name").collect()
    )
    assert [
        (row.source_file.rpartition("/")[2], row.column_name, row.cell, row.reason)
        for row in rejected
    ] == [
        ("title.basics.tsv", "start_year", "19x9", "bad_int"),
        ("title.principals.tsv", "nconst", "nm", "bad_key"),
    ]
    assert json.loads(rejected[0].row)["primary_title"] == "Bad year"


def test_export_is_idempotent_and_strict_failure_preserves_output(
    spark, catalogue_files, tmp_path
):
    for _ in range(2):
        movie_graph.export_catalogue(spark, catalogue_files, str(tmp_path))
    with pytest.raises(MalformedRowError, match="Bad year"):
        movie_graph.export_catalogue(spark, catalogue_files, str(tmp_path), strict=True)
    assert read_export_lines(tmp_path) == EXPECTED_EXPORT


def test_store_skips_duplicate_nodes_and_dangling_relationships_with_reason(
    spark, catalogue_files, tmp_path
):
    result = movie_graph.store_catalogue(
        Catalogue.from_tsv(spark, catalogue_files), str(tmp_path)
    )
    assert to_multiset(
        result.skipped_nodes.select("node_id", "node_labels", "reason")
    ) == to_multiset(
        [
            (100000001, ["Movie"], "duplicate_node"),
            (200000002, ["Person"], "duplicate_node"),
        ]
    )
    assert to_multiset(
        result.skipped_relationships.select("rel_type", "start_id", "reason")
    ) == to_multiset(
        [
            ("IN_GENRE", 100000003, "missing_start"),
            ("ACTED_IN", 200000007, "missing_start"),
        ]
    )
    graph = load_graph(spark, str(tmp_path))
    assert graph.nodes(["Movie"]).count() == 3
    assert to_multiset(
        graph.relationships("DIRECTED").select("start_id", "end_id")
    ) == to_multiset([(200000001, 100000001)])


def test_export_then_import_matches_direct_store(spark, catalogue_files, tmp_path):
    export_dir, import_dir, store_dir = (
        str(tmp_path / name) for name in ("exported", "imported", "stored")
    )
    assert main(["export", catalogue_files, export_dir, "--verify"]) == 0
    assert (
        main(
            ["import", export_dir, import_dir, "--prefer", "Movie", "--prefer", "Genre"]
        )
        == 0
    )
    assert main(["store", catalogue_files, store_dir]) == 0
    graphs = [load_graph(spark, graph_dir) for graph_dir in (import_dir, store_dir)]
    nodes = [
        to_multiset(
            graph.nodes().select("node_id", "node_labels", "title", "name", "numVotes")
        )
        for graph in graphs
    ]
    relationships = [
        to_multiset(graph.relationships().select("start_id", "end_id", "rel_type"))
        for graph in graphs
    ]
    assert nodes[0] == nodes[1]
    assert relationships[0] == relationships[1]
    assert (nodes[0].total(), relationships[0].total()) == (7, 5)


def test_export_options_filter_titles_and_extend_graph(
    spark, catalogue_files, tmp_path
):
    assert (
        main(
            [
                "export",
                catalogue_files,
                str(tmp_path),
                "--titles-where",
                "title_type = 'short'",
                "--extended",
            ]
        )
        == 0
    )
    counts = {
        group.name: group.n_records
        for group in Manifest.load(spark, str(tmp_path)).groups
        if group.n_records
    }
    assert counts == {"Person": 2, "ACTED_IN": 2} | dict.fromkeys(
        ["Movie", "TitleType", "OF_TYPE", "KNOWN_FOR", "DIRECTED"], 1
    )


def test_decoded_roles_preserve_commas(spark, tmp_path):
    credits = [
        ("tt1", "1", "nm1", "actor", None, roles)
        for roles in ('["Vel, Dor"]', '["cut', "\\N")
    ]
    catalogue = Catalogue.from_parquet(
        spark, write_tables(tmp_path, title_principals=credits)
    )
    graph = build_graph(
        catalogue, movie_graph.movie_graph_specs(decode_roles=True)
    ).accepted
    assert to_multiset(graph.relationships("ACTED_IN").select("roles")) == to_multiset(
        [(["Vel, Dor"],), (['["cut'],), (None,)]
    )


def test_strict_mode_reports_malformed_row_and_fails(
    spark, catalogue_files, tmp_path, capsys
):
    assert main(["store", catalogue_files, str(tmp_path), "--strict"]) == 1
    assert "19x9" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job", [movie_graph.rels_in_genre, movie_graph.rels_acted_in, movie_graph.rels_crew]
)
def test_generated_relationship_ids_are_unique(spark, awkward_data, job):
    ids = [row.id for row in job(spark, awkward_data).select("id").collect()]
    assert None not in ids
    assert len(set(ids)) == len(ids) > 0


def test_stable_ids_do_not_depend_on_other_credits(spark, tmp_path):
    credits = [
        (f"tt{i % 3}", "1", f"nm{i % 2}", "actor", None, None) for i in range(12)
    ]
    results = [
        set(
            enrichment.stable_relationship_ids(
                spark, write_tables(tmp_path / name, title_principals=rows)
            ).collect()
        )
        for name, rows in (("all", credits), ("some", credits[:3:-1]))
    ]
    assert results[1] < results[0]
    assert len({row.id for row in results[0]}) == 12


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "titles.tsv"
    path.write_bytes(b'extra\tb\ta\r\n#\t"x\t007\r\n\r\n1\t\\N\r\n')
    assert to_multiset(
        read_tsv(spark, str(path), {"first": "a", "second": "b"}).select(
            "first", "second"
        )
    ) == to_multiset([("007", '"x'), (None, "\\N")])
    with pytest.raises(SchemaError, match="lacks the columns"):
        read_tsv(spark, str(path), {"third": "c"})


def test_load_tsv_preserves_control_characters_and_rejects_ragged_lines(
    spark, tmp_path
):
    (tmp_path / "one.tsv").write_bytes(b"a\tb\nA\rB\t\0x\ncut\n1\t2\t3\n")
    (tmp_path / "two.tsv").write_bytes(b"a\tb\r\n\tend\r\r\n")
    result = load_tsv(spark, str(tmp_path), {"a": "a", "b": "b"}, "letters")
    assert to_multiset(result.accepted.drop("source_file")) == to_multiset(
        [("A\rB", "\0x"), (None, "end\r")]
    )
    rejected = [
        (row.source_file[-7:], row.reason, json.loads(row.row)["line"])
        for row in result.rejected.collect()
    ]
    assert sorted(rejected) == [
        ("one.tsv", "ragged_line", "1\t2\t3"),
        ("one.tsv", "ragged_line", "cut"),
    ]

    (tmp_path / "swapped.tsv").write_bytes(b"b\ta\n")
    with pytest.raises(Exception, match="does not have the header"):
        load_tsv(spark, str(tmp_path), {"a": "a", "b": "b"}, "letters")


def test_source_files_are_not_rescanned_after_catalogue_is_loaded(
    spark, catalogue_files, tmp_path
):
    source_dir = shutil.copytree(catalogue_files, tmp_path / "files")
    with (source_dir / "title.ratings.tsv").open("a") as ratings_file:
        ratings_file.write("tt0000002\t9.9\n")
    catalogue = Catalogue.from_tsv(spark, str(source_dir))
    for path in source_dir.iterdir():
        path.write_text("")
    result = movie_graph.build_catalogue_graph(catalogue, movie_graph.MOVIE_GRAPH)
    export_graph(result.accepted, str(tmp_path))
    assert read_export_lines(tmp_path) == EXPECTED_EXPORT
    assert sorted(row.reason for row in result.rejected.collect()) == [
        "bad_int",
        "bad_key",
        "ragged_line",
    ]


def test_run_id_resumes_only_with_same_options(spark, catalogue_files, tmp_path):
    def run_export(**options):
        specs = movie_graph.movie_graph_specs(**options)
        movie_graph.export_catalogue(
            spark, catalogue_files, str(tmp_path), specs=specs, run_id="monday"
        )
        return set(tmp_path.glob("csv/*/*/part-*"))

    assert run_export() == run_export()
    run_export(titles_where="title_type = 'short'")
    assert len(read_export_lines(tmp_path)["kind=node/name=Movie"][1]) == 1


def test_schema_inference_ignores_null_marker(spark, catalogue_files):
    ratings_df = read_tsv_inferred(spark, f"{catalogue_files}/title.ratings.tsv")
    assert ratings_df.dtypes == [
        ("tconst", "string"),
        ("averageRating", "double"),
        ("numVotes", "int"),
    ]
