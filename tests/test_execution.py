"""Tests for job execution: physical plans, scratch storage and concurrent actions."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from propgraph import workspace
from propgraph.operators.integrity import flag_missing_endpoints
from propgraph.plans import enrichment, movie_graph, movie_reports, quality, trade_graph
from propgraph.plans.catalogue import CREDITS
from propgraph.session import run_concurrently
from propgraph.sinks.records import RecordPlan
from propgraph.sources.tables import Catalogue
from tests.support import to_multiset, executed_plan, settings


def test_credit_export_uses_single_pruned_scan_without_shuffle(spark, small_data):
    record_plan = RecordPlan(
        CREDITS.build(Catalogue.from_parquet(spark, small_data)).accepted
    )
    plan = executed_plan(record_plan.records(record_plan.groups))
    assert len(record_plan.groups) == 7
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan
    assert "PushedFilters: [In(category" in plan
    assert (
        "ReadSchema: struct<tconst:string,nconst:string,category:string,characters:string>"
        in plan
    )


def test_each_key_is_parsed_once(spark, small_data):
    plan = executed_plan(movie_reports.multi_type_credits(spark, small_data))
    assert (plan.count("RLIKE(tconst"), plan.count("RLIKE(nconst")) == (1, 1)


def test_relationships_are_not_shuffled_when_few_endpoints_are_missing(spark):
    relationships = spark.range(200_000).select(
        col("id").alias("start_id"), (col("id") + 1).alias("end_id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        dangling = flag_missing_endpoints(relationships, spark.range(200_000)).dropna()
        assert "hashpartitioning" not in executed_plan(dangling)
    assert to_multiset(dangling) == to_multiset([(199_999, 200_000, "end")])


def test_relationship_type_filter_is_pushed_down(spark, small_data):
    assert "EqualTo(rel_type,LICENSES_TO)" in executed_plan(
        trade_graph.scan_relationship_triplets(spark, small_data)
    )


@pytest.mark.parametrize(
    "job",
    [
        movie_graph.id_collision_report,
        enrichment.decode_role_lists,
        quality.raw_column_profile,
        movie_reports.genre_cooccurrence,
        trade_graph.relationship_type_schema,
    ],
)
def test_plans_have_no_python_udf_cross_join_or_single_partition(
    spark, small_data, job
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition",
        executed_plan(job(spark, small_data)),
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_paths(
    spark, tmp_path
):
    scratch_table = workspace.write_scratch_table(spark.range(5), total=F.sum("id"))
    assert scratch_table.figures == {"total": 10}
    assert scratch_table.path.startswith(spark.conf.get("spark.checkpoint.dir"))

    workspace.Saved(scratch_table.rows, {}, str(tmp_path)).discard()
    workspace.release_scratch(spark)
    assert tmp_path.exists()
    assert not Path(scratch_table.path.removeprefix("file:")).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_checkpoint_root_defaults_to_warehouse_unless_env_var_is_set(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "warehouse"}, sparkContext=context
    )
    monkeypatch.delenv(workspace.WORK_DIR_VARIABLE, raising=False)
    assert workspace.get_checkpoint_root(session) == "warehouse"
    monkeypatch.setenv(workspace.WORK_DIR_VARIABLE, "elsewhere")
    assert workspace.get_checkpoint_root(session) == "elsewhere"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
