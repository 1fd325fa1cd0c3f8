"""Tests for the scans, joins and partitioning in Spark physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from foldline.operators.lookup import LookupTable
from foldline.operators.pictures import with_content
from foldline.plans import datasets, evaluation
from foldline.server import Server
from foldline.workspace import Workspace
from tests.support import assert_rows_equal, load


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_sampling_prunes_image_content_column(spark, small_data, plan_of):
    assert "content" not in plan_of(datasets.kfold_assign(spark, small_data))


@pytest.mark.parametrize("plan", [evaluation.auc_ovr, evaluation.auc_ovo])
def test_auc_plan_has_no_joins_or_python_udfs(spark, small_data, plan_of, plan):
    assert not re.search(
        "Join|Cartesian|Python|Arrow", plan_of(plan(spark, small_data))
    )


def test_roc_points_scan_input_once(spark, small_data, plan_of):
    points_df = evaluation.roc_points(spark, small_data)
    points_df.collect()
    assert plan_of(points_df, "simple").split("Initial Plan")[0].count("FileScan") == 1


def test_skewed_joins_are_salted_when_broadcast_is_disabled(
    spark, small_data, plan_of, like_a_large_table
):
    topk_plan = plan_of(evaluation.topk_labels(spark, small_data), "simple")
    assert re.search(r"SortMergeJoin \[dataset#\d+, class_id#\d+, _salt", topk_plan)
    workspace = Workspace(spark, small_data)
    serving_plan = plan_of(
        Server(workspace).answer(workspace.read("uploads")), "simple"
    )
    assert (
        all("_salt" in join for join in re.findall("SortMergeJoin .*", serving_plan))
        and "SortMergeJoin" in serving_plan
    )


def test_null_join_keys_do_not_skew_partitions(spark, like_a_large_table):
    df = spark.range(4000).selectExpr(
        "'d' as dataset", "string(id) as rel_path", "if(id < 9, id, null) as file_id"
    )
    corpus_df = spark.range(5).selectExpr("id as file_id", "-id as content")
    for joined_df in (
        with_content(df, corpus_df),
        LookupTable(corpus_df, ["file_id"]).join(df, ["rel_path"], "left"),
    ):
        assert_rows_equal(
            joined_df.select("rel_path", "content"),
            [(str(n), -n if n < 5 else None) for n in range(4000)],
        )
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("content"))
            .collect()
        )
        assert max(row[1] for row in partition_sizes) < 1000


def test_shuffled_batches_scan_images_once(spark, small_data, plan_of):
    batches_df = datasets.epoch_batches(spark, small_data)
    batches_df.collect()
    assert plan_of(batches_df, "simple").split("Initial Plan")[0].count("FileScan") == 1


def test_non_broadcast_lookup_splits_hot_key_across_partitions(
    spark, like_a_large_table
):
    df = spark.range(9000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 500, 1)) as key", "id"
    )
    lookup_df = spark.range(400).selectExpr("id as key", "-id as value")
    joined_df = LookupTable(lookup_df, ["key"]).join(df, ["id"], "left")
    assert_rows_equal(joined_df, df.join(lookup_df, "key", "left"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 9000 / 4
    )
