import math
from itertools import batched
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldline.kernels.predictors import get_onnx_error
from foldline.operators import inference
from foldline.operators.pictures import with_size_bytes
from foldline.plans import models as plans
from foldline.plans import registry, registry_sql, selection, selection_sql
from foldline.sources.stored import read_stored
from foldline.sources.tables import read_table
from foldline.workspace import Workspace
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_df,
    load,
    run_sql,
    make_tinted_image,
    write_tables,
)


def outputs(data_dir: str, split: str) -> dict[str, list[tuple]]:
    """Return (rel_path, label, probs) for each valid model's test or validation images, keyed by run ID."""
    manifest = brute_force.manifest(
        load(data_dir, "dataset_files"), load(data_dir, "corpus_files")
    )
    datasets = {
        row["experiment_id"]: row["dataset"] for row in load(data_dir, "experiments")
    }
    runs = {row["run_id"]: row for row in load(data_dir, "runs")}
    predictions = {}
    for model in filter(brute_force.is_sound, load(data_dir, "saved_models")):
        run = runs[model["run_id"]]
        prefix = (
            "test/" if split == "test" else f"{(run['tags'] or {}).get('fold')}/val/"
        )
        dataset = datasets.get(run["experiment_id"])
        predictions[model["run_id"]] = [
            (
                row["rel_path"],
                row["label"],
                brute_force.softmax(brute_force.logits(model, row["content"])),
            )
            for row in manifest
            if row["dataset"] == dataset
            and row["rel_path"].startswith(prefix)
            and row["content"]
        ]
    return {run_id: rows for run_id, rows in predictions.items() if rows}


def test_heldout_scores(spark, small_data, tmp_path):
    expected = [
        (run_id, *row)
        for run_id, rows in outputs(small_data, "test").items()
        for row in rows
    ]
    assert_rows_equal(plans.heldout_scores(spark, small_data, tmp_path), expected)
    invalid_runs = [
        (model["run_id"],)
        for model in load(small_data, "saved_models")
        if not brute_force.is_sound(model)
    ]
    assert_rows_equal(
        read_stored(spark, f"{tmp_path}/reports/unsound_models").select("run_id"),
        invalid_runs,
    )


def test_validation_pass(spark, small_data):
    expected = []
    for run_id, rows in outputs(small_data, "val").items():
        rows = sorted(
            (label, path, probs) for path, label, probs in rows if label < len(probs)
        )
        batches = list(batched(rows, 7))
        loss = mean(
            mean(-math.log(probs[label]) for label, _, probs in batch)
            for batch in batches
        )
        accuracy = mean(
            mean(float(np.argmax(probs) == label) for label, _, probs in batch)
            for batch in batches
        )
        expected.append((run_id, len(rows), loss, accuracy))
    assert_rows_equal(plans.validation_pass(spark, small_data, batch_size=7), expected)


def test_evaluate_finalists(spark, small_data):
    predictions = outputs(small_data, "test")
    results = []
    for experiment_id, architecture, _, run_id, *_ in run_sql(
        small_data, selection_sql.FINALIST_RUNS
    )[1]:
        if rows := predictions.get(run_id):
            aucs = [
                brute_force.auc(
                    *(
                        [p[n] for _, label, p in rows if (label == n) == is_pos]
                        for is_pos in (True, False)
                    )
                )
                for n in range(len(rows[0][2]))
            ]
            results.append(
                (
                    experiment_id,
                    -mean(auc for auc in aucs if auc is not None),
                    architecture,
                    run_id,
                    aucs,
                )
            )
    best_runs = {
        experiment_id: run_id
        for experiment_id, _, _, run_id, _ in sorted(results, reverse=True)
    }
    expected = [
        (
            experiment_id,
            run_id,
            n,
            auc,
            -neg_macro_auc,
            best_runs[experiment_id] == run_id,
        )
        for experiment_id, neg_macro_auc, _, run_id, aucs in results
        for n, auc in enumerate(aucs)
    ]
    assert expected
    assert_rows_equal(plans.evaluate_finalists(spark, small_data), expected)


@pytest.fixture
def pictures(spark):
    return with_size_bytes(
        make_df(
            spark,
            "key int, n int, content binary",
            [(1, n, make_tinted_image(n % 3, n)) for n in range(9)],
        )
    )


def predict_logits(images_df, models_df, **kwargs):
    return inference.predict(
        images_df, models_df.withColumn("key", F.lit(1)), ["key"], **kwargs
    ).drop("latency_ms")


def test_standalone_onnx_files_are_exported_as_serving_models(
    spark, medium_data, tmp_path
):
    contents = {
        (row["run_id"], row["rel_path"]): row["content"]
        for row in load(medium_data, "loose_models")
    }
    source_paths = [
        (row[0], row[-1]) for row in run_sql(medium_data, registry_sql.MODEL_SOURCE)[1]
    ]
    expected = [
        (run_id, contents[run_id, path])
        for run_id, path in source_paths
        if (run_id, path) in contents
    ]
    exported_df = registry.model_export(spark, medium_data, tmp_path)
    files_df = (
        Workspace(spark, medium_data, tmp_path)
        .read("run_artifacts")
        .join(exported_df, ["run_id", "rel_path"])
    )
    assert expected
    assert_rows_equal(
        files_df.select("run_id", "content", "loads"),
        [(*row, get_onnx_error(row[1]) is None) for row in expected],
    )
    sources_df = registry.model_source(spark, medium_data, tmp_path).join(
        exported_df, "run_id"
    )
    assert_rows_equal(sources_df.select("decision").distinct(), [("reuse",)])


def test_export_relogs_first_standalone_onnx_file(spark, medium_data, tmp_path):
    content = next(
        row["content"]
        for row in load(medium_data, "loose_models")
        if not get_onnx_error(row["content"])
    )
    files = [
        ("r", "b.onnx", 1, b"not chosen"),
        ("r", "a.onnx", 1, content),
        ("lost", "a.onnx", 1, None),
    ]
    data_dir = write_tables(tmp_path, runs=[("r", 1), ("lost", 1)], run_artifacts=files)
    assert_rows_equal(
        registry.model_export(spark, data_dir),
        [("r", "onnx_model/model.onnx", len(content), True)],
    )


def test_selected_run_onnx_file_is_relogged_before_registration(
    spark, small_data, tmp_path
):
    tables = {
        name: load(small_data, name)
        for name in ("experiments", "runs", "run_metrics", "eval_logits")
    }
    models = [
        (run["run_id"], "net.onnx", run["run_id"].encode()) for run in tables["runs"]
    ]
    data_dir = write_tables(
        tmp_path,
        **tables,
        loose_models=models,
        run_artifacts=[(*row[:2], 1) for row in models],
    )
    best_runs = selection.select_and_register(
        spark, data_dir, tmp_path / "out"
    ).collect()
    files_df = (
        Workspace(spark, data_dir, tmp_path / "out")
        .read("run_artifacts")
        .filter("rel_path = 'onnx_model/model.onnx'")
    )
    assert {row.decision for row in best_runs} == {"relog"}
    assert_rows_equal(
        files_df.select("run_id", "content"),
        [(row.run_id, row.run_id.encode()) for row in best_runs],
    )
