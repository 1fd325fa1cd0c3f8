"""Serving jobs: classify uploads with the registered models and report on the predictions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators import artifacts, drift, layout, monitoring, serving
from foldline.operators.lookup import LookupTable
from foldline.operators.pictures import brightness
from foldline.server import DEFAULT_CONFIG, Server, load_models, load_served_versions
from foldline.session import materialize
from foldline.settings import ServingConfig
from foldline.stores.predictions import PredictionTable
from foldline.stores.registry import read_history
from foldline.workspace import Workspace


def score_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score or reject each unprocessed upload, and return the top-k classes of all stored responses."""
    workspace = Workspace(spark, data_dir, out_dir)
    server = Server(workspace, config)
    server.handle(workspace.read("uploads"))
    return server.logged_predictions()


def exported_model_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write each upload's top-1 prediction, using the ONNX export of its model's served version."""
    workspace = Workspace(spark, data_dir, out_dir)
    predictions = Server(workspace, replace(config, runtime="ort", top_k=1)).answer(
        workspace.read("uploads")
    )
    return workspace.publish(
        "exported_model_scores",
        predictions.select("upload_id", "run_id", F.inline("predictions")),
    )


def shadow_compare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run champion and challenger on the same uploads, write both predictions, and measure their agreement."""
    workspace = Workspace(spark, data_dir, out_dir)
    config = replace(config, top_k=1)
    versions = materialize(
        serving.get_champion_challenger_versions(
            read_history(workspace, config.model_registry_name)
        )
    )
    requests = serving.build_requests(
        workspace.read("uploads"), config.model_registry_name
    )
    predictions = serving.answer(
        requests, load_models(workspace, versions, config), config
    )
    return serving.compute_agreement(
        workspace.publish("shadow_answers", serving.pair_predictions(predictions))
    )


def serving_metadata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return serving metadata for each model, and report models with no version or no model file."""
    workspace, config = Workspace(spark, data_dir, out_dir), config.with_overrides()
    run_artifacts = workspace.read("run_artifacts")
    model_files = run_artifacts.filter(F.col("rel_path") == artifacts.MODEL_FILE)
    paths = model_files.select(
        "run_id", F.concat_ws("/", "run_id", "rel_path").alias("model_path")
    )
    served_models = materialize(
        artifacts.with_labels(
            load_served_versions(workspace, config), run_artifacts
        ).join(paths, "run_id", "left")
    )
    problem = (
        F.when(F.col("version").isNull(), "no_version")
        .otherwise("no_model_file")
        .alias("problem")
    )
    workspace.report(
        "unservable_models",
        served_models.filter(F.col("model_path").isNull()).select(
            "model_name", problem
        ),
    )
    return served_models.dropna(subset="version").select(
        "model_name",
        F.col("version").cast("string"),
        F.col("served_alias").alias("alias"),
        "run_id",
        "model_path",
        "classes",
        *[
            F.lit(getattr(config, name)).alias(name)
            for name in ("image_size", "top_k", "output_is_logits", "channels")
        ],
    )


def upload_type_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare declared and detected content types, and show which pass content type validation."""
    return serving.audit_content_types(
        Workspace(spark, data_dir, out_dir).read("uploads")
    )


def merge_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a batch of responses into the stored prediction table, which keeps one record per request."""
    workspace = Workspace(spark, data_dir, out_dir)
    prediction_table = PredictionTable(workspace)
    prediction_table.merge(workspace.given("prediction_log"))
    return prediction_table.summaries()


def ab_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize traffic, confidence and latency for each served model version."""
    return monitoring.version_report(
        Workspace(spark, data_dir, out_dir).read("prediction_log")
    )


def latency_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute median and tail latency per model and alias."""
    return monitoring.latency_percentiles(
        Workspace(spark, data_dir, out_dir).read("prediction_log")
    )


def stale_serving_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count responses from versions that no longer held their alias, e.g. after a promotion with no server restart."""
    workspace = Workspace(spark, data_dir, out_dir)
    return monitoring.count_stale_responses(
        workspace.read("prediction_log"), read_history(workspace)
    )


def upload_drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure brightness drift between each day's uploads and the served version's training images."""
    workspace = Workspace(spark, data_dir, out_dir)
    config = config.with_overrides()
    run_datasets = (
        workspace.read("runs")
        .join(workspace.read("experiments"), "experiment_id")
        .select("run_id", "dataset")
    )
    served_models = materialize(
        load_served_versions(workspace, config)
        .join(run_datasets, "run_id")
        .select("model_name", "dataset")
    )

    train_images = layout.pictures(workspace.read("dataset_files")).filter(
        F.col("split") == "train"
    )
    baseline_images = LookupTable(
        served_models.select("dataset").distinct(), ["dataset"]
    ).join(train_images, ["rel_path"])
    baseline_files = materialize(
        baseline_images.select("dataset", "file_id").dropna().distinct()
    )
    file_brightness = (
        workspace.read("corpus_files")
        .join(baseline_files, "file_id", "left_semi")
        .select("file_id", brightness("content"))
    )
    baseline_histograms = drift.compute_brightness_histograms(
        baseline_files.join(file_brightness, "file_id"), ["dataset"], "baseline"
    )

    accepted_uploads = workspace.read("uploads").filter(serving.has_accepted_type())
    day = F.to_date("received_at").alias("day")
    upload_brightness = serving.build_requests(
        accepted_uploads, config.model_registry_name
    ).select("model_name", day, brightness("content"))
    daily_histograms = drift.compute_brightness_histograms(
        upload_brightness, ["model_name", "day"], "seen"
    )
    joined = daily_histograms.join(
        served_models.join(baseline_histograms, "dataset", "left"), "model_name", "left"
    )
    return joined.select(
        "model_name",
        "day",
        "dataset",
        *drift.compare_histograms(F.col("seen"), F.col("baseline")),
    )
