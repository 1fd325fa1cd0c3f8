"""Validate saved models and run inference on their datasets' images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators import (
    classification,
    inference,
    layout,
    models,
    roc,
    run_log,
    selection,
)
from foldline.operators.batching import BATCH_SIZE
from foldline.operators.pictures import with_content, with_size_bytes
from foldline.operators.selection import DEFAULT_RULES, SelectionRules
from foldline.plans.selection import read_run_results
from foldline.session import run_concurrently, materialize
from foldline.workspace import Workspace


def _predict_logits(
    workspace: Workspace, saved_models: DataFrame, split: str
) -> DataFrame:
    """Compute each valid model's logits on its dataset's held-out test images or its own fold's validation images."""
    join_keys = ["dataset"] if split == "test" else ["dataset", "fold"]
    run_metadata = run_log.tagged(workspace.read("runs")).join(
        workspace.read("experiments"), "experiment_id"
    )
    networks = models.sound_networks(
        saved_models.join(run_metadata.select("run_id", *join_keys), "run_id")
    )
    split_filter = (F.col("split") == split) & (
        F.col("fold").isNull() == (split == "test")
    )
    manifest = layout.manifest(workspace.read("dataset_files")).filter(split_filter)
    input_files = manifest.join(
        networks.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    images = with_content(input_files, workspace.read("corpus_files")).select(
        *join_keys, "rel_path", "label", "content"
    )
    return inference.predict(materialize(with_size_bytes(images)), networks, join_keys)


def model_signatures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each saved model with its signature and a flag for whether its weights match that signature."""
    workspace = Workspace(spark, data_dir, out_dir)
    published = workspace.publish(
        "signed_models",
        models.with_signature(workspace.read("saved_models")),
        wide_rows=True,
    )
    return published.drop("image_size", "conv_layers", "layers")


def heldout_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each valid model's class probabilities for its dataset's test images."""
    workspace = Workspace(spark, data_dir, out_dir)
    saved_models = workspace.read("saved_models")

    def publish_scores() -> DataFrame:
        predictions = classification.with_predictions(
            _predict_logits(workspace, saved_models, "test")
        )
        return workspace.publish(
            "heldout_scores",
            predictions.select("dataset", "run_id", "rel_path", "label", "probs"),
        )

    invalid_models = saved_models.filter(~models.is_sound()).select(
        "run_id", "image_size"
    )
    scores, _ = run_concurrently(
        spark,
        publish_scores,
        lambda: workspace.report("unsound_models", invalid_models),
    )
    unreadable_images = (
        scores.filter(F.col("probs").isNull()).select("dataset", "rel_path").distinct()
    )
    workspace.report("unreadable_test_pictures", unreadable_images)
    return scores.dropna(subset="probs").drop("dataset")


def validation_pass(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute each valid model's validation loss and accuracy on its own fold, as means of batch means."""
    workspace = Workspace(spark, data_dir, out_dir)
    outputs = classification.filter_valid_labels(
        _predict_logits(workspace, workspace.read("saved_models"), "val")
    )
    predictions = materialize(
        classification.with_predictions(outputs).select(
            "run_id", "rel_path", "label", "predicted", "loss"
        )
    )
    return classification.compute_batch_means(
        predictions, ["run_id"], "rel_path", batch_size
    ).select(
        "run_id",
        F.col("n_rows").alias("n_pictures"),
        F.col("loss_batch_mean").alias("val_loss"),
        F.col("acc_batch_mean").alias("val_acc"),
    )


def evaluate_finalists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each experiment's finalists on the test images, write their ROC curves and flag the winner."""
    workspace = Workspace(spark, data_dir, out_dir)
    selected_runs = selection.finalists(
        materialize(read_run_results(workspace, rules)), rules
    )
    finalists = materialize(
        selected_runs.select("experiment_id", "architecture", "run_id")
    )
    outputs = _predict_logits(
        workspace,
        workspace.read("saved_models").join(finalists, "run_id", "left_semi"),
        "test",
    )
    scores = materialize(
        outputs.dropna(subset="logits").select("run_id", "label", "logits")
    )
    unscored = finalists.join(scores.select("run_id").distinct(), "run_id", "left_anti")
    class_aucs, *_ = run_concurrently(
        spark,
        lambda: materialize(roc.auc_one_vs_rest(scores)),
        lambda: workspace.publish("finalist_roc_points", roc.points(scores)),
        lambda: workspace.report("finalists_without_a_usable_model", unscored),
    )
    finalist_results = selection.with_winner_flag(
        finalists.join(roc.macro_auc(class_aucs), "run_id"), "is_winner"
    )
    class_results = class_aucs.join(finalist_results, "run_id")
    return class_results.select(
        "experiment_id", "run_id", "class_id", "auc", "macro_auc", "is_winner"
    )
