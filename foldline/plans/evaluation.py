"""Evaluate models using the outputs recorded in ``eval_logits``."""

from pyspark.sql import DataFrame, SparkSession

from foldline.functions.probabilities import SERVING_EPSILON
from foldline.operators import class_lists, classification, roc, selection
from foldline.operators.batching import BATCH_SIZE
from foldline.operators.lookup import LookupTable
from foldline.session import materialize, spread
from foldline.workspace import Workspace


def _read_logits(workspace: Workspace) -> DataFrame:
    return spread(workspace.read("eval_logits"), "file_id")


def _read_valid_outputs(workspace: Workspace, split: str | None = None) -> DataFrame:
    return classification.filter_valid_outputs(_read_logits(workspace), split)


def softmax_cross_entropy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    serving_form: bool = False,
    output_is_logits: bool = True,
) -> DataFrame:
    """Compute the class probabilities, predicted class and loss for each image.

    ``serving_form`` adds an epsilon to the softmax denominator. Outputs that aren't logits pass through unchanged.
    """
    outputs = _read_valid_outputs(Workspace(spark, data_dir, out_dir))
    predictions = classification.with_predictions(
        outputs, output_is_logits, SERVING_EPSILON if serving_form else 0.0
    )
    return predictions.select(
        "run_id", "split", "file_id", "probs", "predicted", "loss"
    )


def batch_mean_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute loss and accuracy per run and split, both as a mean of batch means and as a mean over all rows."""
    predictions = classification.evaluate_outputs(
        _read_logits(Workspace(spark, data_dir, out_dir)), ["predicted", "loss"]
    )
    return classification.compute_batch_means(
        predictions, ["run_id", "split"], "file_id", batch_size
    )


def topk_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 5
) -> DataFrame:
    """Return the top-k classes for each scored test image, with names from its dataset's class list."""
    workspace = Workspace(spark, data_dir, out_dir)
    datasets = (
        workspace.read("runs")
        .join(workspace.read("experiments"), "experiment_id")
        .select("run_id", "dataset")
    )
    outputs = classification.filter_finite_outputs(_read_logits(workspace), "test")
    ranked = classification.explode_top_k_classes(
        LookupTable(datasets, ["run_id"]).join(outputs, ["file_id"], "left"), k
    )
    top_labels = class_lists.with_class_name(
        ranked, workspace.read("class_lists"), ["run_id", "file_id"]
    )
    return top_labels.select(
        "run_id", "file_id", "position", "class_id", "class_name", "prob"
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix for each run on the test set."""
    outputs = _read_logits(Workspace(spark, data_dir, out_dir))
    return classification.compute_confusion_matrix(
        classification.evaluate_outputs(outputs, ["predicted"], "test")
    )


def class_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute precision, recall and F1 per run, split and class."""
    outputs = _read_logits(Workspace(spark, data_dir, out_dir))
    return classification.per_class_report(
        classification.evaluate_outputs(outputs, ["predicted", "n_classes"])
    )


def roc_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the full one-vs-rest ROC curve for each run and class on the test set."""
    return roc.points(_read_valid_outputs(Workspace(spark, data_dir, out_dir), "test"))


def roc_curve_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Approximate each ROC curve with 21 points, all within 0.01 of the exact curve."""
    return roc.approximate_roc_points(
        _read_valid_outputs(Workspace(spark, data_dir, out_dir), "test")
    )


def auc_ovr(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the exact one-vs-rest AUC for each run and class on the test set."""
    return roc.auc_one_vs_rest(
        _read_valid_outputs(Workspace(spark, data_dir, out_dir), "test")
    )


def auc_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_width: float = 0.01,
) -> DataFrame:
    """Compute guaranteed lower and upper bounds on the one-vs-rest AUC without ranking the test set."""
    return roc.auc_bounds(
        _read_valid_outputs(Workspace(spark, data_dir, out_dir), "test"), max_width
    )


def auc_ovo(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the one-vs-one AUC to identify class pairs that a model can't distinguish."""
    return roc.auc_one_vs_one(
        _read_valid_outputs(Workspace(spark, data_dir, out_dir), "test")
    )


def macro_auc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the macro-averaged AUC per run and flag the best run in each experiment."""
    workspace = Workspace(spark, data_dir, out_dir)
    class_aucs = roc.auc_one_vs_rest(_read_valid_outputs(workspace, "test"))
    macro_aucs = roc.macro_auc(class_aucs).join(
        workspace.read("runs"), "run_id", "left"
    )
    candidates = materialize(
        macro_aucs.select("run_id", "experiment_id", "classes_scored", "macro_auc")
    )
    return selection.with_winner_flag(candidates, "is_best", tie_break="run_id")
