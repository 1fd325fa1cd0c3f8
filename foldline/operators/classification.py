"""Losses, accuracies and error counts from rows of (run_id, label, logits)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions import probabilities as P
from foldline.operators.batching import batch_number
from foldline.operators.ordering import Ordered

_OUTPUT_KEYS = ["file_id", "run_id", "split"]


def _filter_by_split(eval_logits: DataFrame, split: str | None) -> DataFrame:
    return eval_logits if split is None else eval_logits.filter(F.col("split") == split)


def filter_finite_outputs(
    eval_logits: DataFrame, split: str | None = None
) -> DataFrame:
    """The recorded outputs, each once, without those that hold a null or non-finite logit."""
    return (
        _filter_by_split(eval_logits, split)
        .dropDuplicates(_OUTPUT_KEYS)
        .filter(P.all_finite(F.col("logits")))
    )


def filter_valid_labels(outputs: DataFrame) -> DataFrame:
    """The rows whose label is a position in their logits."""
    return outputs.filter((F.col("label") >= 0) & (F.col("label") < F.size("logits")))


def filter_valid_outputs(eval_logits: DataFrame, split: str | None = None) -> DataFrame:
    return filter_valid_labels(filter_finite_outputs(eval_logits, split))


def with_predictions(
    outputs: DataFrame, output_is_logits: bool = True, epsilon: float = 0.0
) -> DataFrame:
    """Add ``probs``, ``predicted``, ``loss`` and ``n_classes``. Those that a query doesn't use are never computed."""
    logits = F.col("logits")
    return outputs.withColumns(
        {
            "probs": P.to_probabilities(logits, output_is_logits, epsilon),
            "predicted": P.argmax(logits),
            "n_classes": F.size(logits),
            "loss": P.cross_entropy(logits, F.col("label"), output_is_logits),
        }
    )


def evaluate_outputs(
    eval_logits: DataFrame, columns: Sequence[str], split: str | None = None
) -> DataFrame:
    """The usable outputs' labels and some ``judged`` columns. Repeats are dropped without shuffling logits."""
    usable = filter_valid_labels(_filter_by_split(eval_logits, split)).filter(
        P.all_finite(F.col("logits"))
    )
    return with_predictions(usable).select(*_OUTPUT_KEYS, "label", *columns).distinct()


def compute_batch_means(
    rows: DataFrame, group: Sequence[str], picture: str, batch_size: int
) -> DataFrame:
    """Loss and accuracy of ``judged`` rows as means of batch means, and as plain means.

    Batches follow label, then ``picture``. A short last batch weighs as much as a full one.
    """
    correct = (F.col("predicted") == F.col("label")).cast("int").alias("correct")
    numbered = Ordered.by(
        rows.select(*group, "label", picture, "loss", correct),
        group,
        ["label", picture],
    )
    batches = (
        numbered.numbered("position")
        .groupBy(*group, batch_number(F.col("position"), batch_size))
        .agg(
            F.count("*").alias("size"),
            F.sum("loss").alias("loss"),
            F.sum("correct").alias("correct"),
        )
    )
    return batches.groupBy(*group).agg(
        F.sum("size").alias("n_rows"),
        F.count("*").alias("n_batches"),
        F.avg(F.col("loss") / F.col("size")).alias("loss_batch_mean"),
        F.avg(F.col("correct") / F.col("size")).alias("acc_batch_mean"),
        (F.sum("loss") / F.sum("size")).alias("loss_mean"),
        (F.sum("correct") / F.sum("size")).alias("accuracy"),
    )


def compute_confusion_matrix(rows: DataFrame) -> DataFrame:
    """The non-empty cells of each run's confusion matrix. The window spans one row of the matrix."""
    cells = rows.groupBy("run_id", "label", "predicted").agg(
        F.count("*").alias("n_rows")
    )
    with_label = F.sum("n_rows").over(Window.partitionBy("run_id", "label"))
    return cells.withColumn("label_share", F.col("n_rows") / with_label)


def per_class_report(rows: DataFrame) -> DataFrame:
    """Precision, recall and F1 of every class that has a logit, even if it is never true or predicted."""
    label = F.col("label")
    predicted = F.col("predicted")
    class_id = F.col("class_id")
    counted = {
        "n_true": class_id == label,
        "n_predicted": class_id == predicted,
        "n_correct": label == predicted,
    }
    involved = (
        rows.withColumn(
            "class_id", F.explode(F.array_distinct(F.array(label, predicted)))
        )
        .groupBy("run_id", "split", "class_id")
        .agg(
            F.max("n_classes").alias("width"),
            *[F.count_if(test).alias(name) for name, test in counted.items()],
        )
    )
    by_class = involved.groupBy("run_id", "split").agg(
        F.max("width").alias("width"),
        F.map_from_entries(
            F.collect_list(F.struct(class_id, F.struct(*counted)))
        ).alias("counts"),
    )
    every_class = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1), lambda n: F.col("counts")[n]
    )
    report = by_class.select(
        "run_id", "split", F.posexplode(every_class).alias("class_id", "of_class")
    ).select(
        "run_id",
        "split",
        "class_id",
        *[F.zeroifnull(f"of_class.{name}").alias(name) for name in counted],
    )
    return report.withColumns(
        {
            "precision": F.try_divide("n_correct", "n_predicted"),
            "recall": F.try_divide("n_correct", "n_true"),
            "f1": F.try_divide(
                2 * F.col("n_correct"), F.col("n_true") + F.col("n_predicted")
            ),
        }
    )


def explode_top_k_classes(outputs: DataFrame, k: int) -> DataFrame:
    """One row for each of an output's ``k`` largest logits, with its position (from 1), class_id and prob."""
    logits = F.col("logits")
    best = F.posexplode_outer(P.top_k_class_ids(logits, k)).alias(
        "position", "class_id"
    )
    ranked = outputs.withColumn("probs", P.softmax(logits)).select("*", best)
    return ranked.withColumns(
        {"position": F.col("position") + 1, "prob": F.get("probs", "class_id")}
    )
