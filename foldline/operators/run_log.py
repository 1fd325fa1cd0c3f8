"""Query the run log, which can contain late, duplicate or conflicting metric values.

Each step is deduplicated by latest timestamp, then greatest value (NaN sorts highest). A run's latest value for a metric
is the deduplicated value at its highest step. Both use max, which allows partial aggregation before the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.names import format_seconds
from foldline.functions.numeric import round_for_comparison, is_finite
from foldline.operators.lookup import LookupTable

EPOCH_METRICS = ("train_loss", "train_acc", "val_loss", "val_acc")
RUN_TAGS = ("architecture", "config", "fold")


class ExperimentNotFoundError(LookupError):
    """Raised when no experiment has the requested name."""


def filter_experiments_by_name(experiments: DataFrame, name: str | None) -> DataFrame:
    """Return the experiments matching ``name``, or all experiments if it is None."""
    if name is None:
        return experiments
    matches = experiments.filter(F.col("experiment_name") == name)
    if matches.isEmpty():
        raise ExperimentNotFoundError(f"There is no experiment named {name!r}.")
    return matches


def collect_experiment_ids(experiments: DataFrame) -> list[int]:
    """Collect sorted experiment ids. A name has one id, unless several were launched on a dataset in the same second."""
    return sorted(
        row.experiment_id for row in experiments.select("experiment_id").collect()
    )


def tagged(runs: DataFrame) -> DataFrame:
    """Add the architecture, config and fold tags as columns."""
    return runs.withColumns({tag: F.col("tags")[tag] for tag in RUN_TAGS})


def finished(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("status") == "FINISHED")


def latest_start_first() -> Column:
    """Return a ``min_by`` key that selects the most recently started run, breaking ties by smallest run id."""
    return F.struct(F.expr("timestamp_ntz '1970-01-01' - started_at"), "run_id")


def metric_recency_key() -> Column:
    """Return a sortable struct whose maximum holds the latest metric value."""
    return F.struct("step", "logged_at", "metric_value")


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest record for each run and metric. Supports streaming DataFrames."""
    return (
        metrics.groupBy("run_id", "metric")
        .agg(F.max(metric_recency_key()).alias("last"))
        .select("run_id", "metric", "last.*")
    )


def pivot_latest_metrics(metrics: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot each run's latest values into ``columns`` (output column to metric name). Supports streaming DataFrames."""
    metric = F.col("metric")
    agg_exprs = [
        F.max(F.when(metric == name, metric_recency_key()))["metric_value"].alias(
            column
        )
        for column, name in columns.items()
    ]
    return (
        metrics.filter(metric.isin(list(columns.values())))
        .groupBy("run_id")
        .agg(*agg_exprs)
    )


def get_step_values(
    metrics: DataFrame, metric_names: tuple[str, ...] = EPOCH_METRICS
) -> DataFrame:
    """Deduplicate metrics to one (run_id, metric, epoch, metric_value) row per logged step."""
    return (
        metrics.filter(F.col("metric").isin(*metric_names))
        .groupBy("run_id", "metric", F.col("step").alias("epoch"))
        .agg(
            F.max(F.struct("logged_at", "metric_value"))["metric_value"].alias(
                "metric_value"
            )
        )
    )


def build_run_table(
    runs: DataFrame, experiments: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return one row per finished run, with its tags and latest losses and accuracies."""
    return (
        tagged(finished(runs))
        .join(
            experiments.select("experiment_id", "experiment_name"),
            "experiment_id",
            "left",
        )
        .join(
            pivot_latest_metrics(metrics, {name: name for name in EPOCH_METRICS}),
            "run_id",
            "left",
        )
        .select("run_id", "experiment_name", "run_name", *RUN_TAGS, *EPOCH_METRICS)
    )


def get_learning_curves(metrics: DataFrame) -> DataFrame:
    """Return per-epoch loss and accuracy in long format for plotting."""
    return get_step_values(metrics).select(
        "run_id",
        "epoch",
        F.substring_index("metric", "_", 1).alias("split"),
        F.substring_index("metric", "_", -1).alias("measure"),
        "metric_value",
    )


def compare_learning_curves(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare the learning curves of runs that differ only in architecture.

    Retries are deduplicated before the self-join, so each join key has one run per architecture.
    """
    join_keys = ["experiment_id", "config", "fold"]
    latest_runs = (
        tagged(finished(runs))
        .dropna(subset=RUN_TAGS)
        .groupBy(*join_keys, "architecture")
        .agg(F.min_by("run_id", latest_start_first()).alias("run_id"))
    )
    left, right = (
        latest_runs.toDF(*join_keys, f"architecture_{side}", f"run_{side}")
        for side in "ab"
    )
    pairs = left.join(right, join_keys).filter(
        F.col("architecture_a") < F.col("architecture_b")
    )
    pairs_by_run = pairs.select(
        "run_a", "run_b", F.explode(F.array("run_a", "run_b")).alias("run_id")
    )
    agg_exprs = [
        F.max(
            F.when(F.col("run_id") == F.col(f"run_{side}"), F.col("metric_value"))
        ).alias(f"value_{side}")
        for side in "ab"
    ]
    pair_metrics = LookupTable(pairs_by_run, ["run_id"]).join(
        get_step_values(metrics), ["metric", "epoch"]
    )
    return pair_metrics.groupBy("run_a", "run_b", "metric", "epoch").agg(*agg_exprs)


def find_best_epochs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each configuration's best epoch (lowest mean validation loss across folds) and its last epoch."""
    config_keys = ["experiment_id", "architecture", "config"]
    run_configs = LookupTable(
        tagged(finished(runs)).select("run_id", *config_keys).dropna(), ["run_id"]
    )
    mean_losses = (
        run_configs.join(get_step_values(metrics, ("val_loss",)), ["epoch"])
        .filter(is_finite(F.col("metric_value")))
        .groupBy(*config_keys, "epoch")
        .agg(F.avg("metric_value").alias("val_loss"), F.count("*").alias("n_runs"))
    )
    sort_key = F.struct(round_for_comparison("val_loss"), "epoch")
    return mean_losses.groupBy(*config_keys).agg(
        F.min_by("epoch", sort_key).alias("best_epoch"),
        F.min_by("val_loss", sort_key).alias("best_val_loss"),
        F.min_by("n_runs", sort_key).alias("n_runs"),
        F.max("epoch").alias("last_epoch"),
        F.max_by("val_loss", "epoch").alias("last_val_loss"),
    )


def compute_durations(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each run's wall-clock duration and logged training time."""
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    seconds = F.when(ended_at >= started_at, ended_at - started_at).cast(
        "decimal(24, 6)"
    )
    return runs.join(
        pivot_latest_metrics(metrics, {"train_time_sec": "train_time_sec"}),
        "run_id",
        "left",
    ).select(
        "run_id",
        "experiment_id",
        seconds.cast("double").alias("wall_sec"),
        format_seconds(seconds).alias("readable"),
        "train_time_sec",
    )


def summarize_metrics(metrics: DataFrame) -> DataFrame:
    """Return record, step and non-finite counts and the latest value for each run and metric."""
    series_keys = ["experiment_id", "run_id", "metric"]
    step_stats = metrics.groupBy(*series_keys, "step").agg(
        F.count("*").alias("n_lines"),
        F.count_if(~is_finite(F.col("metric_value"))).alias("n_non_finite"),
        F.max(metric_recency_key())["metric_value"].alias("metric_value"),
    )
    return step_stats.groupBy(*series_keys).agg(
        F.sum("n_lines").alias("n_lines"),
        F.count("*").alias("n_steps"),
        F.sum("n_non_finite").alias("n_non_finite"),
        F.max("step").alias("last_step"),
        F.max_by("metric_value", "step").alias("last_value"),
    )
