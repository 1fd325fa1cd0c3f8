"""Model selection from the run log.

Runs that overfit are dropped, the rest are averaged across folds, and each configuration is scored relative to
the others in its experiment. A *finalist* is the best run of an architecture's best configuration.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions import names
from foldline.functions.numeric import (
    best_score_key,
    round_for_comparison,
    finite_or_null,
    min_max_scale,
)
from foldline.operators import run_log
from foldline.operators.ordering import Ordered

_RESULT_COLUMNS = ("train_loss", "val_loss", "val_metric")


@dataclass(frozen=True)
class SelectionRules:
    """Model selection settings: the maximum train/validation loss gap, validation metric and scoring weights."""

    max_loss_gap: float = 0.25
    val_metric: str = "val_acc"
    metric_weight: float = 0.7
    loss_weight: float = 0.3


DEFAULT_RULES = SelectionRules()


def get_latest_results(metrics: DataFrame, rules: SelectionRules) -> DataFrame:
    """Return each run's latest train_loss, val_loss and val_metric. Supports streaming DataFrames."""
    return run_log.pivot_latest_metrics(
        metrics,
        dict(zip(_RESULT_COLUMNS, ("train_loss", "val_loss", rules.val_metric))),
    )


def join_run_results(runs: DataFrame, latest_results: DataFrame) -> DataFrame:
    """Left-join runs and their tags to the output of ``get_latest_results``, replacing non-finite values with null."""
    joined = run_log.tagged(runs).join(
        latest_results.select("run_id", *_RESULT_COLUMNS), "run_id", "left"
    )
    result_cols = [finite_or_null(F.col(name)).alias(name) for name in _RESULT_COLUMNS]
    return joined.select(
        "run_id", "experiment_id", "status", "architecture", "config", *result_cols
    )


def kept_runs(results: DataFrame, rules: SelectionRules) -> DataFrame:
    """Add the train/validation ``loss_diff`` and keep finished runs where it is at most ``rules.max_loss_gap``."""
    finished_runs = run_log.finished(results).withColumn(
        "loss_diff", F.abs(F.col("train_loss") - F.col("val_loss"))
    )
    return finished_runs.filter(F.col("loss_diff") <= rules.max_loss_gap)


def fold_means(
    eligible_runs: DataFrame,
    group_col: str = "experiment_id",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Average the eligible runs of each configuration. Configurations are compared within ``group_col``."""
    return (
        eligible_runs.dropna(subset=["architecture", "config"])
        .groupBy(group_col, "architecture", "config")
        .agg(
            F.count("*").alias("folds"),
            F.avg("val_loss").alias("avg_val_loss"),
            F.avg("val_metric").alias("avg_val_metric"),
            *extra_aggs,
        )
    )


def score_configs(
    means: DataFrame, rules: SelectionRules, group_col: str = "experiment_id"
) -> DataFrame:
    """Min-max scale the mean loss and metric across all architectures (1 is best) and add their weighted ``score``."""
    avg_cols = ("avg_val_loss", "avg_val_metric")
    ranges = means.groupBy(group_col).agg(
        *[
            F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(
                f"{name}_range"
            )
            for name in avg_cols
        ]
    )
    loss, metric = (
        min_max_scale(
            F.col(name), F.col(f"{name}_range.low"), F.col(f"{name}_range.high")
        )
        for name in avg_cols
    )
    score_cols = (1 - loss).alias("loss_score"), metric.alias("metric_score")
    scaled = means.join(ranges, group_col).select(*means.columns, *score_cols)
    return scaled.withColumn(
        "score", _weighted_score(rules.metric_weight, rules.loss_weight)
    )


def _weighted_score(
    metric_weight: Column | float, loss_weight: Column | float
) -> Column:
    return metric_weight * F.col("metric_score") + loss_weight * F.col("loss_score")


def score_experiments(results: DataFrame, rules: SelectionRules) -> DataFrame:
    """Score the configurations of each experiment, given the output of ``join_run_results``."""
    return score_configs(fold_means(kept_runs(results, rules)), rules)


def rank_configs(scores: DataFrame) -> DataFrame:
    """Add each configuration's 1-based rank within its experiment as ``position``. Null scores rank last."""
    order_by = [
        round_for_comparison("score").desc_nulls_last(),
        "architecture",
        "config",
    ]
    ranked = Ordered.by(scores, ["experiment_id"], order_by).numbered("position")
    return ranked.withColumn("position", (F.col("position") + 1).cast("int"))


def select_best_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tie_break: str
) -> DataFrame:
    """Return the highest-scoring row in each group. Groups without any score are dropped."""
    value_struct = F.struct(*[name for name in df.columns if name not in group_cols])
    best = df.groupBy(*group_cols).agg(
        F.min_by(value_struct, best_score_key(score_col, tie_break)).alias("best")
    )
    return best.filter(F.col("best").isNotNull()).select(*group_cols, "best.*")


def select_best_configs(
    scores: DataFrame, group_col: str = "experiment_id"
) -> DataFrame:
    return select_best_per_group(scores, [group_col, "architecture"], "score", "config")


def build_leaderboard(results: DataFrame, rules: SelectionRules) -> DataFrame:
    """Return the best configuration per experiment and architecture, given the output of ``join_run_results``."""
    best = select_best_configs(score_experiments(results, rules))
    return best.select("experiment_id", "architecture", "config", "folds", "score")


def select_best_configs_by_weight(
    scores: DataFrame, weight_percents: Sequence[int]
) -> DataFrame:
    """Select the best configurations for each validation metric weight, in percent. The loss weight is the remainder."""
    weight = F.col("acc_percent") / 100
    exploded = scores.withColumn("acc_percent", F.explode(F.lit(list(weight_percents))))
    rescored = exploded.withColumn("score", _weighted_score(weight, 1 - weight))
    return select_best_per_group(
        rescored, ["experiment_id", "architecture", "acc_percent"], "score", "config"
    )


def finalists(results: DataFrame, rules: SelectionRules) -> DataFrame:
    """Return each best configuration with its best run, which may be unfinished or overfit."""
    config_keys = ["experiment_id", "architecture", "config"]
    sort_key = F.struct(F.col("val_metric").isNull(), -F.col("val_metric"), "run_id")
    best_runs = results.groupBy(*config_keys).agg(
        F.min_by("run_id", sort_key).alias("run_id"),
        F.max("val_metric").alias("val_metric"),
    )
    return (
        select_best_configs(score_experiments(results, rules))
        .join(best_runs, config_keys)
        .select(
            *config_keys,
            "run_id",
            "score",
            "val_metric",
            names.parse_hidden_units(F.col("config")).alias("hidden_units"),
            names.parse_learning_rate(F.col("config")).alias("learning_rate"),
        )
    )


def select_winners(candidates: DataFrame, tie_break: str = "architecture") -> DataFrame:
    """Return the row with the highest ``macro_auc`` per experiment, ignoring null experiment ids."""
    return select_best_per_group(
        candidates.dropna(subset="experiment_id"),
        ["experiment_id"],
        "macro_auc",
        tie_break,
    )


def with_winner_flag(
    candidates: DataFrame, flag_col: str, tie_break: str = "architecture"
) -> DataFrame:
    winners = select_winners(candidates, tie_break).select(
        "run_id", F.lit(True).alias(flag_col)
    )
    return candidates.join(winners, "run_id", "left").fillna({flag_col: False})
