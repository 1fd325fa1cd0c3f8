"""Model selection jobs: score configurations from the run log, select finalist runs and register the best models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators import (
    artifacts,
    class_lists,
    classification,
    registry,
    roc,
    selection,
)
from foldline.operators.lookup import LookupTable
from foldline.operators.selection import DEFAULT_RULES, SelectionRules
from foldline.plans.run_log import experiment_log
from foldline.session import run_concurrently, materialize
from foldline.stores.analyses import Analyses
from foldline.stores.registry import Registry
from foldline.workspace import Workspace


def read_run_results(workspace: Workspace, rules: SelectionRules) -> DataFrame:
    return selection.join_run_results(
        workspace.read("runs"),
        selection.get_latest_results(workspace.read("run_metrics"), rules),
    )


def overfit_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return finished runs whose final training and validation losses differ by at most ``rules.max_loss_gap``."""
    eligible_runs = selection.kept_runs(
        read_run_results(Workspace(spark, data_dir, out_dir), rules), rules
    )
    return eligible_runs.select(
        "run_id", "experiment_id", "train_loss", "val_loss", "loss_diff"
    )


def config_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Average validation loss and ``rules.val_metric`` across each configuration's eligible runs."""
    means = selection.fold_means(
        selection.kept_runs(
            read_run_results(Workspace(spark, data_dir, out_dir), rules), rules
        )
    )
    return means.withColumnRenamed("avg_val_metric", f"avg_{rules.val_metric}")


def config_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Score and rank the configurations within each experiment."""
    scores = selection.score_experiments(
        read_run_results(Workspace(spark, data_dir, out_dir), rules), rules
    )
    return selection.rank_configs(
        scores.drop("folds", "avg_val_loss", "avg_val_metric")
    )


def best_config(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the best configuration per experiment and architecture, and report experiments that have none."""
    workspace = Workspace(spark, data_dir, out_dir)
    best_configs = materialize(
        selection.build_leaderboard(read_run_results(workspace, rules), rules)
    )
    started_experiments = workspace.read("runs").select("experiment_id").distinct()
    workspace.report(
        "experiments_without_a_choice",
        started_experiments.join(best_configs, "experiment_id", "left_anti"),
    )
    return best_configs


def best_config_per_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the best configuration per dataset and architecture across all experiments."""
    workspace = Workspace(spark, data_dir, out_dir)
    datasets = workspace.read("experiments").select("experiment_id", "dataset")
    eligible_runs = selection.kept_runs(read_run_results(workspace, rules), rules).join(
        datasets, "experiment_id"
    )
    means = selection.fold_means(
        eligible_runs,
        "dataset",
        [F.count_distinct("experiment_id").alias("n_experiments")],
    )
    best_configs = selection.select_best_configs(
        selection.score_configs(means, rules, "dataset"), "dataset"
    )
    return best_configs.select(
        "dataset",
        "architecture",
        "config",
        F.col("folds").alias("n_runs"),
        "n_experiments",
        "score",
    )


def selection_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the best configurations as the score weight shifts from loss to accuracy in 10% steps."""
    scores = selection.score_experiments(
        read_run_results(Workspace(spark, data_dir, out_dir), rules), rules
    )
    best_configs = selection.select_best_configs_by_weight(scores, range(0, 101, 10))
    return best_configs.select(
        "experiment_id", "architecture", "acc_percent", "config", "score"
    )


def finalist_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the representative run for each best configuration, with its hyperparameters."""
    finalists = selection.finalists(
        materialize(read_run_results(Workspace(spark, data_dir, out_dir), rules)), rules
    )
    return finalists.drop("score").withColumnRenamed("val_metric", rules.val_metric)


class _FinalistComparison:
    """Compares the finalist runs of the selected experiments using their logged test outputs."""

    def __init__(
        self, workspace: Workspace, experiment: str | None, rules: SelectionRules
    ):
        self.workspace = workspace
        self.experiments, runs, metrics = experiment_log(workspace, experiment)
        self.runs = runs.join(self.experiments, "experiment_id", "left_semi")
        self.results = materialize(
            selection.join_run_results(
                self.runs, selection.get_latest_results(metrics, rules)
            )
        )
        finalist_lookup = LookupTable(
            selection.finalists(self.results, rules), ["run_id"]
        )
        self.finalists = finalist_lookup.table
        outputs = finalist_lookup.join(
            workspace.read("eval_logits"), ["file_id"], "left_semi"
        )
        self.outputs = classification.filter_valid_outputs(outputs, "test")
        self.class_aucs = materialize(roc.auc_one_vs_rest(self.outputs))

    def contenders(self) -> DataFrame:
        with_created_at = self.finalists.join(
            self.experiments.select("experiment_id", "created_at"), "experiment_id"
        )
        return with_created_at.join(roc.macro_auc(self.class_aucs), "run_id", "left")

    def class_names(self) -> DataFrame:
        return class_lists.get_class_names_by_experiment(
            self.experiments, self.workspace.read("class_lists")
        )

    def log_analysis(self) -> None:
        Analyses(self.workspace).record(self.class_aucs, self.runs, self.class_names())


def roc_analysis_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    experiment: str | None = None,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Log each experiment's finalist comparison as its analysis run, and return the logged AUCs."""
    workspace = Workspace(spark, data_dir, out_dir)
    comparison = _FinalistComparison(workspace, experiment, rules)
    comparison.log_analysis()
    return (
        Analyses(workspace)
        .read()
        .join(comparison.experiments, "experiment_id", "left_semi")
    )


def select_and_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    experiment: str | None = None,
    model_name: str = registry.DEFAULT_MODEL,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Idempotently register each experiment's finalist with the highest macro AUC, along with its class names.

    If the selected run has only a standalone ONNX file, that file is first logged as its serving model.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    comparison = _FinalistComparison(workspace, experiment, rules)
    # Use only the artifacts logged by the runs themselves, so files added since don't change the decision on a rerun.
    run_artifacts = workspace.given("run_artifacts", optional=True)
    winners = materialize(
        artifacts.with_model_source(
            selection.select_winners(comparison.contenders()), run_artifacts
        )
    )
    unlabelled_winners = winners.filter(F.col("decision") != "reuse").join(
        comparison.class_names(), "experiment_id"
    )
    without_winner = comparison.experiments.join(winners, "experiment_id", "left_anti")

    def log_artifacts_and_register() -> DataFrame:
        unexported_models = artifacts.load_unexported_models(
            winners, run_artifacts, workspace.given("loose_models", optional=True)
        )
        new_artifacts = artifacts.build_export_artifacts(unexported_models).union(
            artifacts.build_label_artifacts(unlabelled_winners)
        )
        workspace.additions("run_artifacts", wide_rows=True).upsert(new_artifacts)
        return Registry(workspace).register(winners, model_name)

    registered, *_ = run_concurrently(
        spark,
        log_artifacts_and_register,
        comparison.log_analysis,
        lambda: workspace.report(
            "experiments_without_a_winner",
            without_winner.select("experiment_id", "experiment_name"),
        ),
    )
    return winners.join(registered, ["experiment_id", "run_id"]).select(
        "experiment_id",
        "architecture",
        "run_id",
        "macro_auc",
        "version",
        "alias",
        "decision",
    )


def manual_pick_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    experiment: str | None = None,
    model_name: str = "manual_best_model",
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each selection stage for manual review, and register the best runs as challengers only."""
    workspace = Workspace(spark, data_dir, out_dir)
    comparison = _FinalistComparison(workspace, experiment, rules)
    model_registry = Registry(workspace)
    candidates = materialize(comparison.contenders())
    eligible_runs = selection.kept_runs(comparison.results, rules)
    registered, *_ = run_concurrently(
        spark,
        lambda: model_registry.register(
            selection.select_winners(candidates), model_name, registry.REGISTER_MANUAL
        ),
        lambda: workspace.publish("review/kept_runs", eligible_runs),
        lambda: workspace.publish(
            "review/fold_means", selection.fold_means(eligible_runs)
        ),
        lambda: workspace.publish(
            "review/scores", selection.score_experiments(comparison.results, rules)
        ),
        lambda: workspace.publish("review/roc_points", roc.points(comparison.outputs)),
    )
    challenger_version = (
        model_registry.aliases.read(F.col("model_name") == model_name)
        .select(registry.CHALLENGER)
        .scalar()
    )
    return candidates.join(registered, ["experiment_id", "run_id"], "left").select(
        "experiment_id",
        "architecture",
        "config",
        "run_id",
        "score",
        "macro_auc",
        "version",
        F.coalesce(F.col("version") == challenger_version, F.lit(False)).alias(
            "is_challenger"
        ),
    )
