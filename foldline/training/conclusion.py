"""Final steps of a grid search: evaluate the finalists on the test set and register the winning model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.operators import artifacts, class_lists, inference, models, roc, selection
from foldline.operators.selection import SelectionRules
from foldline.session import run_concurrently, materialize
from foldline.stores.analyses import Analyses
from foldline.stores.outputs import OutputStore, get_experiment_outputs
from foldline.stores.registry import Registry
from foldline.training.experiment import Experiment, as_metrics, as_runs


def finalize_experiment(
    experiment: Experiment,
    trained_df: DataFrame,
    model_name: str,
    rules: SelectionRules,
) -> DataFrame:
    """Evaluate and log the finalist runs in ``trained_df``, and register the winner with its class names.

    Returns each finalist's run_id and macro_auc, with version and alias for the winner.
    """
    workspace = experiment.workspace
    runs_df = as_runs(trained_df)
    results_df = materialize(
        selection.join_run_results(
            runs_df, selection.get_latest_results(as_metrics(trained_df), rules)
        )
    )
    selected_runs_df = selection.finalists(results_df, rules).select(
        "experiment_id", "architecture", "run_id"
    )
    finalists_df = models.sound_networks(
        workspace.additions("saved_models").read().join(selected_runs_df, "run_id")
    )

    test_df = experiment.data.test_pictures().withColumn(
        "experiment_id", F.lit(experiment.id).cast("bigint")
    )
    logits_df = materialize(inference.predict(test_df, finalists_df, ["experiment_id"]))
    class_aucs_df = materialize(roc.auc_one_vs_rest(logits_df))
    scored_df = finalists_df.join(roc.macro_auc(class_aucs_df), "run_id", "left")
    class_names_df = class_lists.get_class_names_by_experiment(
        experiment.row, workspace.read("class_lists")
    )

    registered_df, *_ = run_concurrently(
        workspace.spark,
        lambda: _register_winner(
            experiment,
            selection.select_winners(scored_df).join(class_names_df, "experiment_id"),
            model_name,
        ),
        lambda: Analyses(workspace).record(class_aucs_df, runs_df, class_names_df),
        lambda: workspace.additions("eval_logits").append_new(logits_df),
    )
    return scored_df.join(registered_df, "run_id", "left").select(
        "run_id", "macro_auc", "version", "alias"
    )


def _register_winner(
    experiment: Experiment, winner_df: DataFrame, model_name: str
) -> DataFrame:
    """Register the winning run, writing its label artifacts first so a registered version can always be served."""
    workspace = experiment.workspace
    winner_df = materialize(
        winner_df.drop("network").join(experiment.row, "experiment_id")
    )
    artifacts_table = workspace.additions("run_artifacts")
    artifacts_table.upsert(artifacts.build_label_artifacts(winner_df))
    no_winner_df = experiment.row.join(winner_df, "experiment_id", "left_anti").select(
        "experiment_id", "experiment_name"
    )
    registered_df, *_ = run_concurrently(
        workspace.spark,
        lambda: Registry(workspace).register(winner_df, model_name),
        lambda: OutputStore(workspace).reset(
            experiment.row,
            get_experiment_outputs(experiment.row, winner_df, artifacts_table.read()),
        ),
        lambda: workspace.report("experiments_without_a_winner", no_winner_df),
    )
    return registered_df
