"""Streaming aggregation of training metrics.

A metric's latest value is a max aggregate, so Spark maintains it with one state entry per result row and no
watermark: stale and duplicate rows do not change the result.
"""

from pyspark.sql import DataFrame

from foldline.operators import run_log, selection
from foldline.operators.selection import DEFAULT_RULES, SelectionRules
from foldline.session import materialize
from foldline.sources.stored import build_pruning_filter
from foldline.streaming.runner import run_stream
from foldline.workspace import Workspace

_LEADERBOARD_SCHEMA = "experiment_id bigint, architecture string, config string, folds bigint, score double"
_RESULTS_SCHEMA = "run_id string, experiment_id bigint, train_loss double, val_loss double, val_metric double"


def track_last_metrics(
    workspace: Workspace, metrics: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain and return a table of the latest value per run and metric."""
    updates = run_log.get_latest_metrics(metrics)
    table = workspace.table(
        "last_metrics", updates.schema.toNullable(), ["run_id", "metric"]
    )
    run_stream(
        workspace, "last_metrics", updates, lambda batch, _: table.upsert(batch), every
    )
    return table.read()


def track_leaderboard(
    workspace: Workspace,
    metrics: DataFrame,
    every: str | None = None,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain each experiment's best configurations, rescoring only the experiments affected by a batch."""
    results = workspace.table(
        "leaderboard/results", _RESULTS_SCHEMA, ["run_id"], sort_by=["experiment_id"]
    )
    leaderboard = workspace.table(
        "leaderboard/leaders", _LEADERBOARD_SCHEMA, ["experiment_id", "architecture"]
    )
    runs = workspace.read("runs")

    def process_batch(updates: DataFrame, _: int) -> None:
        run_experiments = runs.filter(build_pruning_filter(updates, "run_id")).select(
            "run_id", "experiment_id"
        )
        updates = materialize(run_experiments.join(updates, "run_id"))
        results.upsert(updates)
        candidate_runs = runs.filter(build_pruning_filter(updates, "experiment_id"))
        run_results = selection.join_run_results(
            candidate_runs, results.matching(updates, "experiment_id")
        )
        leaderboard.upsert(
            materialize(selection.build_leaderboard(run_results, rules)),
            replacing=leaderboard.matching(updates, "experiment_id"),
        )

    run_stream(
        workspace,
        "leaderboard",
        selection.get_latest_results(metrics, rules),
        process_batch,
        every,
    )
    return leaderboard.read()
