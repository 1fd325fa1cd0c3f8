"""Plan training runs for hyperparameter grid searches."""

from pyspark.sql import DataFrame, SparkSession

from foldline.operators import grid, layout
from foldline.workspace import Workspace


def _read_folds(workspace: Workspace) -> DataFrame:
    return layout.folds(workspace.read("dataset_files")).select("dataset", "fold")


def config_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each experiment's config and list its missing or out-of-range settings."""
    validated = grid.validated(Workspace(spark, data_dir, out_dir).read("experiments"))
    return validated.select("experiment_id", "is_valid", "bad_settings")


def grid_expand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand each grid into planned runs with model and run names, and report experiments that can't be planned."""
    workspace = Workspace(spark, data_dir, out_dir)
    experiments = workspace.read("experiments")
    folds = _read_folds(workspace)
    workspace.report("unplannable_experiments", grid.unplannable(experiments, folds))
    return grid.planned_runs(experiments, folds).select(
        "experiment_id",
        "architecture",
        "hidden_units",
        "lr_text",
        "fold",
        "model_name",
        "run_name",
        "config",
    )


def grid_pending_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the planned runs that still need training after an interruption."""
    workspace = Workspace(spark, data_dir, out_dir)
    planned = grid.planned_runs(workspace.read("experiments"), _read_folds(workspace))
    return grid.pending_runs(planned, workspace.read("runs"))


def path_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    data_root: str = "Data",
    outputs_root: str = "outputs",
) -> DataFrame:
    """Return the input and output paths that a directory-based trainer uses for each planned model and fold."""
    workspace = Workspace(spark, data_dir, out_dir)
    return grid.paths(
        workspace.read("experiments"), _read_folds(workspace), data_root, outputs_root
    )
