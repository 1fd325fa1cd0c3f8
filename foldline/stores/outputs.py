"""Per-dataset outputs: the artifacts of each dataset's latest experiment. The run log retains those of all experiments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.workspace import Workspace

_ENTRY_SCHEMA = "dataset string, experiment_id bigint, run_id string, rel_path string, size_bytes bigint"


def get_experiment_outputs(
    experiments: DataFrame, runs: DataFrame, artifacts: DataFrame
) -> DataFrame:
    dataset_runs = runs.select("run_id", "experiment_id").join(
        experiments.select("experiment_id", "dataset"), "experiment_id"
    )
    return dataset_runs.join(
        artifacts.select("run_id", "rel_path", "size_bytes"), "run_id"
    )


def get_latest_experiments(experiments: DataFrame) -> DataFrame:
    latest_id = F.max_by("experiment_id", F.struct("created_at", "experiment_id"))
    return experiments.groupBy("dataset").agg(latest_id.alias("experiment_id"))


class OutputStore:
    def __init__(self, workspace: Workspace):
        self.table = workspace.table("outputs", _ENTRY_SCHEMA, ["run_id", "rel_path"])

    def reset(self, datasets: DataFrame, outputs: DataFrame | None = None) -> DataFrame:
        """Atomically replace all entries for ``datasets`` with ``outputs`` and return the deleted entries."""
        existing = self.table.matching(datasets, "dataset")
        outputs = existing.limit(0) if outputs is None else outputs
        self.table.upsert(outputs, replacing=existing)
        return existing.join(outputs, list(self.table.key), "left_anti")
