"""Manage the versions, aliases and artifacts of registered models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators import (
    artifacts,
    class_lists,
    classification,
    registry,
    roc,
    run_log,
)
from foldline.operators.lookup import LookupTable
from foldline.operators.registry import CHALLENGER, CHAMPION, PREV_CHAMPION
from foldline.session import materialize
from foldline.stores.registry import Registry, read_history
from foldline.workspace import Workspace

# (preferred, fallback) aliases for production, canary and rollback deployments.
SERVER_SETTINGS = (
    (CHAMPION, CHALLENGER),
    (CHALLENGER, CHAMPION),
    (PREV_CHAMPION, CHAMPION),
)


def registry_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each model version with the alias assigned at registration."""
    return registry.get_versions(read_history(Workspace(spark, data_dir, out_dir)))


def registry_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the table of every model's current aliases."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = Registry(workspace)
    store.refresh(workspace.read("registry_events"))
    return store.state()


def promotion_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each promotion event, whether it took effect, and the old and new champion versions."""
    return registry.promotions(read_history(Workspace(spark, data_dir, out_dir)))


def alias_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validity period of each alias assignment."""
    return registry.get_alias_periods(read_history(Workspace(spark, data_dir, out_dir)))


def resolve_alias(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str | None = None,
    settings: Sequence[tuple[str, str]] = SERVER_SETTINGS,
) -> DataFrame:
    """Resolve the version that a server would load for each (preferred, fallback) alias pair."""
    resolved = [
        F.struct(
            F.lit(preferred).alias("preferred"),
            registry.resolve_served_version(preferred, fallback).alias("served"),
        )
        for preferred, fallback in settings
    ]
    state = registry.state(
        read_history(Workspace(spark, data_dir, out_dir), model_name)
    )
    return state.select("model_name", F.inline(F.array(*resolved))).select(
        "model_name", "preferred", "served.*"
    )


def promote_challengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_names: Sequence[str] | None = None,
    keep_prev: bool = True,
    clear_challenger: bool = True,
) -> DataFrame:
    """Promote challengers to champion for the given models (all by default) and return the alias table."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = Registry(workspace)
    old_state = registry.state(_read_model_history(workspace, model_names))
    to_promote = materialize(
        old_state.dropna(subset=CHALLENGER).select(
            "model_name", F.lit(True).alias("promoted")
        )
    )
    store.promote(to_promote, keep_prev, clear_challenger)
    new_state = (
        store.state().join(to_promote, "model_name", "left").fillna({"promoted": False})
    )
    return new_state.select(
        "model_name", "promoted", CHAMPION, PREV_CHAMPION, CHALLENGER
    )


def promotion_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_names: Sequence[str] | None = None,
) -> DataFrame:
    """Promote only challengers whose macro AUC on the test set exceeds their champion's, and record the decisions."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = Registry(workspace)
    candidates = materialize(
        registry.contenders(_read_model_history(workspace, model_names))
    )
    runs = LookupTable(candidates.select("run_id").distinct(), ["run_id"])
    outputs = classification.filter_valid_outputs(
        runs.join(workspace.read("eval_logits"), ["file_id"], "left_semi"), "test"
    )
    scored = candidates.join(
        roc.macro_auc(roc.auc_one_vs_rest(outputs)), "run_id", "left"
    )
    decisions = materialize(registry.decide_promotions(scored))
    # Write the decisions before promoting. Promotion clears the challenger, so a rerun can't promote the model again.
    upsert_keys = ["model_name", CHAMPION, CHALLENGER]
    workspace.table(
        "promotion_decisions", decisions.schema.toNullable(), upsert_keys
    ).upsert(decisions)
    store.promote(decisions.filter(F.col("decision") == "promoted"))
    new_state = store.state().select(
        "model_name", *[F.col(name).alias(f"new_{name}") for name in registry.ALIASES]
    )
    return decisions.join(new_state, "model_name")


def _read_model_history(
    workspace: Workspace, model_names: Sequence[str] | None
) -> DataFrame:
    events = workspace.read("registry_events")
    return registry.replay_events(
        events
        if model_names is None
        else events.filter(F.col("model_name").isin(list(model_names)))
    )


def model_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each model version's run, experiment, dataset and latest validation accuracy."""
    workspace = Workspace(spark, data_dir, out_dir)
    return registry.build_lineage(
        *map(workspace.read, ("registry_events", "runs", "experiments", "run_metrics"))
    )


def version_class_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hash each model version's class names and flag versions that change the class ID mapping."""
    workspace = Workspace(spark, data_dir, out_dir)
    return registry.detect_class_changes(
        workspace.read("registry_events"), workspace.read("run_artifacts")
    )


def model_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Determine whether to reuse, re-log or export each run's serving model."""
    workspace = Workspace(spark, data_dir, out_dir)
    return artifacts.with_model_source(
        workspace.read("runs").select("run_id"), workspace.read("run_artifacts")
    )


def _build_label_documents(workspace: Workspace, runs: DataFrame) -> DataFrame:
    class_names = class_lists.get_class_names_by_experiment(
        workspace.read("experiments"), workspace.read("class_lists")
    )
    return artifacts.build_label_artifacts(runs.join(class_names, "experiment_id"))


def model_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log the standalone ONNX file as the serving model, with its class names, for each run that lacks one."""
    workspace = Workspace(spark, data_dir, out_dir)
    existing = workspace.read("run_artifacts", optional=True)
    sources = artifacts.with_model_source(
        workspace.read("runs").select("run_id", "experiment_id"), existing
    )
    unexported = materialize(
        artifacts.load_unexported_models(
            sources, existing, workspace.read("loose_models", optional=True)
        )
    )
    artifact_table = workspace.additions("run_artifacts", wide_rows=True)
    artifact_table.upsert(
        artifacts.build_export_artifacts(unexported).union(
            _build_label_documents(workspace, unexported)
        )
    )
    model_files = artifact_table.read(F.col("rel_path") == artifacts.MODEL_FILE)
    return artifacts.load_exported_networks(model_files, model_files).select(
        "run_id",
        F.lit(artifacts.MODEL_FILE).alias("rel_path"),
        F.length("network").cast("bigint").alias("size_bytes"),
        F.col("fault").isNull().alias("loads"),
    )


def label_sidecar_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sidecar file of class names for each finished training run that hasn't been exported yet."""
    workspace = Workspace(spark, data_dir, out_dir)
    finished_runs = run_log.tagged(run_log.finished(workspace.read("runs"))).dropna(
        subset="architecture"
    )
    artifact_table = workspace.additions("run_artifacts")
    artifact_table.upsert(
        _build_label_documents(
            workspace,
            artifacts.find_unexported_runs(
                finished_runs, workspace.read("run_artifacts")
            ),
        )
    )
    body = F.col("content").cast("string")
    return artifact_table.read(F.col("rel_path") == artifacts.LABELS_JSON).select(
        "run_id",
        "rel_path",
        body.alias("body"),
        F.from_json(body, "classes array<string>")["classes"].alias("classes"),
    )


def label_sidecar_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each exported model's class names and their source file."""
    return artifacts.labels(Workspace(spark, data_dir, out_dir).read("run_artifacts"))
