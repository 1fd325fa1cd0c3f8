"""Streaming progress tracking for training runs."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.functions.numeric import is_finite
from foldline.operators.run_log import EPOCH_METRICS
from foldline.session import materialize
from foldline.streaming.runner import run_stream
from foldline.workspace import Workspace

# Each row packs a block of consecutive steps; otherwise the run id would take more space than the per-step data.
_BLOCK_BITS = 3
_BLOCK_KEY = ["run_id", "block"]
# Columns holding a block's first-logged timestamps, indexed by step and then by metric.
_TIME_COLUMNS_BY_STEP = [
    [f"{name}_{offset}" for name in EPOCH_METRICS] for offset in range(1 << _BLOCK_BITS)
]
_TIME_COLUMNS = [
    name for step_columns in _TIME_COLUMNS_BY_STEP for name in step_columns
]
_BLOCKS_SCHEMA = "run_id string, block bigint, diverged_step bigint, " + ", ".join(
    f"{n} timestamp_ntz" for n in _TIME_COLUMNS
)
_TOTALS_SCHEMA = "run_id string, epochs_done bigint, last_epoch_at timestamp_ntz, diverged_step bigint"
_PROGRESS_SCHEMA = (
    "run_id string, experiment_id bigint, status string, epochs_done bigint, last_epoch_at timestamp_ntz, "
    "epochs_planned int, diverged_step bigint, remaining_sec double"
)


def track_progress(
    workspace: Workspace,
    metrics: DataFrame,
    every: str | None = None,
    experiment_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Maintain and return each training run's status, completed epochs, first diverged step and remaining time.

    Each step stores the earliest timestamp of each of its four metrics. As a min aggregate, this accounts for late
    rows and is unaffected by duplicates. Runs are reloaded for each batch because their status can change.
    """
    prefix = "progress/" + (
        "all" if experiment_ids is None else "_".join(map(str, experiment_ids))
    )
    step_blocks = workspace.table(
        f"{prefix}/step_blocks", _BLOCKS_SCHEMA, _BLOCK_KEY, sort_by=_BLOCK_KEY
    )
    totals = workspace.table(f"{prefix}/totals", _TOTALS_SCHEMA, ["run_id"])
    progress = workspace.table(f"{prefix}/runs", _PROGRESS_SCHEMA, ["run_id"])

    def refresh_progress() -> None:
        runs = workspace.read("runs", optional=True, experiment_ids=experiment_ids)
        tracked_runs = (
            runs
            if experiment_ids is None
            else runs.filter(F.col("experiment_id").isin(list(experiment_ids)))
        )
        updates = materialize(
            _compute_progress(tracked_runs, totals.read()).subtract(progress.read())
        )
        if not updates.isEmpty():
            progress.upsert(updates)

    def process_batch(batch: DataFrame, _: int) -> None:
        if not batch.isEmpty():
            existing = step_blocks.matching(batch, "run_id").withColumn(
                "touched", F.lit(False)
            )
            merged = materialize(
                _merge_block_rows(_to_block_rows(batch).unionByName(existing))
            )
            step_blocks.upsert(merged.filter("touched"))
            totals.upsert(_aggregate_run_totals(merged))
        refresh_progress()

    epoch_metrics = metrics.filter(F.col("metric").isin(*EPOCH_METRICS))
    stream_name = f"{prefix}/step_blocks/{'live' if every else 'once'}"
    # A run can fail without logging anything, so a long-running job needs a heartbeat to trigger batches when idle.
    run_stream(
        workspace,
        stream_name,
        _with_heartbeat(epoch_metrics) if every else epoch_metrics,
        process_batch,
        every,
    )
    refresh_progress()
    return progress.read()


def _with_heartbeat(stream: DataFrame) -> DataFrame:
    ticks = (
        stream.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    return stream.unionByName(
        ticks.filter(F.col("value") < 0).selectExpr("value as step"),
        allowMissingColumns=True,
    )


def _to_block_rows(metrics: DataFrame) -> DataFrame:
    metric, step = F.col("metric"), F.col("step")
    has_diverged = metric.isin("train_loss", "val_loss") & ~is_finite(
        F.col("metric_value")
    )
    metric_index = F.array_position(F.lit(list(EPOCH_METRICS)), metric) - 1
    indexed_metrics = metrics.withColumns(
        {
            "block": F.shiftright(step, _BLOCK_BITS),
            "place": F.pmod(F.zeroifnull(step), F.lit(len(_TIME_COLUMNS_BY_STEP)))
            * len(EPOCH_METRICS)
            + metric_index,
            "diverged_step": F.when(has_diverged, step),
        }
    )
    time_columns = [
        F.when(F.col("place") == i, F.col("logged_at")).alias(name)
        for i, name in enumerate(_TIME_COLUMNS)
    ]
    return indexed_metrics.select(
        *_BLOCK_KEY, "diverged_step", *time_columns, F.lit(True).alias("touched")
    )


def _merge_block_rows(block_rows: DataFrame) -> DataFrame:
    min_aggs = [F.min(name).alias(name) for name in ("diverged_step", *_TIME_COLUMNS)]
    return block_rows.groupBy(*_BLOCK_KEY).agg(
        *min_aggs, F.max("touched").alias("touched")
    )


def _aggregate_run_totals(blocks: DataFrame) -> DataFrame:
    end_times = [
        F.when(reduce(and_, map(F.isnotnull, columns)), F.greatest(*columns))
        for columns in _TIME_COLUMNS_BY_STEP
    ]
    return blocks.groupBy("run_id").agg(
        F.sum(sum(ended_at.isNotNull().cast("int") for ended_at in end_times)).alias(
            "epochs_done"
        ),
        F.max(F.greatest(*end_times)).alias("last_epoch_at"),
        F.min("diverged_step").alias("diverged_step"),
    )


def _compute_progress(runs: DataFrame, totals: DataFrame) -> DataFrame:
    epochs_param = F.col("params")["epochs"]
    completed = F.zeroifnull("epochs_done")
    planned = F.when(
        epochs_param.rlike(r"\A[0-9]{1,9}\z"), epochs_param.try_cast("int")
    )
    elapsed_sec = F.expr("cast(last_epoch_at - started_at as decimal(24, 6))").cast(
        "double"
    )
    remaining_sec = F.try_divide(
        F.greatest(elapsed_sec, F.lit(0.0)) * F.greatest(planned - completed, F.lit(0)),
        completed,
    )
    return (
        runs.filter(F.col("tags")["architecture"].isNotNull())
        .join(totals, "run_id", "left")
        .select(
            "run_id",
            "experiment_id",
            "status",
            completed.alias("epochs_done"),
            "last_epoch_at",
            planned.alias("epochs_planned"),
            "diverged_step",
            F.when(
                (F.col("status") == "RUNNING") & (planned + elapsed_sec).isNotNull(),
                remaining_sec,
            ).alias("remaining_sec"),
        )
    )
