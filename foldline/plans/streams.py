"""Streaming jobs that read Parquet files from an ``inbox`` directory.

Each job processes the available data and returns its output table. With a trigger interval such as
``every="30 seconds"``, it keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from foldline.operators.run_log import (
    collect_experiment_ids,
    filter_experiments_by_name,
)
from foldline.server import DEFAULT_CONFIG
from foldline.settings import ServingConfig
from foldline.sources.upload_folder import read_upload_stream
from foldline.streaming.latency import track_latency
from foldline.streaming.metrics import track_last_metrics, track_leaderboard
from foldline.streaming.progress import track_progress
from foldline.streaming.registry import track_aliases
from foldline.streaming.runner import read_parquet_stream
from foldline.streaming.uploads import route_uploads, serve_uploads
from foldline.workspace import Workspace


def stream_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str,
    every: str | None = None,
) -> DataFrame:
    """Route incoming uploads to the accepted or rejected output."""
    return route_uploads(
        Workspace(spark, data_dir, out_dir),
        read_parquet_stream(spark, inbox, "uploads"),
        every,
    )


def stream_serve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str,
    picture_files: bool = False,
    every: str | None = None,
    config: ServingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Classify incoming uploads. If ``picture_files`` is set, read raw image files instead of Parquet."""
    uploads = (
        read_upload_stream(spark, inbox)
        if picture_files
        else read_parquet_stream(spark, inbox, "uploads")
    )
    return serve_uploads(Workspace(spark, data_dir, out_dir), uploads, every, config)


def stream_registry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str,
    every: str | None = None,
) -> DataFrame:
    """Update the alias table as registry events arrive."""
    return track_aliases(
        Workspace(spark, data_dir, out_dir),
        read_parquet_stream(spark, inbox, "registry_events"),
        every,
    )


def stream_last_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str,
    every: str | None = None,
) -> DataFrame:
    """Update each run's latest metric values as training logs arrive."""
    return track_last_metrics(
        Workspace(spark, data_dir, out_dir),
        read_parquet_stream(spark, inbox, "run_metrics"),
        every,
    )


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str,
    every: str | None = None,
) -> DataFrame:
    """Update each experiment's best configurations as training logs arrive."""
    return track_leaderboard(
        Workspace(spark, data_dir, out_dir),
        read_parquet_stream(spark, inbox, "run_metrics"),
        every,
    )


def stream_latency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str,
    every: str | None = None,
) -> DataFrame:
    """Update daily request counts and latencies as responses arrive."""
    return track_latency(
        Workspace(spark, data_dir, out_dir),
        read_parquet_stream(spark, inbox, "prediction_log"),
        every,
    )


def stream_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    experiment: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track training progress. Without an ``inbox``, stream the run log that training jobs write to ``out_dir``."""
    workspace = Workspace(spark, data_dir, out_dir)
    experiment_ids = (
        None
        if experiment is None
        else collect_experiment_ids(
            filter_experiments_by_name(workspace.read("experiments"), experiment)
        )
    )
    metrics = (
        workspace.run_log().arriving_metrics(experiment_ids)
        if inbox is None
        else read_parquet_stream(spark, inbox, "run_metrics")
    )
    return track_progress(workspace, metrics, every, experiment_ids)
