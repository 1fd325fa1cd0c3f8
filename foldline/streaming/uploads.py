"""Streaming upload processing. Stored outcomes are the only state, so redeliveries are deduplicated however late."""

from pyspark.sql import DataFrame

from foldline.operators import serving
from foldline.server import DEFAULT_CONFIG, Server
from foldline.settings import ServingConfig
from foldline.stores.predictions import UploadOutcomes
from foldline.streaming.runner import run_stream
from foldline.workspace import Workspace


def route_uploads(
    workspace: Workspace, uploads: DataFrame, every: str | None = None
) -> DataFrame:
    """Route each upload exactly once to the accepted or rejects table, and return the rejected uploads."""
    outcomes = UploadOutcomes.of_gate(workspace)

    def process_batch(batch: DataFrame, _: int) -> None:
        outcomes.record(serving.gate(outcomes.undecided(serving.build_requests(batch))))

    run_stream(workspace, "gate", uploads, process_batch, every)
    return outcomes.rejects.read().select(
        "upload_id", "received_at", "content_type", "size_bytes", "reason"
    )


def serve_uploads(
    workspace: Workspace,
    uploads: DataFrame,
    every: str | None = None,
    config: ServingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Score or reject each upload exactly once, using the aliases resolved at startup. Returns the predictions."""
    server = Server(workspace, config)
    run_stream(
        workspace, "serving", uploads, lambda batch, _: server.handle(batch), every
    )
    return server.logged_predictions()
