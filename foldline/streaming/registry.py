"""Streaming ingestion of model registry events."""

from pyspark.sql import DataFrame

from foldline.stores.registry import Registry
from foldline.streaming.runner import run_stream
from foldline.workspace import Workspace


def track_aliases(
    workspace: Workspace, events: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain and return the alias table, bootstrapping it from the events in the input table.

    A late registration renumbers all later versions, so every batch is also appended to the event log, which is
    used to replay any model that receives a late event.
    """
    store = Registry(workspace)
    store.catch_up()
    run_stream(
        workspace, "registry", events, lambda batch, _: store.absorb(batch), every
    )
    return store.state()
