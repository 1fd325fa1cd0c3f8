"""Streaming latency aggregation over prediction responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.operators.monitoring import ROUTE_KEYS, valid_latency
from foldline.streaming.runner import run_stream
from foldline.workspace import Workspace

_KEY = ["day", *ROUTE_KEYS]
_COMMON_SCHEMA = "day date, model_name string, served_alias string, batch_id bigint"
_REQUEST_SCHEMA = "request_id string, latency_ms double"
_TOTALS_SCHEMA = "n_requests bigint, n_timed bigint, sum_ms double, max_ms double"


def track_latency(
    workspace: Workspace, responses: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain and return daily request counts and latency statistics per model and alias.

    A watermark would drop late responses, and without one Spark would hold every request id in memory. Instead,
    requests are deduplicated against a ledger table of ids and their first batch, and each batch is aggregated once.
    """
    layout = {"partition_by": ["day"], "sort_by": ["batch_id", "request_id"]}
    ledger = workspace.table(
        "latency/ledger",
        f"{_COMMON_SCHEMA}, {_REQUEST_SCHEMA}",
        ["request_id"],
        **layout,
    )
    daily_totals = workspace.table(
        "latency/daily", f"{_COMMON_SCHEMA}, {_TOTALS_SCHEMA}", _KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        date_filter = ledger.near(batch, "day")
        is_current_batch = F.col("batch_id") == batch_id
        existing = daily_totals.read(date_filter)
        if not existing.filter(is_current_batch).isEmpty():
            return
        ledger.append_new(batch.withColumn("batch_id", F.lit(batch_id)), date_filter)
        increments = (
            ledger.read(is_current_batch & date_filter)
            .groupBy(*_KEY, "batch_id")
            .agg(
                F.count("*").alias("n_requests"),
                F.count("latency_ms").alias("n_timed"),
                F.sum("latency_ms").alias("sum_ms"),
                F.max("latency_ms").alias("max_ms"),
            )
        )
        merged = (
            increments.unionByName(existing)
            .groupBy(*_KEY)
            .agg(
                *[F.max(name).alias(name) for name in ("batch_id", "max_ms")],
                *[
                    F.sum(name).alias(name)
                    for name in ("n_requests", "n_timed", "sum_ms")
                ],
            )
        )
        daily_totals.upsert(merged.filter(is_current_batch))

    latencies = responses.select(
        "request_id",
        F.col("served_at").cast("date").alias("day"),
        *ROUTE_KEYS,
        valid_latency(),
    )
    run_stream(workspace, "latency", latencies, process_batch, every)
    return daily_totals.read().select(
        F.col("day").cast("timestamp_ntz").alias("window_start"),
        *ROUTE_KEYS,
        "n_requests",
        "n_timed",
        F.try_divide("sum_ms", "n_timed").alias("avg_ms"),
        "max_ms",
    )
