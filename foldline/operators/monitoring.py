"""Monitoring reports over the prediction log, which may contain duplicate responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.numeric import finite_or_null
from foldline.operators import registry
from foldline.operators.ordering import Ordered, running_max

ROUTE_KEYS = ("model_name", "served_alias")
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of the approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def valid_latency() -> Column:
    """Return ``latency_ms``, or null if it is negative or not finite."""
    latency = F.col("latency_ms")
    return F.when(latency >= 0, finite_or_null(latency)).alias("latency_ms")


def _deduplicate_responses(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Drop duplicate responses, shuffling only the columns that the report needs."""
    return responses.select("request_id", *ROUTE_KEYS, *columns).distinct()


def version_report(responses: DataFrame) -> DataFrame:
    """Summarize traffic, confidence and latency per model, alias and version."""
    top_prob = finite_or_null(F.get("predictions", 0)["prob"]).alias("top_prob")
    by_version = (
        _deduplicate_responses(
            responses, "model_version", "served_at", top_prob, valid_latency()
        )
        .groupBy(*ROUTE_KEYS, "model_version")
        .agg(
            F.count("*").alias("n_requests"),
            F.avg("top_prob").alias("mean_top_prob"),
            F.avg("latency_ms").alias("mean_latency_ms"),
            F.min("served_at").alias("first_served"),
            F.max("served_at").alias("last_served"),
        )
    )
    by_model = by_version.groupBy("model_name").agg(
        F.sum("n_requests").alias("n_model")
    )
    return by_version.join(by_model, "model_name").select(
        *ROUTE_KEYS,
        "model_version",
        "n_requests",
        (F.col("n_requests") / F.col("n_model")).alias("traffic_share"),
        "mean_top_prob",
        "mean_latency_ms",
        "first_served",
        "last_served",
    )


def latency_percentiles(responses: DataFrame) -> DataFrame:
    """Estimate median and tail latency per model and alias using fixed-size, mergeable sketches."""
    latency_stats = (
        _deduplicate_responses(responses, valid_latency())
        .dropna(subset="latency_ms")
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("n_timed"),
            F.percentile_approx(
                "latency_ms", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
            ).alias("percentiles"),
            F.max("latency_ms").alias("max_ms"),
        )
    )
    percentiles = [
        F.col("percentiles")[index].alias(name)
        for index, name in enumerate(_PERCENTILES)
    ]
    return latency_stats.select(*ROUTE_KEYS, "n_timed", *percentiles, "max_ms")


def count_stale_responses(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Count responses served by a version other than the one their alias pointed to at the time.

    Alias changes and responses are unioned into one timeline, and the latest change is forward-filled.
    This avoids a range join, which would pair every response with every validity period of its alias.
    """
    alias_changes = registry.get_alias_changes(
        history, (*registry.ALIASES, registry.LATEST)
    ).select(
        "model_name",
        F.col("alias").alias("served_alias"),
        F.col("occurred_at").alias("served_at"),
        F.struct("occurred_at", "event_id", "version").alias("move"),
    )
    timeline = _deduplicate_responses(
        responses, "served_at", "model_version"
    ).unionByName(alias_changes, allowMissingColumns=True)
    # Alias changes have a null request_id, so they sort before responses with the same timestamp.
    ordered = Ordered.by(
        timeline, ROUTE_KEYS, ["served_at", "request_id", F.col("move.event_id")]
    )
    enriched_responses = ordered.running(
        last_move=running_max(F.col("move"))
    ).rows.dropna(subset="request_id")
    is_stale = ~F.col("model_version").eqNullSafe(
        F.col("last_move.version").cast("string")
    )
    stale_at = F.when(is_stale, F.col("served_at"))
    return enriched_responses.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("n_requests"),
        F.count_if(is_stale).alias("n_stale"),
        F.min(stale_at).alias("first_stale"),
        F.max(stale_at).alias("last_stale"),
    )
