"""Run log storage: one record per run, tag, parameter and logged metric value."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.session import run_concurrently
from foldline.sources.stored import StoredTable
from foldline.sources.tables import SCHEMAS

# Experiments are hashed into sorted buckets (the "shelf" column); a partition per experiment would create tiny files.
_NUM_BUCKETS = 16
_RUN_KEY_SCHEMA = "run_id string, experiment_id bigint"


def _shelf(experiment_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(experiment_id), F.lit(_NUM_BUCKETS))


def experiment_filter(*experiment_ids: int) -> Column:
    """Build a predicate that prunes any run log table to the given experiments' buckets and row groups."""
    id_literals = [
        F.lit(experiment_id).cast("bigint") for experiment_id in experiment_ids
    ]
    return F.col("shelf").isin(list(map(_shelf, id_literals))) & F.col(
        "experiment_id"
    ).isin(id_literals)


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", _shelf("experiment_id"))


class RunLog:
    def __init__(self, spark: SparkSession, path: str):
        def make_table(name: str, schema: str, key: list[str]) -> StoredTable:
            layout = {"partition_by": ["shelf"], "sort_by": ["experiment_id", *key]}
            return StoredTable(
                spark, f"{path}/{name}", f"{schema}, shelf bigint", key, **layout
            )

        self.spark = spark
        runs_schema = f"{_RUN_KEY_SCHEMA}, run_name string, status string, started_at timestamp_ntz, ended_at timestamp_ntz"
        self.runs = make_table("runs", runs_schema, ["run_id"])
        self.tags = make_table(
            "tags", f"{_RUN_KEY_SCHEMA}, key string, value string", ["run_id", "key"]
        )
        self.params = make_table(
            "params", f"{_RUN_KEY_SCHEMA}, key string, value string", ["run_id", "key"]
        )
        metrics_key = [
            "run_id",
            "experiment_id",
            "metric",
            "step",
            "logged_at",
            "metric_value",
        ]
        self.metrics = make_table("metrics", SCHEMAS["run_metrics"], metrics_key)

    def load(self, runs: DataFrame, metrics: DataFrame | None = None) -> None:
        """Merge an incremental batch. Each write is idempotent, so an interrupted load can be retried."""
        runs = self._without_outdated(_with_bucket(runs))
        writes = [
            partial(self.runs.upsert, runs),
            partial(self.tags.upsert, runs.select("*", F.explode("tags"))),
            partial(self.params.upsert, runs.select("*", F.explode("params"))),
        ]
        if metrics is not None:
            writes.append(partial(self.add_metrics, metrics))
        run_concurrently(self.spark, *writes)

    def add_metrics(self, metrics: DataFrame, all_new: bool = False) -> None:
        """Append new metric rows, checking for duplicates only within their experiments and time range."""
        bucketed = _with_bucket(metrics)
        table = self.metrics
        if all_new:
            table.append(bucketed)
        else:
            pruning_filter = F.lit(
                table.near(bucketed, "shelf", "experiment_id")
            ) & table.within(bucketed, "logged_at")
            table.append_new(bucketed, pruning_filter)

    def arriving_metrics(
        self, experiment_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Stream metrics for the given experiments (all by default). Compacted commits re-emit their rows."""
        reader = self.spark.readStream.schema(SCHEMAS["run_metrics"]).option(
            "recursiveFileLookup", True
        )
        if experiment_ids is None:
            return reader.parquet(f"{self.metrics.path}/commit=*")
        ids_df = self.spark.range(1).select(
            F.explode(F.lit(list(experiment_ids)).cast("array<bigint>"))
        )
        buckets = ",".join(
            str(row[0]) for row in ids_df.select(_shelf("col")).distinct().collect()
        )
        stream = reader.parquet(f"{self.metrics.path}/commit=*/shelf={{{buckets}}}")
        return stream.filter(F.col("experiment_id").isin(list(experiment_ids)))

    def _without_outdated(self, runs: DataFrame) -> DataFrame:
        """Drop stale updates that predate a run's stored end time, so that only a later start can reopen it."""
        stored = self.runs.read(self.runs.near(runs, "shelf", "experiment_id"))
        end_times = stored.selectExpr("run_id as stored_id", "ended_at as stored_end")
        stored_end = F.col("stored_end")
        is_stale = F.coalesce(
            F.col("ended_at") < stored_end,
            F.col("started_at") <= stored_end,
            stored_end.isNotNull(),
        )
        return runs.join(
            end_times, (F.col("run_id") == F.col("stored_id")) & is_stale, "left_anti"
        )

    def whole_runs(self, where: Column | bool = True) -> DataFrame:
        """Return runs with their tags and parameters as maps, matching the ``runs`` input schema."""
        runs = self.runs.read(where).drop("shelf")
        for name, table in (("tags", self.tags), ("params", self.params)):
            map_column = F.map_from_entries(
                F.collect_list(F.struct("key", "value"))
            ).alias(name)
            runs = runs.join(
                table.read(where).groupBy("run_id").agg(map_column), "run_id", "left"
            )
        return runs

    def sizes(self) -> DataFrame:
        """Count the stored runs, tags, parameters and metric rows per experiment."""
        tables = {
            "n_runs": self.runs,
            "n_tags": self.tags,
            "n_params": self.params,
            "n_metric_rows": self.metrics,
        }
        dfs = [
            table.read().select("experiment_id", F.lit(kind).alias("kind"))
            for kind, table in tables.items()
        ]
        counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in tables]
        return reduce(DataFrame.union, dfs).groupBy("experiment_id").agg(*counts)
