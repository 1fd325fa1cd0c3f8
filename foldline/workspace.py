"""Access to a job's input and output tables."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldline.session import create_scratch_dir
from foldline.sources.folders import Folder
from foldline.sources.stored import StoredTable, empty_table
from foldline.sources.tables import SCHEMAS, read_table, table_path
from foldline.stores.run_log import RunLog, experiment_filter

log = logging.getLogger("foldline")

# Key columns of the input tables that jobs can extend.
_TABLE_KEYS = {
    "corpus_files": ["file_id"],
    "dataset_files": ["dataset", "rel_path"],
    "class_lists": ["dataset"],
    "experiments": ["experiment_id"],
    "runs": ["run_id"],
    "eval_logits": ["run_id", "split", "file_id"],
    "saved_models": ["run_id"],
    "run_artifacts": ["run_id", "rel_path"],
    "registry_events": ["event_id"],
}
# Stored rows override input rows that match on these columns; a rebuilt dataset overrides the entire old one.
_OVERRIDE_KEYS = _TABLE_KEYS | {"dataset_files": ["dataset"]}
# Response tables written by the serving and merge jobs. As with the input table, rows may be duplicated across them.
_RESPONSE_TABLES = ("serving/responses", "predictions")


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz`` literal, regardless of the session time zone."""
    return F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")


class Workspace:
    """Read-only input tables in ``data_dir`` and job outputs in ``out_dir``.

    Jobs that share an ``out_dir`` can read each other's outputs, e.g. to train on a built dataset or serve a trained
    model. If it is not set, outputs go to a scratch directory that exists for the lifetime of the Spark application.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._out_dir = None if out_dir is None else str(out_dir)
        self._lock = Lock()

    def path(self, name: str) -> str:
        with self._lock:
            self._out_dir = self._out_dir or create_scratch_dir(self.spark)
        return f"{self._out_dir}/{name}"

    def given(self, name: str, optional: bool = False) -> DataFrame:
        """Read an input table from ``data_dir`` only. A missing ``optional`` table is read as empty."""
        if (
            optional
            and not Folder(self.spark, table_path(self.data_dir, name)).exists()
        ):
            return empty_table(self.spark, StructType.fromDDL(SCHEMAS[name]))
        return read_table(self.spark, self.data_dir, name)

    def read(
        self,
        name: str,
        optional: bool = False,
        experiment_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read an input table merged with the rows that jobs have added to it.

        If ``experiment_ids`` is set, the stored run log is filtered to those experiments.
        """
        added_dfs = self._added(
            name, True if experiment_ids is None else experiment_filter(*experiment_ids)
        )
        df = self.given(name, optional or bool(added_dfs))
        for added_df in added_dfs:
            if name in _OVERRIDE_KEYS:
                override_keys_df = added_df.select(*_OVERRIDE_KEYS[name]).distinct()
                df = df.join(
                    override_keys_df, _OVERRIDE_KEYS[name], "left_anti"
                ).select(*df.columns)
            df = df.union(added_df.select(*df.columns))
        return df

    def table(
        self, name: str, schema: StructType | str, key: Sequence[str] = (), **layout
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(name), schema, key, **layout)

    def additions(
        self, name: str, extra_columns: str | None = None, **layout
    ) -> StoredTable:
        """Return the stored table that holds the rows added to an input table."""
        schema = (
            SCHEMAS[name]
            if extra_columns is None
            else f"{SCHEMAS[name]}, {extra_columns}"
        )
        return self.table(name, schema, _TABLE_KEYS[name], **layout)

    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.path("run_log"))

    def publish(self, name: str, rows: DataFrame, **layout) -> DataFrame:
        """Overwrite an output table and read it back."""
        table = self.table(name, rows.schema.toNullable(), **layout)
        table.replace(rows)
        return table.read()

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish skipped or rejected rows under ``reports/`` and log a warning if there are any."""
        report_df = self.publish(f"reports/{name}", rows)
        if count := report_df.count():
            log.warning(
                "%s: %d, listed in %s",
                name.replace("_", " "),
                count,
                self.path(f"reports/{name}"),
            )
        return report_df

    def _added(self, name: str, run_log_filter: Column | bool) -> list[DataFrame]:
        if self._out_dir is None:
            return []
        run_log = self.run_log()
        if name == "runs":
            return [run_log.whole_runs(run_log_filter)] if run_log.runs.exists() else []
        if name == "run_metrics":
            return (
                [run_log.metrics.read(run_log_filter)]
                if run_log.metrics.exists()
                else []
            )
        if name == "prediction_log":
            tables = [
                self.table(table_name, SCHEMAS[name]) for table_name in _RESPONSE_TABLES
            ]
        else:
            tables = [self.additions(name)] if name in _TABLE_KEYS else []
        return [table.read() for table in tables if table.exists()]
