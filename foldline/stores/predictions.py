"""Storage for prediction responses and rejected uploads, partitioned by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.functions.names import deterministic_id
from foldline.session import run_concurrently, materialize
from foldline.sources.stored import StoredTable
from foldline.sources.tables import SCHEMAS
from foldline.workspace import Workspace, utc_now

_UPLOAD_SCHEMA = "upload_id bigint, received_on date"
_REJECT_SCHEMA = "received_at timestamp_ntz, model_name string, content_type string, size_bytes bigint, reason string"


class PredictionTable:
    """Prediction responses with one record per request id, partitioned by serving date."""

    def __init__(self, workspace: Workspace):
        schema = f"{SCHEMAS['prediction_log']}, served_month date, served_on date"
        self.table = workspace.table(
            "predictions",
            schema,
            ["request_id"],
            partition_by=["served_month", "served_on"],
            sort_by=["request_id"],
        )

    def merge(self, responses: DataFrame) -> None:
        """Merge by request id, scanning only the date partitions present in ``responses``.

        Responses are immutable, so the merge is insert-only: existing ids need no update.
        """
        served_date = F.col("served_at").cast("date")
        dated_responses = responses.withColumns(
            {"served_month": F.trunc(served_date, "month"), "served_on": served_date}
        )
        self.table.append_new(
            dated_responses, self.table.near(dated_responses, "served_on")
        )

    def summaries(self) -> DataFrame:
        """Return a summary of each stored response with its top-1 prediction."""
        top_prediction = F.get("predictions", 0)
        return self.table.read().select(
            "request_id",
            "served_on",
            "model_name",
            "served_alias",
            "model_version",
            "latency_ms",
            F.zeroifnull(F.array_size("predictions")).alias("n_predictions"),
            top_prediction["class_name"].alias("top_class"),
            top_prediction["prob"].alias("top_prob"),
        )


class UploadOutcomes:
    """Tables of accepted and rejected uploads. Each upload is recorded exactly once across the two."""

    def __init__(
        self, workspace: Workspace, prefix: str, passed_name: str, passed_schema: str
    ):
        def make_table(name: str, schema: str) -> StoredTable:
            layout = {"partition_by": ["received_on"], "sort_by": ["upload_id"]}
            return workspace.table(
                f"{prefix}/{name}",
                f"{_UPLOAD_SCHEMA}, {schema}",
                ["upload_id"],
                **layout,
            )

        self.passed = make_table(passed_name, passed_schema)
        self.rejects = make_table("rejects", _REJECT_SCHEMA)

    @classmethod
    def of_gate(cls, workspace: Workspace) -> "UploadOutcomes":
        schema = "received_at timestamp_ntz, model_name string, file_name string, content_type string, content binary"
        return cls(workspace, "gate", "accepted", schema)

    @classmethod
    def of_serving(cls, workspace: Workspace) -> "UploadOutcomes":
        return cls(
            workspace,
            "serving",
            "responses",
            f"run_id string, {SCHEMAS['prediction_log']}",
        )

    def undecided(self, uploads: DataFrame) -> DataFrame:
        """Return uploads in neither table. Redeliveries keep their date, so only those partitions are scanned."""
        date_filter = self.passed.near(_with_received_date(uploads), "received_on")
        return self.rejects.unseen(
            self.passed.unseen(uploads, date_filter), date_filter
        )

    def record(self, outcomes: DataFrame) -> None:
        """Append the outcomes of unrecorded uploads, routing rows with a ``reason`` to the rejects table."""
        dated_outcomes = materialize(_with_received_date(outcomes))
        is_rejected = F.col("reason").isNotNull()
        run_concurrently(
            outcomes.sparkSession,
            lambda: self.passed.append(dated_outcomes.filter(~is_rejected)),
            lambda: self.rejects.append(dated_outcomes.filter(is_rejected)),
        )


def _with_received_date(uploads: DataFrame) -> DataFrame:
    return uploads.withColumn("received_on", F.col("received_at").cast("date"))


def to_responses(predictions: DataFrame) -> DataFrame:
    """Add prediction log columns to the output of ``serving.answer``. Request ids are deterministic per upload."""
    return predictions.withColumns(
        {
            "request_id": deterministic_id(F.lit("upload"), "upload_id"),
            "served_at": utc_now(),
            "model_version": F.col("version").cast("string"),
        }
    )
