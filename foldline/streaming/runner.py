"""Shared streaming utilities: a file source with an explicit schema and a ``foreachBatch`` runner.

Spark replays the last micro-batch on restart. Every handler in this package is idempotent, so the stored tables
stay correct regardless of when or how often a job is interrupted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldline.session import create_scratch_dir
from foldline.sources.stored import StoredTable
from foldline.sources.tables import SCHEMAS
from foldline.workspace import Workspace


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of the given input table."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def run_stream(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Process all available data and return, or keep running if ``every`` is an interval such as ``"30 seconds"``."""
    staging_table = StoredTable(
        workspace.spark, create_scratch_dir(workspace.spark), stream.schema.toNullable()
    )

    def stage_and_process(batch: DataFrame, batch_id: int) -> None:
        # Handlers read a batch several times. Staging it avoids recomputation and gives Spark its size.
        staging_table.replace(batch)
        staging_table.discard_own_obsolete_commits()
        handler(staging_table.read(), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(stage_and_process)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", workspace.path(f"stream_state/{name}")
    ).start().awaitTermination()
