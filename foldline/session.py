"""Spark session setup and helpers for checkpointing, partitioning and concurrent actions."""

import atexit
import math
import shutil
import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from foldline.sources.folders import Folder

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Use RocksDB because streaming state has an entry per run and metric, which would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("foldline").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. That gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="foldline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    return Folder(spark, get_shared_dir(spark)).temporary_subfolder()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use when shuffling a large table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), parallelism(spark))


def choose_num_partitions(spark: SparkSession, estimated_tasks: float) -> int:
    """Return a partition count for ``estimated_tasks``: at least one per core, at most ``get_shuffle_partitions``."""
    return min(
        max(math.ceil(estimated_tasks), parallelism(spark)),
        get_shuffle_partitions(spark),
    )


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores; otherwise return it without a shuffle."""
    num_cores = parallelism(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, partition_key)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
