"""Read and write class lists as text files at ``<root>/<dataset>/classes.txt``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.functions.text import safe_folder_name
from foldline.sources.files import read_files, write_files


def _with_path(datasets: DataFrame) -> DataFrame:
    return datasets.withColumn(
        "rel_path", F.concat(safe_folder_name(F.col("dataset")), F.lit("/classes.txt"))
    )


def write_class_files(class_lists: DataFrame, root: str) -> None:
    """Write each (dataset, body) row as a UTF-8 file. Each write is atomic, so readers never see a partial file."""
    write_files(_with_path(class_lists).withColumnRenamed("body", "content"), root)


def read_class_files(datasets: DataFrame, root: str) -> DataFrame:
    """Read each dataset's class file into a new ``body`` column."""
    body = F.col("content").cast("string").alias("body")
    return read_files(_with_path(datasets), root).select(*datasets.columns, body)
