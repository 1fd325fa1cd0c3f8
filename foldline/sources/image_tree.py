"""Read images from a directory tree laid out as ``<root>/<class>/.../<file>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.text import (
    first_segment,
    has_image_extension,
    last_segment,
    parent_folder,
)
from foldline.operators.lookup import LookupTable
from foldline.operators.ordering import Ordered
from foldline.session import materialize, get_shuffle_partitions
from foldline.sources.files import list_files, read_files
from foldline.sources.tables import FIRST_GENERATED_ID


def scan_images(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return the labelled images (rel_path, class_name, label, size_bytes) and the classes (label, class_name).

    A label is the index of the class name in code-point order. File contents are not read.
    """
    rel_path = F.col("rel_path")
    is_image = (
        rel_path.contains("/")
        & has_image_extension(rel_path)
        & (F.col("size_bytes") > 0)
    )
    images = materialize(
        list_files(spark, root)
        .filter(is_image)
        .withColumn("class_name", first_segment(rel_path))
    )
    classes = Ordered.by(
        images.select("class_name").distinct(), [], ["class_name"]
    ).numbered("label")
    label_lookup = LookupTable(
        classes.select(F.col("label").cast("int"), "class_name"), ["class_name"]
    )
    return (
        label_lookup.join(images, ["rel_path"]).select(
            "rel_path", "class_name", "label", "size_bytes"
        ),
        label_lookup.table,
    )


def find_new_corpus_files(root: str, existing_files: DataFrame) -> DataFrame:
    """Return files under ``root`` not in ``existing_files``, as ``corpus_files`` rows with the next available IDs."""
    spark = existing_files.sparkSession
    join_keys = {
        "folder": parent_folder("rel_path"),
        "file_name": last_segment("rel_path"),
    }
    new_files = (
        list_files(spark, root)
        .withColumns(join_keys)
        .join(existing_files, list(join_keys), "left_anti")
    )
    first_id = existing_files.agg(F.max("file_id") + 1).first()[0] or FIRST_GENERATED_ID
    with_ids = (
        Ordered.by(new_files, [], ["rel_path"])
        .numbered("file_id")
        .withColumn("file_id", F.col("file_id") + first_id)
    )
    return read_files(
        with_ids.repartition(get_shuffle_partitions(spark), "file_id"), root
    ).select(*existing_files.columns)
