"""Parse, build and validate class files, which list one name per line. The line index is the class id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.functions.text import split_and_strip_lines
from foldline.operators import layout
from foldline.operators.lookup import LookupTable


def names(class_lists: DataFrame) -> DataFrame:
    """Return (dataset, classes) with the names in id order, including blanks and duplicates."""
    return class_lists.select(
        "dataset", split_and_strip_lines(F.col("body")).alias("classes")
    )


def entries(class_lists: DataFrame) -> DataFrame:
    """Return one (dataset, class_id, class_name) row per line."""
    return names(class_lists).select(
        "dataset", F.posexplode("classes").alias("class_id", "class_name")
    )


def with_class_name(
    df: DataFrame,
    class_lists: DataFrame,
    salt_cols: Sequence[str],
    output_col: str = "class_name",
) -> DataFrame:
    """Add the class name for each (dataset, class_id), using the id as a string if the list is missing or too short."""
    lookup = LookupTable(
        entries(class_lists).withColumnRenamed("class_name", output_col),
        ["dataset", "class_id"],
    )
    joined = lookup.join(df, salt_cols, "left")
    return joined.withColumn(
        output_col, F.coalesce(output_col, F.col("class_id").cast("string"))
    )


def get_class_names_by_experiment(
    experiments: DataFrame, class_lists: DataFrame
) -> DataFrame:
    """Return (experiment_id, classes) for the experiments whose dataset has a class file."""
    return experiments.join(names(class_lists), "dataset").select(
        "experiment_id", "classes"
    )


def build_from_folders(files: DataFrame) -> DataFrame:
    """Build class files whose ids match the class folder labels, as (dataset, classes, n_classes, body) rows."""
    sorted_classes = F.sort_array(F.collect_set("class_name")).alias("classes")
    derived_cols = {
        "n_classes": F.size("classes"),
        "body": F.concat(F.array_join("classes", "\n"), F.lit("\n")),
    }
    return (
        layout.pictures(files)
        .groupBy("dataset")
        .agg(sorted_classes)
        .withColumns(derived_cols)
    )


def find_id_mismatches(
    files: DataFrame, class_lists: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Find classes whose folder-order id within ``group_cols`` differs from their first index in the class file."""
    folder_ids = layout.assign_class_labels(
        layout.pictures(files), group_cols
    ).withColumnRenamed("label", "folder_id")
    non_blank_entries = entries(class_lists).filter(F.col("class_name") != "")
    list_ids = non_blank_entries.groupBy("dataset", "class_name").agg(
        F.min("class_id").alias("list_id")
    )
    expected = folder_ids.select(*group_cols).distinct().join(list_ids, "dataset")
    mismatch_type = (
        F.when(F.col("list_id").isNull(), "not_listed")
        .when(F.col("folder_id").isNull(), "no_folder")
        .when(F.col("folder_id") != F.col("list_id"), "other_id")
    )
    compared = folder_ids.join(
        expected, [*group_cols, "class_name"], "full"
    ).withColumn("problem", mismatch_type)
    return compared.filter(F.col("problem").isNotNull())
