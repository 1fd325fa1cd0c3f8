"""Parse and validate the ``[fold/]split/class/name`` layout of the prepared datasets in ``dataset_files``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.numeric import integer_divide
from foldline.functions.text import first_segment, has_image_extension, parent_folder
from foldline.operators.lookup import LookupTable


def _is_image() -> Column:
    rel_path = F.col("rel_path")
    return rel_path.rlike(
        "^(fold[^/]*/)?(train|val|test)/[^/]+/"
    ) & has_image_extension(rel_path)


def _with_path_parts(files: DataFrame) -> DataFrame:
    """Parse ``rel_path`` into component columns. The values are only meaningful for images."""
    rel_path = F.col("rel_path")
    in_fold = rel_path.startswith("fold") & rel_path.contains("/")
    parts = F.split(
        F.when(in_fold, rel_path).otherwise(F.concat(F.lit("/"), rel_path)), "/", 4
    )
    parsed = files.withColumns(
        {
            "fold": F.when(in_fold, first_segment(rel_path)),
            "split": F.get(parts, 1),
            "class_name": F.get(parts, 2),
            "name": F.get(parts, 3),
        }
    )
    return parsed.withColumn("subset", F.concat_ws("/", "fold", "split"))


def _count_images(condition: Column) -> Column:
    return F.count_if(_is_image() & condition)


def pictures(files: DataFrame) -> DataFrame:
    """Return the image files with their fold (null if none), split, subset, class_name and name."""
    return _with_path_parts(files.filter(_is_image()))


def assign_class_labels(
    images: DataFrame, partition_cols: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Label each class with its index in code-point order. The window runs over distinct classes, not images."""
    position = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("class_name"))
        - 1
    )
    return (
        images.select(*partition_cols, "class_name")
        .distinct()
        .withColumn("label", position)
    )


def manifest(files: DataFrame) -> DataFrame:
    """Return one row per image. Class labels are consistent across all folds and splits of a dataset."""
    images = pictures(files)
    labelled = LookupTable(assign_class_labels(images), ["dataset", "class_name"]).join(
        images, ["rel_path"]
    )
    return labelled.select(
        "dataset", "rel_path", "fold", "split", "class_name", "label", "file_id"
    )


def folds(files: DataFrame) -> DataFrame:
    """Count the train and val images in each top-level directory whose name starts with ``fold``."""
    return (
        _with_path_parts(files)
        .filter(F.col("fold").isNotNull())
        .groupBy("dataset", "fold")
        .agg(
            *[
                _count_images(F.col("split") == split).alias(f"n_{split}")
                for split in ("train", "val")
            ]
        )
    )


def get_ordered_folds(files: DataFrame) -> DataFrame:
    """Return ``folds`` with each fold's position in code-point order (``fold10`` sorts before ``fold2``)."""
    position = F.row_number().over(Window.partitionBy("dataset").orderBy("fold")) - 1
    return folds(files).select(
        "dataset", "fold", position.alias("position"), "n_train", "n_val"
    )


def profile_directories(files: DataFrame) -> DataFrame:
    """Count each directory's subdirectories and files. Files are counted per parent, then rolled up to ancestors."""
    file_counts = files.groupBy(
        "dataset", parent_folder("rel_path").alias("parent")
    ).count()
    segments = F.split("parent", "/")
    prefixes = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )
    with_ancestors = file_counts.withColumn(
        "chain", F.array_distinct(F.array_prepend(prefixes, ""))
    )
    exploded = with_ancestors.select(
        "dataset",
        "count",
        "chain",
        F.posexplode_outer("chain").alias("depth", "directory"),
    )
    child = F.get("chain", F.col("depth") + 1).alias("child")
    counts_by_child = exploded.groupBy("dataset", "directory", child).agg(
        F.sum("count").alias("below")
    )
    return counts_by_child.groupBy("dataset", "directory").agg(
        F.count("child").alias("n_subdirs"),
        F.sum(F.when(F.col("child").isNull(), F.col("below")).otherwise(0)).alias(
            "n_files"
        ),
        F.sum("below").alias("n_files_below"),
    )


def audit_split_shares(files: DataFrame) -> DataFrame:
    """Compare the split percentages in each dataset's name with the actual ones. ``fold0`` represents all folds."""
    subsets = {
        "n_train": ["train", "fold0/train"],
        "n_val": ["val", "fold0/val"],
        "n_test": ["test"],
    }
    counts = [
        _count_images(F.col("subset").isin(names)).alias(name)
        for name, names in subsets.items()
    ]
    total = sum(F.col(name) for name in subsets)
    percentages = [
        integer_divide(200 * F.col(name) + total, 2 * total) for name in subsets
    ]
    return (
        _with_path_parts(files)
        .groupBy("dataset")
        .agg(*counts)
        .withColumn(
            "claimed", F.regexp_substr("dataset", F.lit(r"tr\d+_va\d+_te\d+\z"))
        )
        .withColumn(
            "actual", F.when(total > 0, F.format_string("tr%d_va%d_te%d", *percentages))
        )
        .withColumn(
            "agrees", F.coalesce(F.col("claimed") == F.col("actual"), F.lit(False))
        )
    )


def count_fold_violations(files: DataFrame) -> DataFrame:
    """Count the items in each dataset that violate a cross-validation constraint.

    An item used in the folds must be absent from the test set, in val for exactly one fold, and in train for
    only the remaining folds.
    """
    split = F.col("split")
    in_fold = F.col("fold").isNotNull()
    images = pictures(files).filter(in_fold != (split == "test"))
    item_keys = ["dataset", "class_name", "name"]
    item_folds = images.groupBy(*item_keys, "fold").agg(
        F.count("*").alias("splits"), F.bool_or(split == "val").alias("in_val")
    )
    items = item_folds.groupBy(*item_keys).agg(
        F.count("fold").alias("folds_holding"),
        F.bool_or(~in_fold).alias("in_test"),
        F.bool_or(F.col("splits") > 1).alias("in_both"),
        (F.count_if("in_val") != 1).alias("not_val_once"),
    )
    fold_counts = (
        images.filter(in_fold)
        .groupBy("dataset")
        .agg(F.count_distinct("fold").cast("int").alias("n_folds"))
    )
    violation_cols = ["in_test", "in_both", "not_val_once", "missing"]
    return (
        items.filter(F.col("folds_holding") > 0)
        .groupBy("dataset", "folds_holding", *violation_cols[:-1])
        .count()
        .join(fold_counts, "dataset")
        .withColumn("missing", F.col("folds_holding") < F.col("n_folds"))
        .groupBy("dataset", "n_folds")
        .agg(
            F.sum("count").alias("n_items"),
            *[
                F.sum(F.col("count") * F.col(name).cast("int")).alias(f"n_{name}")
                for name in violation_cols
            ],
        )
        .withColumn("is_valid", sum(F.col(f"n_{name}") for name in violation_cols) == 0)
    )
