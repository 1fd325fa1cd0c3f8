"""Order images and assign them to training and evaluation batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.numeric import integer_divide
from foldline.operators.ordering import Ordered

BATCH_SIZE = 32


def batch_number(position: Column, batch_size: int) -> Column:
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}.")
    return integer_divide(position, batch_size).alias("batch_no")


def build_shuffled_batches(
    images: DataFrame, epochs: int, batch_size: int, seed: int
) -> DataFrame:
    """Return one row per batch of each train subset, reshuffling the images every epoch."""
    group_cols = ["dataset", "subset", "epoch"]
    epoch = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1), F.lit(1))).alias("epoch")
    epoch_images = images.filter(F.col("split") == "train").select(
        "dataset", "subset", "rel_path", epoch
    )
    return (
        Ordered.at_random(epoch_images, group_cols, "rel_path", seed)
        .numbered("position")
        .groupBy(*group_cols, batch_number(F.col("position"), batch_size))
        .agg(
            F.count("*").cast("int").alias("n_pictures"),
            F.sort_array(F.collect_list(F.struct("position", "rel_path")))[
                "rel_path"
            ].alias("rel_paths"),
        )
    )


def assign_eval_batches(images: DataFrame, batch_size: int) -> DataFrame:
    """Assign a position and batch to every val and test image, ordered by class and name."""
    eval_images = images.filter(F.col("split") != "train").select(
        "dataset", "subset", "rel_path", "class_name", "name"
    )
    numbered = Ordered.by(
        eval_images, ["dataset", "subset"], ["class_name", "name"]
    ).numbered("position", "n_subset")
    position = F.col("position")
    n_remaining = F.col("n_subset") - (position - position % batch_size)
    return numbered.select(
        "dataset",
        "rel_path",
        "subset",
        "position",
        batch_number(position, batch_size),
        F.least(n_remaining, F.lit(batch_size)).cast("int").alias("batch_size"),
    )
