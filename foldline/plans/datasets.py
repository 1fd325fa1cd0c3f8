"""Build datasets from the corpus and validate existing datasets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.names import format_dataset_name
from foldline.functions.numeric import integer_divide
from foldline.operators import batching, class_lists, layout, sampling
from foldline.operators.batching import BATCH_SIZE
from foldline.operators.ordering import Ordered
from foldline.operators.sampling import SEED, SPLIT_SHARES
from foldline.session import (
    run_concurrently,
    materialize,
    get_shuffle_partitions,
    spread,
)
from foldline.sources.class_files import read_class_files, write_class_files
from foldline.sources.image_tree import find_new_corpus_files, scan_images
from foldline.workspace import Workspace

_IMAGES_PER_FILE = 4096


def build_split_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fraction: float = 0.1,
    shares: Mapping[str, float] = SPLIT_SHARES,
    classes: Sequence[str] | None = None,
    seed: int = SEED,
    stem: str = "dishes",
) -> DataFrame:
    """Sample a fraction of each class, split it into train, val and test, and write it as a dataset."""
    workspace = Workspace(spark, data_dir, out_dir)
    sampled = sampling.draw(
        sampling.candidates(workspace.read("corpus_files"), classes), fraction, [seed]
    )
    assignments = sampling.split_three_ways(sampled, shares).withColumn(
        "subset", F.col("split")
    )
    written = _write_dataset(
        workspace, format_dataset_name(stem, fraction, shares), assignments, ["split"]
    )
    return written.select("dataset", "split", "class_name", "slot", "file_id")


def build_kfold_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fraction: float = 0.5,
    test_share: float = 0.15,
    n_folds: int = 5,
    classes: Sequence[str] | None = None,
    seed: int = SEED,
    stem: str = "dishes",
) -> DataFrame:
    """Sample a fraction of each class, hold out a test set, split the rest into folds, and write it as a dataset.

    The dataset name uses nominal split ratios, with val equal to test; ``dataset_share_audit`` reports the actual ones.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    candidates = sampling.candidates(workspace.read("corpus_files"), classes)
    folds = materialize(
        sampling.assign_folds(
            sampling.draw(candidates, fraction, [seed]), n_folds, test_share
        )
    )
    assignments = sampling.expand_folds(folds, n_folds).withColumn(
        "subset", F.concat_ws("/", "fold", "split")
    )
    val_share = min(test_share, 1 - test_share)
    shares = {
        "train": max(0.0, 1 - val_share - test_share),
        "val": val_share,
        "test": test_share,
    }
    written, _ = run_concurrently(
        spark,
        lambda: _write_dataset(
            workspace,
            format_dataset_name(stem, fraction, shares),
            assignments,
            ["fold", "split"],
        ),
        lambda: workspace.report(
            "classes_too_small_to_fold", sampling.unfolded_classes(candidates, folds)
        ),
    )
    return written.select("dataset", "subset", "class_name", "slot", "file_id")


def _write_dataset(
    workspace: Workspace,
    name: str,
    assignments: DataFrame,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Write the images and the class file, and upsert the dataset into ``dataset_files`` and ``class_lists``."""
    spark = workspace.spark
    group_cols = ["subset", "class_name"]
    selected = assignments.select(
        F.lit(name).alias("dataset"),
        *group_cols,
        *partition_cols,
        "file_id",
        "file_name",
    )
    ordered = Ordered.by(selected, group_cols, ["file_id"])
    images = ordered.numbered("slot").join(
        workspace.read("corpus_files").select("file_id", "content"), "file_id"
    )
    # Binary content is joined only after sampling. Slot ranges split large classes into evenly sized files.
    repartitioned = images.repartition(
        get_shuffle_partitions(spark),
        *group_cols,
        integer_divide(F.col("slot"), _IMAGES_PER_FILE),
    )
    files = ordered.rows.select(
        "dataset",
        F.concat_ws("/", *group_cols, "file_name").alias("rel_path"),
        "file_id",
    )
    dataset_name_df = spark.range(1, numPartitions=1).select(
        F.lit(name).alias("dataset")
    )
    class_list = dataset_name_df.join(
        class_lists.build_from_folders(files), "dataset", "left"
    ).fillna({"body": ""})
    files_table = workspace.additions("dataset_files")
    write_options = {"partition_by": [*partition_cols, "class_name"], "wide_rows": True}
    written, *_ = run_concurrently(
        spark,
        lambda: workspace.publish(
            f"datasets/{name}/pictures", repartitioned, **write_options
        ),
        lambda: write_class_files(class_list, workspace.path("datasets")),
        lambda: workspace.additions("class_lists").upsert(class_list),
        lambda: files_table.upsert(
            files, replacing=files_table.read(F.col("dataset") == name)
        ),
    )
    return written


def scan_image_tree(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Scan an image directory tree and write a labelled image table and a class table."""
    workspace = Workspace(spark, root, out_dir)
    images, classes = scan_images(spark, root)
    labelled, _ = run_concurrently(
        spark,
        lambda: workspace.publish("tree/pictures", images),
        lambda: workspace.publish("tree/classes", classes),
    )
    return labelled


def import_corpus(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Append new files from an image directory tree to ``corpus_files`` and return the corpus inventory."""
    corpus = Workspace(spark, root, out_dir).additions("corpus_files", wide_rows=True)
    corpus.append(find_new_corpus_files(root, corpus.read()))
    return sampling.inventory(corpus.read())


def corpus_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count files and bytes per class directory, to size a dataset before building it."""
    return sampling.inventory(Workspace(spark, data_dir, out_dir).read("corpus_files"))


def class_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fraction: float = 0.3,
    seeds: Sequence[int] = (SEED, SEED + 1),
) -> DataFrame:
    """Return one stratified sample per seed, containing an exact fraction of each class."""
    candidates = sampling.candidates(
        Workspace(spark, data_dir, out_dir).read("corpus_files")
    )
    group_cols = ["seed", "class_name"]
    sampled = sampling.draw(candidates, fraction, seeds).select(*group_cols, "file_id")
    return (
        Ordered.by(sampled, group_cols, ["file_id"])
        .numbered("slot")
        .select(*group_cols, "slot", "file_id")
    )


def kfold_assign(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Assign each corpus image to a validation fold, stratified by class."""
    workspace = Workspace(spark, data_dir, out_dir)
    candidates = sampling.candidates(workspace.read("corpus_files"))
    class_counts = candidates.groupBy("class_name").agg(F.count("*").alias("n_files"))
    workspace.report(
        "classes_too_small_to_fold", class_counts.filter(F.col("n_files") < n_folds)
    )
    folds = sampling.assign_folds(sampling.draw(candidates, 1.0, [seed]), n_folds)
    return folds.select("file_id", "class_name", "n_class", "val_fold")


def class_list_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each dataset's class ids and names."""
    return class_lists.entries(Workspace(spark, data_dir, out_dir).read("class_lists"))


def class_list_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regenerate each dataset's class file from its class directories, so that class names match the labels."""
    workspace = Workspace(spark, data_dir, out_dir)
    class_lists_df = materialize(
        class_lists.build_from_folders(workspace.read("dataset_files"))
    )
    root = workspace.path("datasets")
    table = workspace.additions("class_lists")
    run_concurrently(
        spark,
        lambda: write_class_files(class_lists_df, root),
        lambda: table.upsert(class_lists_df),
    )
    return read_class_files(class_lists_df.select("dataset", "n_classes"), root)


def class_id_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find classes whose id from a subset's directory order differs from their id in the class file."""
    workspace = Workspace(spark, data_dir, out_dir)
    files = workspace.read("dataset_files")
    class_lists_df = workspace.read("class_lists")
    return class_lists.find_id_mismatches(files, class_lists_df, ["dataset", "subset"])


def dataset_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a manifest of each image's fold, split, class and label, partitioned by fold and split."""
    workspace = Workspace(spark, data_dir, out_dir)
    manifest = layout.manifest(workspace.read("dataset_files"))
    return workspace.publish(
        "manifest",
        manifest,
        partition_by=["fold", "split"],
        sort_by=["dataset", "rel_path"],
    )


def dataset_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count subdirectories and files at every level of each dataset."""
    return layout.profile_directories(
        Workspace(spark, data_dir, out_dir).read("dataset_files")
    )


def dataset_share_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the split ratios in each dataset's name with its actual ratios."""
    return layout.audit_split_shares(
        Workspace(spark, data_dir, out_dir).read("dataset_files")
    )


def fold_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each dataset's folds in order, with their sizes."""
    return layout.get_ordered_folds(
        Workspace(spark, data_dir, out_dir).read("dataset_files")
    )


def fold_layout_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count cross-validation constraint violations in each k-fold dataset."""
    return layout.count_fold_violations(
        Workspace(spark, data_dir, out_dir).read("dataset_files")
    )


def preview_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_picks: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Sample a few random images from each dataset for visual inspection."""
    return sampling.preview(
        Workspace(spark, data_dir, out_dir).read("dataset_files"), n_picks, seed
    )


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    epochs: int = 10,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Build batches for each training set, reshuffled every epoch."""
    files = spread(
        Workspace(spark, data_dir, out_dir).read("dataset_files"), "rel_path"
    )
    return batching.build_shuffled_batches(
        layout.pictures(files), epochs, batch_size, seed
    )


def eval_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Assign a deterministic position and batch to each validation and test image."""
    images = layout.pictures(Workspace(spark, data_dir, out_dir).read("dataset_files"))
    return batching.assign_eval_batches(images, batch_size)
