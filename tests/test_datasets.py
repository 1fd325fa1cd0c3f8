from collections import Counter, defaultdict

import pytest
from foldline.plans import datasets
from foldline.sources.stored import read_stored
from tests import brute_force
from tests.support import assert_rows_equal, timestamp_at, load, write_tables

CLASS_SIZES = {"hot é": 213, "middle": 57, "small": 11, "tiny": 4}


@pytest.fixture(scope="module")
def corpus():
    paths = [
        (name, f"{n}.jpg") for name, size in CLASS_SIZES.items() for n in range(size)
    ]
    paths += [("", "root.jpg"), ("middle/nested", "0.jpg"), ("middle", "loud.JPG")]
    return [
        (n, folder, name, timestamp_at(0), b"%d" % n)
        for n, (folder, name) in enumerate(paths)
    ]


@pytest.fixture(scope="module")
def data(spark, corpus, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), corpus_files=corpus)


def file_ids_by_group(rows, *group_cols) -> dict[tuple, list[int]]:
    """Return the file ids in each group, asserting that slots are numbered from zero in file id order."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.file_id):
        group = groups[tuple(row[name] for name in group_cols)]
        assert row.slot == len(group)
        group.append(row.file_id)
    return groups


def test_samples_have_exact_sizes_and_depend_only_on_seed(
    spark, corpus, data, tmp_path
):
    rows = datasets.class_sample(spark, data).collect()
    sampled_ids = file_ids_by_group(rows, "seed", "class_name")
    assert {key: len(set(ids)) for key, ids in sampled_ids.items()} == {
        (seed, name): 3 * size // 10
        for seed in (42, 43)
        for name, size in CLASS_SIZES.items()
    }
    assert all(corpus[row.file_id][1] == row.class_name for row in rows)
    assert sampled_ids[42, "hot é"] != sampled_ids[43, "hot é"]
    assert_rows_equal(
        datasets.class_sample(spark, write_tables(tmp_path, corpus_files=corpus[::-1])),
        rows,
    )


def test_folds_are_balanced_and_small_classes_reported(spark, data, tmp_path):
    rows = datasets.kfold_assign(spark, data, tmp_path).collect()
    expected = {
        (name, fold): n // 5 + (fold < n % 5)
        for name, n in CLASS_SIZES.items()
        for fold in range(5)
        if n >= 5
    }
    assert Counter((row.class_name, row.val_fold) for row in rows) == expected | {
        ("tiny", None): 4
    }
    assert_rows_equal(
        read_stored(spark, f"{tmp_path}/reports/classes_too_small_to_fold"),
        [("tiny", 4)],
    )


def test_split_dataset_has_exact_ratios_and_preserves_image_bytes(
    spark, data, tmp_path, like_a_large_table
):
    classes = ["small", "hot é", "absent"]
    rows = datasets.build_split_dataset(
        spark, data, tmp_path, fraction=0.5, classes=classes
    ).collect()
    sizes = {
        "/".join(key): len(ids)
        for key, ids in file_ids_by_group(rows, "split", "class_name").items()
    }
    assert sizes == {
        "train/hot é": 74,
        "val/hot é": 15,
        "test/hot é": 17,
        "train/small": 3,
        "test/small": 2,
    }
    dataset_dir = tmp_path / "datasets/dishes_50%_tr70_va15_te15"
    assert (dataset_dir / "classes.txt").read_text() == "hot é\nsmall\n"
    written_df = read_stored(spark, f"{dataset_dir}/pictures").select(
        "file_id", "content"
    )
    assert_rows_equal(
        written_df,
        [(file_id, b"%d" % file_id) for file_id in {row.file_id for row in rows}],
    )


def test_kfold_rebuild_has_valid_layout_and_no_stale_data(
    spark, data, tmp_path, stopped_at
):
    datasets.build_kfold_dataset(spark, data, tmp_path, seed=1)
    with stopped_at("pictures"):
        datasets.build_kfold_dataset(spark, data, tmp_path)
    rows = datasets.build_kfold_dataset(spark, data, tmp_path).collect()
    subsets = file_ids_by_group(rows, "class_name", "subset")
    assert {name for name, _ in subsets} == {"hot é", "middle", "small"}
    sizes = [
        len(subsets["hot é", name])
        for name in ("test", "fold0/val", "fold1/val", "fold1/train")
    ]
    assert sizes == [15, 19, 18, 73]
    layout_check_df = datasets.fold_layout_check(spark, data, tmp_path)
    assert_rows_equal(
        layout_check_df, [(rows[0].dataset, 5, 91 + 24 + 5, 0, 0, 0, 0, True)]
    )
    assert datasets.dataset_manifest(spark, data, tmp_path).count() == len(rows)


@pytest.mark.parametrize(
    "options", [{"fraction": 1.5}, {"shares": {"train": 0.7, "val": 0.2, "test": 0.2}}]
)
def test_rejects_invalid_fraction_or_split_ratios(spark, data, options):
    with pytest.raises(ValueError):
        datasets.build_split_dataset(spark, data, **options)


def test_class_files_are_fully_overwritten(spark, tmp_path):
    for i, class_names in enumerate([["soup", "pie"], ["ż"]]):
        data_dir = write_tables(
            tmp_path / str(i),
            dataset_files=[("d", f"test/{name}/1.jpg", None) for name in class_names],
        )
        datasets.class_list_write(spark, data_dir, tmp_path / "out")
    assert {
        file.name: file.read_text() for file in (tmp_path / "out/datasets/d").iterdir()
    } == {"classes.txt": "ż\n"}


def test_previews_are_sampled_from_first_fold(spark, tmp_path):
    files = [("big", f"fold0/train/pie/{n}.jpg", n) for n in range(30)]
    files += [
        ("one", "fold0/a/b/c/1.jpg", 1),
        ("one", "fold0/2.JPG", 2),
        ("none", "fold1/val/pie/1.jpg", 3),
    ]
    rows = sorted(
        datasets.preview_sample(
            spark, write_tables(tmp_path, dataset_files=files)
        ).collect()
    )
    assert [row[:3] + row[4:] for row in rows] == [
        *[("big", i, 30, "pie") for i in range(3)],
        ("one", 0, 1, "c"),
    ]
    assert rows[0].rel_path < rows[1].rel_path < rows[2].rel_path


def test_each_epoch_reshuffles_and_includes_every_image_once(spark, small_data):
    subsets = defaultdict(list)
    for row in brute_force.manifest(load(small_data, "dataset_files"), []):
        if row["split"] == "train":
            subsets[
                row["dataset"], "/".join(filter(None, (row["fold"], "train")))
            ].append(row["rel_path"])
    batches = datasets.epoch_batches(spark, small_data).collect()
    epoch_paths = defaultdict(list)
    for dataset, subset, epoch, batch_no, n_images, paths in sorted(batches):
        assert (
            len(epoch_paths[dataset, subset, epoch]) == 32 * batch_no
            and n_images == len(paths) <= 32
        )
        epoch_paths[dataset, subset, epoch] += paths
    assert len(epoch_paths) == 10 * len(subsets)
    for key, paths in subsets.items():
        assert all(
            sorted(epoch_paths[*key, epoch]) == sorted(paths) for epoch in range(10)
        )
        assert (
            len(paths) < 20
            or len({tuple(epoch_paths[*key, epoch]) for epoch in range(10)}) == 10
        )
