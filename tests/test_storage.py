from pathlib import Path

import pytest
from pyspark.sql import functions as F

from foldline import session
from foldline.plans import datasets, serving
from foldline.sources import stored
from foldline.sources.folders import Folder
from foldline.sources.stored import StoredTable, list_obsolete_commits
from foldline.sources.tables import FIRST_GENERATED_ID
from foldline.workspace import Workspace
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_rows_equal, make_df, write_tables

SCHEMA = "id int, part string, value double"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark,
        f"{tmp_path}/10% é/table",
        SCHEMA,
        ["id"],
        partition_by=["part"],
        sort_by=["id"],
    )


def write_file_tree(root: Path, files: dict[str, bytes]) -> str:
    for rel_path, content in files.items():
        (root / rel_path).parent.mkdir(parents=True, exist_ok=True)
        (root / rel_path).write_bytes(content)
    return str(root)


def test_upsert_updates_inserts_and_deletes(spark, table):
    assert table.read().isEmpty()
    table.upsert(
        make_df(spark, SCHEMA, [(1, "007", 1.0), (2, "a/b", 2.0), (3, None, 3.0)])
    )
    table.upsert(
        make_df(spark, SCHEMA, [(2, "a/b", None), (4, "ż", 4.0)]),
        replacing=table.read(F.col("id") > 1),
    )
    expected = [(1, "007", 1.0), (2, "a/b", None), (4, "ż", 4.0)]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert_rows_equal(table.read(), expected)
    assert len(list_obsolete_commits(spark, table.path)) == 2


def test_interrupted_write_is_not_visible_and_retry_is_idempotent(
    spark, table, stopped_at
):
    df = make_df(spark, SCHEMA, [(1, "a", 1.0), (1, "a", 1.0), (2, "b", 2.0)])
    with stopped_at("table"):
        table.append_new(df)
    assert not table.exists()
    for _ in range(2):
        table.append_new(df, table.near(df, "part"))
    assert_rows_equal(table.read(), df.distinct())


def test_writer_deletes_only_its_own_obsolete_commits(spark, table):
    df = make_df(spark, SCHEMA, [(1, "a", 1.0)])
    StoredTable(spark, table.path, SCHEMA).replace(df)
    table.replace(df)
    table.replace(df)
    table.discard_own_obsolete_commits()
    assert [
        commit_dir.name[-1] for commit_dir in sorted(Path(table.path).glob("commit=*"))
    ] == ["1", "3"]


def test_small_writes_are_compacted_without_listing_commit_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "_MERGED_AT_ONCE", 3)
    monkeypatch.setattr(
        Folder, "glob", lambda *_: pytest.fail("the history was listed")
    )
    expected, file_counts = {}, []
    for n in range(28):
        append_table, upsert_table = (
            StoredTable(spark, f"{tmp_path}/{name}", SCHEMA, ["id"])
            for name in ("added", "changed")
        )
        df = spark.sql(f"select {n % 5} as id, 'a' as part, {n}d as value")
        deletes_df = upsert_table.read(F.col("id") == (n + 2) % 5)
        session.run_concurrently(
            spark,
            lambda: append_table.append(df),
            lambda: upsert_table.upsert(df, replacing=deletes_df),
        )
        expected = {
            key: value for key, value in expected.items() if key != (n + 2) % 5
        } | {n % 5: float(n)}
        file_counts += [
            len(table.read().inputFiles()) for table in (append_table, upsert_table)
        ]
    assert max(file_counts) <= 8
    assert_rows_equal(
        append_table.read().select("value"), [(float(n),) for n in range(28)]
    )
    assert_rows_equal(upsert_table.read().select("id", "value"), list(expected.items()))


def test_truncated_commit_hint_falls_back_to_directory_listing(spark, table):
    df = make_df(spark, SCHEMA, [(1, "a", 1.0)])
    table.append(df)
    Path(table.path, "_NEWEST").write_text("comm")
    table.append(df)
    assert_rows_equal(table.read(), df.union(df))


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session._get_temp_dir("yarn")


def test_tree_scan_handles_special_characters_in_paths(spark, tmp_path):
    images = {
        "b/_DSC1.JPG": b"1",
        "b/x/y/z/.2:%20.png": b"22",
        "_a é/3.jpeg": b"333",
        "B/[4].jpg": b"1",
    }
    root = write_file_tree(
        tmp_path / "50% tree",
        images | {"top.jpg": b"1", "c/empty.jpg": b"", "d/notes.txt": b"1"},
    )
    labels = {"B": 0, "_a é": 1, "b": 2}
    expected = [
        (path, path.split("/")[0], labels[path.split("/")[0]], len(data))
        for path, data in images.items()
    ]
    assert_rows_equal(datasets.scan_image_tree(spark, root), expected)
    with pytest.raises(FileNotFoundError):
        datasets.scan_image_tree(spark, f"{tmp_path}/missing")


def test_corpus_import_adds_only_new_files(spark, tmp_path):
    root = write_file_tree(tmp_path / "tree", {"pie/2.jpg": b"22", "top": b""})
    out_dir = tmp_path / "out"
    datasets.import_corpus(spark, root, out_dir)
    datasets.import_corpus(
        spark, write_file_tree(tmp_path / "tree", {"pie/a/1.jpg": b"1"}), out_dir
    )
    corpus_df = Workspace(spark, root, out_dir).read("corpus_files").drop("modified_at")
    expected = [("pie", "2.jpg", b"22"), ("", "top", b""), ("pie/a", "1.jpg", b"1")]
    assert_rows_equal(
        corpus_df,
        [
            (file_id, *file)
            for file_id, file in enumerate(expected, start=FIRST_GENERATED_ID)
        ],
    )


def test_incremental_prediction_merges_match_full_merge(spark, tmp_path):
    predictions = make_edge_case_tables()["prediction_log"]
    full_df = serving.merge_predictions(
        spark, write_tables(tmp_path / "all", prediction_log=predictions)
    )
    for i, batch in enumerate(
        [predictions[300:], predictions[:400], predictions[300:]]
    ):
        batch_dir = write_tables(tmp_path / str(i), prediction_log=batch)
        incremental_df = serving.merge_predictions(spark, batch_dir, tmp_path / "out")
    assert_rows_equal(incremental_df, full_df)
    assert incremental_df.count() == len({row[0] for row in predictions})
