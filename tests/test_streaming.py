"""Test that streams interrupted mid-batch and restarted produce the same results as batch processing."""

import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from foldline.operators.run_log import EPOCH_METRICS, ExperimentNotFoundError
from foldline.plans import registry_sql, run_log_sql, serving, streams
from foldline.stores.predictions import UploadOutcomes
from foldline.workspace import Workspace
from tests import brute_force
from tests.odd_tables import NAN, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    make_df,
    load,
    write_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=11)
    )


@pytest.fixture
def in_three_deliveries(spark, tmp_path, stopped_at):
    def run_with_restart(
        plan,
        data_dir: str,
        table: str,
        stop_options: dict,
        incoming_rows: list | None = None,
    ):
        rows = incoming_rows or load(data_dir, table)
        inbox = tmp_path / "inbox"

        def process_batch(batch_index: int):
            write_rows(inbox / f"{batch_index}.parquet", table, rows[batch_index::3])
            return plan(spark, data_dir, tmp_path / "out", inbox=str(inbox))

        process_batch(0)
        with stopped_at(**stop_options):
            process_batch(1)
        return process_batch(2)

    return run_with_restart


def test_streamed_registry_events_extend_input_table(
    in_three_deliveries, odd_data, tmp_path
):
    events = load(odd_data, "registry_events")
    initial_dir = write_tables(tmp_path / "earlier", registry_events=events[:40])
    stop_options = {"table": "registry_aliases", "nth": 2}
    aliases_df = in_three_deliveries(
        streams.stream_registry,
        initial_dir,
        "registry_events",
        stop_options,
        incoming_rows=events[40:],
    )
    assert_matches_sql(aliases_df, odd_data, registry_sql.REGISTRY_STATE)


def test_each_upload_is_accepted_or_rejected_exactly_once(
    spark, in_three_deliveries, odd_data, tmp_path
):
    rejected_df = in_three_deliveries(
        streams.stream_gate, odd_data, "uploads", {"table": "accepted"}
    )
    uploads = {row["upload_id"]: row for row in load(odd_data, "uploads")}
    valid_ids = {
        row["upload_id"] for row in brute_force.valid_uploads(uploads.values())
    }
    reasons = defaultdict(
        lambda: "unsupported_type",
        {"image/png": "unreadable", "image/jpeg": "unreadable"},
    )
    expected = [
        (
            upload_id,
            row["received_at"],
            row["content_type"],
            len(row["content"]),
            reasons[row["content_type"]],
        )
        for upload_id, row in uploads.items()
        if upload_id not in valid_ids
    ]
    assert_rows_equal(rejected_df, expected)
    accepted_df = UploadOutcomes.of_gate(
        Workspace(spark, odd_data, tmp_path / "out")
    ).passed.read()
    assert_rows_equal(
        accepted_df.select("upload_id", "content"),
        [(upload_id, uploads[upload_id]["content"]) for upload_id in valid_ids],
    )


def test_streaming_predictions_match_batch(spark, in_three_deliveries, small_data):
    streamed_df = in_three_deliveries(
        streams.stream_serve, small_data, "uploads", {"table": "responses"}
    )
    assert_rows_equal(streamed_df, serving.score_uploads(spark, small_data))


def test_leaderboard_deletes_run_that_starts_overfitting(spark, tmp_path):
    runs = [
        (
            name,
            1,
            None,
            "FINISHED",
            None,
            None,
            {"architecture": name, "config": "c"},
            None,
        )
        for name in "ab"
    ]
    data_dir = write_tables(tmp_path, runs=runs)
    inbox = tmp_path / "inbox"
    metrics = ("train_loss", "val_loss", "val_acc")
    first_batch = [
        (name, 1, metric, 0, None, value)
        for name, value in [("a", 0.5), ("b", 0.75)]
        for metric in metrics
    ]
    for batch_index, (rows, expected_count) in enumerate(
        [(first_batch, 2), ([("a", 1, "val_loss", 1, None, 9.0)], 0)]
    ):
        write_rows(inbox / f"{batch_index}.parquet", "run_metrics", rows)
        assert (
            streams.stream_leaderboard(
                spark, data_dir, tmp_path / "out", inbox=str(inbox)
            ).count()
            == expected_count
        )


def test_progress_estimates_remaining_time_and_detects_failure_without_new_metrics(
    spark, tmp_path
):
    workspace = Workspace(spark, write_tables(tmp_path), tmp_path / "out")
    active_run = (
        "r",
        1,
        None,
        "RUNNING",
        timestamp_at(0),
        None,
        {"architecture": "a"},
        {"epochs": "10"},
    )
    metrics = [
        ("r", 1, name, step, timestamp_at(3 * step + 2.5), 0.5)
        for name in EPOCH_METRICS
        for step in (0, 1)
    ]
    metrics += [
        ("r", 1, "val_loss", 1, timestamp_at(99), NAN),
        ("r", 1, "train_loss", 2, timestamp_at(9), NAN),
    ]
    workspace.run_log().load(
        make_df(spark, "runs", [active_run]), make_df(spark, "run_metrics", metrics)
    )
    schema = "run_id string, status string, diverged_step long, remaining_sec double"
    progress_table = workspace.table("progress/all/runs", schema, ["run_id"])

    def wait_for(*expected) -> None:
        deadline = time.monotonic() + 120
        while progress_table.read().collect() != [expected]:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            streams.stream_progress,
            spark,
            workspace.data_dir,
            tmp_path / "out",
            every="1 second",
        )
        try:
            wait_for("r", "RUNNING", 1, 22.0)
            workspace.run_log().load(
                make_df(
                    spark,
                    "runs",
                    [
                        (
                            *active_run[:3],
                            "FAILED",
                            timestamp_at(0),
                            timestamp_at(100),
                            *active_run[6:],
                        )
                    ],
                )
            )
            wait_for("r", "FAILED", 1, None)
        finally:
            for query in spark.streams.active:
                query.stop()
    with pytest.raises(ExperimentNotFoundError):
        streams.stream_progress(spark, workspace.data_dir, experiment="absent")


def test_progress_stores_multiple_steps_per_row(spark, tmp_path):
    steps = [*range(-9, 70), 2**62]
    metrics = [
        ("r", 1, name, step, timestamp_at(step % 97 + i), 0.5)
        for step in steps
        for i, name in enumerate(EPOCH_METRICS)
    ]
    metrics = [
        *metrics[1:],
        ("r", 1, "val_loss", 17, timestamp_at(0), NAN),
        ("r", 1, "train_loss", 23, timestamp_at(500), NAN),
    ]
    runs = [
        (
            "r",
            1,
            None,
            "RUNNING",
            timestamp_at(0),
            None,
            {"architecture": "a"},
            {"epochs": "100"},
        )
    ]
    data_dir = write_tables(tmp_path, runs=runs, run_metrics=metrics)
    for batch_index in range(2):
        write_rows(
            tmp_path / f"inbox/{batch_index}.parquet",
            "run_metrics",
            metrics[batch_index::2],
        )
        progress_df = streams.stream_progress(
            spark, data_dir, tmp_path / "out", inbox=str(tmp_path / "inbox")
        )
    assert_matches_sql(progress_df, data_dir, run_log_sql.RUN_PROGRESS)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "out/progress").rglob("*.parquet")
    ]
    assert sum(row_counts) < len(steps) / 2
