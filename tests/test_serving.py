import math
from statistics import mean

import numpy as np
import pytest

from foldline.plans import serving
from foldline.sources.stored import read_stored
from tests import brute_force
from tests.odd_tables import NAN
from tests.support import assert_rows_equal, timestamp_at, load, png, write_tables


class ReferenceServer:
    """Reference serving implementation that scores one upload at a time."""

    def __init__(self, data_dir: str):
        self.registry = brute_force.registry(load(data_dir, "registry_events"))
        self.models = {
            row["run_id"]: row
            for row in load(data_dir, "saved_models")
            if brute_force.is_sound(row)
        }
        self.labels = brute_force.labels(load(data_dir, "run_artifacts"))
        self.uploads = brute_force.valid_uploads(load(data_dir, "uploads"))

    def served(self, model_name: str) -> tuple[str | None, int | None, str | None]:
        model = self.registry.get(model_name, {"runs": []})
        for alias in ("champion", "challenger", "latest"):
            if version := model.get(alias, len(model["runs"])):
                return alias, version, model["runs"][version - 1]
        return None, None, None

    def names(self, run_id: str | None) -> list[str]:
        return self.labels.get(run_id, (None, []))[1]

    def ranking(self, run_id: str | None, upload: dict) -> list[tuple]:
        if run_id not in self.models:
            return []
        probs = brute_force.softmax(
            brute_force.logits(self.models[run_id], upload["content"]), 1e-12
        )
        names = dict(enumerate(self.names(run_id)))
        return sorted(
            ((n, names.get(n, str(n)), prob) for n, prob in enumerate(probs)),
            key=lambda entry: -entry[2],
        )


@pytest.fixture(scope="module")
def expected(medium_data):
    return ReferenceServer(medium_data)


def test_uploads_are_scored_or_rejected_exactly_once(
    spark, medium_data, expected, tmp_path, stopped_at
):
    with stopped_at("rejects"):
        serving.score_uploads(spark, medium_data, tmp_path)
    rows = []
    for upload in expected.uploads:
        alias, version, run_id = expected.served(upload["model_name"])
        for position, prediction in enumerate(
            expected.ranking(run_id, upload)[:5], start=1
        ):
            rows.append(
                (upload["upload_id"], position, alias, str(version), *prediction)
            )
    assert_rows_equal(serving.score_uploads(spark, medium_data, tmp_path), rows)
    unscored_ids = {row["upload_id"] for row in load(medium_data, "uploads")} - {
        row[0] for row in rows
    }
    rejects_df = read_stored(spark, f"{tmp_path}/serving/rejects")
    assert_rows_equal(
        rejects_df.select("upload_id"), [(upload_id,) for upload_id in unscored_ids]
    )


def test_onnx_predictions_match_saved_weights(spark, medium_data, expected):
    uploads = {upload["upload_id"]: upload for upload in expected.uploads}
    rows = serving.exported_model_scores(spark, medium_data).collect()
    assert len(rows) > len(uploads) / 2
    assert all(
        row.run_id == expected.served(uploads[row.upload_id]["model_name"])[2]
        for row in rows
    )
    comparable_rows = [row for row in rows if row.run_id in expected.models]
    expected_rows = [
        (*row[:2], *expected.ranking(row.run_id, uploads[row.upload_id])[0])
        for row in comparable_rows
    ]
    assert_rows_equal(comparable_rows, expected_rows, tolerance=1e-5)


def test_shadow_compare(spark, medium_data, expected):
    rows = []
    for name, model in expected.registry.items():
        versions = model["champion"], model["challenger"]
        runs = [
            model["runs"][version - 1] for version in dict.fromkeys(versions) if version
        ]
        uploads = [
            upload for upload in expected.uploads if upload["model_name"] == name
        ]
        if len(runs) == 2 and uploads and set(runs) <= set(expected.models):
            champion_preds, challenger_preds = (
                [expected.ranking(run_id, upload)[0] for upload in uploads]
                for run_id in runs
            )
            n_agreements = sum(
                a[1] == b[1] for a, b in zip(champion_preds, challenger_preds)
            )
            confidences = [
                mean(pred[2] for pred in preds)
                for preds in (champion_preds, challenger_preds)
            ]
            rows.append((name, *versions, len(uploads), n_agreements, *confidences))
    assert rows
    assert_rows_equal(serving.shadow_compare(spark, medium_data), rows)


def test_serving_metadata(spark, medium_data, expected):
    paths = {
        f"{row['run_id']}/{row['rel_path']}"
        for row in load(medium_data, "run_artifacts")
    }
    rows = []
    for name in expected.registry:
        alias, version, run_id = expected.served(name)
        path = f"{run_id}/onnx_model/model.onnx"
        if version:
            path_and_labels = path if path in paths else None, expected.names(run_id)
            rows.append(
                (
                    name,
                    str(version),
                    alias,
                    run_id,
                    *path_and_labels,
                    64,
                    5,
                    True,
                    "rgb",
                )
            )
    assert_rows_equal(serving.serving_metadata(spark, medium_data), rows)


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    latencies = [*map(float, range(1, 60_001)), None, -1.0, NAN]
    rows = [
        (str(n), timestamp_at(0), "m", "champion", "1", None, latency)
        for n, latency in enumerate(latencies)
    ]
    (row,) = serving.latency_percentiles(
        spark, write_tables(tmp_path, prediction_log=rows + rows[:9000])
    ).collect()
    assert (row.n_timed, row.max_ms) == (60_000, 60_000)
    for quantile, actual in zip(
        (0.5, 0.95, 0.99), (row.p50_ms, row.p95_ms, row.p99_ms)
    ):
        assert actual == math.floor(actual) and abs(actual / 60_000 - quantile) <= 0.001


def test_monitoring_counts_served_and_merged_predictions_once(
    spark, small_data, tmp_path
):
    n_logged = len({row["request_id"] for row in load(small_data, "prediction_log")})
    n_scored = (
        serving.score_uploads(spark, small_data, tmp_path)
        .filter("position = 1")
        .count()
    )
    serving.merge_predictions(spark, small_data, tmp_path)
    for report in (serving.ab_report, serving.stale_serving_audit):
        rows = report(spark, small_data, tmp_path).collect()
        assert sum(row.n_requests for row in rows) == n_logged + n_scored > n_logged


def test_drift_report_compares_daily_uploads_with_served_version_training_images(
    spark, tmp_path
):
    def make_pixel_png(level: int) -> bytes:
        return png(np.array([[[level, level, level + 2]]]))

    subset_files = [
        ("fold0/train", 1),
        ("fold1/train", 1),
        ("train", 2),
        ("train", 3),
        ("train", None),
        ("fold0/val", 4),
    ]
    upload_specs = [
        (0, None, 5),
        (0, "best_model", 10),
        (0, None, 90),
        (86_400, None, 20),
        (0, "unknown", 7),
    ]
    uploads = [
        (n, timestamp_at(time), model, None, "image/png", make_pixel_png(level))
        for n, (time, model, level) in enumerate(upload_specs)
    ]
    invalid_uploads = [
        (8, timestamp_at(0), None, None, "text/plain", make_pixel_png(0)),
        (9, timestamp_at(0), None, None, "image/png", b""),
    ]
    data_dir = write_tables(
        tmp_path,
        uploads=[*uploads, uploads[0], *invalid_uploads],
        registry_events=[
            (1, "best_model", timestamp_at(0), "register", "r"),
            (2, "best_model", timestamp_at(1), "register", "other"),
        ],
        runs=[("r", 1)],
        experiments=[(1, "e", "d")],
        dataset_files=[
            ("d", f"{subset}/a/{n}.jpg", file_id)
            for n, (subset, file_id) in enumerate(subset_files)
        ],
        corpus_files=[
            (n, "", "", timestamp_at(0), content)
            for n, content in enumerate(
                [make_pixel_png(10), make_pixel_png(20), b"", make_pixel_png(0)], 1
            )
        ],
    )
    assert_rows_equal(
        serving.upload_drift_report(spark, data_dir),
        [
            ("best_model", timestamp_at(0).date(), "d", 3, 2, 35.0, 15.0, 1, 1 / 3),
            ("best_model", timestamp_at(86_400).date(), "d", 1, 2, 20.0, 15.0, 0, 0.5),
            ("unknown", timestamp_at(0).date(), None, 1, 0, 7.0, None, None, None),
        ],
    )
