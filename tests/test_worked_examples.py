"""Test reports against hand-computed results on small tables, covering ties, nulls and boundary cases."""

import math

import pytest

from foldline.plans import datasets, evaluation, registry, serving
from tests.odd_tables import INF, NAN
from tests.support import assert_rows_equal, timestamp_at, write_tables


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda plan, **tables: plan(spark, write_tables(tmp_path, **tables))


REGISTRY_EVENTS = [
    (1, "m", timestamp_at(10), "register", "r1"),
    (1, "m", timestamp_at(10), "register", "r1"),
    (3, "m", timestamp_at(20), "promote", None, None, False),
    (2, "m", timestamp_at(20), "register", "r2"),
    (4, "m", timestamp_at(30), "promote"),
    (5, "m", timestamp_at(40), "register_bare", "gone"),
    (6, "m", timestamp_at(50), "archive"),
]
OUTPUTS = [
    ("r", "test", 1, 0, [math.log(2), 0, 0]),
    ("r", "test", 1, 0, [math.log(2), 0, 0]),
    ("r", "test", 2, 0, [0, math.log(2), 0]),
    ("r", "test", 3, 1, [0, math.log(2), 0]),
    ("r", "test", 4, 1, [0, 0, 0]),
    ("r", "test", 5, 1, [0, 0, 0]),
    ("r", "test", 6, 3, [0, 0, 0]),
    ("r", "test", 7, None, [0, 0, 0]),
    ("r", "test", 8, 0, [INF, 0, 0]),
    ("r", "test", 9, 0, [None, 0, 0]),
    ("r", "val", 1, 1, [5, 0]),
]


def run(
    run_id: str,
    architecture: str,
    start_time: int = 0,
    status: str = "FINISHED",
    experiment_id: int = 1,
) -> tuple:
    tags = {"architecture": architecture, "config": "c", "fold": "f"}
    return run_id, experiment_id, None, status, timestamp_at(start_time), None, tags


def test_prediction_is_stale_as_soon_as_alias_is_reassigned(result_of):
    predictions = [
        (9, "champion", "1"),
        (10, "champion", "1"),
        (20, "champion", "1"),
        (20, "champion", "2"),
    ]
    predictions += [
        (21, "champion", "02"),
        (29, "challenger", "2"),
        (30, "challenger", "2"),
        (40, "latest", "3"),
    ]
    log = [
        (str(i), timestamp_at(time), "m", alias, version)
        for i, (time, alias, version) in enumerate(predictions)
    ]
    log += [log[0], ("x", timestamp_at(1), "M", "latest", "1")]
    audit_df = result_of(
        serving.stale_serving_audit, registry_events=REGISTRY_EVENTS, prediction_log=log
    )
    assert_rows_equal(
        audit_df,
        [
            ("m", "champion", 5, 3, timestamp_at(9), timestamp_at(21)),
            ("m", "challenger", 2, 1, timestamp_at(30), timestamp_at(30)),
            ("m", "latest", 1, 0, None, None),
            ("M", "latest", 1, 1, timestamp_at(1), timestamp_at(1)),
        ],
    )


def test_repeated_promotion_does_not_start_new_alias_period(result_of):
    zero_duration_events = [
        (7, "n", timestamp_at(0), "register_manual"),
        (8, "n", timestamp_at(0), "promote"),
    ]
    assert_rows_equal(
        result_of(
            registry.alias_history,
            registry_events=REGISTRY_EVENTS + zero_duration_events,
        ),
        [
            ("m", "champion", 1, 1, timestamp_at(10), timestamp_at(20)),
            ("m", "champion", 3, 2, timestamp_at(20), None),
            ("m", "challenger", 2, 2, timestamp_at(20), timestamp_at(30)),
            ("m", "prev_champion", 3, 1, timestamp_at(20), None),
            ("n", "challenger", 7, 1, timestamp_at(0), timestamp_at(0)),
            ("n", "champion", 8, 1, timestamp_at(0), None),
        ],
    )


def test_lineage_keeps_versions_without_matching_run(result_of):
    accuracies = [
        ("r1", 0, 9, 0.9),
        ("r1", 1, 1, 0.5),
        ("r1", 1, 1, 0.6),
        ("r2", 0, 1, 0.7),
        ("r2", 0, 1, NAN),
    ]
    lineage_df = result_of(
        registry.model_lineage,
        registry_events=REGISTRY_EVENTS,
        runs=[run("r1", "a"), run("r2", "b", experiment_id=2)],
        experiments=[(1, "first", "pies"), (2, "second", "soups")],
        run_metrics=[
            (run_id, 1, "val_acc", step, timestamp_at(time), value)
            for run_id, step, time, value in accuracies
        ],
    )
    assert_rows_equal(
        lineage_df,
        [
            ("m", 1, "r1", "a", "c", "first", "pies", 0.6, None),
            ("m", 2, "r2", "b", "c", "second", "soups", None, True),
            ("m", 3, "gone", None, None, None, None, None, None),
        ],
    )


def test_roc_points_merge_tied_scores_and_skip_absent_classes(result_of):
    origin = 0, None, 0.0, 0.0
    class_0_curve = [
        origin,
        (1, 1 / 2, 0.0, 1 / 2),
        (2, 1 / 3, 2 / 3, 1 / 2),
        (3, 1 / 4, 1.0, 1.0),
    ]
    class_1_curve = [
        origin,
        (1, 1 / 2, 1 / 2, 1 / 3),
        (2, 1 / 3, 1 / 2, 1.0),
        (3, 1 / 4, 1.0, 1.0),
    ]
    expected = [
        ("r", class_id, *point)
        for class_id, curve in enumerate([class_0_curve, class_1_curve])
        for point in curve
    ]
    assert_rows_equal(
        result_of(evaluation.roc_points, eval_logits=OUTPUTS), expected, tolerance=1e-7
    )


def test_class_report_returns_null_on_division_by_zero(result_of):
    assert_rows_equal(
        result_of(evaluation.class_report, eval_logits=OUTPUTS),
        [
            ("r", "test", 0, 2, 3, 1, 1 / 3, 1 / 2, 2 / 5),
            ("r", "test", 1, 3, 2, 1, 1 / 2, 1 / 3, 2 / 5),
            ("r", "test", 2, 0, 0, 0, None, None, None),
            ("r", "val", 0, 0, 1, 0, 0.0, None, 0.0),
            ("r", "val", 1, 1, 0, 0, None, 0.0, 0.0),
        ],
    )


def test_confusion_matrix_assigns_tied_logits_to_first_class(result_of):
    cells = [(0, 0, 1, 1 / 2), (0, 1, 1, 1 / 2), (1, 0, 2, 2 / 3), (1, 1, 1, 1 / 3)]
    assert_rows_equal(
        result_of(evaluation.confusion_matrix, eval_logits=OUTPUTS),
        [("r", *cell) for cell in cells],
    )


def test_blank_and_duplicate_lines_shift_class_ids(result_of):
    files = [("d", f"test/{name}/1.PNG") for name in ("a", "b", "c")] + [
        ("d", "test/x/1.txt"),
        ("bare", "val/a/1.jpg"),
    ]
    assert_rows_equal(
        result_of(
            datasets.class_id_check,
            dataset_files=files,
            class_lists=[("d", " a\r\n\nb\na\nC")],
        ),
        [
            ("d", "test", "b", 1, 2, "other_id"),
            ("d", "test", "c", 2, None, "not_listed"),
            ("d", "test", "C", None, 4, "no_folder"),
            ("bare", "val", "a", 0, None, "not_listed"),
        ],
    )


def test_split_percentages_round_half_up_and_count_only_first_fold(result_of):
    subsets = ["fold0/train"] * 5 + ["train", "fold0/val", "test", "fold1/val"]
    files = [
        ("d_tr75_va13_te13", f"{subset}/a/{i}.jpg") for i, subset in enumerate(subsets)
    ]
    files += [("tr1_va1_te1", "notes.txt"), ("e", "val/a/1.jpg")]
    assert_rows_equal(
        result_of(datasets.dataset_share_audit, dataset_files=files),
        [
            ("d_tr75_va13_te13", 6, 1, 1, "tr75_va13_te13", "tr75_va13_te13", True),
            ("tr1_va1_te1", 0, 0, 0, "tr1_va1_te1", None, False),
            ("e", 0, 1, 0, None, "tr0_va100_te0", False),
        ],
    )


def test_per_version_means_ignore_missing_and_invalid_values(result_of):
    valid_scores, nan_scores = (
        [{"class_id": 0, "class_name": "a", "prob": prob}] for prob in (0.75, NAN)
    )
    predictions = [
        ("1", valid_scores, 0.0),
        ("1", nan_scores, 10.0),
        ("1", [], -1.0),
        ("01", None, INF),
    ]
    log = [
        (str(i), timestamp_at(i), "m", "champion", *prediction)
        for i, prediction in enumerate(predictions)
    ]
    assert_rows_equal(
        result_of(serving.ab_report, prediction_log=[*log, log[0]]),
        [
            (
                "m",
                "champion",
                "1",
                3,
                0.75,
                0.75,
                5.0,
                timestamp_at(0),
                timestamp_at(2),
            ),
            (
                "m",
                "champion",
                "01",
                1,
                0.25,
                None,
                None,
                timestamp_at(3),
                timestamp_at(3),
            ),
        ],
    )
