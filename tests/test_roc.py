import numpy as np
import pytest

from foldline.operators import roc
from tests import brute_force
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def scores() -> dict[str, list[tuple]]:
    """Generate runs whose scores are spread out, heavily tied, constant, or concentrated in one histogram bin."""
    rng, runs = np.random.default_rng(5), {}
    for run_id, scale, decimals in [
        ("spread", 2, 9),
        ("tied", 1, 0),
        ("constant", 0, 9),
        ("crowded", 1e-4, 12),
    ]:
        labels = rng.integers(0, 3, 500).tolist()
        logits = (scale * (rng.normal(size=(500, 4)) + np.eye(4)[labels])).round(
            decimals
        )
        runs[run_id] = [
            (label, row, brute_force.softmax(row))
            for label, row in zip(labels, logits.tolist())
        ]
    return runs


@pytest.fixture
def scored(spark, scores):
    rows = [(run_id, *row[:2]) for run_id, outputs in scores.items() for row in outputs]
    return make_df(spark, "run_id string, label int, logits array<double>", rows)


def split_pos_neg_scores(
    rows: list[tuple], class_id: int, neg_class_id: int | None = None
) -> tuple[list[float], list[float]]:
    positives = [probs[class_id] for label, _, probs in rows if label == class_id]
    return positives, [
        probs[class_id]
        for label, _, probs in rows
        if label != class_id and neg_class_id in (None, label)
    ]


def test_one_vs_rest_auc_matches_brute_force(scored, scores):
    expected = [
        (
            run_id,
            n,
            *map(len, split_pos_neg_scores(rows, n)),
            brute_force.auc(*split_pos_neg_scores(rows, n)),
        )
        for run_id, rows in scores.items()
        for n in range(4)
    ]
    assert_rows_equal(roc.auc_one_vs_rest(scored), expected)


def test_one_vs_one_auc_matches_brute_force(scored, scores):
    expected = [
        (
            run_id,
            a,
            b,
            brute_force.auc(*split_pos_neg_scores(rows, a, b)),
            brute_force.auc(*split_pos_neg_scores(rows, b, a)),
        )
        for run_id, rows in scores.items()
        for a, b in [(0, 1), (0, 2), (1, 2)]
    ]
    assert_rows_equal(roc.auc_one_vs_one(scored).drop("n_a", "n_b", "auc"), expected)


def test_auc_bounds_contain_exact_auc(scored, scores):
    rows = roc.auc_bounds(scored).collect()
    assert len(rows) == 16 and any(
        row.auc and row.auc_low < row.auc_high for row in rows
    )
    for row in rows:
        exact = brute_force.auc(*split_pos_neg_scores(scores[row.run_id], row.class_id))
        if exact is None:
            assert (row.auc, row.auc_low, row.auc_high) == (None, None, None)
        else:
            assert (
                row.auc_low <= exact <= row.auc_high <= row.auc_low + 0.01
                and abs(row.auc - exact) <= 0.005
            )


def test_approximate_roc_curves_are_within_tolerance(scored, scores):
    def compute_exact_tpr(row, fpr_offset: float) -> float:
        positives, negatives = map(
            np.float32, split_pos_neg_scores(scores[row.run_id], row.class_id)
        )
        thresholds = [
            t
            for t in set(positives)
            if (negatives >= t).mean() <= row.fpr_percent / 100 + fpr_offset
        ]
        return (positives >= min(thresholds, default=2)).mean()

    rows = sorted(roc.approximate_roc_points(scored).collect())
    assert [row.fpr_percent for row in rows] == list(range(0, 101, 5)) * 12
    for row, next_row in zip(rows, [*rows[1:], None]):
        assert (
            compute_exact_tpr(row, -0.01) - 0.01
            <= row.tpr
            <= compute_exact_tpr(row, 0.01) + 0.01
        )
        assert row.tpr == 1 if row.fpr_percent == 100 else row.tpr <= next_row.tpr


@pytest.mark.parametrize("ranked_whole", [0, 500, 1000])
def test_roc_points_match_with_and_without_score_bucketing(
    scored, scores, ranked_whole
):
    expected = []
    for run_id, rows in scores.items():
        for n in range(3):
            positives, negatives = map(np.float32, split_pos_neg_scores(rows, n))
            expected.append((run_id, n, 0, None, 0.0, 0.0))
            for i, threshold in enumerate(
                sorted({*positives, *negatives}, reverse=True), 1
            ):
                expected.append(
                    (
                        run_id,
                        n,
                        i,
                        float(threshold),
                        (negatives >= threshold).mean(),
                        (positives >= threshold).mean(),
                    )
                )
    assert_rows_equal(
        roc.points(scored.union(scored.filter("run_id = 'tied'")), ranked_whole),
        expected,
    )


def test_short_roc_curves_use_a_single_shuffle(scored, capsys):
    roc.points(scored).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
