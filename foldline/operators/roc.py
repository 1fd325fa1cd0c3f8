"""Compute ROC curves and AUC from rows of (run_id, label, logits).

A score is a softmax probability rounded to a 32-bit float. Rows are first aggregated by distinct score (threshold).
Ranking then takes two stages: within narrow score ranges (bands), then across bands. The number of distinct floats
in a band is bounded, so task size does not grow with the test set, and no pairwise join is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.numeric import integer_divide
from foldline.operators.lookup import LookupTable
from foldline.operators.ordering import Ordered, WindowFrame, total
from foldline.session import materialize, get_shuffle_partitions

CURVE_KEY = ("run_id", "class_id")
# Four bands per power of two gives fewer than three million floats per band and at most 600 bands per curve.
_BANDS_PER_OCTAVE = 4
# Histogram bins per unit of log-odds, giving at most 8,000 bins per curve.
_BINS_PER_LOG_ODDS = 64
_LOG_EPSILON = 1e-46
# Curves with at most this many scores are below the maximum band size, so they don't need banding.
_MAX_SINGLE_PARTITION_ROWS = 1_000_000


def points(
    outputs: DataFrame, max_unbanded_rows: int = _MAX_SINGLE_PARTITION_ROWS
) -> DataFrame:
    """Return all points of each one-vs-rest ROC curve, numbered from the origin (point 0) by descending threshold.

    Only runs with more than ``max_unbanded_rows`` outputs are ranked in bands, which requires a second shuffle.
    """
    outputs = outputs.filter(F.col("run_id").isNotNull())
    large_runs = materialize(
        outputs.groupBy("run_id").count().filter(F.col("count") > max_unbanded_rows)
    )
    if large_runs.isEmpty():
        counts = _cumulative_counts_by_curve(outputs)
    else:
        small, large = (
            outputs.join(F.broadcast(large_runs), "run_id", how)
            for how in ("left_anti", "left_semi")
        )
        counts = _cumulative_counts_by_curve(small).unionByName(
            _cumulative_counts_by_band(
                _count_by_threshold(_explode_class_scores(large))
            )
        )
    point = F.struct(
        "point_no",
        F.col("score").cast("double").alias("threshold"),
        (F.col("fp") / F.col("n_neg")).alias("fpr"),
        (F.col("tp") / F.col("n_pos")).alias("tpr"),
    )
    origin = F.expr(
        "named_struct('point_no', 0L, 'threshold', double(null), 'fpr', 0D, 'tpr', 0D)"
    )
    with_origin = F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return counts.select(*CURVE_KEY, F.inline(with_origin))


def auc_one_vs_rest(outputs: DataFrame) -> DataFrame:
    """Return (run_id, class_id, n_pos, n_neg, auc). AUC is null for a class with no positives or no negatives."""
    return _compute_exact_auc(_explode_class_scores(outputs))


def macro_auc(class_aucs: DataFrame) -> DataFrame:
    """Return the unweighted mean of each run's non-null class AUCs."""
    return class_aucs.groupBy("run_id").agg(
        F.count("auc").cast("int").alias("classes_scored"),
        F.avg("auc").alias("macro_auc"),
    )


def auc_one_vs_one(outputs: DataFrame) -> DataFrame:
    """Compute the AUC for each pair of classes, using the scores of both (Hand and Till, 2001).

    Uses the one-vs-rest ranking with negatives counted per label, which avoids a separate pass for each pair.
    """
    class_id = F.col("class_id")
    label = F.col("label")
    breakdown_cols = ["label", "own_score_is_zero"]
    per_label = _count_concordant_pairs(
        _count_by_threshold(_explode_class_scores(outputs), breakdown_cols),
        breakdown_cols,
    )
    pair_counts = per_label.withColumn(
        "pos", F.sum("pos").over(Window.partitionBy(*CURVE_KEY))
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    is_a_score = class_id < label
    is_b_score = class_id > label
    pairs = (
        pair_counts.filter((F.col("pos") > 0) & (label != class_id))
        .groupBy(
            "run_id",
            F.least(class_id, label).alias("class_a"),
            F.greatest(class_id, label).alias("class_b"),
        )
        .agg(
            F.max(F.when(is_a_score, F.col("pos"))).alias("n_a"),
            sum_if("neg", is_a_score).alias("n_b"),
            sum_if("wins", is_a_score).alias("wins_a"),
            sum_if("wins", is_b_score).alias("wins_b"),
            sum_if("neg", is_b_score).alias("a_scoring_b"),
            sum_if("neg", is_a_score & F.col("own_score_is_zero")).alias(
                "b_scoring_zero"
            ),
        )
    )
    n_a = F.col("n_a").cast("double")
    n_b = F.col("n_b")
    # A row with too few logits implicitly scores 0 for class_b, so it ranks below that class's rows or ties at 0.
    implicit_concordant = (n_a - F.col("a_scoring_b")) * (
        n_b - F.col("b_scoring_zero") / 2
    )
    auc_a = F.col("wins_a") / (n_a * n_b)
    auc_b = (F.col("wins_b") + implicit_concordant) / (n_a * n_b)
    aucs = (
        auc_a.alias("auc_a"),
        auc_b.alias("auc_b"),
        ((auc_a + auc_b) / 2).alias("auc"),
    )
    return pairs.select("run_id", "class_a", "class_b", "n_a", "n_b", *aucs)


def auc_bounds(outputs: DataFrame, max_width: float = 0.01) -> DataFrame:
    """Estimate one-vs-rest AUC from a histogram, with lower and upper bounds on the exact value.

    Only pairs within the same bin are uncertain. Falls back to exact AUC if the bounds are at least ``max_width`` apart.
    """
    bins = _build_histogram(_explode_class_scores(outputs))
    bin_error = F.when(
        F.col("mixed"), F.col("pos").cast("double") * F.col("neg") / 2
    ).otherwise(0)
    totals = _aggregate_concordant_pairs(
        bins, CURVE_KEY, "score", extra=[F.sum(bin_error).alias("doubt")]
    )
    concordant = F.col("wins")
    max_error = F.col("doubt")
    bounds = [
        _pair_fraction(concordant - max_error).alias("auc_low"),
        _pair_fraction(concordant + max_error).alias("auc_high"),
    ]
    estimates = materialize(_select_auc(totals, bounds))
    needs_exact = F.coalesce(
        F.col("auc_high") - F.col("auc_low") >= max_width, F.lit(False)
    )
    exact = _compute_exact_auc(
        _get_curve_scores(outputs, estimates.filter(needs_exact))
    )
    return estimates.filter(~needs_exact).unionByName(
        exact.withColumns({"auc_low": F.col("auc"), "auc_high": F.col("auc")})
    )


def approximate_roc_points(
    outputs: DataFrame, percent_step: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Estimate each ROC curve from a histogram at false-positive rates of 0, ``percent_step``, ... 100 percent.

    Falls back to the exact curve if any of these rates lies in a bin that spans more than ``tolerance`` in both
    TPR and FPR.
    """
    if percent_step < 1 or 100 % percent_step:
        raise ValueError(f"The step must divide 100, unlike {percent_step}.")
    bins = Ordered.bounded(
        _build_histogram(_explode_class_scores(outputs)), CURVE_KEY, [F.desc("score")]
    )
    estimates = materialize(
        _sample_at_fpr_grid(_with_cumulative_counts(bins), percent_step)
    )
    exceeds_tolerance = (F.col("pos") > tolerance * F.col("n_pos")) & (
        F.col("neg") > tolerance * F.col("n_neg")
    )
    imprecise_curves = (
        estimates.filter(F.col("mixed") & exceeds_tolerance)
        .select(*CURVE_KEY)
        .distinct()
    )
    exact = _sample_at_fpr_grid(
        _cumulative_counts_by_band(
            _count_by_threshold(_get_curve_scores(outputs, imprecise_curves))
        ),
        percent_step,
    )
    crossings = estimates.join(
        imprecise_curves, list(CURVE_KEY), "left_anti"
    ).unionByName(exact, allowMissingColumns=True)
    percents = F.explode(
        F.sequence("first_percent", "last_percent", F.lit(percent_step))
    )
    tpr = F.when(F.col("fpr_percent") == 100, 1.0).otherwise(
        (F.col("tp") - F.col("pos")) / F.col("n_pos")
    )
    return crossings.withColumn("fpr_percent", percents).select(
        *CURVE_KEY, "fpr_percent", tpr.alias("tpr")
    )


def _explode_class_scores(outputs: DataFrame) -> DataFrame:
    """Return one scored row per output and class. Softmax is completed after the explode to benefit from codegen."""
    max_logit, exp_sum = F.col("top"), F.col("whole")

    def softmax(logit: Column) -> Column:
        return (F.exp(logit - max_logit) / exp_sum).cast("float")

    return (
        outputs.withColumn("top", F.array_max("logits").cast("double"))
        .withColumn(
            "whole",
            F.aggregate(
                "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
            ),
        )
        .withColumn("own_score_is_zero", softmax(F.get("logits", "label")) == 0)
        .select("*", F.posexplode_outer("logits").alias("class_id", "logit"))
        .withColumn("score", softmax(F.col("logit")))
    )


def _get_curve_scores(outputs: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the scores for the given curves, filtering out other runs before exploding by class."""
    classes_by_run = LookupTable(
        curves.groupBy("run_id").agg(F.collect_set("class_id").alias("wanted")),
        ["run_id"],
    )
    return _explode_class_scores(classes_by_run.join(outputs, outputs.columns)).filter(
        F.array_contains("wanted", F.col("class_id"))
    )


def _pos_neg_counts() -> list[Column]:
    is_positive = F.col("label") == F.col("class_id")
    return [F.count_if(is_positive).alias("pos"), F.count_if(~is_positive).alias("neg")]


def _count_by_threshold(
    scores: DataFrame, breakdown_cols: Sequence[str] = ()
) -> DataFrame:
    return scores.groupBy(*CURVE_KEY, "score", *breakdown_cols).agg(*_pos_neg_counts())


def _build_histogram(scores: DataFrame) -> DataFrame:
    """Count positives and negatives per log-odds bin. A bin is ``mixed`` if its scores aren't all equal."""
    score = F.col("score").cast("double")
    log_odds = F.log((score + _LOG_EPSILON) / (1 - score + _LOG_EPSILON))
    return scores.groupBy(
        *CURVE_KEY, F.floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin")
    ).agg(
        *_pos_neg_counts(),
        F.max("score").alias("score"),
        (F.min("score") < F.max("score")).alias("mixed"),
    )


def _score_band() -> Column:
    return F.floor(
        F.log2(F.col("score").cast("double") + _LOG_EPSILON) * _BANDS_PER_OCTAVE
    )


def _aggregate_concordant_pairs(
    counts: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    breakdown_cols: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Sum ``counts`` per group and add ``wins``: (positive, negative) pairs where the positive has a higher ``order_col``.

    Ties count as half, unless ``counts`` already has ``wins`` from a finer-grained ranking. Negatives are
    aggregated separately for each combination of ``breakdown_cols``.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(order_col))
    cumulative_pos = F.sum("pos").over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tied_pos = (
        F.sum("pos").over(window.rangeBetween(Window.currentRow, Window.currentRow))
        if breakdown_cols
        else F.col("pos")
    )
    tie_credit = (
        F.col("wins") if "wins" in counts.columns else F.col("neg") * (tied_pos / 2)
    )
    pair_counts = counts.withColumn(
        "wins", F.col("neg").cast("double") * (cumulative_pos - tied_pos) + tie_credit
    )
    return pair_counts.groupBy(*group_cols, *breakdown_cols).agg(
        *[F.sum(name).alias(name) for name in ("pos", "neg", "wins")], *extra
    )


def _count_concordant_pairs(
    counts: DataFrame, breakdown_cols: Sequence[str] = ()
) -> DataFrame:
    bands = _aggregate_concordant_pairs(
        counts.withColumn("band", _score_band()),
        [*CURVE_KEY, "band"],
        "score",
        breakdown_cols,
    )
    return _aggregate_concordant_pairs(bands, CURVE_KEY, "band", breakdown_cols)


def _pair_fraction(n_pairs: Column) -> Column:
    return F.try_divide(n_pairs, F.col("pos").cast("double") * F.col("neg"))


def _select_auc(totals: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    count_cols = [F.col("pos").alias("n_pos"), F.col("neg").alias("n_neg")]
    return totals.select(
        *CURVE_KEY, *count_cols, _pair_fraction(F.col("wins")).alias("auc"), *extra
    )


def _compute_exact_auc(scores: DataFrame) -> DataFrame:
    return _select_auc(_count_concordant_pairs(_count_by_threshold(scores)))


def _with_cumulative_counts(counts: Ordered) -> DataFrame:
    """Add cumulative true and false positives per threshold. Curves with no positives or no negatives are dropped."""
    pos, neg = F.col("pos"), F.col("neg")
    cumulative = counts.running(
        # Count scores rather than rows so the per-band aggregates don't prune that column and can reuse the shuffle.
        point_no=total(F.col("score").isNotNull()),
        tp=total(pos),
        fp=total(neg),
        n_pos=total(pos, WindowFrame.ALL),
        n_neg=total(neg, WindowFrame.ALL),
    )
    return cumulative.rows.filter((F.col("n_pos") > 0) & (F.col("n_neg") > 0))


def _cumulative_counts_by_band(counts: DataFrame) -> DataFrame:
    return _with_cumulative_counts(
        Ordered.in_blocks(counts, CURVE_KEY, [F.desc("score")], -_score_band())
    )


def _cumulative_counts_by_curve(outputs: DataFrame) -> DataFrame:
    """Compute cumulative counts for bounded-size runs in one shuffle. Sorting by ``run_id`` improves its compression."""
    scores = _explode_class_scores(outputs.sortWithinPartitions("run_id")).select(
        *CURVE_KEY, "label", "score"
    )
    # Use a fixed partition count, since partitions coalesced by compressed size would spill during the sort.
    by_curve = scores.repartition(
        get_shuffle_partitions(outputs.sparkSession), *CURVE_KEY
    )
    return _with_cumulative_counts(
        Ordered.bounded(_count_by_threshold(by_curve), CURVE_KEY, [F.desc("score")])
    )


def _sample_at_fpr_grid(counts: DataFrame, percent_step: int) -> DataFrame:
    """Keep thresholds where the FPR crosses a multiple of ``percent_step``, adding the first and last multiple crossed."""

    def ceil_to_grid(false_positives: Column) -> Column:
        divisor = F.col("n_neg") * percent_step
        return (
            integer_divide(100 * false_positives + divisor - 1, divisor) * percent_step
        ).cast("int")

    fp = F.col("fp")
    grid_range = {
        "first_percent": ceil_to_grid(fp - F.col("neg")),
        "last_percent": F.when(fp == F.col("n_neg"), 100).otherwise(
            ceil_to_grid(fp) - percent_step
        ),
    }
    fpr_increases = counts.filter(F.col("neg") > 0).withColumns(grid_range)
    return fpr_increases.filter(F.col("first_percent") <= F.col("last_percent"))
