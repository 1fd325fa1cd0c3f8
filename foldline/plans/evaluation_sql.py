"""DuckDB SQL implementations of the evaluation queries. AUC is computed from rank sums, not by integration."""

from foldline.plans.datasets_sql import CLASS_LIST_READ

_FINITE_OUTPUTS = """(
    SELECT *, list_transform(shifted, lambda x: exp(x) / whole) AS probs
    FROM (
        SELECT *, list_sum(list_transform(shifted, lambda x: exp(x))) AS whole
        FROM (
            SELECT DISTINCT *, list_transform(logits, lambda x: x::DOUBLE - list_max(logits)::DOUBLE) AS shifted
            FROM eval_logits WHERE len(list_filter(logits, lambda x: isfinite(x))) = nullif(len(logits), 0)))
)"""

_VALID_OUTPUTS = f"""(
    SELECT *, (list_position(logits, list_max(logits)) - 1)::INT AS predicted, ln(whole) - shifted[label + 1] AS loss
    FROM {_FINITE_OUTPUTS} WHERE label >= 0 AND label < len(logits)
)"""

_SCORES = f"""(
    SELECT run_id, label, (generate_subscripts(probs, 1) - 1)::INT AS class_id, unnest(probs)::FLOAT AS score
    FROM {_VALID_OUTPUTS} WHERE split = 'test'
)"""

SOFTMAX_CROSS_ENTROPY = (
    f"SELECT run_id, split, file_id, probs, predicted, loss FROM {_VALID_OUTPUTS}"
)

BATCH_MEAN_METRICS = f"""
SELECT run_id, split, sum(n)::BIGINT AS n_rows, count(*) AS n_batches, avg(loss) AS loss_batch_mean,
       avg(acc) AS acc_batch_mean, sum(loss * n) / sum(n) AS loss_mean, sum(acc * n) / sum(n) AS accuracy
FROM (
    SELECT run_id, split, count(*) AS n, avg(loss) AS loss, avg((predicted = label)::INT) AS acc
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, split ORDER BY label, file_id) - 1 AS i FROM {_VALID_OUTPUTS})
    GROUP BY run_id, split, i // 32)
GROUP BY ALL
"""

TOPK_LABELS = f"""
SELECT run_id, file_id, position, class_id, coalesce(class_name, class_id::VARCHAR) AS class_name, prob
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, file_id ORDER BY logit DESC, class_id)::INT AS position
    FROM (
        SELECT run_id, file_id, (generate_subscripts(probs, 1) - 1)::INT AS class_id, unnest(logits) AS logit,
               unnest(probs) AS prob
        FROM {_FINITE_OUTPUTS} WHERE split = 'test'))
LEFT JOIN runs USING (run_id) LEFT JOIN experiments USING (experiment_id)
LEFT JOIN ({CLASS_LIST_READ}) USING (dataset, class_id)
WHERE position <= 5
"""

CONFUSION_MATRIX = f"""
SELECT run_id, label, predicted, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS label_share
FROM {_VALID_OUTPUTS} WHERE split = 'test' GROUP BY run_id, label, predicted
"""

CLASS_REPORT = f"""
SELECT run_id, split, class_id, count(*) FILTER (label = class_id) AS n_true,
       count(*) FILTER (predicted = class_id) AS n_predicted,
       count(*) FILTER (label = class_id AND predicted = class_id) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS precision, n_correct / nullif(n_true, 0) AS recall,
       2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
FROM (SELECT run_id, split, label, predicted, unnest(range(len(logits)))::INT AS class_id FROM {_VALID_OUTPUTS})
GROUP BY run_id, split, class_id
"""

ROC_POINTS = f"""
WITH points AS (
    SELECT DISTINCT run_id, class_id, dense_rank() OVER down AS point_no, score::DOUBLE AS threshold,
           sum((label <> class_id)::INT) OVER down / nullif(sum((label <> class_id)::INT) OVER curve, 0) AS fpr,
           sum((label = class_id)::INT) OVER down / nullif(sum((label = class_id)::INT) OVER curve, 0) AS tpr
    FROM {_SCORES}
    WINDOW curve AS (PARTITION BY run_id, class_id), down AS (PARTITION BY run_id, class_id ORDER BY score DESC)
    QUALIFY fpr + tpr IS NOT NULL
)
SELECT * FROM points UNION ALL SELECT run_id, class_id, 0, NULL, 0, 0 FROM points WHERE point_no = 1
"""

AUC_OVR = f"""
SELECT run_id, class_id, count(*) FILTER (label = class_id) AS n_pos, count(*) FILTER (label <> class_id) AS n_neg,
       (sum(mid_rank) FILTER (label = class_id) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY run_id, class_id ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, class_id, score) - 1) / 2 AS mid_rank
    FROM {_SCORES})
GROUP BY run_id, class_id
"""

AUC_OVO = f"""
WITH tested AS (SELECT run_id, label, probs FROM {_VALID_OUTPUTS} WHERE split = 'test'),
labels AS (SELECT DISTINCT run_id, label AS other FROM tested),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, own, rival ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, own, rival, score) - 1) / 2 AS mid_rank
    FROM (
        SELECT run_id, label, unnest([label, other]) AS own, unnest([other, label]) AS rival,
               unnest([probs[label + 1], coalesce(probs[other + 1], 0)])::FLOAT AS score
        FROM tested JOIN labels USING (run_id) WHERE other <> label)
), sides AS (
    SELECT run_id, own, rival, count(*) FILTER (label = own) AS n,
           (sum(mid_rank) FILTER (label = own) - n * (n + 1) / 2) / (n * (count(*) - n)) AS auc
    FROM ranked GROUP BY run_id, own, rival
)
SELECT a.run_id, a.own AS class_a, b.own AS class_b, a.n AS n_a, b.n AS n_b, a.auc AS auc_a, b.auc AS auc_b,
       (a.auc + b.auc) / 2 AS auc
FROM sides a JOIN sides b ON a.run_id = b.run_id AND a.own = b.rival AND a.rival = b.own WHERE a.own < b.own
"""

MACRO_AUC = f"""
SELECT run_id, experiment_id, classes_scored, macro_auc,
       macro_auc IS NOT NULL AND experiment_id IS NOT NULL AND row_number() OVER (
           PARTITION BY experiment_id ORDER BY round(macro_auc, 9) DESC NULLS LAST, run_id) = 1 AS is_best
FROM (SELECT run_id, count(auc)::INT AS classes_scored, avg(auc) AS macro_auc FROM ({AUC_OVR}) GROUP BY ALL)
LEFT JOIN runs USING (run_id)
"""
