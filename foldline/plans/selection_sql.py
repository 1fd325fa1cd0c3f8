"""Model selection queries in DuckDB SQL."""

from foldline.plans.datasets_sql import CLASS_LIST_READ
from foldline.plans.evaluation_sql import AUC_OVR, MACRO_AUC
from foldline.plans.registry_sql import MODEL_SOURCE, REGISTRY_STATE
from foldline.plans.run_log_sql import LAST_VALUES, TAGGED_RUNS

_RESULTS = f"""(
    SELECT run_id, experiment_id, dataset, status, architecture, tagged.config, train_loss, val_loss,
           if(isfinite(val_acc), val_acc, NULL) AS val_acc, abs(train_loss - val_loss) AS loss_diff
    FROM {TAGGED_RUNS} tagged LEFT JOIN {LAST_VALUES} USING (run_id) LEFT JOIN experiments USING (experiment_id)
)"""

_ELIGIBLE_RUNS = (
    f"(SELECT * FROM {_RESULTS} WHERE status = 'FINISHED' AND loss_diff <= 0.25)"
)

# Configuration scores, min-max normalized within each partition of the {scope} column.
_SCORES = f"""(
    SELECT *, 0.7 * metric_score + 0.3 * loss_score AS score
    FROM (
        SELECT {{scope}}, architecture, config, count(*) AS folds, count(DISTINCT experiment_id) AS n_experiments,
               avg(val_loss) AS avg_val_loss, avg(val_acc) AS avg_val_acc,
               1 - (avg_val_loss - min(avg_val_loss) OVER rivals)
                   / nullif(max(avg_val_loss) OVER rivals - min(avg_val_loss) OVER rivals, 0) AS loss_score,
               (avg_val_acc - min(avg_val_acc) OVER rivals)
                   / nullif(max(avg_val_acc) OVER rivals - min(avg_val_acc) OVER rivals, 0) AS metric_score
        FROM {_ELIGIBLE_RUNS} WHERE {{scope}} IS NOT NULL AND architecture IS NOT NULL AND config IS NOT NULL
        GROUP BY {{scope}}, architecture, config WINDOW rivals AS (PARTITION BY {{scope}}))
)"""
_EXPERIMENT_SCORES = _SCORES.format(scope="experiment_id")

OVERFIT_FILTER = f"SELECT run_id, experiment_id, train_loss, val_loss, loss_diff FROM {_ELIGIBLE_RUNS}"

CONFIG_MEANS = f"SELECT experiment_id, architecture, config, folds, avg_val_loss, avg_val_acc FROM {_EXPERIMENT_SCORES}"

CONFIG_SCORES = f"""
SELECT experiment_id, architecture, config, loss_score, metric_score, score, row_number() OVER (
    PARTITION BY experiment_id ORDER BY round(score, 9) DESC NULLS LAST, architecture, config)::INT AS position
FROM {_EXPERIMENT_SCORES}
"""

BEST_CONFIG = f"""
SELECT experiment_id, architecture, config, folds, score FROM {_EXPERIMENT_SCORES} WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id, architecture ORDER BY round(score, 9) DESC, config) = 1
"""

BEST_CONFIG_PER_DATASET = f"""
SELECT dataset, architecture, config, folds AS n_runs, n_experiments, score
FROM {_SCORES.format(scope="dataset")} WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, architecture ORDER BY round(score, 9) DESC, config) = 1
"""

SELECTION_WEIGHT_SWEEP = f"""
SELECT experiment_id, architecture, acc_percent, config,
       acc_percent / 100 * metric_score + (1 - acc_percent / 100) * loss_score AS score
FROM (
    SELECT * EXCLUDE (score), unnest(range(0, 101, 10))::INT AS acc_percent
    FROM {_EXPERIMENT_SCORES} WHERE score IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, architecture, acc_percent ORDER BY round(score, 9) DESC, config) = 1
"""

FINALIST_RUNS = f"""
SELECT experiment_id, architecture, config, run_id, val_acc,
       try_cast(trim(regexp_extract(config, 'hu=([^,]*)', 1)) AS INT) AS hidden_units,
       try_cast(trim(regexp_extract(config, 'lr=([^,]*)', 1)) AS DOUBLE) AS learning_rate
FROM ({BEST_CONFIG}) JOIN {_RESULTS} USING (experiment_id, architecture, config)
QUALIFY row_number() OVER (PARTITION BY experiment_id, architecture ORDER BY val_acc DESC NULLS LAST, run_id) = 1
"""

_CANDIDATES = f"""(
    SELECT *, if(wins, sum(wins::INT) OVER (ORDER BY created_at, experiment_id), NULL)::BIGINT AS turn
    FROM (
        SELECT finalists.*, created_at, macro_auc, macro_auc IS NOT NULL AND row_number() OVER (
            PARTITION BY experiment_id ORDER BY round(macro_auc, 9) DESC NULLS LAST, architecture) = 1 AS wins
        FROM ({FINALIST_RUNS}) finalists JOIN experiments USING (experiment_id)
        LEFT JOIN ({MACRO_AUC}) USING (run_id, experiment_id))
)"""

ROC_ANALYSIS_LOG = f"""
SELECT experiment_id, run_id, class_id,
       'AUC_' || coalesce(class_name, class_id::VARCHAR) || '_' || coalesce(params['model'], run_id) AS metric,
       auc AS metric_value, count(DISTINCT class_id) OVER (PARTITION BY experiment_id)::INT AS total_classes,
       count(DISTINCT run_id) OVER (PARTITION BY experiment_id)::INT AS total_models
FROM ({FINALIST_RUNS}) JOIN runs USING (run_id, experiment_id) JOIN experiments USING (experiment_id)
JOIN ({AUC_OVR}) USING (run_id) LEFT JOIN ({CLASS_LIST_READ}) USING (dataset, class_id)
QUALIFY auc IS NOT NULL
"""

SELECT_AND_REGISTER = f"""
SELECT experiment_id, architecture, run_id, macro_auc, coalesce(n_versions, 0) + turn AS version,
       if(champion IS NULL AND turn = 1, 'champion', 'challenger') AS alias, decision
FROM {_CANDIDATES} JOIN ({MODEL_SOURCE}) USING (run_id) LEFT JOIN ({REGISTRY_STATE}) ON model_name = 'best_model'
WHERE wins
"""

MANUAL_PICK_REGISTER = f"""
SELECT experiment_id, architecture, config, run_id, score, macro_auc, coalesce(n_versions, 0) + turn AS version,
       coalesce(turn = max(turn) OVER (), false) AS is_challenger
FROM {_CANDIDATES} JOIN ({BEST_CONFIG}) USING (experiment_id, architecture, config)
LEFT JOIN ({REGISTRY_STATE}) ON model_name = 'manual_best_model'
"""
