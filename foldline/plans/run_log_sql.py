"""DuckDB SQL implementations of the run log queries."""

LAST_METRICS = """
SELECT run_id, metric, step, logged_at, metric_value FROM run_metrics
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1
"""

TAGGED_RUNS = """(
    SELECT *, tags['architecture'] AS architecture, tags['config'] AS config, tags['fold'] AS fold FROM runs
)"""

LAST_VALUES = f"""(
    SELECT run_id, max(metric_value) FILTER (metric = 'train_loss') AS train_loss,
           max(metric_value) FILTER (metric = 'train_acc') AS train_acc,
           max(metric_value) FILTER (metric = 'val_loss') AS val_loss,
           max(metric_value) FILTER (metric = 'val_acc') AS val_acc,
           max(metric_value) FILTER (metric = 'train_time_sec') AS train_time_sec
    FROM ({LAST_METRICS}) GROUP BY run_id
)"""

_STEP_VALUES = """(
    SELECT run_id, metric, step AS epoch, metric_value FROM run_metrics
    WHERE metric IN ('train_loss', 'train_acc', 'val_loss', 'val_acc')
    QUALIFY row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_at DESC, metric_value DESC) = 1
)"""

RUN_TABLE = f"""
SELECT run_id, experiment_name, run_name, architecture, tagged.config, fold, train_loss, train_acc, val_loss, val_acc
FROM {TAGGED_RUNS} tagged LEFT JOIN experiments USING (experiment_id) LEFT JOIN {LAST_VALUES} USING (run_id)
WHERE status = 'FINISHED'
"""

LEARNING_CURVES = f"""
SELECT run_id, epoch, split_part(metric, '_', 1) AS split, split_part(metric, '_', 2) AS measure, metric_value
FROM {_STEP_VALUES}
"""

CURVE_COMPARE = f"""
WITH newest AS (
    SELECT * FROM {TAGGED_RUNS} WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, architecture, config, fold ORDER BY started_at DESC, run_id) = 1
), pairs AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b
    FROM newest a JOIN newest b USING (experiment_id, config, fold) WHERE a.architecture < b.architecture
), logged AS {_STEP_VALUES}
SELECT *
FROM (SELECT run_a, run_b, metric, epoch, metric_value AS value_a FROM pairs JOIN logged ON run_id = run_a)
FULL JOIN (SELECT run_a, run_b, metric, epoch, metric_value AS value_b FROM pairs JOIN logged ON run_id = run_b)
USING (run_a, run_b, metric, epoch)
"""

BEST_EPOCH = f"""
SELECT experiment_id, architecture, config, first(epoch ORDER BY round(loss, 9), epoch) AS best_epoch,
       first(loss ORDER BY round(loss, 9), epoch) AS best_val_loss, first(n ORDER BY round(loss, 9), epoch) AS n_runs,
       max(epoch) AS last_epoch, arg_max(loss, epoch) AS last_val_loss
FROM (
    SELECT experiment_id, architecture, config, epoch, avg(metric_value) AS loss, count(*) AS n
    FROM {TAGGED_RUNS} JOIN {_STEP_VALUES} USING (run_id)
    WHERE status = 'FINISHED' AND architecture IS NOT NULL AND config IS NOT NULL
      AND metric = 'val_loss' AND isfinite(metric_value)
    GROUP BY ALL)
GROUP BY ALL
"""

TRAINING_TIME_REPORT = f"""
SELECT run_id, experiment_id, micros / 1e6 AS wall_sec,
       printf('%d.%02d sec', (micros + 5000) // 1000000, (micros + 5000) // 10000 % 100) AS readable, train_time_sec
FROM (SELECT *, if(ended_at >= started_at, epoch_us(ended_at) - epoch_us(started_at), NULL) AS micros FROM runs)
LEFT JOIN {LAST_VALUES} USING (run_id)
"""

RUN_PROGRESS = """
WITH firsts AS (
    SELECT run_id, step, metric, min(logged_at) AS logged_at, bool_or(NOT isfinite(metric_value)) AS broken
    FROM run_metrics WHERE metric IN ('train_loss', 'train_acc', 'val_loss', 'val_acc') GROUP BY ALL
), steps AS (
    SELECT run_id, step, if(count(*) = 4, max(logged_at), NULL) AS ended_at,
           bool_or(broken AND metric LIKE '%loss') AS diverged
    FROM firsts GROUP BY run_id, step
), totals AS (
    SELECT run_id, count(ended_at) AS done, max(ended_at) AS last_epoch_at, min(step) FILTER (diverged) AS diverged_step
    FROM steps GROUP BY run_id
)
SELECT run_id, experiment_id, status, coalesce(done, 0) AS epochs_done, last_epoch_at,
       if(regexp_full_match(params['epochs'], '[0-9]{1,9}'), try_cast(params['epochs'] AS INT), NULL) AS epochs_planned,
       diverged_step,
       if(status = 'RUNNING' AND done > 0 AND epochs_planned IS NOT NULL,
          greatest(epoch_us(last_epoch_at) - epoch_us(started_at), 0) / 1e6 * greatest(epochs_planned - done, 0) / done,
          NULL) AS remaining_sec
FROM runs LEFT JOIN totals USING (run_id) WHERE tags['architecture'] IS NOT NULL
"""
