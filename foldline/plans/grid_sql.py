"""DuckDB SQL implementations of the grid search queries."""

from foldline.plans.datasets_sql import FOLD_DISCOVERY

CONFIG_VALIDATION = """
SELECT experiment_id, len(bad_settings) = 0 AS is_valid, bad_settings
FROM (
    SELECT experiment_id, list_filter([
        if(len(config.architectures) > 0 AND list_count(config.architectures) = len(config.architectures),
           NULL, 'architectures'),
        if(config.batch_size > 0, NULL, 'batch_size'),
        if(len(list_filter(config.hidden_units, lambda n: n > 0)) = nullif(len(config.hidden_units), 0),
           NULL, 'hidden_units'),
        if(config.image_size > 0, NULL, 'image_size'),
        if(len(list_filter(config.learning_rates, lambda r: isfinite(r) AND r > 0))
               = nullif(len(config.learning_rates), 0),
           NULL, 'learning_rates'),
        if(config.num_epochs > 0, NULL, 'num_epochs'),
        if(config.random_state >= 0, NULL, 'random_state')], lambda name: name IS NOT NULL) AS bad_settings
    FROM experiments)
"""

GRID_EXPAND = f"""
SELECT DISTINCT experiment_id, architecture, hidden_units, rate::VARCHAR AS lr_text, fold,
       architecture || '_hu' || hidden_units || '_lr' || rate AS model_name, model_name || '_' || fold AS run_name,
       'hu=' || hidden_units || ',lr=' || rate AS config
FROM (SELECT *, unnest(config.architectures) AS architecture
      FROM (SELECT *, unnest(config.hidden_units) AS hidden_units
            FROM (SELECT *, unnest(config.learning_rates) AS rate FROM experiments)))
JOIN ({CONFIG_VALIDATION}) USING (experiment_id) JOIN ({FOLD_DISCOVERY}) USING (dataset)
WHERE is_valid
"""

GRID_PENDING_RUNS = f"""
SELECT experiment_id, run_name, count(run_id) AS n_attempts,
       first(run_id ORDER BY started_at DESC, run_id) AS last_run_id,
       first(status ORDER BY started_at DESC, run_id) AS last_status
FROM (SELECT DISTINCT experiment_id, run_name FROM ({GRID_EXPAND})) LEFT JOIN runs USING (experiment_id, run_name)
GROUP BY experiment_id, run_name HAVING count(*) FILTER (status = 'FINISHED') = 0
"""

PATH_LAYOUT = f"""
SELECT DISTINCT experiment_id, model_name, coalesce(place, '') AS fold,
       'Data/' || dataset || '/' || place || '/train' AS train_dir,
       'Data/' || dataset || '/' || place || '/val' AS val_dir,
       'Data/' || dataset || '/test' AS test_dir, 'Data/' || dataset || '/classes.txt' AS classes_file,
       concat_ws('/', 'outputs/checkpoints', place, model_name || '.pt') AS checkpoint_path,
       concat_ws('/', 'outputs/figures', place, model_name || '_loss_plot.png') AS plot_path
FROM (SELECT experiment_id, model_name, unnest([fold, NULL]) AS place FROM ({GRID_EXPAND}))
JOIN experiments USING (experiment_id)
"""
