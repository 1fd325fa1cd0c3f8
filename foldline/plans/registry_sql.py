"""DuckDB SQL implementations of the registry queries. Events are replayed sequentially."""

from foldline.plans.evaluation_sql import MACRO_AUC
from foldline.plans.run_log_sql import LAST_VALUES, TAGGED_RUNS

REPLAY = """(
    WITH RECURSIVE calls AS (
        SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY occurred_at, event_id) AS turn
        FROM (SELECT DISTINCT * FROM registry_events)
    ), states(model_name, turn, n_versions, champion, challenger, prev_champion) AS (
        SELECT DISTINCT model_name, 0::BIGINT, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM calls
        UNION ALL
        SELECT calls.model_name, calls.turn,
               n_versions + (op IN ('register', 'register_manual', 'register_bare'))::INT,
               CASE op WHEN 'register' THEN coalesce(champion, n_versions + 1)
                       WHEN 'promote' THEN coalesce(challenger, champion) ELSE champion END,
               CASE WHEN op = 'register_manual' OR op = 'register' AND champion IS NOT NULL THEN n_versions + 1
                    WHEN op = 'promote' AND clear_challenger IS NOT false THEN NULL ELSE challenger END,
               if(op = 'promote' AND keep_prev IS NOT false AND champion <> challenger, champion, prev_champion)
        FROM states JOIN calls ON calls.model_name = states.model_name AND calls.turn = states.turn + 1
    )
    SELECT calls.*, later.* EXCLUDE (model_name, turn), earlier.champion AS champion_before,
           earlier.challenger AS challenger_before, later.n_versions > earlier.n_versions AS adds_version
    FROM calls JOIN states later USING (model_name, turn)
    JOIN states earlier ON earlier.model_name = calls.model_name AND earlier.turn = calls.turn - 1
)"""

REGISTRY_VERSIONS = f"""
SELECT model_name, n_versions AS version, event_id, run_id, occurred_at AS registered_at,
       CASE n_versions WHEN champion THEN 'champion' WHEN challenger THEN 'challenger' END AS alias_given
FROM {REPLAY} WHERE adds_version
"""

REGISTRY_STATE = f"""
SELECT model_name, n_versions, champion, challenger, prev_champion FROM {REPLAY}
QUALIFY turn = max(turn) OVER (PARTITION BY model_name)
"""

PROMOTION_HISTORY = f"""
SELECT event_id, model_name, challenger_before IS NOT NULL AS promoted,
       if(promoted, champion_before, NULL) AS old_champion, challenger_before AS new_champion
FROM {REPLAY} WHERE op = 'promote'
"""

ALIAS_HISTORY = f"""
SELECT model_name, alias, event_id, version, occurred_at AS valid_from,
       lead(occurred_at) OVER (PARTITION BY model_name, alias ORDER BY turn) AS valid_to
FROM (
    SELECT * FROM (
        SELECT *, unnest(['champion', 'challenger', 'prev_champion']) AS alias,
               unnest([champion, challenger, prev_champion]) AS version
        FROM {REPLAY})
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY model_name, alias ORDER BY turn))
QUALIFY version IS NOT NULL
"""

RESOLVE_ALIAS = f"""
SELECT model_name, preferred,
       CASE WHEN first_choice IS NOT NULL THEN preferred WHEN second_choice IS NOT NULL THEN fallback
            WHEN n_versions > 0 THEN 'latest' END AS served_alias,
       coalesce(first_choice, second_choice, nullif(n_versions, 0)) AS version
FROM (
    SELECT *, unnest(['champion', 'challenger', 'prev_champion']) AS preferred,
           unnest(['challenger', 'champion', 'champion']) AS fallback,
           unnest([champion, challenger, prev_champion]) AS first_choice,
           unnest([challenger, champion, champion]) AS second_choice
    FROM ({REGISTRY_STATE}))
"""

PROMOTE_CHALLENGERS = f"""
SELECT model_name, was.challenger IS NOT NULL AS promoted, coalesce(was.challenger, was.champion) AS champion,
       if(was.champion <> was.challenger, was.champion, was.prev_champion) AS prev_champion,
       NULL::BIGINT AS challenger
FROM ({REGISTRY_STATE}) was
"""

PROMOTION_GATE = f"""
WITH scored AS MATERIALIZED (
    SELECT model_name, version, macro_auc FROM ({REGISTRY_VERSIONS}) JOIN ({MACRO_AUC}) USING (run_id)
)
SELECT was.model_name, champion, challenger, holder.macro_auc AS champion_auc, rival.macro_auc AS challenger_auc,
       CASE WHEN challenger_auc IS NULL OR champion IS NOT NULL AND champion_auc IS NULL THEN 'unscored'
            WHEN champion IS NULL OR round(challenger_auc, 9) > round(champion_auc, 9) THEN 'promoted'
            ELSE 'kept' END AS decision,
       if(decision = 'promoted', challenger, champion) AS new_champion,
       if(decision = 'promoted', NULL, challenger) AS new_challenger,
       if(decision = 'promoted' AND champion IS NOT NULL, champion, prev_champion) AS new_prev_champion
FROM ({REGISTRY_STATE}) was
LEFT JOIN scored holder ON holder.model_name = was.model_name AND holder.version = champion
LEFT JOIN scored rival ON rival.model_name = was.model_name AND rival.version = challenger
WHERE challenger IS NOT NULL
"""

MODEL_LINEAGE = f"""
SELECT model_name, version, run_id, architecture, tagged.config, experiment_name, dataset,
       if(isfinite(val_acc), val_acc, NULL) AS val_acc,
       dataset <> lag(dataset) OVER (PARTITION BY model_name ORDER BY version) AS dataset_changed
FROM ({REGISTRY_VERSIONS}) LEFT JOIN {TAGGED_RUNS} tagged USING (run_id)
LEFT JOIN experiments USING (experiment_id) LEFT JOIN {LAST_VALUES} USING (run_id)
"""

MODEL_SOURCE = """
SELECT run_id, count(rel_path) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       CASE WHEN bool_or(rel_path = 'onnx_model/MLmodel') THEN 'reuse'
            WHEN bool_or(rel_path LIKE '%.onnx') THEN 'relog' ELSE 'export' END AS decision,
       if(decision = 'reuse', 'onnx_model', min(rel_path) FILTER (rel_path LIKE '%.onnx')) AS source_path
FROM runs LEFT JOIN run_artifacts USING (run_id) GROUP BY run_id
"""
