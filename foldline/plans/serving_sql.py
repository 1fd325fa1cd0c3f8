"""Serving report queries in DuckDB SQL."""

from foldline.plans.registry_sql import REPLAY

_RESPONSES = """(
    SELECT DISTINCT * REPLACE (if(isfinite(latency_ms) AND latency_ms >= 0, latency_ms, NULL) AS latency_ms)
    FROM prediction_log
)"""

UPLOAD_TYPE_AUDIT = """
SELECT coalesce(content_type, '(none)') AS declared_type,
       CASE WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'image/png'
            WHEN hex(content) LIKE 'FFD8FF%' THEN 'image/jpeg'
            WHEN octet_length(content) = 0 THEN 'empty' ELSE 'other' END AS found_type,
       declared_type IN ('image/jpeg', 'image/png') AS accepted, count(*) AS n_uploads,
       sum(octet_length(content))::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM uploads) GROUP BY ALL
"""

AB_REPORT = f"""
SELECT model_name, served_alias, model_version, count(*) AS n_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS traffic_share,
       avg(predictions[1].prob) FILTER (isfinite(predictions[1].prob)) AS mean_top_prob,
       avg(latency_ms) AS mean_latency_ms, min(served_at) AS first_served, max(served_at) AS last_served
FROM {_RESPONSES} GROUP BY model_name, served_alias, model_version
"""

STALE_SERVING_AUDIT = f"""
WITH instants AS (SELECT * FROM {REPLAY} QUALIFY turn = max(turn) OVER (PARTITION BY model_name, occurred_at)),
judged AS (
    SELECT responses.*, model_version IS DISTINCT FROM (
        CASE served_alias WHEN 'champion' THEN champion WHEN 'challenger' THEN challenger
             WHEN 'prev_champion' THEN prev_champion WHEN 'latest' THEN nullif(n_versions, 0) END)::VARCHAR AS stale
    FROM {_RESPONSES} responses
    ASOF LEFT JOIN instants ON responses.model_name = instants.model_name AND served_at >= occurred_at
)
SELECT model_name, served_alias, count(*) AS n_requests, count(*) FILTER (stale) AS n_stale,
       min(served_at) FILTER (stale) AS first_stale, max(served_at) FILTER (stale) AS last_stale
FROM judged GROUP BY ALL
"""

DAILY_LATENCY = f"""
SELECT served_at::DATE::TIMESTAMP AS window_start, model_name, served_alias, count(*) AS n_requests,
       count(latency_ms) AS n_timed, avg(latency_ms) AS avg_ms, max(latency_ms) AS max_ms
FROM {_RESPONSES} GROUP BY ALL
"""
