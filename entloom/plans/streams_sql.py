"""DuckDB reference queries for the final output of the jobs in :mod:`entloom.plans.streams`."""

from entloom.plans.shared_sql import (
    MENTIONS_CTE,
    LATEST_DOCUMENTS_CTE,
    RUN_JOIN_CONDITION,
    strip_whitespace,
    to_utc,
)

CURRENT_CREATURES = f"""
WITH {LATEST_DOCUMENTS_CTE}
SELECT creature_id, {to_utc("fetched_at")} AS fetched_at, name, height, weight, base_experience,
    coalesce(list_count([e.type_name FOR e IN types]), 0) AS num_types,
    coalesce(list_count([e.ability_name FOR e IN abilities]), 0) AS num_abilities,
    coalesce(list_sum([e.base_stat FOR e IN stats]), 0)::BIGINT AS total_strength
FROM newest"""

MODEL_STATES = f"""
SELECT model,
    CASE WHEN NOT preinstalled AND loads = 0 THEN 'not_installed' WHEN last_action = 'delete' THEN 'deleted'
        ELSE 'loaded' END AS state,
    if(highest IS NULL AND loads = 0, NULL, coalesce(highest, 0) + loads) AS newest_version,
    loads, deletes, last_call_ts
FROM (
    SELECT model, preinstalled,
        count(*) FILTER (action = 'load') AS loads, count(*) FILTER (action = 'delete') AS deletes,
        arg_max(action, (ts, call_id)) AS last_action, {to_utc("max(ts)")} AS last_call_ts
    FROM model_calls JOIN ner_models ON model = name WHERE action IN ('load', 'delete') GROUP BY 1, 2
) LEFT JOIN (SELECT name AS model, max(version) AS highest FROM model_versions GROUP BY 1) USING (model)"""

HOURLY_REQUESTS = f"""
SELECT date_trunc('hour', {to_utc("ts")}) AS window_start, model, count(*) AS requests,
    count(*) FILTER (text IS NULL OR {strip_whitespace("text")} = '') AS blank
FROM (SELECT DISTINCT * FROM predict_requests) WHERE model IS NOT NULL GROUP BY 1, 2"""

LATENCY_WINDOWS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, {to_utc("ts")}) - to_minutes(earlier) AS window_start, model_name, count(*) AS runs,
    count(*) FILTER (latency_ms > 100) AS slow_runs, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM prediction_runs)
WHERE model_name IS NOT NULL AND isfinite(latency_ms) GROUP BY 1, 2"""

TRACES = f"""
SELECT prediction_id, run_id, model_version, latency_ms
FROM prediction_history h JOIN prediction_runs r ON {RUN_JOIN_CONDITION}"""

ENTITY_INDEX = f"""
WITH {MENTIONS_CTE}
SELECT label, text, count(*) AS mentions, count(DISTINCT prediction_id) AS records,
    {to_utc("min(ts)")} AS first_seen, {to_utc("max(ts)")} AS last_seen
FROM mentions WHERE label IS NOT NULL AND text IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""
