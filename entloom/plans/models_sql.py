"""DuckDB reference queries for the jobs in :mod:`entloom.plans.models`."""

from entloom.plans.shared_sql import format_iso8601, to_utc

# The ``fates`` CTE finds the call that archives each version, if any: the next delete call or, for a
# version in Production, the next load or delete call.
_WITH_REGISTRY = f"""WITH calls AS (
    SELECT c.*, preinstalled, row_number() OVER w AS step, count(*) FILTER (action = 'load') OVER w AS loads
    FROM model_calls c JOIN ner_models ON model = name WHERE action IN ('load', 'delete')
    WINDOW w AS (PARTITION BY model ORDER BY ts, call_id)
),
effective AS (SELECT * FROM calls WHERE preinstalled OR loads > 0),
made AS (
    SELECT *, loads + (SELECT coalesce(max(version), 0) FROM model_versions v WHERE v.name = e.model) AS version
    FROM effective e WHERE action = 'load'
),
registered AS (SELECT *, md5(concat_ws(chr(31), 'register', model, version)) AS run_id FROM made),
versions AS (
    SELECT name, version, stage, run_id, description, make_timestamp(creation_ms * 1000) AS created_at,
        NULL::VARCHAR AS library_version, 0 AS step
    FROM model_versions WHERE version IS NOT NULL
    UNION ALL
    SELECT model, version::INT, 'Production', run_id, concat_ws(' built with ', model, library_version), {to_utc("ts")},
        library_version, step
    FROM registered
),
fates AS (
    SELECT *, (SELECT arg_min(call_id, e.step) FROM effective e
               WHERE e.model = v.name AND e.step > v.step AND v.stage IS DISTINCT FROM 'Archived'
                 AND (action = 'delete' OR v.stage = 'Production')) AS archived_by
    FROM versions v
),
final AS (SELECT * REPLACE (if(archived_by IS NULL, stage, 'Archived') AS stage) FROM fates),
loaded AS (
    SELECT name FROM ner_models m
    WHERE coalesce((SELECT arg_max(action, step) = 'load' FROM effective WHERE model = m.name), preinstalled)
)"""

_ACTIVE_VERSION_WINDOW = "PARTITION BY name ORDER BY stage IS NOT DISTINCT FROM 'Production' DESC, v.version DESC"

LOAD_RESULTS = f"""{_WITH_REGISTRY}
SELECT c.call_id, c.model,
    CASE WHEN c.model IS NULL THEN 'missing_field' WHEN r.model IS NULL THEN 'unsupported'
        WHEN loads = 1 AND NOT preinstalled THEN 'downloaded' ELSE 'already_available' END AS status,
    version::VARCHAR AS version, if(r.model IS NULL, NULL, 'Production') AS stage, 'register-' || r.model AS run_name,
    run_id
FROM model_calls c LEFT JOIN registered r USING (call_id) WHERE c.action = 'load'"""

DELETE_RESULTS = f"""{_WITH_REGISTRY}
SELECT call_id, model,
    CASE WHEN call_id IN (SELECT call_id FROM effective) THEN 'archived'
        WHEN call_id IN (SELECT call_id FROM calls) THEN 'not_found' ELSE 'unsupported' END AS status,
    (SELECT count(*) FROM fates WHERE archived_by = c.call_id) AS versions_archived
FROM model_calls c WHERE action = 'delete'"""

FINAL_VERSIONS = f"{_WITH_REGISTRY} SELECT name, version, stage, created_at, library_version FROM final"
VERSIONS_IN_PRODUCTION = f"{_WITH_REGISTRY} SELECT name, version, created_at FROM final WHERE stage = 'Production'"
NEWLY_ARCHIVED_VERSIONS = f"{_WITH_REGISTRY} SELECT name, version, created_at FROM final WHERE archived_by IS NOT NULL"

REGISTRATION_RUNS = f"""{_WITH_REGISTRY}
SELECT call_id, 'register-' || model AS run_name, run_id, model AS model_name, version, library_version,
    {to_utc("ts")} AS registered_at, 'model_registration' AS event, 'entloom' AS service
FROM registered"""

FORMATTED_VERSIONS = f"""{_WITH_REGISTRY}
SELECT name, version::VARCHAR AS version, stage, run_id, description, {format_iso8601("created_at")} AS created_at
FROM final"""

ACTIVE_VERSIONS = f"""
SELECT name, version::VARCHAR AS version, stage, run_id, description,
    {format_iso8601("make_timestamp(creation_ms * 1000)")} AS created_at
FROM model_versions v WHERE version IS NOT NULL QUALIFY row_number() OVER ({_ACTIVE_VERSION_WINDOW}) = 1"""

MODEL_LISTING = f"""{_WITH_REGISTRY},
active AS (SELECT * FROM final v QUALIFY row_number() OVER ({_ACTIVE_VERSION_WINDOW}) = 1)
SELECT name, coalesce(version::VARCHAR, '—') AS version, if(version IS NULL, '—', stage) AS stage,
    name IN (FROM loaded) AS loaded, run_id
FROM (SELECT name FROM model_versions UNION SELECT name FROM final) LEFT JOIN active USING (name)"""

AVAILABILITY_PERIODS = f"""{_WITH_REGISTRY},
states AS (
    SELECT name, 0 AS step, if(preinstalled, 'loaded', 'not_installed') AS state, NULL::TIMESTAMP AS ts FROM ner_models
    UNION ALL SELECT model, step, if(action = 'load', 'loaded', 'deleted'), {to_utc("ts")} FROM effective
),
turns AS (SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY name ORDER BY step))
SELECT name, row_number() OVER later AS period_number, state, ts AS valid_from, lead(ts) OVER later AS valid_to
FROM turns WINDOW later AS (PARTITION BY name ORDER BY step)"""

SERVICE_STATUS = f"""{_WITH_REGISTRY}
SELECT coalesce(string_agg(name, ',' ORDER BY name), '') AS loaded_models, count(*) AS loaded_count,
    (SELECT count(*) FROM prediction_history) AS total_predictions
FROM loaded"""
