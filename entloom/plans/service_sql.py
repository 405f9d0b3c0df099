"""DuckDB reference query for the job in :mod:`entloom.plans.service`."""

from entloom.plans.models_sql import FINAL_VERSIONS
from entloom.plans.prediction_sql import REQUEST_OUTCOMES
from entloom.plans.shared_sql import LISTABLE_CTE, strip_whitespace, to_utc

FINAL_LISTING = f"""
WITH {LISTABLE_CTE},
scored AS (
    SELECT record_id AS prediction_id, {strip_whitespace("text")} AS input_text, model, ts, num_entities, request_id,
        model_version, stage AS final_stage
    FROM ({REQUEST_OUTCOMES}) JOIN (SELECT DISTINCT * FROM predict_requests) USING (request_id)
    LEFT JOIN ({FINAL_VERSIONS}) ON name = model AND version::VARCHAR = model_version
    WHERE outcome = 'accepted'
)
SELECT row_number() OVER (ORDER BY ts DESC, length(prediction_id) DESC, prediction_id DESC) AS position,
    prediction_id, input_text, model, {to_utc("ts")} AS ts, num_entities, request_id, model_version, final_stage,
    count(*) OVER () AS total,
    (SELECT count(*) FROM prediction_history) + (SELECT count(*) FROM scored) AS total_predictions
FROM (
    FROM scored
    UNION ALL BY NAME SELECT prediction_id, input_text, model, ts, len(output)::INT AS num_entities FROM listable
)"""
