"""DuckDB reference queries for the jobs in :mod:`entloom.plans.history`."""

from entloom.plans.shared_sql import (
    HIGHEST_ID,
    LISTABLE_CTE,
    RUN_JOIN_CONDITION,
    SPAN_IS_INVALID,
    format_iso8601,
    to_utc,
)

_RUN_FIELDS = """'predict-' || model AS run_name, model AS model_name,
    if(len(output) = 0, 'none', array_to_string([s.label FOR s IN output], ',')) AS entity_labels,
    len(output)::INT AS num_entities, length(input_text)::INT AS input_length"""

RECORD_COUNTS = f"""
WITH {LISTABLE_CTE}
SELECT {HIGHEST_ID} AS ever_written, count(*) AS stored, (SELECT count(*) FROM listable) AS listable
FROM prediction_history"""

NEWEST_FIRST = f"""
WITH {LISTABLE_CTE}
SELECT row_number() OVER (ORDER BY ts DESC, length(prediction_id) DESC, prediction_id DESC) AS position,
    prediction_id, input_text, model, {to_utc("ts")} AS ts, len(output)::INT AS num_entities, count(*) OVER () AS total
FROM listable"""

APPENDED_RECORDS = f"""
WITH {LISTABLE_CTE}
SELECT row_number() OVER (ORDER BY ts, length(prediction_id), prediction_id)::VARCHAR AS record_id, prediction_id,
    {to_utc("ts")}::DATE AS day, len(output)::INT AS num_entities
FROM listable"""

NEW_IDS = f"SELECT record_id, prediction_id FROM ({APPENDED_RECORDS})"

DECODED_RECORDS = f"""
WITH {LISTABLE_CTE}
SELECT prediction_id,
    CASE WHEN h.input_text IS NULL OR h.output IS NULL OR h.model IS NULL OR h.ts IS NULL THEN 'missing_field'
        WHEN l.ts IS NULL THEN 'bad_span' END AS problem,
    l.input_text, l.model, {to_utc("l.ts")} AS ts, len(l.output)::INT AS num_entities
FROM prediction_history h LEFT JOIN listable l USING (prediction_id)"""

EXPORTED_RECORDS = f"""
WITH {LISTABLE_CTE}
SELECT prediction_id, input_text, model,
    to_json([{{label: s.label, text: s.text, start: s.start_char, "end": s.end_char}} FOR s IN output])::VARCHAR
        AS output_json,
    {format_iso8601(to_utc("ts"))} AS ts_text, {to_utc("ts")} AS restored_ts, len(output)::INT AS restored_entities
FROM listable"""

EXPIRY_BY_DAY = f"""
SELECT {to_utc("ts")}::DATE AS day, count(*) FILTER (is_old IS NOT TRUE) AS kept, count(*) FILTER (is_old) AS expired
FROM (SELECT ts, epoch_us(max(ts) OVER ()) - epoch_us(ts) >= 604800000000 AS is_old FROM prediction_history)
GROUP BY 1"""

SPAN_PROBLEMS = f"""
SELECT prediction_id, (place - 1)::INT AS span_index,
    CASE WHEN {SPAN_IS_INVALID} THEN 'null_field'
        WHEN NOT (0 <= s.start_char AND s.start_char < s.end_char AND s.end_char <= length(input_text))
            THEN 'out_of_range'
        WHEN input_text[s.start_char + 1 : s.end_char] <> s.text THEN 'text_mismatch'
        WHEN s.start_char < lag(s.end_char) OVER (PARTITION BY prediction_id ORDER BY place) THEN 'out_of_order'
    END AS problem
FROM (SELECT prediction_id, input_text, unnest(output) AS s, generate_subscripts(output, 1) AS place
      FROM prediction_history WHERE input_text IS NOT NULL)
QUALIFY problem IS NOT NULL"""

DERIVED_RUNS = f"""
WITH {LISTABLE_CTE}
SELECT md5('predict' || chr(31) || prediction_id) AS run_id, prediction_id, {to_utc("ts")} AS ts, {_RUN_FIELDS},
    'prediction' AS event, 'entloom' AS service
FROM listable"""

MISSING_RUNS = f"""
WITH {LISTABLE_CTE}
SELECT prediction_id, {_RUN_FIELDS} FROM listable h ANTI JOIN prediction_runs r ON {RUN_JOIN_CONDITION}"""

HOURLY_LOSS = f"""
WITH {LISTABLE_CTE}
SELECT date_trunc('hour', {to_utc("ts")}) AS hour_start, count(*) AS predictions, count(run_name) AS lost,
    lost / predictions AS lost_share
FROM listable LEFT JOIN ({MISSING_RUNS}) USING (prediction_id) GROUP BY 1"""
