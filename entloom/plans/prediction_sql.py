"""DuckDB reference queries for the jobs in :mod:`entloom.plans.prediction`."""

import calendar

from entloom.plans.shared_sql import (
    HIGHEST_ID,
    strip_whitespace,
    term_spans_query,
    to_utc,
)

_REQUESTS_CTE = f"""requests AS (
    SELECT *, {strip_whitespace("text")} AS input_text,
        CASE WHEN text IS NULL OR model IS NULL THEN 'missing_field' WHEN input_text = '' THEN 'empty_text' END
            AS reject_reason
    FROM (SELECT DISTINCT * FROM predict_requests)
)"""

_GATED_CTES = f"""{_REQUESTS_CTE},
seen AS (
    SELECT request_id, r.model, preinstalled, count(*) FILTER (action = 'load') AS loads,
        count(*) FILTER (action = 'delete') AS deletes, arg_max(action, (c.ts, call_id)) AS last_action
    FROM requests r LEFT JOIN ner_models m ON r.model = m.name
    LEFT JOIN (FROM model_calls WHERE action IN ('load', 'delete')) c ON c.model = m.name AND c.ts <= r.ts
    GROUP BY ALL
),
gated AS (
    SELECT *, CASE WHEN preinstalled IS NULL THEN 'unsupported' WHEN NOT preinstalled AND loads = 0 THEN 'not_available'
        WHEN last_action = 'delete' THEN 'deleted' ELSE 'accepted' END AS decision
    FROM seen
)"""

_VERSIONED_CTES = f"""{_GATED_CTES},
versioned AS (
    SELECT *, coalesce(CASE WHEN loads > 0 THEN coalesce(highest, 0) + loads
        WHEN preinstalled AND deletes > 0 THEN highest ELSE coalesce(production, highest) END::VARCHAR, 'unknown')
        AS model_version
    FROM gated LEFT JOIN (
        SELECT name AS model, max(version) AS highest, max(version) FILTER (stage = 'Production') AS production
        FROM model_versions GROUP BY 1
    ) USING (model)
)"""


def _pattern_spans_query(
    table: str, key: str, patterns_by_label: dict[str, str]
) -> str:
    combined_pattern = "|".join(patterns_by_label.values())
    label_cases = " ".join(
        f"WHEN regexp_full_match(text, '{pattern}') THEN '{label}'"
        for label, pattern in patterns_by_label.items()
    )
    return f"""
    WITH found AS (
        SELECT {key}, regexp_extract_all(text, '{combined_pattern}') AS hits, regexp_split_to_array(text, '{combined_pattern}') AS gaps
        FROM (SELECT DISTINCT {key}, {strip_whitespace("text")} AS text FROM {table})
    ),
    placed AS (
        SELECT *, sum(length(gap) + length(text)) OVER (PARTITION BY {key} ORDER BY place)::INT AS end_char
        FROM (SELECT {key}, unnest(hits) AS text, unnest(gaps) AS gap, generate_subscripts(hits, 1) AS place FROM found)
        WHERE text IS NOT NULL
    )
    SELECT {key}, (end_char - length(text))::INT AS start_char, end_char, CASE {label_cases} END AS label, text
    FROM placed"""


VALIDATED_REQUESTS = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, if(reject_reason IS NULL, input_text, NULL) AS clean_text, length(clean_text)::INT AS input_length,
    reject_reason
FROM requests"""

UNSUPPORTED_USAGE = f"""
WITH {_REQUESTS_CTE}
SELECT action, model, count(*) AS rejected, {to_utc("min(ts)")} AS first_ts, {to_utc("max(ts)")} AS last_ts
FROM (SELECT 'predict' AS action, model, ts FROM requests UNION ALL SELECT action, model, ts FROM model_calls)
WHERE model IS NOT NULL AND model NOT IN (SELECT name FROM ner_models) GROUP BY 1, 2"""

GATE_DECISIONS = f"WITH {_GATED_CTES} SELECT request_id, model, decision FROM gated"

REQUEST_VERSIONS = (
    f"WITH {_VERSIONED_CTES} SELECT request_id, model, model_version FROM versioned"
)

PAYMENT_SPANS = _pattern_spans_query(
    "predict_requests",
    "request_id",
    {
        "MONEY": r"[$€][0-9]+(,[0-9]{3})*(\.[0-9]{2})?",
        "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}|("
        + "|".join(calendar.month_name[1:])
        + ") [0-9]{1,2}",
    },
)

CONTACT_SPANS = _pattern_spans_query(
    "documents",
    "doc_id",
    {
        "EMAIL": r"[A-Za-z0-9._]+@[A-Za-z0-9]+(\.[A-Za-z0-9]+)+",
        "IP": r"[0-9]{1,3}(\.[0-9]{1,3}){3}",
        "PHONE": "[0-9]{3}-[0-9]{4}",
    },
)

WORD_LIST_SPANS = f"""
WITH {_REQUESTS_CTE}, found AS ({term_spans_query("requests")})
SELECT request_id, unnest(spans, recursive := true) FROM requests JOIN found USING (model, input_text)"""

REQUEST_OUTCOMES = f"""
WITH {_VERSIONED_CTES},
routed AS (
    SELECT r.*, coalesce(reject_reason, decision) AS outcome, model_version
    FROM requests r JOIN versioned USING (request_id)
),
accepted AS (SELECT * FROM routed WHERE outcome = 'accepted'),
found AS ({term_spans_query("accepted")})
SELECT request_id, outcome, model_version,
    ({HIGHEST_ID} + row_number() OVER (ORDER BY ts, request_id))::VARCHAR AS record_id,
    coalesce(len(spans), 0)::INT AS num_entities,
    if(spans IS NULL, 'none', array_to_string([s.label FOR s IN spans], ',')) AS entity_labels,
    length(input_text)::INT AS input_length
FROM accepted LEFT JOIN found USING (model, input_text)
UNION ALL BY NAME SELECT request_id, outcome FROM routed WHERE outcome <> 'accepted'"""

USAGE_ROLLUP = f"""
WITH {_REQUESTS_CTE}
SELECT CASE grouping(model, day) WHEN 0 THEN 'day' WHEN 1 THEN 'model' ELSE 'all' END AS level, model, day,
    count(*) AS requests, count(reject_reason) AS invalid, coalesce(sum(length(input_text)), 0)::BIGINT AS characters,
    count(DISTINCT nullif(input_text, '')) AS distinct_texts
FROM (SELECT *, {to_utc("ts")}::DATE AS day FROM requests WHERE model IS NOT NULL) GROUP BY ROLLUP (model, day)"""
