"""SQL fragments shared by the jobs' DuckDB reference queries."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SPAN_IS_INVALID = "s IS NULL OR s.label IS NULL OR s.text IS NULL OR s.start_char IS NULL OR s.end_char IS NULL"

LISTABLE_CTE = f"""listable AS (
    SELECT * FROM prediction_history
    WHERE input_text IS NOT NULL AND model IS NOT NULL AND ts IS NOT NULL
      AND len([1 FOR s IN output IF {SPAN_IS_INVALID}]) = 0
)"""

HIGHEST_ID = """(
    SELECT coalesce(max(TRY_CAST(prediction_id AS BIGINT)), 0) FROM prediction_history
    WHERE regexp_full_match(prediction_id, '[0-9]{1,18}')
)"""

MENTIONS_CTE = """mentions AS (
    SELECT prediction_id, model, ts, place, s.label, s.text, s.start_char, s.end_char
    FROM (SELECT prediction_id, model, ts, unnest(output) AS s, generate_subscripts(output, 1) AS place
          FROM prediction_history)
)"""

RUN_JOIN_CONDITION = """r.model_name = h.model AND r.input_length = length(h.input_text)
    AND epoch_us(h.ts) - epoch_us(r.ts) BETWEEN 0 AND 1000000"""


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def to_utc(expr: str) -> str:
    """Return SQL that converts ``expr`` to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({expr}))"


def format_iso8601(expr: str) -> str:
    """Return SQL that formats a naive UTC timestamp as ISO-8601, omitting fractional seconds when they are zero."""
    return (
        f"replace(strftime({expr}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00'"
    )


def _json_integer(json_expr: str, path: str, sql_type: str) -> str:
    cast_expr = f"TRY_CAST(json_extract_string({json_expr}, '{path}') AS {sql_type})"
    return f"CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT') THEN {cast_expr} END"


def _json_array_elements(field: str) -> str:
    return f"(CASE WHEN json_type(doc, '$.{field}') = 'ARRAY' THEN json_extract(doc, '$.{field}[*]') END)"


def parse_payloads_query(table: str) -> str:
    """Build a query that parses each JSON payload in ``table`` and appends its fields as columns."""
    return f"""
    SELECT *, {_json_integer("doc", "$.id", "BIGINT")} AS creature_id, json_extract_string(doc, '$.name') AS name,
        {_json_integer("doc", "$.height", "INT")} AS height, {_json_integer("doc", "$.weight", "INT")} AS weight,
        {_json_integer("doc", "$.base_experience", "INT")} AS base_experience,
        [{{type_name: json_extract_string(e, '$.type.name')}} FOR e IN {_json_array_elements("types")}] AS types,
        [{{stat_name: json_extract_string(e, '$.stat.name'), base_stat: {_json_integer("e", "$.base_stat", "INT")}}}
            FOR e IN {_json_array_elements("stats")}] AS stats,
        [{{ability_name: json_extract_string(e, '$.ability.name'),
           is_hidden: CASE WHEN json_type(e, '$.is_hidden') = 'BOOLEAN'
                           THEN json_extract_string(e, '$.is_hidden') = 'true' END}}
            FOR e IN {_json_array_elements("abilities")}] AS abilities
    FROM (SELECT *, if(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', payload, NULL) AS doc FROM {table})"""


def split_table_ctes(documents: str, prefix: str) -> str:
    """Build CTEs that normalize the parsed ``documents`` into the four catalog tables."""
    return f"""
    {prefix}creature AS (SELECT creature_id, name, height, weight, base_experience FROM {documents}),
    {prefix}creature_type AS (SELECT creature_id, unnest(types, recursive := true) FROM {documents}),
    {prefix}creature_stats AS (SELECT creature_id, unnest(stats, recursive := true) FROM {documents}),
    {prefix}creature_ability AS (SELECT creature_id, unnest(abilities, recursive := true) FROM {documents})"""


LATEST_DOCUMENTS_CTE = f"""newest AS (
    SELECT * FROM ({parse_payloads_query("raw_payloads")}) WHERE creature_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY creature_id ORDER BY fetched_at DESC, url DESC) = 1
)"""


def check_report(prefix: str = "") -> str:
    """Build a query for the four data quality checks that must pass before publishing."""
    return f"""
    SELECT check_name, violations, if(violations = 0, 'SUCCESS', 'FAIL') AS status FROM (
        SELECT 'creature_id_not_null' AS check_name, count(*) AS violations
        FROM {prefix}creature WHERE creature_id IS NULL
        UNION ALL SELECT 'type_key_not_null', count(*)
        FROM {prefix}creature_type WHERE creature_id IS NULL OR type_name IS NULL
        UNION ALL SELECT 'type_has_creature', count(*)
        FROM (SELECT creature_id FROM {prefix}creature_type EXCEPT SELECT creature_id FROM {prefix}creature)
        UNION ALL SELECT 'six_stats', count(*)
        FROM (SELECT 1 FROM {prefix}creature_stats GROUP BY creature_id HAVING count(*) <> 6)
    )"""


def catalog_measure_ctes(prefix: str = "") -> str:
    """Build CTEs for the metrics used by the catalog analytics queries."""
    return f"""
    strength AS (SELECT creature_id, sum(base_stat)::BIGINT AS total_strength FROM {prefix}creature_stats GROUP BY 1),
    typed AS (SELECT creature_id, count(type_name) AS num_types FROM {prefix}creature_type GROUP BY 1),
    able AS (SELECT creature_id, count(ability_name) AS num_abilities FROM {prefix}creature_ability GROUP BY 1),
    strong AS (
        SELECT * FROM strength JOIN typed USING (creature_id)
        WHERE num_types > 1 AND total_strength > (SELECT avg(total_strength) FROM strength)
    ),
    owned AS (
        SELECT a.*, num_types > 1 AS is_multi_type FROM {prefix}creature_ability a JOIN typed USING (creature_id)
    ),
    common AS (SELECT DISTINCT ability_name FROM owned WHERE NOT is_multi_type),
    exclusive AS (SELECT DISTINCT ability_name FROM owned ANTI JOIN common USING (ability_name)),
    profile AS (
        SELECT creature_id, name, coalesce(num_types, 0) AS num_types, coalesce(num_abilities, 0) AS num_abilities,
            coalesce(total_strength, 0) AS total_strength
        FROM {prefix}creature LEFT JOIN typed USING (creature_id) LEFT JOIN able USING (creature_id)
        LEFT JOIN strength USING (creature_id)
    ),
    scored AS (
        SELECT *, num_types * 2 + num_abilities + total_strength / 100 AS versatility_score,
            num_types * 200 + num_abilities * 100 + total_strength AS hundredths
        FROM profile
    )"""


def term_spans_query(table: str) -> str:
    """Build a query for the word-list ``spans`` of each ``model`` and ``input_text`` pair in ``table`` that has matches."""
    return f"""
    WITH terms AS (
        SELECT name AS model, t.term, min(t.label) AS label FROM (SELECT name, unnest(terms) AS t FROM ner_models)
        WHERE t.term <> '' AND t.label IS NOT NULL GROUP BY ALL
    ),
    places AS (
        SELECT model, input_text, unnest(range(length(input_text) + 1)) AS start_char,
            unnest(list_prepend(' ', regexp_extract_all(input_text, '(?s).'))) AS before
        FROM (SELECT DISTINCT model, input_text FROM {table})
    ),
    starts AS MATERIALIZED (
        SELECT *, substr(input_text, start_char + 1, (SELECT max(length(term)) + 1 FROM terms)) AS ahead
        FROM places WHERE NOT regexp_matches(before, '[A-Za-z0-9]')
    ),
    longest AS (
        SELECT s.model, input_text,
            max({{start_char: start_char::INT, end_char: (start_char + length(term))::INT, label: label, text: term}})
                AS s
        FROM starts s JOIN terms t ON s.model = t.model AND ahead[1] = term[1] AND starts_with(ahead, term)
        WHERE NOT regexp_matches(ahead[length(term) + 1], '[A-Za-z0-9]')
        GROUP BY s.model, input_text, start_char
    )
    SELECT model, input_text, list_reduce(
        list([s] ORDER BY s), lambda kept, next: if(next[1].start_char >= kept[-1].end_char, kept || next, kept)
    ) AS spans
    FROM longest GROUP BY model, input_text"""
