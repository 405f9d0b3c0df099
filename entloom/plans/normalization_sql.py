"""DuckDB reference queries for the jobs in :mod:`entloom.plans.normalization`."""

from entloom.plans.shared_sql import (
    LATEST_DOCUMENTS_CTE,
    check_report,
    parse_payloads_query,
    split_table_ctes,
    to_utc,
)

_PARSED_TABLE_CTES = f"documents_read AS ({parse_payloads_query('raw_payloads')}), {split_table_ctes('documents_read', 'read_')}"
_PARSED_DISTINCT_PAYLOADS = parse_payloads_query(
    "(SELECT DISTINCT * FROM raw_payloads)"
)
_URL_KEY = "TRY_CAST(regexp_extract(url, '(?:^|/)([0-9]{1,18})/*$', 1) AS BIGINT)"

PARSED_PARENTS = f"""
SELECT url, {to_utc("fetched_at")} AS fetched_at, creature_id, name, height, weight, base_experience
FROM ({parse_payloads_query("raw_payloads")})"""

CREATURE_ROWS = f"WITH {_PARSED_TABLE_CTES} SELECT * FROM read_creature"
TYPE_ROWS = f"WITH {_PARSED_TABLE_CTES} SELECT * FROM read_creature_type"
STAT_ROWS = f"WITH {_PARSED_TABLE_CTES} SELECT * FROM read_creature_stats"
ABILITY_ROWS = f"WITH {_PARSED_TABLE_CTES} SELECT * FROM read_creature_ability"

URL_KEYS = f"SELECT DISTINCT url, {_URL_KEY} AS creature_id FROM raw_payloads"

FIELD_PROFILE = f"""
WITH fields AS (SELECT fetched_at, e.key AS field, e.type FROM ({_PARSED_DISTINCT_PAYLOADS}) d, json_each(d.doc) e)
SELECT field,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS payloads, {to_utc("min(fetched_at)")} AS first_seen, {to_utc("max(fetched_at)")} AS last_seen,
    field IN ('id', 'name', 'height', 'weight', 'base_experience', 'types', 'stats', 'abilities') AS declared
FROM fields GROUP BY 1, 2"""

STRICT_VALIDATION_RESULTS = f"""
SELECT url, {to_utc("fetched_at")} AS fetched_at, url_key AS creature_id,
    CASE WHEN url_key IS NULL THEN 'bad_url' WHEN doc IS NULL THEN 'bad_json'
        WHEN name IS NULL OR height IS NULL OR weight IS NULL THEN 'missing_field'
        WHEN json_type(doc, '$.types') NOT IN ('ARRAY', 'NULL') OR json_type(doc, '$.stats') NOT IN ('ARRAY', 'NULL')
            OR json_type(doc, '$.abilities') NOT IN ('ARRAY', 'NULL')
            OR len([1 FOR e IN types IF e.type_name IS NULL]) > 0
            OR len([1 FOR e IN stats IF e.stat_name IS NULL OR e.base_stat IS NULL]) > 0
            OR len([1 FOR e IN abilities IF e.ability_name IS NULL OR e.is_hidden IS NULL]) > 0
        THEN 'bad_child' END AS error,
    if(error IS NULL, coalesce(len(types), 0), 0)::INT AS type_rows,
    if(error IS NULL, coalesce(len(stats), 0), 0)::INT AS stat_rows,
    if(error IS NULL, coalesce(len(abilities), 0), 0)::INT AS ability_rows
FROM (SELECT *, {_URL_KEY} AS url_key FROM ({_PARSED_DISTINCT_PAYLOADS}))"""

GATED_PUBLICATION = f"""
WITH latest AS ({parse_payloads_query("(SELECT arg_max(payload, fetched_at) AS payload FROM raw_payloads GROUP BY url)")}),
{split_table_ctes("latest", "new_")},
report AS ({check_report("new_")})
SELECT *, if(sum(violations) OVER () = 0, (SELECT count(*) FROM new_creature), (SELECT count(*) FROM creature))
    AS published_creatures
FROM report"""

_MERGED_CHILDREN = ", ".join(
    f"merged_{name} AS (SELECT * FROM {name} ANTI JOIN newest USING (creature_id) UNION ALL SELECT * FROM new_{name})"
    for name in ("creature_type", "creature_stats", "creature_ability")
)

MERGED_CREATURES = f"""
WITH {LATEST_DOCUMENTS_CTE}, {split_table_ctes("newest", "new_")}, {_MERGED_CHILDREN},
merged AS (
    SELECT *, 'kept' AS origin FROM creature ANTI JOIN newest USING (creature_id)
    UNION ALL SELECT *, if(creature_id IN (SELECT creature_id FROM creature), 'updated', 'inserted') FROM new_creature
)
SELECT *, (SELECT count(*) FROM merged_creature_type c WHERE c.creature_id = m.creature_id) AS type_rows,
    (SELECT count(*) FROM merged_creature_ability c WHERE c.creature_id = m.creature_id) AS ability_rows,
    (SELECT coalesce(sum(base_stat), 0)::BIGINT FROM merged_creature_stats c WHERE c.creature_id = m.creature_id)
        AS total_strength
FROM merged m"""


def _facts_subquery(prefix: str) -> str:
    return f"""(
    SELECT creature_id, 'type' AS kind, type_name AS item, NULL::INT AS value FROM {prefix}creature_type
    UNION SELECT creature_id, 'stat', stat_name, base_stat FROM {prefix}creature_stats
    UNION SELECT creature_id, 'ability', ability_name, is_hidden::INT FROM {prefix}creature_ability)"""


CHANGED_FACTS = f"""
WITH {LATEST_DOCUMENTS_CTE}, {split_table_ctes("newest", "new_")}, stored AS {_facts_subquery("")}, crawled AS {_facts_subquery("new_")}
SELECT * FROM (
    SELECT *, 'added' AS change FROM (FROM crawled EXCEPT FROM stored)
    UNION ALL SELECT *, 'removed' FROM (FROM stored EXCEPT FROM crawled)
) SEMI JOIN newest USING (creature_id) SEMI JOIN creature USING (creature_id)
WHERE item IS NOT NULL"""

REVISION_PERIODS = f"""
WITH fetches AS (
    SELECT creature_id, fetched_at, url, {{name: name, height: height, weight: weight,
        base_experience: base_experience, total_strength: list_sum([s.base_stat FOR s IN stats])::BIGINT}} AS state
    FROM ({_PARSED_DISTINCT_PAYLOADS}) WHERE creature_id IS NOT NULL
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY creature_id ORDER BY fetched_at, url) AS differs
    FROM fetches
),
runs AS (
    SELECT creature_id, revision, state, {to_utc("min(fetched_at)")} AS valid_from, count(*) AS fetches
    FROM (SELECT *, sum(differs::INT) OVER (PARTITION BY creature_id ORDER BY fetched_at, url)::INT AS revision
          FROM marked)
    GROUP BY ALL
)
SELECT creature_id, revision, state.*, valid_from,
    lead(valid_from) OVER (PARTITION BY creature_id ORDER BY revision) AS valid_to, fetches
FROM runs"""
