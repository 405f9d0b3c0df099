"""DuckDB reference queries for the jobs in :mod:`entloom.plans.ingestion`."""

from entloom.plans.shared_sql import (
    catalog_measure_ctes,
    check_report,
    parse_payloads_query,
    split_table_ctes,
    to_utc,
)


def _listed_urls_ctes(responses_table: str, prefix: str = "") -> str:
    return f"""{prefix}good_pages AS (
        SELECT url, arg_min(body, attempt) AS body FROM {responses_table}
        WHERE attempt BETWEEN 1 AND 3 AND status < 400 AND json_valid(body) GROUP BY url
    ),
    {prefix}walk(listing, page, visited) AS (
        SELECT DISTINCT url, url, [url] FROM {responses_table} WHERE ends_with(url, 'offset=0')
        UNION ALL
        SELECT listing, next, list_append(visited, next) FROM {prefix}walk
        JOIN (SELECT url AS page, json_extract_string(body, '$.next') AS next FROM {prefix}good_pages) USING (page)
        WHERE next <> '' AND NOT list_contains(visited, next)
    ),
    {prefix}walked AS (
        SELECT listing, len(visited)::INT AS page_number, json_extract(body, '$.results[*]') AS entries
        FROM {prefix}walk LEFT JOIN {prefix}good_pages ON page = url
        QUALIFY bool_and(body IS NOT NULL) OVER (PARTITION BY listing)
    ),
    {prefix}listed AS (
        SELECT * FROM (
            SELECT listing, page_number, generate_subscripts(entries, 1) AS place,
                json_extract_string(unnest(entries), '$.url') AS url
            FROM {prefix}walked
        ) WHERE url IS NOT NULL
    )"""


def _first_attempt_query(
    urls_table: str, responses_table: str = "api_responses"
) -> str:
    return f"""
    SELECT url, if(error IS NULL, body, NULL) AS payload, error FROM (
        SELECT url, body, CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json' END AS error
        FROM (SELECT DISTINCT url FROM {urls_table}) LEFT JOIN (SELECT * FROM {responses_table} WHERE attempt = 1) USING (url)
    )"""


_LISTED_CTES = f"RECURSIVE {_listed_urls_ctes('api_responses')}"

_BUILD_CTES = f"""{_LISTED_CTES},
landed AS (SELECT * FROM ({_first_attempt_query("listed")}) WHERE error IS NULL),
crawled AS ({parse_payloads_query("landed")}), {split_table_ctes("crawled", "built_")},
gate AS (SELECT sum(violations) = 0 AND EXISTS (FROM walked) AS published FROM ({check_report("built_")}))"""

LISTED_URLS = f"""
WITH {_LISTED_CTES}
SELECT listing, row_number() OVER (PARTITION BY listing ORDER BY page_number, place) AS position, page_number, url
FROM listed"""

FIRST_ATTEMPTS = _first_attempt_query("api_responses")

CRAWLED_DOCUMENTS = f"WITH {_LISTED_CTES} {_first_attempt_query('listed')}"

RETRIED_FETCHES = """
WITH tries AS (
    SELECT url, min(attempt) FILTER (attempt BETWEEN 1 AND 3 AND status < 400 AND json_valid(body)) AS success
    FROM api_responses GROUP BY url
)
SELECT t.url, coalesce(success, 3) AS attempts, success IS NOT NULL AS succeeded, status,
    if(succeeded, body, NULL) AS body, [0, 2, 6][attempts] AS backoff_seconds
FROM tries t LEFT JOIN api_responses r ON r.url = t.url AND r.attempt = coalesce(success, 3)"""

LISTING_COVERAGE = f"""
WITH {_LISTED_CTES},
good AS (
    SELECT url, min(attempt) AS attempt FROM api_responses
    WHERE attempt BETWEEN 1 AND 3 AND status = 200 AND json_valid(body) GROUP BY url
)
SELECT listing, count(*) AS listed, count(*) FILTER (attempt = 1) AS fetched,
    count(*) FILTER (attempt > 1) AS recoverable, count(*) FILTER (attempt IS NULL) AS lost
FROM (SELECT DISTINCT listing, url FROM listed) LEFT JOIN good USING (url) GROUP BY listing"""

HOURLY_HEALTH = f"""
SELECT date_trunc('hour', {to_utc("fetched_at")}) AS hour_start, count(*) AS responses,
    count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (status IS NULL) AS timeouts,
    count(*) FILTER (status <> 200) AS other_status,
    count(*) FILTER (status = 200 AND (body IS NULL OR NOT json_valid(body))) AS invalid_json,
    avg(elapsed_ms) AS mean_elapsed_ms
FROM api_responses GROUP BY 1"""

BUILT_TABLE_SIZES = f"WITH {_BUILD_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT creature_id) AS creature_count,
        (SELECT published FROM gate) AS published FROM built_{name}"""
    for name in ("creature", "creature_type", "creature_stats", "creature_ability")
)

CATALOG_ANSWERS = f"""
WITH {_BUILD_CTES}, {catalog_measure_ctes("built_")}
SELECT * FROM (
    SELECT 'mean_strength' AS answer, 1 AS position, NULL::VARCHAR AS name, avg(total_strength) AS value FROM strength
    UNION ALL SELECT 'multi_type_above_avg', 1, NULL, count(*) FROM strong
    UNION ALL SELECT 'exclusive_abilities', 1, NULL, count(*) FROM exclusive
    UNION ALL
    SELECT 'top_versatile', row_number() OVER (ORDER BY hundredths DESC, creature_id, name)::INT AS place, name,
        versatility_score
    FROM scored QUALIFY place <= 5
) WHERE (SELECT published FROM gate)"""

_DOCUMENT_ROWS_STRUCT = """{creature_id: creature_id, name: name, height: height, weight: weight,
    base_experience: base_experience, types: list_sort(coalesce(types, [])), stats: list_sort(coalesce(stats, [])),
    abilities: list_sort(coalesce(abilities, []))}"""

REFRESHED_DOCUMENTS = f"""
WITH {_BUILD_CTES}, {_listed_urls_ctes("api_responses_later", "later_")},
later_landed AS (SELECT * FROM ({_first_attempt_query("later_listed", "api_responses_later")}) WHERE error IS NULL),
still_claimed AS (SELECT url FROM later_listed UNION SELECT url FROM listed ANTI JOIN later_walked USING (listing)),
compared AS (
    SELECT url, unnest(coalesce(new_rows, old_rows)), CASE WHEN old_rows IS NULL THEN 'inserted'
        WHEN new_rows IS NULL THEN if(url IN (FROM still_claimed), 'kept', 'removed')
        WHEN to_json(old_rows) = to_json(new_rows) THEN 'unchanged' ELSE 'updated' END AS change
    FROM (SELECT url, {_DOCUMENT_ROWS_STRUCT} AS old_rows FROM crawled WHERE (SELECT published FROM gate))
    FULL JOIN (SELECT url, {_DOCUMENT_ROWS_STRUCT} AS new_rows FROM ({parse_payloads_query("later_landed")})) USING (url)
),
merged AS (FROM compared WHERE change <> 'removed'), {split_table_ctes("merged", "merged_")}
SELECT url, change, creature_id, name, height, weight, base_experience, len(types) AS type_rows,
    len(abilities) AS ability_rows, coalesce(list_sum([s.base_stat FOR s IN stats]), 0)::BIGINT AS total_strength,
    (SELECT sum(violations) = 0 FROM ({check_report("merged_")})) AS published
FROM compared"""
