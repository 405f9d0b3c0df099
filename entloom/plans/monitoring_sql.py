"""DuckDB reference queries for the jobs in :mod:`entloom.plans.monitoring`."""

VERSION_LATENCIES = """
SELECT model_name, model_version, count(*) AS runs, count(latency) AS timed_runs, avg(latency) AS mean_ms,
    list(latency ORDER BY latency)[(50 * count(latency) + 99) // 100] AS p50_ms,
    list(latency ORDER BY latency)[(95 * count(latency) + 99) // 100] AS p95_ms,
    max(latency) AS max_ms, avg(num_entities) AS mean_entities
FROM (SELECT *, if(isfinite(latency_ms), latency_ms, NULL) AS latency FROM prediction_runs)
WHERE model_name IS NOT NULL AND model_version IS NOT NULL GROUP BY 1, 2"""

LATENCY_REGRESSIONS = """
WITH timed AS (
    SELECT model_name, input_length AS x, latency_ms AS y FROM prediction_runs
    WHERE model_name IS NOT NULL AND input_length IS NOT NULL AND isfinite(latency_ms)
),
lines AS (
    SELECT model_name, regr_intercept(y, x) AS intercept_ms, regr_slope(y, x) AS ms_per_char
    FROM timed GROUP BY 1 HAVING count(DISTINCT x) >= 3
)
SELECT model_name, count(*) AS runs, intercept_ms, ms_per_char,
    sqrt(avg((y - intercept_ms - ms_per_char * x) ** 2)) AS rmse_ms
FROM timed LEFT JOIN lines USING (model_name) GROUP BY model_name, intercept_ms, ms_per_char"""

LABEL_DRIFT = """
WITH pieces AS (
    SELECT model_name, TRY_CAST(model_version AS INT) AS version, unnest(string_split(entity_labels, ',')) AS label
    FROM prediction_runs
    WHERE model_name IS NOT NULL AND regexp_full_match(model_version, '[0-9]{1,9}') AND entity_labels <> 'none'
),
versions AS (
    SELECT *, lag(version) OVER w AS previous_version, lag(labels) OVER w AS previous_labels,
        lag(counts) OVER w AS previous_counts
    FROM (SELECT model_name, version, count(*) AS labels, histogram(label) AS counts
          FROM pieces WHERE label <> '' GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY model_name ORDER BY version)
)
SELECT model_name, version, labels, previous_version,
    list_sum([abs(coalesce(counts[label], 0) / labels - coalesce(previous_counts[label], 0) / previous_labels)
        FOR label IN list_distinct(map_keys(counts) || map_keys(previous_counts))]) / 2 AS drift
FROM versions"""
