"""DuckDB reference queries for the jobs in :mod:`entloom.plans.entities`."""

from entloom.plans.shared_sql import MENTIONS_CTE, term_spans_query, to_utc

_NUMBER_PATTERN = r"[0-9]+(,[0-9]{3})*(\.[0-9]{2})?"

_SPAN_TRIPLES = """list_distinct([{label: s.label, start_char: s.start_char, end_char: s.end_char} FOR s IN output
    IF s.label IS NOT NULL AND s.start_char IS NOT NULL AND s.end_char IS NOT NULL])"""

_LINK_CTES = f"""{MENTIONS_CTE},
parties AS (
    SELECT DISTINCT prediction_id, {{label: label, text: text}} AS party FROM mentions
    WHERE label IN ('PERSON', 'ORG') AND text IS NOT NULL
),
nodes AS (SELECT party, count(*) AS records FROM parties GROUP BY 1),
links AS (
    SELECT a.party AS a, b.party AS b, count(*) AS weight
    FROM parties a JOIN parties b ON a.prediction_id = b.prediction_id AND a.party <> b.party GROUP BY 1, 2
)"""

PAYMENT_FIELDS = f"""
WITH {MENTIONS_CTE},
firsts AS (
    SELECT prediction_id, arg_min(text, place) FILTER (label = 'MONEY') AS amount_text,
        arg_min(text, place) FILTER (label IN ('PERSON', 'ORG')) AS counterparty,
        arg_min(text, place) FILTER (label = 'DATE') AS date_text
    FROM mentions WHERE text IS NOT NULL GROUP BY 1
)
SELECT prediction_id, amount_text,
    CASE WHEN regexp_full_match(amount_text, '[$€]{_NUMBER_PATTERN}|{_NUMBER_PATTERN} dollars')
        THEN TRY_CAST(replace(regexp_extract(amount_text, '{_NUMBER_PATTERN}'), ',', '') AS DECIMAL(18, 2)) END AS amount,
    CASE WHEN amount IS NULL THEN NULL WHEN amount_text[1] = '€' THEN 'EUR' ELSE 'USD' END AS currency,
    counterparty, date_text
FROM firsts WHERE amount_text IS NOT NULL"""

LABEL_SHARES = f"""
WITH {MENTIONS_CTE}
SELECT *, spans / sum(spans) OVER (PARTITION BY day, model) AS share FROM (
    SELECT {to_utc("ts")}::DATE AS day, model, label, count(*) AS spans, count(DISTINCT prediction_id) AS records
    FROM mentions WHERE label IS NOT NULL AND model IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)"""

MOST_MENTIONED = f"""
WITH {MENTIONS_CTE}
SELECT label, row_number() OVER (PARTITION BY label ORDER BY count(DISTINCT prediction_id) DESC, text)::INT AS position,
    text, count(DISTINCT prediction_id) AS records, count(*) AS mentions
FROM mentions WHERE label IS NOT NULL AND text IS NOT NULL GROUP BY label, text QUALIFY position <= 20"""

COMENTIONS = f"""
WITH {_LINK_CTES}
SELECT a.label AS label_a, a.text AS text_a, b.label AS label_b, b.text AS text_b, weight AS records,
    weight / (x.records + y.records - weight) AS jaccard
FROM links JOIN nodes x ON x.party = a JOIN nodes y ON y.party = b WHERE a < b AND weight >= 2"""

_PAGERANK_ITERATION_CTES = ",".join(f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT party, (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores_{step} ANTI JOIN links ON party = a))
        / (SELECT count(*) FROM nodes) + 0.85 * coalesce(received, 0) AS score
    FROM nodes LEFT JOIN (
        SELECT b AS party, sum(score * part) AS received FROM parts JOIN scores_{step} ON party = a GROUP BY 1
    ) USING (party)
)""" for step in range(20))

PARTY_RANKS = f"""
WITH {_LINK_CTES},
parts AS MATERIALIZED (SELECT a, b, weight / sum(weight) OVER (PARTITION BY a) AS part FROM links),
scores_0 AS (SELECT party, 1 / count(*) OVER () AS score FROM nodes), {_PAGERANK_ITERATION_CTES}
SELECT party.label AS label, party.text AS text, (SELECT count(*) FROM links WHERE a = party) AS neighbours, score
FROM scores_20"""

MODEL_AGREEMENT = f"""
WITH latest AS (
    SELECT input_text, model, {_SPAN_TRIPLES} AS spans FROM prediction_history
    WHERE input_text IS NOT NULL AND output IS NOT NULL AND model IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY input_text, model ORDER BY ts DESC, length(prediction_id) DESC, prediction_id DESC) = 1
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS texts,
    count(*) FILTER (list_sort(a.spans) = list_sort(b.spans)) AS identical,
    2 * sum(len(list_intersect(a.spans, b.spans))) / nullif(sum(len(a.spans) + len(b.spans)), 0) AS span_agreement
FROM latest a JOIN latest b ON a.input_text = b.input_text AND a.model < b.model GROUP BY 1, 2"""

RESCORING_ACCURACY = f"""
WITH records AS (
    SELECT *, {_SPAN_TRIPLES} AS triples FROM prediction_history
    WHERE input_text IS NOT NULL AND output IS NOT NULL AND model IN (SELECT name FROM ner_models)
),
found AS ({term_spans_query("records")}),
stored AS (SELECT prediction_id, model, unnest(triples, recursive := true), true AS is_stored FROM records),
fresh AS (
    SELECT prediction_id, model, unnest(spans, recursive := true), true AS is_new
    FROM records JOIN found USING (model, input_text)
)
SELECT model, label, count(is_stored) AS stored_spans, count(is_new) AS new_spans,
    count(*) FILTER (is_stored AND is_new) AS matched, matched / nullif(new_spans, 0) AS span_precision,
    matched / nullif(stored_spans, 0) AS span_recall
FROM stored FULL JOIN fresh USING (prediction_id, model, label, start_char, end_char) GROUP BY 1, 2"""
