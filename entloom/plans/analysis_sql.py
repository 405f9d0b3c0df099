"""DuckDB reference queries for the jobs in :mod:`entloom.plans.analysis`."""

from entloom.operators.catalog import NAME_COLUMNS
from entloom.plans.shared_sql import catalog_measure_ctes

_WITH_MEASURES = f"WITH {catalog_measure_ctes()}"

TYPE_SUMMARY = f"""{_WITH_MEASURES},
members AS (SELECT DISTINCT * FROM creature_type SEMI JOIN creature USING (creature_id) WHERE type_name IS NOT NULL)
SELECT type_name, count(*) AS creatures, avg(total_strength) AS mean_strength, max(total_strength) AS max_strength,
    (SELECT count(DISTINCT ability_name) FROM creature_ability JOIN members o USING (creature_id)
     WHERE o.type_name = m.type_name) AS abilities
FROM members m LEFT JOIN strength USING (creature_id) GROUP BY type_name"""

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT creature_id) AS creature_count FROM {name}"
    for name in NAME_COLUMNS
)

FIRST_ROWS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, row_number() OVER (ORDER BY creature_id, {column})::INT AS position,
        creature_id, {column} AS name FROM {name} QUALIFY position <= 5"""
    for name, column in NAME_COLUMNS.items()
)

DISPLAY_LABELS = r"""
SELECT kind, name, coalesce(array_to_string(
    [if(regexp_matches((' ' || words)[i], '[\p{Lu}\p{Ll}\p{Lt}]'), lower(words[i]), upper(words[i]))
        FOR i IN range(1, length(words) + 1)], ''), '') AS label
FROM (
    SELECT 'creature' AS kind, name, name AS words FROM creature
    UNION SELECT 'ability', ability_name, replace(ability_name, '-', ' ') FROM creature_ability
) WHERE name IS NOT NULL"""

STRENGTHS = f"{_WITH_MEASURES} SELECT *, avg(total_strength) OVER () AS avg_strength FROM strength"
MEAN_STRENGTH = (
    f"{_WITH_MEASURES} SELECT avg(total_strength) AS avg_strength FROM strength"
)
TYPE_COUNTS = f"{_WITH_MEASURES} SELECT * FROM typed"
ABILITY_COUNTS = f"{_WITH_MEASURES} SELECT * FROM able"
MULTI_TYPE_FLAGS = (
    f"{_WITH_MEASURES} SELECT *, num_types > 1 AS is_multi_type FROM typed"
)
STRONG_MULTI_TYPES = f"{_WITH_MEASURES} SELECT * FROM strong"

NAMED_STRONG_MULTI_TYPES = f"""{_WITH_MEASURES}
SELECT creature_id, name, total_strength, num_types FROM strong JOIN creature USING (creature_id)"""

STRONGEST = f"""{_WITH_MEASURES}
SELECT row_number() OVER (ORDER BY total_strength DESC, creature_id, name)::INT AS position,
    creature_id, name, num_types, total_strength
FROM strong JOIN creature USING (creature_id) QUALIFY position <= 15"""

LABELLED_ABILITIES = f"{_WITH_MEASURES} SELECT *, coalesce(ability_name IN (FROM common), false) AS in_single_type FROM owned"
SINGLE_TYPE_ABILITIES = f"{_WITH_MEASURES} SELECT * FROM common"

EXCLUSIVE_ABILITIES = f"""{_WITH_MEASURES}
SELECT row_number() OVER (ORDER BY ability_name NULLS FIRST) AS position, ability_name FROM exclusive"""

EXCLUSIVE_HOLDERS = f"""{_WITH_MEASURES}
SELECT ability_name, count(DISTINCT creature_id) AS creature_count
FROM exclusive JOIN creature_ability USING (ability_name) GROUP BY 1"""

TOP_EXCLUSIVE_ABILITIES = f"""
SELECT row_number() OVER (ORDER BY creature_count DESC, ability_name)::INT AS position, *
FROM ({EXCLUSIVE_HOLDERS}) QUALIFY position <= 15"""

SUMMARY_METRICS = f"""{_WITH_MEASURES}
SELECT 'mean_strength' AS answer, avg(total_strength) AS value FROM strength
UNION ALL SELECT 'multi_type_above_avg', count(*) FROM strong
UNION ALL SELECT 'exclusive_abilities', count(*) FROM exclusive"""

ABILITY_PAIRS = """
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY ability_name) AS holders
    FROM (SELECT DISTINCT creature_id, ability_name FROM creature_ability)
    WHERE creature_id IS NOT NULL AND ability_name IS NOT NULL
)
SELECT a.ability_name AS ability_a, b.ability_name AS ability_b, count(*) AS creatures,
    count(*) * (SELECT count(DISTINCT creature_id) FROM holdings) / (a.holders * b.holders) AS lift
FROM holdings a JOIN holdings b ON a.creature_id = b.creature_id AND a.ability_name < b.ability_name
GROUP BY 1, 2, a.holders, b.holders HAVING count(*) >= 3"""

PROFILES = f"{_WITH_MEASURES} SELECT * FROM profile"
VERSATILITY_SCORES = f"{_WITH_MEASURES} SELECT * EXCLUDE (hundredths) FROM scored"

_SCORE_TERM_COLUMNS = """num_types * 2 AS type_points, num_abilities::DOUBLE AS ability_points,
    total_strength / 100 AS strength_points"""

SCORE_TERMS = f"{_WITH_MEASURES} SELECT creature_id, name, {_SCORE_TERM_COLUMNS}, versatility_score FROM scored"

MOST_VERSATILE = f"""{_WITH_MEASURES}
SELECT row_number() OVER (ORDER BY hundredths DESC, creature_id, name)::INT AS position,
    * EXCLUDE (hundredths), {_SCORE_TERM_COLUMNS}
FROM scored QUALIFY position <= 5"""

MOST_VERSATILE_PER_TYPE = f"""{_WITH_MEASURES}
SELECT type_name, row_number() OVER (PARTITION BY type_name ORDER BY hundredths DESC, creature_id)::INT AS position,
    creature_id, min(name) AS name, versatility_score
FROM creature_type JOIN scored USING (creature_id) WHERE type_name IS NOT NULL
GROUP BY type_name, creature_id, hundredths, versatility_score QUALIFY position <= 5"""

STAT_MATRIX = """
SELECT creature_id, max(base_stat) FILTER (stat_name = 'vigor') AS vigor,
    max(base_stat) FILTER (stat_name = 'might') AS might, max(base_stat) FILTER (stat_name = 'guard') AS guard,
    max(base_stat) FILTER (stat_name = 'arcane-might') AS arcane_might,
    max(base_stat) FILTER (stat_name = 'arcane-guard') AS arcane_guard,
    max(base_stat) FILTER (stat_name = 'pace') AS pace
FROM creature_stats WHERE creature_id IS NOT NULL GROUP BY 1"""
