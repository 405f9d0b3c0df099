"""DuckDB reference queries for the jobs in :mod:`entloom.plans.checks`."""

from entloom.plans.shared_sql import check_report

_KEY_NAMES = {
    "creature": "''",
    "creature_type": "type_name",
    "creature_stats": "stat_name",
    "creature_ability": "ability_name",
}

NULL_KEYS = """
SELECT 'creature' AS table_name, creature_id, name FROM creature WHERE creature_id IS NULL
UNION ALL
SELECT 'creature_type', creature_id, type_name FROM creature_type WHERE creature_id IS NULL OR type_name IS NULL"""

ORPHANS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, creature_id, count(*) AS orphan_rows FROM {name} c
    WHERE NOT EXISTS (SELECT 1 FROM creature p WHERE p.creature_id IS NOT DISTINCT FROM c.creature_id) GROUP BY 2"""
    for name in ("creature_type", "creature_stats", "creature_ability")
)

WRONG_STAT_COUNTS = "SELECT creature_id, count(*) AS n_stats FROM creature_stats GROUP BY 1 HAVING n_stats <> 6"

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, creature_id, {key} AS key_name, count(*) AS row_count,
        count(DISTINCT t) AS variants
    FROM {name} t WHERE creature_id IS NOT NULL AND {key} IS NOT NULL GROUP BY 2, 3 HAVING row_count > 1"""
    for name, key in _KEY_NAMES.items()
)

CHECK_REPORT = check_report()
