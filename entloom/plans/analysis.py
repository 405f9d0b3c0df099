"""Analytics jobs over the four catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from entloom.operators import analytics, learning
from entloom.operators.catalog import KEY, Catalog, preview, table_sizes
from entloom.operators.neighbours import nearest_neighbours
from entloom.operators.ordering import number_rows, top_k
from entloom.runtime import materialize, resolve_output_dir
from entloom.sources.database import ManagedTable, default_database_name, register_views
from entloom.sources.tables import read_table

TYPE_SUMMARY = """
WITH members AS (
    SELECT * FROM (SELECT DISTINCT creature_id, type_name FROM creature_type WHERE type_name IS NOT NULL)
    LEFT SEMI JOIN (SELECT DISTINCT creature_id FROM creature) USING (creature_id)
),
facts AS (
    SELECT creature_id, sum(base_stat) AS strength, NULL AS ability_name FROM creature_stats GROUP BY creature_id
    UNION ALL
    SELECT DISTINCT creature_id, NULL, ability_name FROM creature_ability
)
SELECT type_name, count(DISTINCT creature_id) AS creatures, avg(strength) AS mean_strength,
    max(strength) AS max_strength, count(DISTINCT ability_name) AS abilities
FROM members LEFT JOIN facts USING (creature_id)
GROUP BY type_name
"""


def _read_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creature")


def _read_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creature_type")


def _read_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creature_stats")


def _read_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creature_ability")


def sql_views(spark: SparkSession, data_dir: str, sql: str = TYPE_SUMMARY) -> DataFrame:
    """Register the four tables as views and run ``sql``, which defaults to a per-type summary."""
    register_views(Catalog.read(spark, data_dir).tables())
    return spark.sql(sql)


def table_overwrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite the four managed tables with the input tables, without validation, and return their sizes."""
    root = resolve_output_dir(spark, output_dir, "tables")
    tables = Catalog.read(spark, data_dir).tables()
    database = database or default_database_name(root)
    targets = {name: ManagedTable(spark, database, name, root) for name in tables}
    return table_sizes(
        Catalog.load(lambda name: targets[name].overwrite(tables[name], table_format))
    )


def table_preview(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first ``size`` rows of each table in a deterministic order."""
    return preview(Catalog.read(spark, data_dir), size)


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a title-cased label for every creature and ability name."""
    return analytics.display_labels(
        _read_creatures(spark, data_dir), _read_abilities(spark, data_dir)
    )


def total_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each creature's stats and add the catalog-wide mean as a column."""
    stats = _read_stats(spark, data_dir)
    return analytics.total_strength(stats).withColumn(
        "avg_strength", analytics.mean_strength(stats).scalar()
    )


def avg_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean strength of all creatures that have stats."""
    return analytics.mean_strength(_read_stats(spark, data_dir))


def type_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each creature's types."""
    return analytics.type_counts(_read_types(spark, data_dir))


def ability_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each creature's abilities, including hidden ones."""
    return analytics.ability_counts(_read_abilities(spark, data_dir))


def multi_type_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the creatures that have more than one type."""
    return analytics.multi_type_flags(_read_types(spark, data_dir))


def multi_type_above_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the multi-type creatures with above-average strength."""
    return analytics.strong_multi_types(
        _read_stats(spark, data_dir), _read_types(spark, data_dir)
    )


def name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join creature names to the multi-type creatures with above-average strength."""
    return analytics.with_names(
        multi_type_above_avg(spark, data_dir), _read_creatures(spark, data_dir)
    )


def top_strength(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the ``k`` strongest multi-type creatures with above-average strength."""
    return analytics.top_strong_multi_types(Catalog.read(spark, data_dir), k)


def ability_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each ability row belongs to a multi-type creature, and whether a single-type creature has it."""
    return analytics.label_abilities(
        _read_abilities(spark, data_dir), _read_types(spark, data_dir)
    )


def single_type_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the abilities that at least one single-type creature has."""
    return analytics.single_type_abilities(
        _read_abilities(spark, data_dir), _read_types(spark, data_dir)
    )


def exclusive_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the abilities exclusive to multi-type creatures, numbered in name order."""
    exclusive = analytics.exclusive_abilities(
        _read_abilities(spark, data_dir), _read_types(spark, data_dir)
    )
    return number_rows(exclusive, ["ability_name"], "position").rows.select(
        "position", "ability_name"
    )


def ability_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures per ability, for abilities exclusive to multi-type creatures."""
    return analytics.exclusive_ability_counts(
        _read_abilities(spark, data_dir), _read_types(spark, data_dir)
    )


def top_exclusive_abilities(
    spark: SparkSession, data_dir: str, k: int = 15
) -> DataFrame:
    """Return the ``k`` most common abilities exclusive to multi-type creatures."""
    return top_k(
        ability_holders(spark, data_dir), [desc("creature_count"), "ability_name"], k
    )


def answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics: mean strength, and counts of strong multi-type creatures and exclusive abilities."""
    return analytics.summary_metrics(Catalog.read(spark, data_dir))


def ability_pairs(
    spark: SparkSession, data_dir: str, min_holders: int = 3
) -> DataFrame:
    """Find ability pairs that co-occur in at least ``min_holders`` creatures."""
    return analytics.ability_pairs(_read_abilities(spark, data_dir), min_holders)


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each creature: type count, ability count and total strength."""
    return analytics.build_profiles(Catalog.read(spark, data_dir))


def versatility_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each creature as ``2 * num_types + num_abilities + total_strength / 100``."""
    return analytics.score_versatility(Catalog.read(spark, data_dir))


def top_versatile(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` creatures by versatility score, with the three terms of each score."""
    return analytics.most_versatile(Catalog.read(spark, data_dir), k)


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each creature's versatility score into its three terms."""
    terms = analytics.DEFAULT_WEIGHTS.terms()
    return (
        versatility_score(spark, data_dir)
        .withColumns(terms)
        .select(KEY, "name", *terms, "versatility_score")
    )


def top_versatile_per_type(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` creatures of each type by versatility score."""
    return analytics.most_versatile_per_type(Catalog.read(spark, data_dir), k)


def stat_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stats to one row per creature and one column per stat."""
    return analytics.stat_matrix(_read_stats(spark, data_dir))


def similar_creatures(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each creature's exact ``k`` nearest neighbours by stat vector."""
    return nearest_neighbours(
        materialize(analytics.stat_vectors(_read_stats(spark, data_dir))), KEY, k
    )


def stat_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cluster creatures by each stat's share of their total strength."""
    return learning.assign_clusters(
        analytics.stat_shares(_read_stats(spark, data_dir)), k
    )


def experience_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each creature's base experience from its strength, to impute nulls returned by the API."""
    return learning.impute_experience(
        _read_creatures(spark, data_dir), _read_stats(spark, data_dir)
    )
