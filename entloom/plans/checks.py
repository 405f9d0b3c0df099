"""Data quality jobs for the four catalog tables. A check passes if and only if it returns no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from entloom.operators import quality
from entloom.operators.catalog import KEY, NAME_COLUMNS, Catalog, union_table_results
from entloom.runtime import materialize


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creature and type rows that have a null key column."""
    catalog = Catalog.read(spark, data_dir)
    return union_table_results(
        {
            "creature": quality.find_null_keys(catalog.creatures, [KEY]).select(
                KEY, "name"
            ),
            "creature_type": quality.find_null_keys(
                catalog.types, [KEY, "type_name"]
            ).toDF(KEY, "name"),
        }
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in each child table that have no matching creature."""
    catalog = Catalog.read(spark, data_dir)
    children = catalog.children()
    return union_table_results(
        {
            name: quality.find_orphan_keys(child, catalog.creatures, KEY)
            for name, child in children.items()
        }
    )


def check_group_size(
    spark: SparkSession,
    data_dir: str,
    expected: int = quality.STATS_PER_CREATURE,
    include_empty: bool = False,
) -> DataFrame:
    """Return ids whose stat row count is not ``expected``; ``include_empty`` also reports creatures with no stats."""
    catalog = Catalog.read(spark, data_dir)
    parent = catalog.creatures if include_empty else None
    return quality.find_group_size_mismatches(
        catalog.stats, KEY, expected, parent
    ).toDF(KEY, "n_stats")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's duplicate keys, distinguishing exact duplicates from conflicting rows."""
    catalog = Catalog.read(spark, data_dir)
    duplicates = {
        "creature": quality.find_duplicate_keys(catalog.creatures, [KEY]).withColumn(
            "key_name", lit("")
        )
    }
    for name, child in catalog.children().items():
        keyed = child.withColumnRenamed(NAME_COLUMNS[name], "key_name")
        duplicates[name] = quality.find_duplicate_keys(keyed, [KEY, "key_name"])
    return union_table_results(duplicates).select(
        "table_name", KEY, "key_name", "row_count", "variants"
    )


def quality_report(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    """Run all pre-publish quality checks. If ``gate`` is set, raise ``QualityGateError`` when any check fails."""
    report = quality.build_check_report(Catalog.read(spark, data_dir))
    if gate:
        report = materialize(report)
        quality.enforce_checks(report)
    return report
