"""Jobs that normalize the raw documents in ``raw_payloads`` into catalog tables and change sets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, count, lit, when

from entloom.frames import repartition_if_small
from entloom.functions.text import url_key
from entloom.operators import documents, revisions
from entloom.operators.analytics import with_child_totals
from entloom.operators.catalog import ATTRIBUTES, KEY, Catalog
from entloom.operators.quality import QualityGateError
from entloom.runtime import materialize, resolve_output_dir
from entloom.sources.tables import read_table
from entloom.stores.catalog import CatalogStore

logger = logging.getLogger(__name__)


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "raw_payloads"))


def _parse_child_table(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return documents.explode_child_rows(
        documents.parse_documents(_read_payloads(spark, data_dir), (list_name,)),
        list_name,
    )


def _publish_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CatalogStore:
    store = CatalogStore(spark, resolve_output_dir(spark, output_dir, "catalog"))
    store.initialize(Catalog.read(spark, data_dir))
    return store


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into one parent row, including its URL and fetch timestamp."""
    parsed_df = documents.parse_documents(_read_payloads(spark, data_dir), ATTRIBUTES)
    return parsed_df.select("url", "fetched_at", KEY, *ATTRIBUTES)


def entity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the creature table from the payloads: one row per document, without deduplication."""
    return json_parse(spark, data_dir).select(KEY, *ATTRIBUTES)


def explode_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the type table from the payloads: one row per element of ``types``."""
    return _parse_child_table(spark, data_dir, "types")


def explode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stats table from the payloads: one row per element of ``stats``."""
    return _parse_child_table(spark, data_dir, "stats")


def explode_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ability table from the payloads: one row per element of ``abilities``."""
    return _parse_child_table(spark, data_dir, "abilities")


def url_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the creature key from each distinct detail URL, or null if the last path segment is not numeric."""
    return (
        read_table(spark, data_dir, "raw_payloads")
        .select("url")
        .distinct()
        .withColumn(KEY, url_key("url"))
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload fields, their JSON types and when they were seen, to detect schema drift."""
    return documents.profile_fields(_read_payloads(spark, data_dir))


def normalize_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid documents keyed by URL, quarantine invalid ones and return each document's outcome."""
    results_df = CatalogStore(
        spark, resolve_output_dir(spark, output_dir, "catalog")
    ).load_strictly(_read_payloads(spark, data_dir))
    row_count_exprs = {
        count_col: coalesce(when(col("error").isNull(), array_size(list_name)), lit(0))
        for count_col, list_name in zip(
            ("type_rows", "stat_rows", "ability_rows"),
            documents.LIST_FIELDS,
            strict=True,
        )
    }
    return results_df.withColumns(row_count_exprs).select(
        "url", "fetched_at", KEY, "error", *row_count_exprs
    )


def catalog_publish_gated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Republish the catalog from each URL's latest payload, leaving it unchanged if a quality check fails.

    Failures are logged and included in the returned report, or raised as ``QualityGateError`` if ``strict`` is set.
    """
    store = _publish_catalog(spark, data_dir, output_dir)
    latest_df = documents.latest_per_url(
        documents.parse_documents(_read_payloads(spark, data_dir))
    )
    try:
        store.publish(documents.split_documents(materialize(latest_df)))
    except QualityGateError as error:
        if strict:
            raise
        logger.error("The earlier catalog stays published. %s", error)
    return store.check_report().withColumn(
        "published_creatures", store.read().creatures.agg(count("*")).scalar()
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest document per ID into the persisted catalog and return the creatures with their provenance."""
    store = _publish_catalog(spark, data_dir, output_dir)
    store.merge(_read_payloads(spark, data_dir))
    total_cols = ("type_rows", "ability_rows", "total_strength")
    merged_catalog = revisions.with_provenance(store.read())
    return with_child_totals(merged_catalog, *total_cols).select(
        KEY, *ATTRIBUTES, "origin", *total_cols
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the types, stats and abilities in the latest documents against the stored catalog."""
    return revisions.diff_facts(
        Catalog.read(spark, data_dir),
        documents.parse_documents(_read_payloads(spark, data_dir)),
    )


def creature_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each creature's revision history from repeated crawls, with validity intervals (SCD Type 2)."""
    return revisions.build_revision_history(
        documents.parse_documents(
            _read_payloads(spark, data_dir), (*ATTRIBUTES, "stats")
        )
    )
