"""Incremental catalog updates across crawls: deduplication, upserts, change detection and revision history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from entloom.frames import skew_aware_join, union_all
from entloom.operators.catalog import ATTRIBUTES, KEY, Catalog
from entloom.operators.documents import (
    CONTENT_FIELDS,
    LIST_FIELDS,
    split_documents,
    stat_total,
)
from entloom.operators.ordering import collapse_state_periods
from entloom.runtime import materialize

# Sort key for documents with the same ID; the greatest value is the latest.
FETCH_ORDER = ("fetched_at", "url")

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"
REMOVED = "removed"


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document for each ID, dropping documents with a null ID."""
    latest_document = max_by(
        struct(*FETCH_ORDER, *CONTENT_FIELDS), struct(*FETCH_ORDER)
    )
    return (
        documents.dropna(subset=KEY)
        .groupBy(KEY)
        .agg(latest_document.alias("newest"))
        .select(KEY, "newest.*")
    )


def with_provenance(catalog: Catalog) -> Catalog:
    """Add any missing fetch metadata and ``origin`` columns to the creatures table.

    Creatures that were never merged get origin ``kept`` and sort as older than any fetched document.
    """
    column_types = {"fetched_at": "timestamp", "url": "string", "origin": "string"}
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in catalog.creatures.columns
    }
    return catalog._replace(
        creatures=catalog.creatures.withColumns(missing_columns).fillna(
            KEPT, ["origin"]
        )
    )


def select_documents_to_upsert(creatures: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the latest document per ID, with its ``origin``, if it is new or newer than the stored creature.

    Documents that were already merged, or that arrive after a newer one, are skipped.
    """
    sort_key = struct(*FETCH_ORDER)
    stored_fetches = creatures.groupBy(KEY).agg(F.max(sort_key).alias("stored"))
    is_new = col("stored").isNull()
    return (
        get_latest_documents(documents)
        .join(stored_fetches, KEY, "left")
        .where(is_new | (sort_key > col("stored")))
        .withColumn("origin", when(is_new, INSERTED).otherwise(UPDATED))
        .drop("stored")
    )


def upsert(catalog: Catalog, updates: DataFrame) -> Catalog:
    """Upsert documents into all four tables, replacing every row for their IDs and leaving other rows unchanged."""
    incoming_tables = split_documents(updates)._replace(
        creatures=updates.select(*catalog.creatures.columns)
    )
    upsert_keys = updates.select(KEY)
    retained_tables = [
        skew_aware_join(table, upsert_keys, [KEY], "left_anti") for table in catalog
    ]
    return Catalog(
        *[
            retained.unionByName(incoming)
            for retained, incoming in zip(retained_tables, incoming_tables, strict=True)
        ]
    )


def diff_crawl(
    old_documents: DataFrame | None,
    new_documents: DataFrame,
    listed_urls: DataFrame,
    complete_listings: DataFrame,
) -> DataFrame:
    """Return each ``url`` with its latest document and its ``change`` type relative to ``old_documents``.

    ``new_documents`` holds the documents the crawl parsed, ``listed_urls`` the ``listings`` each URL was found in,
    and ``complete_listings`` the listings that were read to the end. A document is unchanged if it produces the
    same rows, in any order. An old document with no new counterpart is kept if its URL is still in any listing,
    or was previously in a listing that could not be fully read in this crawl.
    """
    if old_documents is None:
        change_columns = {
            "change": lit(INSERTED),
            "earlier_id": col(KEY),
            "is_relisted": lit(True),
        }
        return (
            new_documents.join(listed_urls, "url")
            .select("url", "listings", KEY, *CONTENT_FIELDS)
            .withColumns(change_columns)
        )

    normalized_content = struct(
        KEY,
        *ATTRIBUTES,
        *[sort_array(coalesce(name, array())).alias(name) for name in LIST_FIELDS],
    )
    memberships = [
        df.select("url", explode("listings").alias("listing"))
        for df in (listed_urls, old_documents)
    ]
    active_memberships = memberships[0].unionByName(
        memberships[1].join(complete_listings, "listing", "left_anti")
    )
    comparison_df = (
        old_documents.select(
            "url",
            col("listings").alias("earlier_listings"),
            normalized_content.alias("before"),
        )
        .join(
            new_documents.select("url", normalized_content.alias("after")),
            "url",
            "full",
        )
        .join(
            active_memberships.groupBy("url").agg(
                sort_array(collect_set("listing")).alias("listings")
            ),
            "url",
            "left",
        )
    )
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), INSERTED)
        .when(after.isNull(), when(col("listings").isNull(), REMOVED).otherwise(KEPT))
        .otherwise(when(before == after, UNCHANGED).otherwise(UPDATED))
    )
    return comparison_df.withColumn("newest", coalesce(after, before)).select(
        "url",
        "listings",
        "newest.*",
        change_type.alias("change"),
        before[KEY].alias("earlier_id"),
        (~col("listings").eqNullSafe(col("earlier_listings"))).alias("is_relisted"),
    )


def diff_facts(catalog: Catalog, documents: DataFrame) -> DataFrame:
    """Return the types, stats and abilities that the latest documents add to or remove from stored creatures."""
    stored_ids = catalog.creatures.select(KEY).distinct()
    matched_documents = materialize(
        get_latest_documents(documents).join(stored_ids, KEY, "left_semi")
    )
    old_facts = (
        _extract_facts(catalog)
        .join(matched_documents.select(KEY), KEY, "left_semi")
        .withColumn("is_new", lit(False))
    )
    new_facts = _extract_facts(split_documents(matched_documents)).withColumn(
        "is_new", lit(True)
    )
    change_type = when(bool_and("is_new"), "added").when(~bool_or("is_new"), "removed")
    grouped_facts = union_all([old_facts, new_facts]).groupBy(
        KEY, "kind", "item", "value"
    )
    return grouped_facts.agg(change_type.alias("change")).dropna(subset="change")


def _extract_facts(catalog: Catalog) -> DataFrame:
    def select_facts(
        df: DataFrame, kind: str, item_col: str, value: Column
    ) -> DataFrame:
        return df.select(
            KEY,
            lit(kind).alias("kind"),
            col(item_col).alias("item"),
            value.cast("int").alias("value"),
        )

    return union_all(
        [
            select_facts(catalog.types, "type", "type_name", lit(None)),
            select_facts(catalog.stats, "stat", "stat_name", col("base_stat")),
            select_facts(
                catalog.abilities, "ability", "ability_name", col("is_hidden")
            ),
        ]
    ).dropna(subset="item")


def build_revision_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging a creature's consecutive fetches with the same attributes and total strength."""
    state = struct(*ATTRIBUTES, stat_total().alias("total_strength")).alias("state")
    fetches = materialize(
        documents.dropna(subset=KEY).select(KEY, *FETCH_ORDER, state).distinct()
    )
    return collapse_state_periods(fetches, [KEY], FETCH_ORDER).select(
        KEY,
        col("period_number").cast("int").alias("revision"),
        "state.*",
        "valid_from",
        "valid_to",
        col("observations").alias("fetches"),
    )
