"""Catalog storage, with quality-gated publishing and incremental updates from crawls or landed documents."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, bool_or, col, explode, when

from entloom.frames import literal_table, repartition_if_small
from entloom.operators import quality, revisions
from entloom.operators.catalog import KEY, NAME_COLUMNS, Catalog
from entloom.operators.documents import (
    CONTENT_FIELDS,
    parse_documents,
    parse_and_validate,
    split_documents,
)
from entloom.runtime import materialize, materialize_with_metrics
from entloom.sources.database import BUCKET, ManagedTable, register_views
from entloom.sources.tables import SCHEMAS
from entloom.stores.landing import LandingStore
from entloom.stores.table_store import (
    Append,
    Replace,
    TableStore,
    collect_partition_names,
)

_CHECK_REPORT = "check_report"
_QUARANTINE = "quarantine"
_CRAWLED = "crawled_documents"


class CatalogStore:
    """Store for the four catalog tables under ``root``. Commits are atomic across all four.

    The tables are bucketed by a hash of the creature id, and a merge rewrites only the buckets that it changes.
    Once set, ``database`` is persisted and its four tables are synced on every commit. ``table_format`` takes
    effect on the next full overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        table_format: str | None = None,
    ):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.database = database or self.store.state.get("database")
        self.table_format = table_format or self._saved_format()

    def read(self, buckets: Collection[str] | None = None) -> Catalog:
        """Read the catalog, optionally limited to ``buckets``. Return empty tables if nothing has been saved."""
        if "creature" in self.store:
            return Catalog.load(lambda name: self.store.read(name, buckets))
        return Catalog.load(lambda name: literal_table(self.spark, [], SCHEMAS[name]))

    def crawled(self) -> DataFrame | None:
        """Return the catalog's source documents, keyed by URL, or None if it was not built from a crawl."""
        return self.store.read(_CRAWLED) if self.store.state.get("is_crawl") else None

    def check_report(self) -> DataFrame:
        """Return the quality report from the latest publish attempt, whether it passed or failed."""
        return self.store.read(_CHECK_REPORT)

    def quarantine(self) -> DataFrame:
        """Return the deduplicated rejected payloads with their ``error``."""
        return self.store.read(_QUARANTINE).distinct()

    def initialize(self, catalog: Catalog) -> None:
        """Seed the store with ``catalog``. Do nothing if it already contains one."""
        if "creature" not in self.store:
            self._save(catalog)

    def publish(self, catalog: Catalog) -> None:
        """Run all checks and save their report, then overwrite the tables or raise ``QualityGateError``."""
        self._enforce(quality.build_check_report(catalog))
        self._save(catalog)

    def compare(self, landing: LandingStore) -> DataFrame:
        """Run :func:`revisions.diff_crawl` on a finished crawl, rebalanced by bucket and materialized to parse once."""
        parsed = parse_documents(repartition_if_small(landing.documents()))
        changes = revisions.diff_crawl(
            self.crawled(), parsed, landing.listed(), landing.complete_listings()
        )
        return materialize(
            changes.withColumn(BUCKET, self.store.bucket_of(KEY))
            .hint("rebalance", BUCKET)
            .drop(BUCKET)
        )

    def publish_crawl(self, changes: DataFrame, **extra_checks: DataFrame) -> None:
        """Validate the catalog produced by the ``changes`` from :meth:`compare`, then merge them or raise.

        Nothing is written if nothing has changed. The tables are fully overwritten if they were not built from
        a crawl or use a different format.
        """
        merged = changes.where(col("change") != revisions.REMOVED).select(
            "url", "listings", KEY, *CONTENT_FIELDS
        )
        self._enforce(
            quality.build_check_report(split_documents(merged), **extra_checks)
        )
        bucket = self.store.bucket_of(KEY)
        if self.crawled() is None or self.table_format != self._saved_format():
            self._save(
                split_documents(merged),
                None,
                Replace(_CRAWLED, merged, bucket, clustered=True),
                is_crawl=True,
            )
            return

        is_changed = col("change").isin(
            revisions.INSERTED, revisions.UPDATED, revisions.REMOVED
        )
        current_and_previous_ids = explode(
            array_compact(array(KEY, "earlier_id"))
        ).alias(KEY)
        affected_ids = changes.where(is_changed | col("is_relisted")).select(
            "change", current_and_previous_ids
        )
        affected_buckets = dict(
            affected_ids.groupBy(bucket.cast("string"))
            .agg(bool_or(is_changed))
            .collect()
        )
        changed_buckets = [
            name for name, has_change in affected_buckets.items() if has_change
        ]

        def filter_by_buckets(buckets: Collection[str]) -> DataFrame:
            return merged.where(bucket.isin(*map(int, buckets)))

        documents_write = Replace(
            _CRAWLED,
            filter_by_buckets(affected_buckets),
            bucket,
            clustered=True,
            partitions=affected_buckets,
        )
        if changed_buckets:
            self._save(
                split_documents(filter_by_buckets(changed_buckets)),
                changed_buckets,
                documents_write,
                is_crawl=True,
            )
        else:
            self._commit(*([documents_write] if affected_buckets else []))

    def load_strictly(self, payloads: DataFrame) -> DataFrame:
        """Overwrite the tables with the documents that pass strict validation, and quarantine the rest.

        Returns every distinct document with its ``error``, which is null for those that were loaded.
        """
        documents = materialize(
            _clear_accepted_payloads(parse_and_validate(payloads)).distinct()
        )
        accepted = documents.where(col("error").isNull())
        self._save(
            split_documents(accepted),
            None,
            Replace(_QUARANTINE, _select_rejected(documents)),
        )
        return documents

    def merge(self, payloads: DataFrame) -> None:
        """Upsert the latest document for each id with its child rows, and quarantine payloads without an id.

        Only buckets containing the incoming ids are read, and only those with a document to upsert are rewritten.
        """
        error = when(~col("is_object"), "bad_json").when(col(KEY).isNull(), "bad_id")
        buckets_agg = collect_partition_names(
            when(col(KEY).isNotNull(), self.store.bucket_of(KEY))
        )
        validated = _clear_accepted_payloads(
            parse_documents(payloads).withColumn("error", error)
        )
        parsed, incoming_buckets = materialize_with_metrics(validated, buckets_agg)
        existing = revisions.with_provenance(self.read(incoming_buckets)).creatures
        upserts, changed_buckets = materialize_with_metrics(
            revisions.select_documents_to_upsert(existing, parsed), buckets_agg
        )
        quarantine_write = Append(_QUARANTINE, _select_rejected(parsed))
        if changed_buckets:
            self._save(
                revisions.upsert(
                    revisions.with_provenance(self.read(changed_buckets)), upserts
                ),
                changed_buckets,
                quarantine_write,
            )
        else:
            self._commit(quarantine_write)

    def register_views(self) -> None:
        """Register the database's four tables as session views, without the bucket column."""
        register_views(
            {
                name: self.spark.table(table.name).drop(BUCKET)
                for name, table in self._shown().items()
            }
        )

    def unused_folders(self) -> list[str]:
        """Sync the database, then return the folders that neither it nor the store references."""
        self._commit()
        return self.store.unused_folders()

    def _saved_format(self) -> str:
        return (
            self.store.file_format("creature")
            if "creature" in self.store
            else "parquet"
        )

    def _enforce(self, check_results: DataFrame) -> None:
        report_rows = sorted(map(list, check_results.collect()))
        report = literal_table(self.spark, report_rows, check_results.schema)
        if report_rows != self.store.state.get("checks"):
            self.store.commit(
                Replace(_CHECK_REPORT, report.coalesce(1)), checks=report_rows
            )
        quality.enforce_checks(report)

    def _save(
        self,
        catalog: Catalog,
        buckets: Collection[str] | None = None,
        *extra_writes: Append,
        is_crawl: bool = False,
    ) -> None:
        """Overwrite the given ``buckets`` of the four tables, or all data and schemas if ``buckets`` is None."""
        file_format = self.table_format if buckets is None else self._saved_format()
        write_options = {
            "clustered": is_crawl,
            "file_format": file_format,
            "partitions": buckets,
        }
        writes = [
            Replace(name, df, self.store.bucket_of(KEY), **write_options)
            for name, df in catalog.tables().items()
        ]
        self._commit(*writes, *extra_writes, is_crawl=is_crawl)

    def _shown(self) -> dict[str, ManagedTable]:
        table_names = NAME_COLUMNS if self.database else ()
        return {
            name: ManagedTable(self.spark, self.database, name, self.store.root)
            for name in table_names
        }

    def _commit(self, *writes: Append, **state: bool) -> None:
        store, managed_tables = self.store, self._shown()
        if writes or self.database != store.state.get("database"):
            store.commit(*writes, **state, database=self.database)
        for name, table in managed_tables.items() if "creature" in store else ():
            buckets = {
                key: (last_version, store.folder(last_version, name, key))
                for key, (_, last_version) in store.partitions(name).items()
            }
            table.show_buckets(
                store.read(name, ()).schema,
                store.file_format(name),
                buckets,
                store.version,
            )


def _clear_accepted_payloads(documents: DataFrame) -> DataFrame:
    """Null out the raw payload of accepted documents, since it accounts for most of the data size."""
    return documents.withColumn(
        "payload", when(col("error").isNotNull(), col("payload"))
    )


def _select_rejected(documents: DataFrame) -> DataFrame:
    return documents.where(col("error").isNotNull()).select(
        "url", "fetched_at", "payload", "error"
    )
