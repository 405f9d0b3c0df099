"""Landing zone for crawled documents, checkpointed so that an interrupted crawl can resume."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    when,
    xxhash64,
)

from entloom.operators import crawl
from entloom.operators.ordering import number_rows
from entloom.sources.transport import DOCUMENT_POLICY, PAGE_POLICY, Api, FetchPolicy
from entloom.stores.table_store import Append, Replace, TableStore

logger = logging.getLogger(__name__)

_PAGES = "pages"
_LISTED = "listed"
_FETCHES = "fetches"
_LANDED, _FAILED = "landed", "failed"


class LandingStore:
    """Store for the latest crawl's listed URLs, fetched documents and fetch failures."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def crawl(
        self,
        api: Api,
        limit: int | None = None,
        page_policy: FetchPolicy = PAGE_POLICY,
        document_policy: FetchPolicy = DOCUMENT_POLICY,
    ) -> None:
        """Resume an interrupted crawl, or start a new one that reads the listings and fetches every listed URL.

        Progress is committed after each batch (``wave``), so an interruption loses at most one batch.
        """
        if not self._waves_left() or self.store.state["limit"] != limit:
            self._begin(api, limit, page_policy)
        outcome = when(col("error").isNull(), _LANDED).otherwise(_FAILED)
        for batch_index in self._waves_left():
            urls = (
                self.store.read(_LISTED).where(col("wave") == batch_index).select("url")
            )
            fetched = api.transport.fetch(urls, document_policy).select(
                "url", col("body").alias("payload"), "error"
            )
            write_cls = Append if batch_index else Replace
            self.store.commit(
                write_cls(_FETCHES, fetched, outcome, clustered=True),
                waves_done=batch_index + 1,
            )
        if _FAILED in self.store.partitions(_FETCHES):
            logger.warning(
                "%d listed URLs gave no document; see %s",
                self.failures().count(),
                self.store.root,
            )

    def listed(self) -> DataFrame:
        """Return each distinct ``url`` with the sorted ``listings`` it appeared in."""
        return self.store.read(_LISTED).drop("wave")

    def outcomes(self) -> DataFrame:
        """Return each ``url`` with its ``payload`` or ``error``."""
        return self.store.read(_FETCHES)

    def documents(self) -> DataFrame:
        """Return the ``url`` and ``payload`` of each successful fetch."""
        return self.store.read(_FETCHES, [_LANDED]).select("url", "payload")

    def failures(self) -> DataFrame:
        """Return the ``url`` and ``error`` of each failed fetch."""
        return self.store.read(_FETCHES, [_FAILED]).select("url", "error")

    def failed_listings(self) -> DataFrame:
        """Return the listings whose pagination failed, each with the failing page."""
        return crawl.failed_listings(self.store.read(_PAGES))

    def complete_listings(self) -> DataFrame:
        """Return each ``listing`` that was fully paginated without errors."""
        error_counts = (
            self.store.read(_PAGES)
            .groupBy("listing")
            .agg(count("error").alias("errors"))
        )
        return error_counts.where("errors = 0").select("listing")

    def _waves_left(self) -> range:
        return range(
            self.store.state.get("waves_done", 0), self.store.state.get("waves", 0)
        )

    def _begin(self, api: Api, limit: int | None, policy: FetchPolicy) -> None:
        pages = crawl.read_pages(api, policy)
        listings = sort_array(collect_set("listing")).alias("listings")
        listed_urls = crawl.listing_members(pages, limit).groupBy("url").agg(listings)
        listed_urls, num_batches = _assign_fetch_batches(listed_urls, api.urls_per_wave)
        writes = Replace(_PAGES, pages.drop("urls")), Replace(_LISTED, listed_urls)
        self.store.commit(*writes, limit=limit, waves=num_batches, waves_done=0)


def _assign_fetch_batches(
    listed_urls: DataFrame, batch_size: int | None
) -> tuple[DataFrame, int]:
    """Return the URLs sorted by batch index (``wave``), so each batch reads only its own range, and the batch count."""
    if not batch_size:
        return listed_urls.withColumn("wave", lit(0)), 1
    numbered = number_rows(listed_urls, [xxhash64("url"), "url"], "wave", after=-1)
    batch_index = call_function("div", col("wave"), lit(batch_size))
    return numbered.rows.withColumn("wave", batch_index), max(
        -(-numbered.total // batch_size), 1
    )
