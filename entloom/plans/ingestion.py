"""Ingestion jobs that read from a live catalog API or replay the responses recorded in ``api_responses``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from entloom import files
from entloom.operators import analytics, crawl, documents, revisions
from entloom.operators.catalog import ATTRIBUTES, KEY
from entloom.operators.quality import QualityGateError
from entloom.runtime import resolve_output_dir
from entloom.sources.database import default_database_name
from entloom.sources.recorded import RecordedTransport
from entloom.sources.tables import read_table
from entloom.sources.transport import (
    DOCUMENT_POLICY,
    PAGE_POLICY,
    Api,
    FetchPolicy,
    Transport,
)
from entloom.stores.catalog import CatalogStore
from entloom.stores.landing import LandingStore
from entloom.stores.table_store import save_tables

logger = logging.getLogger(__name__)


def _load_recorded_api(
    spark: SparkSession, data_dir: str, table: str = "api_responses"
) -> Api:
    recorded_transport = RecordedTransport(read_table(spark, data_dir, table))
    return Api(recorded_transport, recorded_transport.listings())


def _fetch_all(
    spark: SparkSession, data_dir: str, transport: Transport | None, policy: FetchPolicy
) -> DataFrame:
    recorded_transport = RecordedTransport(read_table(spark, data_dir, "api_responses"))
    return (
        transport.fetch(recorded_transport.urls(), policy)
        if transport
        else recorded_transport.fetch_all(policy)
    )


def paged_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
    api: Api | None = None,
    retries: FetchPolicy = PAGE_POLICY,
) -> DataFrame:
    """Return the detail URLs from the paginated listings in listing order, and save a report of failed listings.

    ``limit`` caps the number of URLs taken from the start of each listing; None or 0 means no limit.
    """
    pages_df = crawl.read_pages(api or _load_recorded_api(spark, data_dir), retries)
    save_tables(
        resolve_output_dir(spark, output_dir, "listings"),
        failed_listings=crawl.failed_listings(pages_df),
    )
    return crawl.listed_urls(pages_df, limit)


def url_fetch(
    spark: SparkSession, data_dir: str, transport: Transport | None = None
) -> DataFrame:
    """Fetch each recorded URL once, returning the JSON payload on HTTP 200 and an error otherwise."""
    responses_df = _fetch_all(spark, data_dir, transport, DOCUMENT_POLICY)
    return responses_df.select("url", col("body").alias("payload"), "error")


def url_fetch_retry(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | None = None,
    retries: FetchPolicy = PAGE_POLICY,
) -> DataFrame:
    """Fetch each recorded URL with retries and exponential backoff, and return the outcome per URL."""
    return crawl.retry_report(_fetch_all(spark, data_dir, transport, retries), retries)


def crawl_coverage(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Report, per listing, how many URLs fail without retries and how many of those retries would recover."""
    api = api or _load_recorded_api(spark, data_dir)
    return crawl.fetch_coverage(api.transport, crawl.read_pages(api))


def fetch_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API failures and retries by hour to help trace an incomplete crawl to an outage."""
    return crawl.hourly_health(read_table(spark, data_dir, "api_responses"))


def _crawl_to_landing(
    spark: SparkSession, api: Api, root: str, limit: int | None, retries: FetchPolicy
) -> LandingStore:
    landing_store = LandingStore(spark, files.join(root, "landing"))
    landing_store.crawl(api, limit, retries)
    return landing_store


def catalog_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
    api: Api | None = None,
    retries: FetchPolicy = PAGE_POLICY,
) -> DataFrame:
    """Crawl the listings into a landing table of raw documents, or resume an interrupted crawl."""
    root = resolve_output_dir(spark, output_dir, "crawl")
    return _crawl_to_landing(
        spark, api or _load_recorded_api(spark, data_dir), root, limit, retries
    ).outcomes()


def _open_catalog_store(
    spark: SparkSession, root: str, database: str | None, table_format: str | None
) -> CatalogStore:
    store = CatalogStore(spark, files.join(root, "catalog"), database, table_format)
    store.database = store.database or default_database_name(root)
    return store


def _validate_and_publish(
    store: CatalogStore,
    landing_store: LandingStore,
    changes_df: DataFrame,
    strict: bool,
    **checks: DataFrame,
) -> bool:
    """Publish the changes if they pass the quality gate, and return whether they were published."""
    if strict:
        checks["listings_complete"] = landing_store.failed_listings()
    try:
        store.publish_crawl(changes_df, **checks)
    except QualityGateError as error:
        if strict:
            raise
        logger.error("The catalog was not published. %s", error)
        return False
    store.register_views()
    return True


def _rebuild_catalog(
    store: CatalogStore, landing_store: LandingStore, strict: bool
) -> tuple[DataFrame, bool]:
    """Fully refresh the catalog from a crawl, returning the crawled documents and whether they were published."""
    changes_df = store.compare(landing_store).replace(
        revisions.KEPT, revisions.REMOVED, "change"
    )
    outage_df = (
        landing_store.complete_listings()
        .agg(count("*").alias("listings"))
        .where("listings = 0")
    )
    published = _validate_and_publish(
        store, landing_store, changes_df, strict, any_listing_read=outage_df
    )
    return changes_df.where(col("change") != revisions.REMOVED), published


def catalog_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    limit: int | None = None,
    api: Api | None = None,
    strict: bool = False,
    table_format: str | None = None,
    retries: FetchPolicy = PAGE_POLICY,
) -> DataFrame:
    """Crawl the API, normalize the documents into four tables and publish them to a database if validation passes.

    ``database`` defaults to a name derived from the output directory, so a test run never overwrites
    production tables. If no listing could be read, the existing tables are left unchanged. Scheduled runs
    should set ``strict``, which raises ``QualityGateError`` on a failed check or any incomplete listing.
    Otherwise an incomplete listing is only reported, and its creatures are missing from the catalog.
    """
    root = resolve_output_dir(spark, output_dir, "catalog")
    landing_store = _crawl_to_landing(
        spark, api or _load_recorded_api(spark, data_dir), root, limit, retries
    )
    documents_df, published = _rebuild_catalog(
        _open_catalog_store(spark, root, database, table_format), landing_store, strict
    )
    return documents.split_table_sizes(documents_df).withColumn(
        "published", lit(published)
    )


def catalog_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    limit: int | None = None,
    api: Api | None = None,
    strict: bool = False,
    table_format: str | None = None,
    retries: FetchPolicy = PAGE_POLICY,
) -> DataFrame:
    """Build the catalog as in ``catalog_build`` and, if it was published, save the analysis report."""
    root = resolve_output_dir(spark, output_dir, "catalog")
    store = _open_catalog_store(spark, root, database, table_format)
    _, published = _rebuild_catalog(
        store,
        _crawl_to_landing(
            spark, api or _load_recorded_api(spark, data_dir), root, limit, retries
        ),
        strict,
    )
    report_df = analytics.build_analysis_report(store.read())
    if not published:
        return report_df.where(lit(False))
    return save_tables(files.join(root, "report"), answers=report_df).read("answers")


def catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    api: Api | None = None,
    strict: bool = False,
    table_format: str | None = None,
    retries: FetchPolicy = PAGE_POLICY,
) -> DataFrame:
    """Recrawl, incrementally merge changes into the published catalog and return the change type per URL.

    Unlike a full build, a refresh retains documents whose fetch or listing failed. If ``api`` is omitted, it
    replays ``api_responses_later``, first bootstrapping the catalog from ``api_responses`` if the output
    directory has no published crawl. See ``catalog_build`` for the other options.
    """
    root = resolve_output_dir(spark, output_dir, "catalog")
    initial_store = _open_catalog_store(spark, root, database, table_format)
    if api is None and initial_store.crawled() is None:
        _rebuild_catalog(
            initial_store,
            _crawl_to_landing(
                spark, _load_recorded_api(spark, data_dir), root, None, retries
            ),
            strict,
        )

    landing_store = _crawl_to_landing(
        spark,
        api or _load_recorded_api(spark, data_dir, "api_responses_later"),
        root,
        None,
        retries,
    )
    store = _open_catalog_store(spark, root, database, table_format)
    changes_df = store.compare(landing_store)
    return changes_df.select(
        "url",
        "change",
        KEY,
        *ATTRIBUTES,
        documents.list_size("types").alias("type_rows"),
        documents.list_size("abilities").alias("ability_rows"),
        coalesce(documents.stat_total(), lit(0)).alias("total_strength"),
        lit(_validate_and_publish(store, landing_store, changes_df, strict)).alias(
            "published"
        ),
    )
