"""Extract detail URLs from paginated listings and report on API health."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    posexplode,
    when,
)

from entloom.frames import skew_aware_join
from entloom.functions.instants import utc_hour
from entloom.operators.ordering import with_running_values
from entloom.runtime import materialize_with_metrics
from entloom.sources.transport import (
    DOCUMENT_POLICY,
    HTTP_STATUS,
    INVALID_JSON,
    NO_RESPONSE,
    PAGE_POLICY,
    Api,
    FetchPolicy,
    Transport,
    parse_page,
    response_error,
)

logger = logging.getLogger(__name__)


def read_pages(api: Api, policy: FetchPolicy = PAGE_POLICY) -> DataFrame:
    """Paginate through the listings once and materialize one row per page.

    Returns ``listing``, ``page_number``, ``page_url``, ``error`` and ``urls``.
    """
    result_urls = parse_page(col("body"))["results"]["url"]
    parsed_pages = api.transport.walk(api.listings, policy).select(
        "listing",
        "page_number",
        col("url").alias("page_url"),
        "error",
        coalesce(array_compact(result_urls), array()).alias("urls"),
    )
    error_message = when(col("error").isNotNull(), concat_ws(": ", "page_url", "error"))
    pages, failure_count, sample_error = materialize_with_metrics(
        parsed_pages, count("error"), F.min(error_message)
    )
    if failure_count:
        logger.warning(
            "%d listings failed and yield no URLs, one of them at %s",
            failure_count,
            sample_error,
        )
    return pages


def failed_listings(pages: DataFrame) -> DataFrame:
    """Return each failed listing with the page where pagination stopped."""
    return pages.where(col("error").isNotNull()).drop("urls")


def _filter_complete_listings(pages: DataFrame) -> DataFrame:
    return pages.join(failed_listings(pages).select("listing"), "listing", "left_anti")


def listed_urls(pages: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the URLs of complete listings with their ``position`` in the listing, keeping duplicates.

    ``limit`` caps the number of URLs per listing; None or 0 means no limit.
    """
    page_size = array_size("urls")
    running_totals = with_running_values(
        _filter_complete_listings(pages),
        ["listing"],
        ["page_number"],
        sums={"urls_so_far": page_size},
    )
    exploded = running_totals.select(
        "listing",
        "page_number",
        (col("urls_so_far") - page_size).alias("before"),
        posexplode("urls"),
    )
    numbered = exploded.select(
        "listing",
        (col("before") + col("pos") + 1).alias("position"),
        "page_number",
        col("col").alias("url"),
    )
    return numbered.where(col("position") <= limit) if limit else numbered


def listing_members(pages: DataFrame, limit: int | None = None) -> DataFrame:
    """Return ``listing`` and ``url`` as in :func:`listed_urls`, computing positions only if ``limit`` needs them."""
    if limit:
        return listed_urls(pages, limit).select("listing", "url")
    return _filter_complete_listings(pages).select(
        "listing", explode("urls").alias("url")
    )


def retry_report(fetched: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Return the outcome, attempt count and total scheduled backoff for each fetched URL."""
    return fetched.select(
        "url",
        "attempts",
        col("error").isNull().alias("succeeded"),
        "status",
        "body",
        ceil(policy.waited(col("attempts"))).cast("int").alias("backoff_seconds"),
    )


def fetch_coverage(
    transport: Transport, pages: DataFrame, max_attempts: int = 3
) -> DataFrame:
    """Count the documents per listing that succeed on the first attempt, succeed after retries, or fail."""
    listing_urls = listing_members(pages).distinct()
    fetch_results = transport.fetch(
        listing_urls.select("url").distinct(), FetchPolicy(max_attempts, only_200=True)
    )
    succeeded = col("error").isNull()
    return (
        skew_aware_join(
            listing_urls, fetch_results.select("url", "attempts", "error"), ["url"]
        )
        .groupBy("listing")
        .agg(
            count("*").alias("listed"),
            count_if(succeeded & (col("attempts") == 1)).alias("fetched"),
            count_if(succeeded & (col("attempts") > 1)).alias("recoverable"),
            count("error").alias("lost"),
        )
    )


def hourly_health(responses: DataFrame) -> DataFrame:
    """Aggregate responses, retries, failures by error type and mean response time per UTC hour."""
    error = col("error")
    return (
        responses.withColumn("error", response_error(DOCUMENT_POLICY))
        .groupBy(utc_hour("fetched_at").alias("hour_start"))
        .agg(
            count("*").alias("responses"),
            count_if(col("attempt") > 1).alias("retries"),
            count_if(error == NO_RESPONSE).alias("timeouts"),
            count_if(error == HTTP_STATUS).alias("other_status"),
            count_if(error == INVALID_JSON).alias("invalid_json"),
            avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
    )
