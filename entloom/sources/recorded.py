"""Replay transport that simulates GET requests by joining URLs to a table of recorded responses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from entloom.frames import with_column_evaluated_once
from entloom.operators.graphs import follow_links
from entloom.runtime import materialize
from entloom.sources.transport import (
    NO_RESPONSE,
    FetchPolicy,
    parse_page,
    response_error,
)

FIRST_PAGE_SUFFIX = "offset=0"


@dataclass(frozen=True)
class RecordedTransport:
    """Serves the n-th GET of a URL from the row of ``responses`` with the matching ``url`` and ``attempt``."""

    responses: DataFrame

    def listings(self) -> DataFrame:
        """Return the first-page URL of each recorded listing."""
        first_pages = self.responses.where(col("url").endswith(FIRST_PAGE_SUFFIX))
        return first_pages.select(col("url").alias("listing")).distinct()

    def urls(self) -> DataFrame:
        """Return the distinct recorded URLs."""
        return self.responses.select("url").distinct()

    def fetch(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        attempts = self.responses.where(col("attempt").between(1, policy.attempts))
        return _select_final_responses(urls.join(attempts, "url", "left"), policy)

    def fetch_all(self, policy: FetchPolicy) -> DataFrame:
        """Return the result of :meth:`fetch` for every recorded URL, without a join."""
        return _select_final_responses(self.responses, policy)

    def walk(self, listings: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Paginate the listings, scanning the responses once. Bodies that cannot contain a cursor or results are set to null."""
        # Keep only bodies that may contain the "next" or "results" key, either literally or Unicode-escaped.
        is_page = col("body").rlike(r'"next"|"results"|\\u00[67]')
        final_responses = _select_final_responses(
            self.responses, policy, keeps_body=is_page
        )
        final_responses = materialize(
            with_column_evaluated_once(
                final_responses, "next", parse_page(col("body"))["next"]
            )
        )
        links = final_responses.where(col("next") != "").select(
            col("url").alias("node"), "next"
        )
        paths = follow_links(listings.select(col("listing").alias("start")), links)

        pages = paths.select("start", "step", "node").toDF(
            "listing", "page_number", "url"
        )
        return pages.join(final_responses, "url", "left").select(
            *pages.columns,
            coalesce("attempts", lit(policy.attempts)).alias("attempts"),
            "status",
            "body",
            when(col("attempts").isNull(), NO_RESPONSE)
            .otherwise(col("error"))
            .alias("error"),
        )


def _select_final_responses(
    attempts: DataFrame, policy: FetchPolicy, keeps_body: Column | bool = True
) -> DataFrame:
    """Return the final response for each URL: its first success, or else its last allowed attempt."""
    succeeded = col("error").isNull() & col("attempt").between(1, policy.attempts)
    is_terminal = succeeded | (col("attempt") == policy.attempts)
    response = struct(
        "attempt",
        "status",
        when(succeeded & keeps_body, col("body")).alias("body"),
        "error",
    )
    classified_df = with_column_evaluated_once(
        attempts, "error", response_error(policy)
    )
    final_df = classified_df.groupBy("url").agg(
        F.min(when(is_terminal, response)).alias("last")
    )
    return final_df.select(
        "url",
        coalesce("last.attempt", lit(policy.attempts)).alias("attempts"),
        "last.status",
        "last.body",
        when(col("last").isNull(), NO_RESPONSE)
        .otherwise(col("last.error"))
        .alias("error"),
    )
