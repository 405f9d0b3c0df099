"""Transport interface that lets a crawl use live HTTP or recorded responses interchangeably."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from entloom.functions.json_text import is_json, parse_object

NO_RESPONSE = "no_response"
HTTP_STATUS = "http_status"
INVALID_JSON = "invalid_json"

FETCH_RESULT_SCHEMA = "url string, attempts int, status int, body string, error string"
PAGINATION_RESULT_SCHEMA = f"listing string, page_number int, {FETCH_RESULT_SCHEMA}"

_PAGE_SCHEMA = "next string, results array<struct<url: string>>"


@dataclass(frozen=True)
class FetchPolicy:
    """Success criteria, retry and timeout settings for HTTP requests.

    An attempt succeeds if it has a valid JSON body and a status below 400, or exactly 200 with ``only_200``.
    All failures, including 4xx responses, are retried with exponential backoff.
    """

    attempts: int = 3
    only_200: bool = False
    first_wait_seconds: float = 2.0
    timeout_seconds: float = 10.0

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A fetch needs at least one attempt.")

    def accepts(self, status: int | Column) -> bool | Column:
        """Return whether a status code, given as an int or a column, counts as success."""
        return status == 200 if self.only_200 else status < 400

    def waited(self, attempt_number: int | Column) -> float | Column:
        """Return the cumulative backoff, in seconds, before the given attempt."""
        return self.first_wait_seconds * (2 ** (attempt_number - 1) - 1)


PAGE_POLICY = FetchPolicy()
DOCUMENT_POLICY = FetchPolicy(attempts=1, only_200=True)


class Transport(Protocol):
    """Interface for fetching DataFrames of URLs. Failed requests return a row with an ``error`` and never raise."""

    def fetch(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        """GET each distinct ``url`` and return one ``FETCH_RESULT_SCHEMA`` row for it.

        ``status`` and ``error`` come from the last attempt; ``body`` is null on error.
        """

    def walk(self, listings: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Paginate each distinct ``listing`` (a first-page URL), returning a ``PAGINATION_RESULT_SCHEMA`` row per page.

        Pagination stops when ``next`` is missing, empty or already visited, or when a page fails.
        """


class Api(NamedTuple):
    """A paginated API, defined by its transport and the first-page URL of each ``listing``.

    For slow transports, set ``urls_per_wave`` to checkpoint the crawl in batches of about that many documents.
    Leave it unset for recorded responses, since every batch would rescan the entire recording.
    """

    transport: Transport
    listings: DataFrame
    urls_per_wave: int | None = None


def response_error(policy: FetchPolicy) -> Column:
    """Return the error code for a response's ``status`` and ``body`` under ``policy``, or null on success."""
    status = col("status")
    return (
        when(status.isNull(), NO_RESPONSE)
        .when(~policy.accepts(status), HTTP_STATUS)
        .when(~is_json(col("body")), INVALID_JSON)
    )


def parse_page(body: Column) -> Column:
    """Parse the ``next`` cursor and ``results`` from a listing page."""
    return parse_object(body, StructType.fromDDL(_PAGE_SCHEMA))
