"""HTTP transport for a live API. Each Spark task fetches its partition of URLs over a small connection pool."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entloom.frames import literal_table
from entloom.runtime import ship_library
from entloom.sources.transport import (
    FETCH_RESULT_SCHEMA,
    HTTP_STATUS,
    INVALID_JSON,
    NO_RESPONSE,
    PAGINATION_RESULT_SCHEMA,
    Api,
    FetchPolicy,
)

_MAX_BUFFERED_RESPONSES = 500
_URLS_PER_BATCH = 10_000


class _FetchResult(NamedTuple):
    url: str
    attempts: int
    status: int | None
    body: str | None
    error: str | None


def json_session():
    """Create a ``requests`` session with the ``Accept`` header set to JSON."""
    import requests

    session = requests.Session()
    session.headers["Accept"] = "application/json"
    return session


@dataclass(frozen=True)
class HttpTransport:
    """Fetches over HTTP, with at most ``tasks * connections`` requests in flight.

    ``open_session`` creates the session for one connection; override it to add credentials or proxies.
    Results are lazily evaluated, so persist them before reuse to avoid repeating the requests.
    """

    tasks: int | None = None
    connections: int = 4
    open_session: Callable[[], Any] = json_session
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        return self._distribute(
            urls.select("url"),
            lambda partition: self._fetch_share(partition, policy),
            FETCH_RESULT_SCHEMA,
        )

    def walk(self, listings: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Paginate each listing and stream its pages. Cursor pagination is sequential, so parallelism is across listings."""
        return self._distribute(
            listings.select("listing"),
            lambda partition: self._walk_share(partition, policy),
            PAGINATION_RESULT_SCHEMA,
        )

    def _distribute(
        self,
        urls: DataFrame,
        process_partition: Callable[[Iterator[str]], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        spark = urls.sparkSession
        ship_library(spark)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_urls = (
                url for batch in batches for url in batch.column(0).to_pylist()
            )
            for rows in _iter_chunks(process_partition(partition_urls)):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return urls.repartition(
            self.tasks or spark.sparkContext.defaultParallelism
        ).mapInArrow(process_batches, schema)

    def _fetch_share(self, urls: Iterator[str], policy: FetchPolicy) -> Iterator[dict]:
        thread_local = threading.local()
        with ExitStack() as stack:

            def init_session() -> None:
                thread_local.session = stack.enter_context(closing(self.open_session()))

            with ThreadPoolExecutor(self.connections, initializer=init_session) as pool:
                for chunk in _iter_chunks(urls):
                    yield from pool.map(
                        lambda url: self._get(
                            thread_local.session, url, policy
                        )._asdict(),
                        chunk,
                    )

    def _walk_share(
        self, listings: Iterator[str], policy: FetchPolicy
    ) -> Iterator[dict]:
        with closing(self.open_session()) as session:
            for listing in listings:
                url, visited = listing, set()
                while url and url not in visited:
                    visited.add(url)
                    page = self._get(session, url, policy)
                    yield {
                        "listing": listing,
                        "page_number": len(visited),
                        **page._asdict(),
                    }
                    url = _parse_next_cursor(page.body)

    def _get(self, session, url: str, policy: FetchPolicy) -> _FetchResult:
        result = _fetch_once(session, url, 1, policy)
        while result.error and result.attempts < policy.attempts:
            self.sleep(
                policy.waited(result.attempts + 1) - policy.waited(result.attempts)
            )
            result = _fetch_once(session, url, result.attempts + 1, policy)
        return result


def create_live_api(
    spark: SparkSession,
    *endpoints: str,
    page_size: int = 100,
    transport: HttpTransport | None = None,
) -> Api:
    """Create an API that paginates the given list endpoints, which must not include a query string."""
    first_pages = [
        [f"{endpoint}?limit={page_size}&offset=0"]
        for endpoint in sorted(set(endpoints))
    ]
    return Api(
        transport or HttpTransport(),
        literal_table(spark, first_pages, "listing string"),
        _URLS_PER_BATCH,
    )


def _fetch_once(session, url: str, attempt: int, policy: FetchPolicy) -> _FetchResult:
    try:
        response = session.get(url, timeout=policy.timeout_seconds)
    except Exception:
        # Catch broadly: exception types vary by HTTP client, and a failed request must not abort the crawl.
        return _FetchResult(url, attempt, None, None, NO_RESPONSE)
    if not policy.accepts(response.status_code):
        return _FetchResult(url, attempt, response.status_code, None, HTTP_STATUS)
    body = response.text
    if not _is_valid_json(body):
        return _FetchResult(url, attempt, response.status_code, None, INVALID_JSON)
    return _FetchResult(url, attempt, response.status_code, body, None)


def _is_valid_json(body: str | None) -> bool:
    non_standard_constants: list[str] = []
    try:
        json.loads(body or "", parse_constant=non_standard_constants.append)
    except (ValueError, RecursionError):
        return False
    return not non_standard_constants


def _parse_next_cursor(body: str | None) -> str | None:
    page = json.loads(body or "null")
    cursor = page.get("next") if isinstance(page, dict) else None
    return (
        cursor
        if cursor is None or isinstance(cursor, str)
        else json.dumps(cursor, separators=(",", ":"))
    )


def _iter_chunks(items: Iterable) -> Iterator[list]:
    iterator = iter(items)
    while chunk := list(islice(iterator, _MAX_BUFFERED_RESPONSES)):
        yield chunk
