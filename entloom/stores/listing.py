"""Materialized listing of the prediction history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from entloom.operators.history import listing
from entloom.stores.history import HistoryStore
from entloom.stores.table_store import Replace, TableStore

logger = logging.getLogger(__name__)

_LISTING_TABLE = "listing"


class ListingStore:
    """Store for valid prediction records and their spans, in listing order."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def save(
        self, records: DataFrame, newest_first: bool = True, source: str | None = None
    ) -> None:
        """Build and save the listing for ``records``, along with the number of records skipped."""
        result = listing(records, newest_first)
        skipped_count = records.count() - result.total
        logger.info("Listed %d predictions and skipped %d", result.total, skipped_count)
        self.store.commit(
            Replace(_LISTING_TABLE, result.rows),
            total=result.total,
            skipped=skipped_count,
            source=source,
        )

    def follow(self, history_store: HistoryStore) -> None:
        """Refresh the listing from ``history_store`` if it has changed since the last refresh."""
        source = f"{history_store.store.root}@{history_store.store.version}"
        if source != self.store.state.get("source"):
            self.save(history_store.read(), source=source)

    def in_brief(self, *extra_columns: str) -> DataFrame:
        """Return a summary of the listing, with span counts instead of spans and the ``total`` record count."""
        num_entities = array_size("output").alias("num_entities")
        total = lit(self.store.state["total"]).cast("bigint").alias("total")
        columns = "position", "prediction_id", "input_text", "model", "ts"
        return self.store.read(_LISTING_TABLE).select(
            *columns, num_entities, *extra_columns, total
        )
