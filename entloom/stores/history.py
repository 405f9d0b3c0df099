"""Prediction history storage, partitioned by UTC date, with a counter for assigning ids."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from entloom.frames import literal_table, union_all
from entloom.functions.instants import utc_day
from entloom.operators import history
from entloom.operators.ordering import number_rows
from entloom.sources.tables import SCHEMAS
from entloom.stores.table_store import (
    NULL_PARTITION,
    Append,
    CommitConflict,
    Replace,
    TableStore,
)

_RECORDS_TABLE = "records"


class HistoryStore:
    """An append-only history whose ids are consecutive and never reused.

    The id counter is committed atomically with the records that use it, and persists after they expire.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    @property
    def last_id(self) -> int:
        """The highest id assigned so far."""
        return self.store.state.get("last_id", 0)

    def read(self, days: Collection[str] | None = None, since: int = 0) -> DataFrame:
        """Read the records, optionally limited to the ISO dates in ``days`` or to commits after ``since``."""
        if _RECORDS_TABLE not in self.store:
            return literal_table(self.store.spark, [], SCHEMAS["prediction_history"])
        return self.store.read(_RECORDS_TABLE, days, since)

    def counts(self) -> DataFrame:
        """Return a single row counting the predictions ever written, currently stored, and valid for listing."""
        return history.counts(self.read()).withColumn(
            "ever_written", lit(self.last_id).cast("bigint")
        )

    def continue_after(self, external_records: DataFrame) -> None:
        """Advance the id counter so that new ids do not collide with those in ``external_records``."""
        max_id = _get_highest_id(external_records)
        if max_id > self.last_id:
            self.store.commit(last_id=max_id)

    def initialize(self, records: DataFrame) -> None:
        """Seed the history with ``records`` as is, preserving their ids. Do nothing if it already exists."""
        if _RECORDS_TABLE not in self.store:
            self.store.commit(
                Append(_RECORDS_TABLE, records, utc_day("ts")),
                last_id=max(self.last_id, _get_highest_id(records)),
            )

    def append(
        self,
        records: DataFrame,
        order_by: Sequence[Column | str],
        max_attempts: int = 10,
    ) -> None:
        """Append ``records`` with sequential ids assigned by ``order_by``. Renumber and retry on a commit conflict."""
        for retries_left in reversed(range(max_attempts)):
            try:
                return self.append_numbered(
                    *number_rows(records, order_by, "prediction_id", after=self.last_id)
                )
            except CommitConflict:
                if not retries_left:
                    raise
                self.store.refresh()

    def append_numbered(
        self, records: DataFrame, record_count: int, *extra_writes: Append
    ) -> None:
        """Atomically commit ``records`` that already have the next ids, the updated counter and ``extra_writes``."""
        records = records.withColumn(
            "prediction_id", col("prediction_id").cast("string")
        )
        aligned_records = union_all([self.read(()), records])
        records_write = Append(
            _RECORDS_TABLE, aligned_records, utc_day("ts"), clustered=True
        )
        self.store.commit(
            records_write, *extra_writes, last_id=self.last_id + record_count
        )

    def expire(self, ttl: timedelta, now: datetime) -> DataFrame:
        """Delete and return the records that are at least ``ttl`` old.

        Fully expired partitions are dropped without being read; only the cutoff date's partition is rewritten.
        Records with a null timestamp are retained, and nothing is deleted if ``ttl`` is not positive.
        """
        cutoff = now.astimezone(timezone.utc) - ttl
        cutoff_day = cutoff.date().isoformat()
        days = {
            day
            for day in self.store.partitions(_RECORDS_TABLE).keys() - {NULL_PARTITION}
            if day <= cutoff_day
        }
        expired = self.read(days if ttl > timedelta(0) else ()).where(
            col("ts") <= cutoff
        )
        if not expired.isEmpty():
            retained = self.read([cutoff_day]).where(col("ts") > cutoff)
            self.store.commit(
                Replace(
                    _RECORDS_TABLE,
                    retained,
                    utc_day("ts"),
                    clustered=True,
                    partitions=days,
                )
            )
        return expired


def _get_highest_id(records: DataFrame) -> int:
    return records.agg(history.max_prediction_id()).first()[0]
