"""Storage for telemetry runs, partitioned by UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from entloom.frames import union_all
from entloom.functions.instants import utc_day
from entloom.operators import telemetry
from entloom.operators.history import filter_valid_records
from entloom.stores.history import HistoryStore
from entloom.stores.table_store import Append, TableStore

_RUNS_TABLE = "runs"


class TelemetryStore:
    """Stores one run per prediction. Runs are derived from the history, so gaps can always be backfilled."""

    def __init__(
        self, spark: SparkSession, root: str, service: str = telemetry.SERVICE
    ):
        self.store = TableStore(spark, root)
        self.service = service

    def read(self) -> DataFrame:
        """Read all runs."""
        return self.store.read(_RUNS_TABLE)

    def catch_up(self, history: HistoryStore) -> None:
        """Append runs for the scored requests added to ``history`` since the last successful call."""
        last_synced_commit = self.store.state.get("history_commit", 0)
        if last_synced_commit < history.store.version:
            # Expiry rewrites the retained records of a day partition, so newer commits may contain already logged records.
            is_new = col("prediction_id").try_cast("bigint") > self.store.state.get(
                "last_id", 0
            )
            new_records = (
                history.read(since=last_synced_commit)
                .where(is_new)
                .dropna(subset="request_id")
            )
            self.store.commit(
                Append(
                    _RUNS_TABLE,
                    telemetry.prediction_runs(new_records, self.service),
                    utc_day("ts"),
                    clustered=True,
                ),
                last_id=history.last_id,
                history_commit=history.store.version,
            )

    def backfill(self, records: DataFrame, external_runs: DataFrame) -> DataFrame:
        """Append and return a run for each valid record that has none in this store or in ``external_runs``."""
        existing_runs = (
            union_all([external_runs, self.read()])
            if _RUNS_TABLE in self.store
            else external_runs
        )
        missing_runs = telemetry.find_missing_runs(
            telemetry.prediction_runs(filter_valid_records(records), self.service),
            existing_runs,
        )
        self.store.commit(Append(_RUNS_TABLE, missing_runs, utc_day("ts")))
        return self.store.read(_RUNS_TABLE, since=self.store.version - 1)
