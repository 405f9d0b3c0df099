"""End-to-end request scoring that writes prediction history, rejected requests and telemetry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, count_if, length, lit

from entloom import files
from entloom.frames import union_all
from entloom.functions.spans import join_labels
from entloom.operators.inference import Extractor, WordListExtractor
from entloom.operators.ordering import number_rows
from entloom.operators.requests import validate_requests
from entloom.operators.routing import ACCEPTED, RegistryLog, route_requests
from entloom.operators.telemetry import SERVICE
from entloom.runtime import materialize, materialize_with_metrics
from entloom.stores import seen
from entloom.stores.history import HistoryStore
from entloom.stores.table_store import Append
from entloom.stores.telemetry import TelemetryStore

logger = logging.getLogger(__name__)

_REJECTS = "rejected_requests"
_ANSWERED = "answered_requests"


class PredictionStore:
    """Store for all scoring outputs under ``root``. Telemetry runs are tagged with ``service``."""

    def __init__(self, spark: SparkSession, root: str, service: str = SERVICE):
        self.spark = spark
        self.root = str(root)
        self.service = service
        self.history = HistoryStore(spark, files.join(root, "history"))

    def telemetry(self) -> TelemetryStore:
        """Return the telemetry store, which is kept separate so that its failures cannot lose predictions."""
        return TelemetryStore(
            self.spark, files.join(self.root, "telemetry"), self.service
        )

    def score(
        self,
        requests: DataFrame,
        registry_log: RegistryLog,
        extractor: Extractor | None = None,
    ) -> None:
        """Score all unprocessed requests, using the models' word lists unless an ``extractor`` is given.

        Requests are routed and numbered without their text, which is shuffled only once, to join it back.
        Records, rejects and the id counter are committed atomically, and inference runs only during that write.
        Scoring is therefore idempotent: each request is processed exactly once, even on a rerun after a crash.
        """
        is_accepted = col("outcome") == ACCEPTED
        pending = self._unanswered(route_requests(requests, registry_log), requests)
        routed, pending_count, accepted_count = materialize_with_metrics(
            pending, count("*"), count_if(is_accepted)
        )
        if pending_count or _ANSWERED not in self.history.store:
            order_by = [~is_accepted, "ts", "request_id"]
            numbered = number_rows(
                routed, order_by, "prediction_id", after=self.history.last_id
            ).rows
            texts = (
                validate_requests(requests)
                .select("request_id", "input_text")
                .dropDuplicates(["request_id"])
            )
            routed_with_text = materialize(texts.join(numbered, "request_id"))
            self.history.append_numbered(
                (extractor or WordListExtractor(registry_log.models)).extract(
                    routed_with_text.where(is_accepted).drop("outcome")
                ),
                accepted_count,
                Append(
                    _REJECTS,
                    routed_with_text.where(~is_accepted).drop(
                        "prediction_id", "model_version"
                    ),
                ),
                seen.append_seen_keys(_ANSWERED, routed.select("request_id", "ts")),
            )
        try:
            self.telemetry().catch_up(self.history)
        except Exception:
            logger.warning(
                "Telemetry was not written; the next run will catch up", exc_info=True
            )

    def rejects(self) -> DataFrame:
        """Return the rejected requests, with the rejection reason in ``outcome``."""
        return self.history.store.read(_REJECTS)

    def outcomes(self) -> DataFrame:
        """Return one row per processed request with its outcome and, if accepted, a prediction summary."""
        records = self.history.read().dropna(subset="request_id")
        accepted = records.select(
            "request_id",
            lit(ACCEPTED).alias("outcome"),
            "model_version",
            col("prediction_id").alias("record_id"),
            array_size("output").alias("num_entities"),
            join_labels(col("output")).alias("entity_labels"),
            length("input_text").alias("input_length"),
        )
        return union_all([accepted, self.rejects().select("request_id", "outcome")])

    def _unanswered(self, routed: DataFrame, requests: DataFrame) -> DataFrame:
        if _ANSWERED not in self.history.store:
            return routed
        # Redelivered requests keep their original timestamp, so only the minutes in this batch need to be scanned.
        processed_keys = seen.read_seen_keys(
            self.history.store,
            _ANSWERED,
            requests.agg(seen.collect_epoch_minutes()).first()[0],
        )
        return routed.join(processed_keys, "request_id", "left_anti")
