"""Streaming monitors for the service: request rates, latency windows, traces and the entity index.

Rows can arrive arbitrarily late, so no watermark is applied by default. State that would grow with every row is
kept in tables instead of Spark's state store, and each batch reads only the minutes or buckets that it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from entloom.frames import union_all
from entloom.functions.instants import utc_hour, utc_month
from entloom.functions.text import strip_to_null
from entloom.operators import entities, monitoring, telemetry
from entloom.runtime import materialize_with_metrics
from entloom.stores import seen
from entloom.stores.table_store import (
    Append,
    Replace,
    TableStore,
    collect_partition_names,
)
from entloom.streaming.batches import create_exactly_once_writer

HOURLY_REQUESTS = "hourly_requests"
LATENCY_WINDOWS = "latency_windows"
TRACES = "traces"
ENTITIES = "entities"

_SEEN_REQUESTS = "seen_requests"
_SEEN_EVENTS = "seen_events"


def count_requests(requests: DataFrame, root: str) -> DataStreamWriter:
    """Maintain total and blank request counts per model and UTC hour in ``HOURLY_REQUESTS``, deduplicating redeliveries."""

    def build_changes(store: TableStore, batch_df: DataFrame) -> list[Append]:
        new_requests = batch_df.distinct()
        table_exists = HOURLY_REQUESTS in store
        if table_exists:
            minutes = batch_df.agg(seen.collect_epoch_minutes()).first()[0]
            new_requests = new_requests.join(
                seen.read_seen_keys(store, _SEEN_REQUESTS, minutes),
                "request_id",
                "left_anti",
            )
        new_requests, months = materialize_with_metrics(
            new_requests, collect_partition_names(utc_month("ts"))
        )
        existing_counts = [store.read(HOURLY_REQUESTS, months)] if table_exists else []
        new_counts = new_requests.select(
            utc_hour("ts").alias("window_start"),
            "model",
            lit(1).alias("requests"),
            "blank",
        )
        totals = (
            union_all([new_counts, *existing_counts])
            .groupBy("window_start", "model")
            .agg(F.sum("requests").alias("requests"), F.sum("blank").alias("blank"))
        )
        return [
            seen.append_seen_keys(
                _SEEN_REQUESTS, new_requests.select("request_id", "ts")
            ),
            Replace(
                HOURLY_REQUESTS, totals, utc_month("window_start"), partitions=months
            ),
        ]

    is_blank = strip_to_null("text").isNull().cast("int").alias("blank")
    flagged_requests = requests.dropna(subset="model").select(
        "request_id", "ts", "model", is_blank
    )
    return create_exactly_once_writer(flagged_requests, root, build_changes)


def watch_latency(
    runs: DataFrame, root: str, max_lateness: str | None = None, **window_options
) -> DataStreamWriter:
    """Upsert latency statistics per model and sliding window into ``LATENCY_WINDOWS``.

    Streaming state is one small row per model and window, regardless of traffic. Set ``max_lateness``, e.g.
    ``"7 days"``, to add a watermark that lets Spark evict older windows, at the cost of dropping runs that arrive later.
    """

    def build_changes(store: TableStore, updated_windows: DataFrame) -> list[Append]:
        month = utc_month("window_start")
        windows, months = materialize_with_metrics(
            updated_windows, collect_partition_names(month)
        )
        if LATENCY_WINDOWS in store:
            unchanged_windows = store.read(LATENCY_WINDOWS, months).join(
                windows, ["window_start", "model_name"], "left_anti"
            )
            windows = union_all([windows, unchanged_windows])
        return [Replace(LATENCY_WINDOWS, windows, month, partitions=months)]

    input_runs = runs.withWatermark("ts", max_lateness) if max_lateness else runs
    return create_exactly_once_writer(
        monitoring.latency_windows(input_runs, **window_options), root, build_changes
    ).outputMode("update")


def trace_predictions(
    records: DataFrame, runs: DataFrame, root: str
) -> DataStreamWriter:
    """Join history records to telemetry runs and append each match to ``TRACES`` once both sides have arrived."""

    def match_events(record_events: DataFrame, run_events: DataFrame) -> DataFrame:
        record_keys = record_events.dropna(subset="prediction_id").select(
            "prediction_id", "ts", "model_name", "input_length"
        )
        return telemetry.match_runs(
            record_keys, run_events.dropna(subset="run_id").drop("prediction_id")
        )

    def build_changes(store: TableStore, batch_df: DataFrame) -> list[Append]:
        new_events, minutes = materialize_with_metrics(
            batch_df, seen.collect_epoch_minutes()
        )
        matches = match_events(new_events, new_events)
        if _SEEN_EVENTS in store:
            seen_events = seen.read_seen_keys(
                store, _SEEN_EVENTS, minutes, reach=telemetry.MAX_LAG_MICROS
            )
            matches = union_all(
                [
                    match_events(new_events, union_all([new_events, seen_events])),
                    match_events(seen_events, new_events),
                ]
            )
        return [
            seen.append_seen_keys(_SEEN_EVENTS, new_events),
            Append(TRACES, matches),
        ]

    run_keys = runs.select(
        "run_id", "ts", "model_name", "input_length", "model_version", "latency_ms"
    )
    events = union_all(
        [
            telemetry.select_record_keys(records),
            run_keys.dropna(subset=["ts", "model_name", "input_length"]),
        ]
    )
    return create_exactly_once_writer(events, root, build_changes)


def index_entities(records: DataFrame, root: str) -> DataStreamWriter:
    """Maintain counts and occurrence statistics for each entity in ``ENTITIES``.

    The table is bucketed by a hash of label and text, and each batch rewrites only the affected buckets.
    """

    def build_changes(store: TableStore, batch_df: DataFrame) -> list[Append]:
        bucket = store.bucket_of("label", "text")
        counts, affected_buckets = materialize_with_metrics(
            entities.entity_counts(batch_df), collect_partition_names(bucket)
        )
        if ENTITIES in store:
            counts = entities.merge_entity_counts(
                counts.unionByName(store.read(ENTITIES, affected_buckets))
            )
        return [Replace(ENTITIES, counts, bucket, partitions=affected_buckets)]

    return create_exactly_once_writer(records.dropna(subset="ts"), root, build_changes)
