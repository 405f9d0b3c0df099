"""Streaming jobs that process all available files in a table's directory and return the persisted output.

Each micro-batch reads up to ``max_batch_bytes`` of files. Rerun a job with the same ``output_dir`` to process the
files added since the last run. To run a query continuously, start its writer from :mod:`entloom.streaming` directly.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from entloom.operators.analytics import with_child_totals
from entloom.operators.catalog import ATTRIBUTES, KEY
from entloom.operators.revisions import with_provenance
from entloom.operators.routing import RegistryLog
from entloom.operators.telemetry import SERVICE
from entloom.runtime import resolve_output_dir
from entloom.sources.tables import read_table, table_path
from entloom.stores.catalog import CatalogStore
from entloom.stores.predictions import PredictionStore
from entloom.stores.registry import read_log
from entloom.stores.table_store import TableStore
from entloom.streaming import monitors, serving
from entloom.streaming.batches import (
    MAX_BATCH_BYTES,
    read_file_stream,
    run_available_now,
)
from entloom.streaming.catalog import merge_payloads


def _read_input_stream(
    spark: SparkSession, data_dir: str, table: str, max_batch_bytes: int
) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, table), table, max_batch_bytes)


def catalog_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert the stream of raw payloads into the four catalog tables."""
    root = resolve_output_dir(spark, output_dir, "catalog")
    run_available_now(
        merge_payloads(
            _read_input_stream(spark, data_dir, "raw_payloads", max_batch_bytes), root
        )
    )
    total_columns = ("num_types", "num_abilities", "total_strength")
    current_catalog = with_provenance(CatalogStore(spark, root).read())
    return with_child_totals(current_catalog, *total_columns).select(
        KEY, "fetched_at", *ATTRIBUTES, *total_columns
    )


def predict_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    registry_dir: str | None = None,
    service: str = SERVICE,
) -> DataFrame:
    """Score each incoming request exactly once, against the registry state as of the request's timestamp.

    If ``registry_dir`` (the output directory of ``model_load``) is set, the registry persisted there is used.
    """
    root = resolve_output_dir(spark, output_dir, "predictions")
    PredictionStore(spark, root).history.continue_after(
        read_table(spark, data_dir, "prediction_history")
    )
    requests = _read_input_stream(spark, data_dir, "predict_requests", max_batch_bytes)
    read_registry_log = partial(read_log, data_dir=data_dir, registry_dir=registry_dir)
    run_available_now(
        serving.score_requests(requests, root, read_registry_log, service=service)
    )
    return PredictionStore(spark, root).outcomes().drop("input_length")


def registry_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Track each model's availability and latest version from the stream of model calls."""
    root = resolve_output_dir(spark, output_dir, "model-states")
    registry_log = RegistryLog.read(spark, data_dir)
    run_available_now(
        serving.track_models(
            _read_input_stream(spark, data_dir, "model_calls", max_batch_bytes),
            root,
            registry_log.models,
            registry_log.versions,
        )
    )
    return TableStore(spark, root).read(serving.MODEL_STATES)


def request_rate_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain hourly counts of total and blank requests per model, deduplicating redelivered requests."""
    root = resolve_output_dir(spark, output_dir, "request-rates")
    run_available_now(
        monitors.count_requests(
            _read_input_stream(spark, data_dir, "predict_requests", max_batch_bytes),
            root,
        )
    )
    return TableStore(spark, root).read(monitors.HOURLY_REQUESTS)


def latency_window_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Aggregate latency per model over one-hour windows that slide every 15 minutes."""
    root = resolve_output_dir(spark, output_dir, "latency-windows")
    run_available_now(
        monitors.watch_latency(
            _read_input_stream(spark, data_dir, "prediction_runs", max_batch_bytes),
            root,
        )
    )
    return TableStore(spark, root).read(monitors.LATENCY_WINDOWS)


def history_run_match_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Join the history and telemetry streams to find each prediction's model version and latency."""
    root = resolve_output_dir(spark, output_dir, "traces")
    input_streams = [
        _read_input_stream(spark, data_dir, table, max_batch_bytes)
        for table in ("prediction_history", "prediction_runs")
    ]
    run_available_now(monitors.trace_predictions(*input_streams, root))
    return TableStore(spark, root).read(monitors.TRACES)


def entity_index_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain an index of the entities in the prediction stream, with counts and first and last seen timestamps."""
    root = resolve_output_dir(spark, output_dir, "entity-index")
    run_available_now(
        monitors.index_entities(
            _read_input_stream(spark, data_dir, "prediction_history", max_batch_bytes),
            root,
        )
    )
    return TableStore(spark, root).read(monitors.ENTITIES)
