"""Streaming queries for the service's main inputs: prediction requests and model calls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from entloom.operators import registry
from entloom.operators.inference import Extractor
from entloom.operators.routing import RegistryLog
from entloom.operators.telemetry import SERVICE
from entloom.runtime import ship_library
from entloom.stores.predictions import PredictionStore
from entloom.stores.table_store import Append, Replace, TableStore
from entloom.streaming.batches import (
    create_exactly_once_writer,
    create_foreach_batch_writer,
)

MODEL_STATES = "model_states"


def score_requests(
    requests: DataFrame,
    root: str,
    read_log: Callable[[SparkSession], RegistryLog],
    extractor: Extractor | None = None,
    service: str = SERVICE,
) -> DataStreamWriter:
    """Score each micro-batch and write the results to the :class:`PredictionStore` at ``root``.

    ``read_log`` is called for each batch, so model loads and deletes take effect without a restart.
    """

    def score_batch(batch_df: DataFrame, _: int) -> None:
        PredictionStore(batch_df.sparkSession, root, service).score(
            batch_df, read_log(batch_df.sparkSession), extractor
        )

    # Ship the package up front: inside foreachBatch it would only be added to the query's cloned session.
    ship_library(requests.sparkSession)
    return create_foreach_batch_writer(requests, root, score_batch)


def track_models(
    calls: DataFrame, root: str, models: DataFrame, versions: DataFrame
) -> DataStreamWriter:
    """Maintain the state and latest version of each called model in ``MODEL_STATES``.

    Streaming state is one row of aggregates per supported model, and none of them depends on arrival order.
    """

    def build_changes(_: TableStore, call_totals: DataFrame) -> list[Append]:
        totals_with_initial_state = call_totals.join(
            registry.get_initial_states(models), "model", "left"
        )
        states = registry.with_final_state(totals_with_initial_state).join(
            registry.summarize_versions(versions), "model", "left"
        )
        current_states = states.select(
            "model",
            "state",
            registry.version_after_loads().alias("newest_version"),
            "loads",
            "deletes",
            col("last_call.ts").alias("last_call_ts"),
        )
        return [Replace(MODEL_STATES, current_states)]

    call_totals = registry.aggregate_calls(
        registry.filter_supported_calls(calls, models)
    )
    return create_exactly_once_writer(call_totals, root, build_changes).outputMode(
        "complete"
    )
