"""End-to-end entity service job on persisted stores: load and delete models, score requests, list and count predictions."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from entloom import files
from entloom.frames import skew_aware_join
from entloom.operators import registry
from entloom.operators.inference import Extractor
from entloom.operators.telemetry import SERVICE
from entloom.runtime import resolve_output_dir
from entloom.sources.tables import read_table
from entloom.stores.listing import ListingStore
from entloom.stores.predictions import PredictionStore
from entloom.stores.registry import RegistryStore

logger = logging.getLogger(__name__)


def _open_registry_store(spark: SparkSession, root: str) -> RegistryStore:
    return RegistryStore(spark, files.join(root, "registry"))


def _run_service_once(
    root: str,
    models: DataFrame,
    calls: DataFrame,
    requests: DataFrame,
    service: str,
    extractor: Extractor | None,
) -> Row:
    """Run the service once, using only the state persisted under ``root``, and return its status."""
    registry_store = _open_registry_store(models.sparkSession, root)
    prediction_store = PredictionStore(models.sparkSession, root, service)
    registry_store.apply(calls, models, service)
    prediction_store.score(requests, registry_store.log(models), extractor)
    status = registry.status(
        registry_store.states(), prediction_store.history.read()
    ).first()
    logger.info(
        "%d predictions are stored; loaded models: %s",
        status.total_predictions,
        status.loaded_models,
    )
    return status


def service_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_from: str = "2025-03-10T00:00:00+00:00",
    service: str = SERVICE,
    extractor: Extractor | None = None,
) -> DataFrame:
    """Replay all calls and requests in two runs split at ``second_from``, and return the prediction history listing.

    Each run applies its calls to the persisted registry, then scores its requests against it. New records
    include their request ID, their model version and the final stage of that version.
    """
    root = resolve_output_dir(spark, output_dir, "service")
    models = read_table(spark, data_dir, "ner_models")
    calls, requests = (
        read_table(spark, data_dir, name)
        for name in ("model_calls", "predict_requests")
    )
    _open_registry_store(spark, root).initialize(
        read_table(spark, data_dir, "model_versions")
    )
    PredictionStore(spark, root).history.initialize(
        read_table(spark, data_dir, "prediction_history")
    )
    is_first_run = col("ts") < datetime.fromisoformat(second_from)
    for run_filter in (is_first_run, ~is_first_run):
        status = _run_service_once(
            root,
            models,
            calls.where(run_filter),
            requests.where(run_filter),
            service,
            extractor,
        )

    listing_store = ListingStore(spark, files.join(root, "listing"))
    listing_store.follow(PredictionStore(spark, root).history)
    version = col("version").cast("string").alias("model_version")
    grouped_versions = (
        _open_registry_store(spark, root)
        .versions()
        .groupBy(col("name").alias("model"), version)
    )
    listing_df = listing_store.in_brief("request_id", "model_version")
    joined_df = skew_aware_join(
        listing_df,
        grouped_versions.agg(F.max("stage").alias("final_stage")),
        ["model", "model_version"],
    )
    total_predictions = (
        lit(status.total_predictions).cast("bigint").alias("total_predictions")
    )
    return joined_df.select(
        *listing_df.drop("total").columns, "final_stage", "total", total_predictions
    )
