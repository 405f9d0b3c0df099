"""Model registry jobs that apply ``model_calls`` to ``model_versions`` and ``ner_models``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from entloom.operators import registry
from entloom.operators.telemetry import SERVICE
from entloom.runtime import materialize, resolve_output_dir
from entloom.sources.tables import read_table
from entloom.stores.predictions import PredictionStore
from entloom.stores.registry import RegistryStore


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_calls")


def _read_initial_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.get_initial_states(read_table(spark, data_dir, "ner_models"))


def _read_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.normalize_versions(read_table(spark, data_dir, "model_versions"))


def _load_final_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.compute_final_states(
        _read_initial_states(spark, data_dir), _read_calls(spark, data_dir)
    )


def _load_final_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_versions_df = _read_stored_versions(spark, data_dir)
    outcomes_df = registry.compute_call_outcomes(
        _read_calls(spark, data_dir),
        _read_initial_states(spark, data_dir),
        stored_versions_df,
    )
    return registry.compute_final_versions(stored_versions_df, materialize(outcomes_df))


def _apply_calls_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, service: str
) -> RegistryStore:
    store = RegistryStore(spark, resolve_output_dir(spark, output_dir, "registry"))
    store.initialize(read_table(spark, data_dir, "model_versions"))
    store.apply(
        _read_calls(spark, data_dir), read_table(spark, data_dir, "ner_models"), service
    )
    return store


def model_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: str = SERVICE,
) -> DataFrame:
    """Apply the calls to the persisted registry and return each load call's status and promoted version."""
    return registry.build_load_results(
        _apply_calls_to_store(spark, data_dir, output_dir, service).outcomes()
    )


def model_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: str = SERVICE,
) -> DataFrame:
    """Apply the calls to the persisted registry and return each delete call's status and archived version count."""
    return registry.build_delete_results(
        _apply_calls_to_store(spark, data_dir, output_dir, service).outcomes()
    )


def registry_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: str = SERVICE,
) -> DataFrame:
    """Apply the calls to the persisted registry and return every version with its final stage."""
    versions_df = (
        _apply_calls_to_store(spark, data_dir, output_dir, service)
        .versions()
        .dropna(subset="version")
    )
    return versions_df.select(
        "name", "version", "stage", "created_at", "library_version"
    )


def registry_register(
    spark: SparkSession, data_dir: str, service: str = SERVICE
) -> DataFrame:
    """Return the registration run for each version created by a load call."""
    initial_dfs = _read_initial_states(spark, data_dir), _read_stored_versions(
        spark, data_dir
    )
    calls_df = _read_calls(spark, data_dir).withColumn("service", lit(service))
    return registry.build_registration_runs(
        registry.compute_call_outcomes(calls_df, *initial_dfs)
    )


def registry_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions that are in Production after all calls."""
    production_df = _load_final_versions(spark, data_dir).where(
        col("stage") == registry.PRODUCTION
    )
    return production_df.dropna(subset="version").select(
        "name", "version", "created_at"
    )


def registry_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions moved to Archived by a delete call or by the promotion of a newer version."""
    is_archived = col("stage") == registry.ARCHIVED
    before_df = _read_stored_versions(spark, data_dir)
    after_df = _load_final_versions(spark, data_dir)
    newly_archived_df = after_df.where(is_archived).join(
        before_df.where(is_archived), ["name", "version"], "left_anti"
    )
    return newly_archived_df.select("name", "version", "created_at")


def registry_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's active version: the highest in Production, falling back to the highest overall."""
    return registry.format_versions(
        registry.get_active_versions(_read_stored_versions(spark, data_dir))
    )


def version_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version after all calls, with its creation time formatted as an ISO-8601 string."""
    return registry.format_versions(_load_final_versions(spark, data_dir))


def model_listing(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """List every registered model after all calls, with its active version and whether it is loaded.

    If ``registry_dir`` (the output directory of an earlier job) is set, list the registry persisted there instead.
    """
    if registry_dir:
        return RegistryStore(spark, registry_dir).listing()
    initial_dfs = _read_stored_versions(spark, data_dir), _read_initial_states(
        spark, data_dir
    )
    return registry.build_final_listing(*initial_dfs, _read_calls(spark, data_dir))


def model_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each supported model was loaded, deleted or not yet installed."""
    return registry.compute_availability_periods(
        _read_initial_states(spark, data_dir), _read_calls(spark, data_dir)
    )


def status_summary(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    predictions_dir: str | None = None,
) -> DataFrame:
    """Return the service status: the loaded models and the number of stored predictions.

    Set ``registry_dir`` or ``predictions_dir`` to report on an earlier job's output instead of the input tables.
    """
    states_df = (
        RegistryStore(spark, registry_dir).states()
        if registry_dir
        else _load_final_states(spark, data_dir)
    )
    if predictions_dir:
        return registry.status(
            states_df, PredictionStore(spark, predictions_dir).history.read()
        )
    return registry.status(states_df, read_table(spark, data_dir, "prediction_history"))
