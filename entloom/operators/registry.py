"""Derive model registry versions, stages and availability from a log of load and delete calls.

A load installs a model, adds a version and makes it the only one in Production. A delete archives all
versions and blocks the model until its next load. Calls are not replayed sequentially: each effect
is derived from running counts over a model's calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
    timestamp_millis,
    when,
)

from entloom.frames import skew_aware_join, union_all
from entloom.functions.instants import iso_text
from entloom.functions.text import deterministic_id
from entloom.operators.ordering import (
    has_large_group,
    with_running_values,
    collapse_state_periods,
)
from entloom.operators.requests import MISSING_FIELD
from entloom.runtime import materialize

LOAD, DELETE = "load", "delete"
LOADED = "loaded"
DELETED = "deleted"
NOT_INSTALLED = "not_installed"
PRODUCTION, ARCHIVED = "Production", "Archived"
UNSUPPORTED = "unsupported"
NO_VERSION = "—"

CALL_ORDER = ("ts", "call_id")


def get_initial_states(models: DataFrame) -> DataFrame:
    """Return the ``state`` of each supported ``model`` before any calls are applied."""
    state = when(col("preinstalled"), LOADED).otherwise(NOT_INSTALLED)
    return models.select(col("name").alias("model"), state.alias("state"))


def normalize_versions(model_versions: DataFrame) -> DataFrame:
    """Convert a registry export to the internal schema, with ``created_at`` as a timestamp."""
    extra_columns = {
        "created_at": timestamp_millis("creation_ms"),
        "library_version": lit(None).cast("string"),
    }
    return model_versions.withColumns(extra_columns).drop("creation_ms")


def filter_supported_calls(calls: DataFrame, models: DataFrame) -> DataFrame:
    """Return the load and delete calls for models on the allow-list."""
    return calls.where(col("action").isin(LOAD, DELETE)).join(
        get_initial_states(models), "model", "left_semi"
    )


def _active_version_sort_key() -> Column:
    return struct(col("stage").eqNullSafe(PRODUCTION), "version")


def get_active_versions(versions: DataFrame) -> DataFrame:
    """Return each model's highest Production version, falling back to its highest version in any stage."""
    active_version = max_by(struct(*versions.columns), _active_version_sort_key())
    return (
        versions.dropna(subset="version")
        .groupBy("name")
        .agg(active_version.alias("active"))
        .select("active.*")
    )


def summarize_versions(versions: DataFrame) -> DataFrame:
    """Return each model's highest and active versions, with counts of Production and other non-archived versions."""
    in_production = col("stage").eqNullSafe(PRODUCTION)
    return (
        versions.dropna(subset="version")
        .groupBy(col("name").alias("model"))
        .agg(
            F.max("version").alias("highest_version"),
            max_by("version", _active_version_sort_key()).alias("active_version"),
            count_if(in_production).alias("in_production"),
            count_if(~in_production & ~col("stage").eqNullSafe(ARCHIVED)).alias(
                "otherwise_live"
            ),
        )
    )


def version_after_loads() -> Column:
    """Return ``highest_version`` incremented by ``loads``, or null if there are no stored versions and no loads."""
    incremented_version = coalesce("highest_version", lit(0)) + col("loads")
    return when(col("loads") > 0, incremented_version).otherwise(col("highest_version"))


def format_versions(versions: DataFrame) -> DataFrame:
    """Format versions for display, with the version number as a string and the creation time in ISO-8601."""
    return versions.dropna(subset="version").select(
        "name",
        col("version").cast("string"),
        "stage",
        "run_id",
        "description",
        iso_text("created_at").alias("created_at"),
    )


def _with_state_transitions(calls: DataFrame, states: DataFrame) -> DataFrame:
    """Return load and delete calls with the model's initial ``state`` and each call's resulting state as ``effect``."""
    sort_key = struct(*CALL_ORDER)
    is_load = col("action") == LOAD
    first_loads = (
        calls.where(is_load).groupBy("model").agg(F.min(sort_key).alias("first_load"))
    )
    is_installed = (col("state") != NOT_INSTALLED) | (sort_key >= col("first_load"))
    models = states.join(first_loads, "model", "left")
    calls_with_state = skew_aware_join(
        calls.where(col("action").isin(LOAD, DELETE)), models, ["model"]
    )
    return calls_with_state.withColumn(
        "effect", when(is_installed, when(is_load, LOADED).otherwise(DELETED))
    )


def compute_call_outcomes(
    calls: DataFrame, states: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each load and delete call with its ``status``, ``effect``, new ``version`` and ``versions_archived`` count.

    ``states`` and ``versions`` describe the registry before the first call.
    """
    effect = col("effect")
    load_count = col("loads")
    running_totals = with_running_values(
        _with_state_transitions(calls, states),
        ["model"],
        CALL_ORDER,
        sums={
            "loads": (effect == LOADED).cast("int"),
            "deletes": (effect == DELETED).cast("int"),
        },
        previous={"previous_effect": effect},
        split=has_large_group(calls, ["model"]),
    )
    call_status = (
        when(col("model").isNull() & (col("action") == LOAD), MISSING_FIELD)
        .when(col("state").isNull(), UNSUPPORTED)
        .when(effect.isNull(), "not_found")
        .when(effect == DELETED, "archived")
        .when((load_count == 1) & (col("state") == NOT_INSTALLED), "downloaded")
        .otherwise("already_available")
    )
    # A load leaves exactly one Production version. Only the first delete can also archive pre-existing versions.
    follows_load = col("previous_effect") == LOADED
    is_first_delete = col("deletes") == 1
    production_count = (
        when(follows_load, 1).when(is_first_delete, col("in_production")).otherwise(0)
    )
    other_stage_count = when(is_first_delete, col("otherwise_live")).otherwise(0)
    enriched_calls = skew_aware_join(
        running_totals, summarize_versions(versions), ["model"]
    ).fillna(0, ["in_production", "otherwise_live"])
    return enriched_calls.select(
        *calls.columns,
        call_status.alias("status"),
        "effect",
        when(effect == LOADED, version_after_loads()).alias("version"),
        when(effect == DELETED, production_count + other_stage_count)
        .otherwise(0)
        .alias("versions_archived"),
    )


def build_registration_runs(outcomes: DataFrame) -> DataFrame:
    """Return one registration run per newly created version, tagged with the call's ``service``."""
    return outcomes.dropna(subset="version").select(
        "call_id",
        *_registration_run_columns(),
        col("model").alias("model_name"),
        "version",
        "library_version",
        col("ts").alias("registered_at"),
        lit("model_registration").alias("event"),
        "service",
    )


def _registration_run_columns() -> list[Column]:
    has_version = col("version").isNotNull()
    return [
        when(has_version, concat(lit("register-"), "model")).alias("run_name"),
        when(has_version, deterministic_id("register", "model", "version")).alias(
            "run_id"
        ),
    ]


def build_load_results(outcomes: DataFrame) -> DataFrame:
    """Return the response to each load call, reflecting the registry state immediately after that call."""
    stage = when(col("version").isNotNull(), PRODUCTION).alias("stage")
    load_outcomes = outcomes.where(col("action") == LOAD)
    return load_outcomes.select(
        "call_id",
        "model",
        "status",
        col("version").cast("string"),
        stage,
        *_registration_run_columns(),
    )


def build_delete_results(outcomes: DataFrame) -> DataFrame:
    """Return the response to each delete call."""
    return outcomes.where(col("action") == DELETE).select(
        "call_id", "model", "status", "versions_archived"
    )


def _aggregate_net_effects(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.dropna(subset="effect")
        .groupBy("model")
        .agg(
            max_by("effect", struct(*CALL_ORDER)).alias("last_effect"),
            F.max("version").alias("last_version"),
            bool_or(col("effect") == DELETED).alias("was_deleted"),
        )
    )


def compute_final_versions(versions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return existing and newly created versions, each with its stage after all calls are applied."""
    new_versions = outcomes.dropna(subset="version").select(
        col("model").alias("name"),
        col("version").cast("int"),
        lit(PRODUCTION).alias("stage"),
        *_registration_run_columns(),
        concat_ws(" built with ", "model", "library_version").alias("description"),
        col("ts").alias("created_at"),
        "library_version",
    )
    net_effects = _aggregate_net_effects(outcomes).withColumnRenamed("model", "name")
    is_current = (col("version") == col("last_version")) & (
        col("last_effect") == LOADED
    )
    is_superseded = (col("stage") == PRODUCTION) & col("last_version").isNotNull()
    stage = (
        when(is_current, PRODUCTION)
        .when(col("was_deleted") | is_superseded, ARCHIVED)
        .otherwise(col("stage"))
    )
    return (
        skew_aware_join(union_all([versions, new_versions]), net_effects, ["name"])
        .withColumn("stage", stage)
        .select(*versions.columns)
    )


def compute_final_states(states: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the ``state`` of each ``model`` after all calls are applied."""
    return with_final_state(
        states.join(aggregate_calls(calls), "model", "left")
    ).select("model", "state")


def aggregate_calls(calls: DataFrame) -> DataFrame:
    """Return each model's ``loads`` and ``deletes`` counts and its ``last_call``, regardless of input row order."""
    action = col("action")
    return (
        calls.where(action.isin(LOAD, DELETE))
        .groupBy("model")
        .agg(
            count_if(action == LOAD).alias("loads"),
            count_if(action == DELETE).alias("deletes"),
            F.max(struct(*CALL_ORDER, "action")).alias("last_call"),
        )
    )


def with_final_state(call_totals: DataFrame) -> DataFrame:
    """Update ``state`` using the :func:`aggregate_calls` columns in the same row."""
    is_installed = (col("state") != NOT_INSTALLED) | (col("loads") > 0)
    last_action = when(is_installed, col("last_call.action"))
    state = (
        when(last_action == LOAD, LOADED)
        .when(last_action == DELETE, DELETED)
        .otherwise(col("state"))
    )
    return call_totals.withColumn("state", state)


def listing(versions: DataFrame, states: DataFrame) -> DataFrame:
    """List every registered model with its active version and whether it is loaded."""
    return _format_listing(
        _get_active_and_highest_versions(versions).join(states, "model", "left"),
        col("active"),
    )


def build_final_listing(
    versions: DataFrame, states: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return the :func:`listing` after all ``calls``, using per-model aggregates instead of per-call outcomes."""
    call_totals = with_final_state(states.join(aggregate_calls(calls), "model", "left"))
    is_deleted = col("state") == DELETED
    was_loaded = col("loads") > 0
    registered_models = (
        _get_active_and_highest_versions(versions)
        .join(call_totals, "model", "full")
        .where(col("is_registered") | was_loaded)
    )

    latest_version = version_after_loads().cast("int")
    updated_active_version = struct(
        latest_version.alias("version"),
        when(is_deleted, ARCHIVED).otherwise(PRODUCTION).alias("stage"),
        when(was_loaded, deterministic_id("register", "model", latest_version))
        .otherwise(col("highest_run"))
        .alias("run_id"),
    )
    return _format_listing(
        registered_models,
        when(was_loaded | is_deleted, updated_active_version).otherwise(col("active")),
    )


def _get_active_and_highest_versions(versions: DataFrame) -> DataFrame:
    sort_key = when(col("version").isNotNull(), _active_version_sort_key())
    return versions.groupBy(col("name").alias("model")).agg(
        max_by(struct("version", "stage", "run_id"), sort_key).alias("active"),
        F.max("version").alias("highest_version"),
        max_by("run_id", "version").alias("highest_run"),
        lit(True).alias("is_registered"),
    )


def _format_listing(models: DataFrame, active_version: Column) -> DataFrame:
    is_unversioned = active_version["version"].isNull()
    return models.select(
        col("model").alias("name"),
        when(is_unversioned, NO_VERSION)
        .otherwise(active_version["version"].cast("string"))
        .alias("version"),
        when(is_unversioned, NO_VERSION)
        .otherwise(active_version["stage"])
        .alias("stage"),
        col("state").eqNullSafe(LOADED).alias("loaded"),
        active_version["run_id"].alias("run_id"),
    )


def compute_availability_periods(states: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the periods during which each model was loaded, deleted or not yet installed."""
    transitions = _with_state_transitions(calls, states).select(
        "model", *CALL_ORDER, col("effect").alias("state")
    )
    timeline = materialize(union_all([states, transitions.dropna(subset="state")]))
    return (
        collapse_state_periods(timeline, ["model"], CALL_ORDER)
        .withColumnRenamed("model", "name")
        .drop("observations")
    )


def status(states: DataFrame, history: DataFrame) -> DataFrame:
    """Return a single row with the loaded models (bounded by the allow-list) and the stored prediction count."""
    loaded_summary = states.where(col("state") == LOADED).agg(
        array_join(sort_array(collect_list("model")), ",").alias("loaded_models"),
        count("*").alias("loaded_count"),
    )
    return loaded_summary.withColumn(
        "total_predictions", history.agg(count("*")).scalar()
    )
