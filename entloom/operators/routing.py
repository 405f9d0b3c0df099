"""Resolve model availability and version as of each request's timestamp."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from entloom.frames import skew_aware_join, union_all
from entloom.functions.instants import MICROS_PER_HOUR, period_index
from entloom.operators import registry
from entloom.operators.ordering import max_group_rows, with_running_values
from entloom.operators.requests import validate_requests
from entloom.runtime import materialize
from entloom.sources.tables import read_table

ACCEPTED = "accepted"
UNKNOWN_VERSION = "unknown"

_CALLS_PER_SLOT = 8


class RegistryLog(NamedTuple):
    """The model allow-list, a snapshot of the stored versions, and the calls made since that snapshot."""

    models: DataFrame
    versions: DataFrame
    calls: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RegistryLog:
        """Read the current contents of the three registry tables from ``data_dir``."""
        return cls(
            *[
                read_table(spark, data_dir, name)
                for name in ("ner_models", "model_versions", "model_calls")
            ]
        )


def check_model_availability(
    requests: DataFrame, models: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return each distinct request with its ``decision`` and its model's ``loads`` count as of the request time.

    This is an as-of join implemented as a single equi-join on model and time slot. The periods are materialized
    first so that Spark can broadcast them based on their actual size, or otherwise split a skewed slot. A slot is
    at most one hour, and shorter if the busiest model has many calls.
    """
    states = registry.get_initial_states(models)
    supported_calls = registry.filter_supported_calls(calls, models).select(
        "model", *registry.CALL_ORDER, "action"
    )
    duration_micros = unix_micros(F.max("ts")) - unix_micros(F.min("ts"))
    call_stats = calls.groupBy("model").agg(
        struct(count("*"), duration_micros).alias("activity")
    )
    max_call_count, busiest_duration_micros = call_stats.agg(F.max("activity")).first()[
        0
    ] or (1, 0)
    slot_micros = min(
        max(_CALLS_PER_SLOT * busiest_duration_micros, MICROS_PER_HOUR)
        // max_call_count
        + 1,
        MICROS_PER_HOUR,
    )

    def with_time_slot(df: DataFrame) -> DataFrame:
        return df.withColumn("slot", period_index("ts", slot_micros))

    request_slots = (
        with_time_slot(requests)
        .select("model", "slot")
        .distinct()
        .join(states, "model", "left_semi")
    )
    periods = _build_slot_periods(
        with_time_slot(supported_calls),
        request_slots,
        split=max_call_count > max_group_rows(requests.sparkSession),
    )
    decision = (
        when(
            (col("state") == registry.NOT_INSTALLED) & (col("loads") == 0),
            "not_available",
        )
        .when(col("last_action") == registry.DELETE, registry.DELETED)
        .otherwise(ACCEPTED)
    )
    periods = materialize(
        periods.join(states, "model")
        .withColumn("decision", decision)
        .drop("state", "last_action")
    )
    periods = periods.withColumnsRenamed(
        {"model": "period_model", "slot": "period_slot"}
    )

    has_started = coalesce(col("valid_from") <= col("ts"), lit(True))
    has_ended = coalesce(col("valid_to") <= col("ts"), lit(False))
    join_conditions = [
        col("model") == col("period_model"),
        col("slot") == col("period_slot"),
        has_started,
        ~has_ended,
    ]
    joined_df = with_time_slot(requests.distinct()).join(
        periods, join_conditions, "left"
    )
    return joined_df.select(*requests.columns, "decision", "loads").fillna(
        {"decision": registry.UNSUPPORTED, "loads": 0}
    )


def _build_slot_periods(calls: DataFrame, slots: DataFrame, split: bool) -> DataFrame:
    """Build validity periods starting at each slot's start and at each call. A null bound means the slot boundary."""
    timeline = with_running_values(
        union_all([calls, slots]),
        ["model"],
        ["slot", *registry.CALL_ORDER],
        sums={"loads": (col("action") == registry.LOAD).cast("int")},
        previous={"earlier_action": col("action")},
        split=split,
    )
    next_call_ts = lead("ts").over(
        Window.partitionBy("model", "slot").orderBy(*registry.CALL_ORDER)
    )
    periods = timeline.select(
        "model",
        "slot",
        "loads",
        coalesce("action", "earlier_action").alias("last_action"),
        col("ts").alias("valid_from"),
        next_call_ts.alias("valid_to"),
    )
    return periods.where(coalesce(col("valid_from") < col("valid_to"), lit(True)))


def with_model_version(checked_requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the ``model_version`` active at request time, or ``unknown``, to the output of :func:`check_model_availability`."""
    # After a load the latest version is in Production; after a delete none is. In both cases the latest is active.
    has_registry_changes = (col("loads") > 0) | (col("decision") == registry.DELETED)
    version = when(has_registry_changes, registry.version_after_loads()).otherwise(
        col("active_version")
    )
    return skew_aware_join(
        checked_requests, registry.summarize_versions(versions), ["model"]
    ).select(
        *checked_requests.columns,
        coalesce(version.cast("string"), lit(UNKNOWN_VERSION)).alias("model_version"),
    )


def route_requests(requests: DataFrame, registry_log: RegistryLog) -> DataFrame:
    """Return each distinct request's ``outcome`` and, if accepted, its ``model_version``. The request text is dropped."""
    routed_df = with_model_version(
        check_model_availability(
            validate_requests(requests).drop("input_text"),
            registry_log.models,
            registry_log.calls,
        ),
        registry_log.versions,
    )
    outcome = coalesce("reject_reason", "decision")
    version = when(outcome == ACCEPTED, col("model_version"))
    return routed_df.select(
        "request_id",
        "ts",
        "model",
        outcome.alias("outcome"),
        version.alias("model_version"),
    )
