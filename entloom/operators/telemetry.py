"""Build telemetry runs from predictions, and match logged runs to predictions without a shared unique key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    unix_micros,
    when,
)

from entloom.frames import skew_aware_join
from entloom.functions.instants import MICROS_PER_SECOND, period_index, utc_hour
from entloom.functions.spans import join_labels
from entloom.functions.text import deterministic_id

# Default service tag for telemetry runs.
SERVICE = "entloom"

# A run matches a record with the same model and input length written at most this long after the run.
MAX_LAG_MICROS = MICROS_PER_SECOND

_JOIN_KEYS = ["model_name", "input_length", "slot"]


def prediction_runs(records: DataFrame, service: str = SERVICE) -> DataFrame:
    """Build one run per history record, using the record's timestamp. The input text is excluded from telemetry.

    ``model_version`` and ``latency_ms`` are copied from the records if present, and are null otherwise.
    """

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            col(name)
            if name in records.columns
            else lit(None).cast(data_type).alias(name)
        )

    return records.select(
        deterministic_id("predict", "prediction_id").alias("run_id"),
        "prediction_id",
        "ts",
        concat(lit("predict-"), "model").alias("run_name"),
        col("model").alias("model_name"),
        column_or_null("model_version", "string"),
        join_labels(col("output")).alias("entity_labels"),
        array_size("output").alias("num_entities"),
        column_or_null("latency_ms", "double"),
        length("input_text").alias("input_length"),
        lit("prediction").alias("event"),
        lit(service).alias("service"),
    )


def select_record_keys(records: DataFrame) -> DataFrame:
    """Select each record's id and the columns used to match it to a run, dropping rows with nulls."""
    return records.select(
        "prediction_id",
        "ts",
        col("model").alias("model_name"),
        length("input_text").alias("input_length"),
    ).dropna()


def _time_slot() -> Column:
    return period_index("ts", MAX_LAG_MICROS)


def _explode_candidate_slots(runs: DataFrame) -> DataFrame:
    """Explode each run into the two time slots that can contain its record: its own and the next."""
    return runs.withColumn("slot", explode(array(_time_slot(), _time_slot() + 1)))


def _is_within_lag(run_ts_col: str) -> Column:
    return (unix_micros("ts") - unix_micros(run_ts_col)).between(0, MAX_LAG_MICROS)


def match_runs(record_keys: DataFrame, runs: DataFrame) -> DataFrame:
    """Return all matching pairs of :func:`select_record_keys` rows and runs, using an equi-join on time slots."""
    candidates = _explode_candidate_slots(runs).withColumnRenamed("ts", "run_ts")
    pairs = (
        record_keys.withColumn("slot", _time_slot())
        .join(candidates, _JOIN_KEYS)
        .where(_is_within_lag("run_ts"))
    )
    return pairs.select("prediction_id", "run_id", "model_version", "latency_ms")


def find_missing_runs(expected_runs: DataFrame, logged_runs: DataFrame) -> DataFrame:
    """Return the expected runs (from :func:`prediction_runs`) that have no match in ``logged_runs``."""
    return (
        _with_is_lost(expected_runs, logged_runs)
        .where("is_lost")
        .select(*expected_runs.columns)
    )


def compute_hourly_loss(records: DataFrame, logged_runs: DataFrame) -> DataFrame:
    """Return the count and fraction of records with no matching run, for each UTC hour that has records."""
    lost_count = count_if("is_lost")
    return (
        _with_is_lost(select_record_keys(records), logged_runs)
        .groupBy(utc_hour("ts").alias("hour_start"))
        .agg(
            count("*").alias("predictions"),
            lost_count.alias("lost"),
            (lost_count / count("*")).alias("lost_share"),
        )
    )


def _with_is_lost(expected_runs: DataFrame, logged_runs: DataFrame) -> DataFrame:
    """Add an ``is_lost`` column that flags rows with no matching logged run.

    Only the earliest run in a record's own slot and the latest run in the previous slot need checking:
    if any run matches, one of those does. Pre-aggregating to these two timestamps per join key avoids
    join fan-out, even during a burst of similar requests.
    """
    is_own_slot = col("slot") == _time_slot()
    slot_bounds = (
        _explode_candidate_slots(logged_runs)
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.min(when(is_own_slot, col("ts"))).alias("first_here"),
            F.max(when(~is_own_slot, col("ts"))).alias("last_before"),
        )
    )
    is_matched = (
        _is_within_lag("first_here") | _is_within_lag("last_before")
    ).eqNullSafe(True)
    return skew_aware_join(
        expected_runs.withColumn("slot", _time_slot()), slot_bounds, _JOIN_KEYS
    ).withColumn("is_lost", ~is_matched)
