"""Jobs that store, list, export, expire and audit ``prediction_history``."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, lit, unix_micros, when

from entloom.frames import repartition_if_small, union_all
from entloom.functions.instants import utc_day
from entloom.operators import history, telemetry
from entloom.operators.ordering import number_rows
from entloom.runtime import materialize, new_unique_path, resolve_output_dir
from entloom.sources.tables import read_table
from entloom.stores import history_files
from entloom.stores.history import HistoryStore
from entloom.stores.listing import ListingStore
from entloom.stores.predictions import PredictionStore
from entloom.stores.table_store import save_tables
from entloom.stores.telemetry import TelemetryStore

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_history")


def history_count(
    spark: SparkSession, data_dir: str, predictions_dir: str | None = None
) -> DataFrame:
    """Count the predictions ever written, those still stored, and those that are valid for listing.

    If ``predictions_dir`` (a scoring job's output directory) is given, count the history saved there instead.
    """
    if predictions_dir:
        return PredictionStore(spark, predictions_dir).history.counts()
    return history.counts(_read_history(spark, data_dir))


def history_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    newest_first: bool = True,
    predictions_dir: str | None = None,
) -> DataFrame:
    """Save the full history as a sorted listing, skipping and counting malformed records.

    If ``predictions_dir`` (a scoring job's output directory) is given, list the history saved there instead.
    """
    records = (
        PredictionStore(spark, predictions_dir).history.read()
        if predictions_dir
        else _read_history(spark, data_dir)
    )
    listing = ListingStore(spark, resolve_output_dir(spark, output_dir, "listing"))
    listing.save(records, newest_first)
    return listing.in_brief()


def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids, starting at 1, to the valid records in chronological order."""
    records = history.filter_valid_records(_read_history(spark, data_dir)).select(
        "prediction_id", "ts"
    )
    numbered = number_rows(records, history.chronological_order(), "record_id").rows
    return numbered.select(col("record_id").cast("string"), "prediction_id")


def history_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_from: str = "2025-02-03T00:00:00+00:00",
) -> DataFrame:
    """Append the valid records to a history store with new ids, in two batches split at ``second_from``.

    Each append reopens the store, so the second batch continues the id sequence from persisted state alone.
    Records appended by a previous run are skipped.
    """
    root = resolve_output_dir(spark, output_dir, "history")
    records = history.filter_valid_records(_read_history(spark, data_dir)).withColumn(
        "earlier_id", col("prediction_id")
    )
    existing = HistoryStore(spark, root).read()
    if "earlier_id" in existing.columns:
        records = records.join(existing, "earlier_id", "left_anti")
    is_first_batch = col("ts") < datetime.fromisoformat(second_from)
    for batch_filter in (is_first_batch, ~is_first_batch):
        HistoryStore(spark, root).append(
            records.where(batch_filter), history.chronological_order()
        )
    stored = HistoryStore(spark, root).read()
    return stored.select(
        col("prediction_id").alias("record_id"),
        col("earlier_id").alias("prediction_id"),
        utc_day("ts").alias("day"),
        array_size("output").alias("num_entities"),
    )


def history_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history as JSON Lines, read it back with schema validation and quarantine malformed records."""
    root = resolve_output_dir(spark, output_dir, "history-files")
    records_dir = new_unique_path(root, "records")
    history_files.write_records(
        repartition_if_small(_read_history(spark, data_dir)), records_dir
    )
    is_valid = col("problem").isNull()
    decoded = history_files.read_records(spark, records_dir)
    records = materialize(decoded.withColumn("line", when(~is_valid, col("line"))))
    save_tables(
        root,
        quarantine=records.where(~is_valid).select("prediction_id", "problem", "line"),
    )
    values = {name: col(name) for name in ("input_text", "model", "ts")} | {
        "num_entities": array_size("output")
    }
    return records.select(
        "prediction_id",
        "problem",
        *[when(is_valid, v).alias(name) for name, v in values.items()],
    )


def history_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history to a new subdirectory as five string fields per record, and return the re-imported rows."""
    export_dir = new_unique_path(
        resolve_output_dir(spark, output_dir, "history-export"), "records"
    )
    history_files.export_records(
        repartition_if_small(_read_history(spark, data_dir)), export_dir
    )
    imported = history_files.import_records(spark, export_dir).records
    restored_columns = {
        "restored_ts": col("ts"),
        "restored_entities": array_size("output"),
    }
    return imported.withColumns(restored_columns).drop("ts", "output")


def history_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ttl_seconds: int = 604_800,
    now: str | None = None,
) -> DataFrame:
    """Expire stored records that are at least ``ttl_seconds`` old, and count retained and expired records by day.

    ``now`` is an ISO-8601 timestamp and defaults to the timestamp of the latest record.
    """
    records = _read_history(spark, data_dir)
    store = HistoryStore(spark, resolve_output_dir(spark, output_dir, "history"))
    store.initialize(records)
    expired = store.expire(
        timedelta(seconds=ttl_seconds),
        datetime.fromisoformat(now) if now else _get_latest_timestamp(records),
    )
    flagged = union_all(
        [
            store.read().withColumn("is_kept", lit(True)),
            expired.withColumn("is_kept", lit(False)),
        ]
    )
    return flagged.groupBy(utc_day("ts").alias("day")).agg(
        count_if("is_kept").alias("kept"), count_if(~col("is_kept")).alias("expired")
    )


def _get_latest_timestamp(records: DataFrame) -> datetime:
    return _EPOCH + timedelta(
        microseconds=records.agg(F.max(unix_micros("ts"))).first()[0] or 0
    )


def span_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored spans that have null fields, are out of range or order, or do not match the input text."""
    return history.find_invalid_spans(_read_history(spark, data_dir))


def prediction_telemetry(
    spark: SparkSession, data_dir: str, service: str = telemetry.SERVICE
) -> DataFrame:
    """Derive a telemetry run for each valid prediction, using only the fields available in the history."""
    runs = telemetry.prediction_runs(
        history.filter_valid_records(_read_history(spark, data_dir)), service
    )
    return runs.drop("model_version", "latency_ms")


def telemetry_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: str = telemetry.SERVICE,
) -> DataFrame:
    """Backfill and save telemetry for predictions that have no logged run."""
    store = TelemetryStore(
        spark, resolve_output_dir(spark, output_dir, "telemetry"), service
    )
    backfilled = store.backfill(
        _read_history(spark, data_dir), read_table(spark, data_dir, "prediction_runs")
    )
    return backfilled.select(
        "prediction_id",
        "run_name",
        "model_name",
        "entity_labels",
        "num_entities",
        "input_length",
    )


def telemetry_loss_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid predictions with missing telemetry by hour, to distinguish outages from sporadic losses."""
    runs = read_table(spark, data_dir, "prediction_runs")
    return telemetry.compute_hourly_loss(
        history.filter_valid_records(_read_history(spark, data_dir)), runs
    )
