"""Read and write prediction history as JSON Lines: nested records for storage, flat strings for export."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    to_json,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import StructType

from entloom.frames import with_column_evaluated_once
from entloom.functions.instants import iso_text
from entloom.functions.json_text import parse_object
from entloom.functions.spans import SPANS_TYPE
from entloom.operators import history
from entloom.runtime import materialize_with_metrics

logger = logging.getLogger(__name__)

_RECORD_SCHEMA = f"prediction_id string, input_text string, output {SPANS_TYPE}, model string, ts string"
_EXPORT_SCHEMA = "prediction_id string, input_text string, model string, output_json string, ts_text string"
_EXPORTED_SPANS_SCHEMA = (
    "array<struct<label: string, text: string, start: int, end: int>>"
)


class ImportResult(NamedTuple):
    """The successfully decoded records of an export and the number of records skipped."""

    records: DataFrame
    skipped: int


def write_records(records: DataFrame, folder: str) -> None:
    """Write records to a new folder as JSON Lines, with microsecond-precision timestamps."""
    records.select("prediction_id", *history.RECORD_FIELDS).withColumn(
        "ts", iso_text("ts")
    ).write.json(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each raw ``line`` with its parsed record and, if decoding fails, an error code in ``problem``."""
    return _with_problem(
        _read_json_lines(spark, folder, _RECORD_SCHEMA).withColumn(
            "ts", try_to_timestamp("ts")
        )
    )


def export_records(records: DataFrame, folder: str) -> None:
    """Export valid records to a new folder as five string columns, with JSON spans and ISO-8601 timestamps."""
    history.filter_valid_records(records).select(
        "prediction_id",
        "input_text",
        "model",
        to_json(col("output").cast(_EXPORTED_SPANS_SCHEMA)).alias("output_json"),
        iso_text("ts").alias("ts_text"),
    ).write.json(folder)


def import_records(spark: SparkSession, folder: str) -> ImportResult:
    """Read an export, adding typed ``output`` and ``ts`` columns to its five string columns."""
    wrapped_json = concat(lit('{"spans":'), "output_json", lit("}"))
    output = parse_object(
        wrapped_json, StructType.fromDDL(f"spans {_EXPORTED_SPANS_SCHEMA}")
    )["spans"].cast(SPANS_TYPE)
    typed = _read_json_lines(spark, folder, _EXPORT_SCHEMA).withColumns(
        {"output": output, "ts": try_to_timestamp("ts_text")}
    )
    decoded, skipped_count = materialize_with_metrics(
        _with_problem(typed).drop("line"), count("problem")
    )
    if skipped_count:
        logger.warning(
            "Skipped %d records of %s that do not decode", skipped_count, folder
        )
    return ImportResult(
        decoded.where(col("problem").isNull()).drop("problem"), skipped_count
    )


def _read_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    lines = spark.read.text(folder).toDF("line").where(col("line") != "")
    parsed = with_column_evaluated_once(
        lines, "record", parse_object(col("line"), StructType.fromDDL(schema))
    )
    return parsed.select(
        "line", col("record").isNotNull().alias("is_object"), "record.*"
    )


def _with_problem(records: DataFrame) -> DataFrame:
    parse_error = when(~col("is_object"), "bad_json").when(
        col("prediction_id").isNull(), "missing_field"
    )
    return records.withColumn(
        "problem", coalesce(parse_error, history.decode_error())
    ).drop("is_object")
