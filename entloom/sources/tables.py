"""Input table schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entloom import files
from entloom.functions.spans import SPANS_TYPE

_RESPONSE_SCHEMA = "url string, attempt int, status int, body string, elapsed_ms int, fetched_at timestamp"

SCHEMAS = {
    "api_responses": _RESPONSE_SCHEMA,
    "api_responses_later": _RESPONSE_SCHEMA,
    "raw_payloads": "url string, payload string, fetched_at timestamp",
    "creature": "creature_id bigint, name string, height int, weight int, base_experience int",
    "creature_type": "creature_id bigint, type_name string",
    "creature_stats": "creature_id bigint, stat_name string, base_stat int",
    "creature_ability": "creature_id bigint, ability_name string, is_hidden boolean",
    "ner_models": "name string, preinstalled boolean, terms array<struct<term: string, label: string>>",
    "model_versions": "name string, version int, stage string, run_id string, description string, creation_ms bigint",
    "model_calls": "call_id bigint, ts timestamp, action string, model string, library_version string",
    "predict_requests": "request_id bigint, ts timestamp, text string, model string",
    "prediction_history": f"prediction_id string, input_text string, output {SPANS_TYPE}, model string, ts timestamp",
    "prediction_runs": (
        "run_id string, ts timestamp, run_name string, model_name string, model_version string, "
        "entity_labels string, num_entities int, latency_ms double, input_length int"
    ),
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to the Parquet file or directory for table ``name``."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
