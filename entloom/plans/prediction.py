"""Jobs that validate, route and score the requests in ``predict_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from entloom.frames import repartition_if_small
from entloom.functions.patterns import CONTACT_RULES, PAYMENT_RULES
from entloom.functions.text import strip
from entloom.operators import requests, routing
from entloom.operators.inference import (
    Extractor,
    RegexExtractor,
    WordListExtractor,
    explode_spans,
)
from entloom.operators.routing import RegistryLog
from entloom.operators.telemetry import SERVICE
from entloom.runtime import resolve_output_dir
from entloom.sources.tables import read_table
from entloom.stores.predictions import PredictionStore
from entloom.stores.registry import read_log
from entloom.stores.table_store import Replace, TableStore


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests")


def _select_input_texts(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.dropna(subset="text").select(*key_cols, strip("text").alias("input_text"))


def _read_supported_model_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    supported_models_df = read_table(spark, data_dir, "ner_models").select(
        col("name").alias("model")
    )
    requests_df = (
        _read_requests(spark, data_dir)
        .drop("ts")
        .join(supported_models_df, "model", "left_semi")
    )
    return _select_input_texts(requests_df.distinct(), "request_id", "model")


def request_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim and validate each request, and write valid and rejected requests to separate partitions."""
    store = TableStore(spark, resolve_output_dir(spark, output_dir, "requests"))
    validation_status = when(col("reject_reason").isNull(), "valid").otherwise(
        "rejected"
    )
    store.commit(
        Replace(
            "requests",
            requests.validate_requests(_read_requests(spark, data_dir).distinct()),
            validation_status,
            clustered=True,
        )
    )
    return store.read("requests").select(
        "request_id",
        col("input_text").alias("clean_text"),
        length("input_text").alias("input_length"),
        "reject_reason",
    )


def model_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unsupported model names used in predict, load and delete calls."""
    registry_log = RegistryLog.read(spark, data_dir)
    return requests.summarize_unsupported_usage(
        _read_requests(spark, data_dir), registry_log.calls, registry_log.models
    )


def model_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's model was available as of the request timestamp."""
    registry_log = RegistryLog.read(spark, data_dir)
    availability_df = routing.check_model_availability(
        _read_requests(spark, data_dir).drop("text"),
        registry_log.models,
        registry_log.calls,
    )
    return availability_df.select("request_id", "model", "decision")


def version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's active model version as of the request timestamp."""
    registry_log = RegistryLog.read(spark, data_dir)
    availability_df = routing.check_model_availability(
        _read_requests(spark, data_dir).drop("text"),
        registry_log.models,
        registry_log.calls,
    )
    return routing.with_model_version(availability_df, registry_log.versions).select(
        "request_id", "model", "model_version"
    )


def extract_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract amounts and dates from each request using regexes, with offsets into the trimmed text."""
    texts_df = _select_input_texts(
        _read_requests(spark, data_dir).select("request_id", "text").distinct(),
        "request_id",
    )
    return explode_spans(RegexExtractor(PAYMENT_RULES).extract(texts_df), "request_id")


def extract_document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract email addresses, IP addresses and phone numbers from a corpus of long documents."""
    texts_df = _select_input_texts(
        repartition_if_small(read_table(spark, data_dir, "documents")), "doc_id"
    )
    return explode_spans(RegexExtractor(CONTACT_RULES).extract(texts_df), "doc_id")


def model_inference(
    spark: SparkSession, data_dir: str, extractor: Extractor | None = None
) -> DataFrame:
    """Extract entities from each request using the requested model's word list, or ``extractor`` if provided."""
    extractor = extractor or WordListExtractor(
        read_table(spark, data_dir, "ner_models")
    )
    return explode_spans(
        extractor.extract(_read_supported_model_texts(spark, data_dir)), "request_id"
    )


def predict_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extractor: Extractor | None = None,
    registry_dir: str | None = None,
    service: str = SERVICE,
) -> DataFrame:
    """Validate, route and score all requests, append history and telemetry, and return each request's outcome.

    If ``registry_dir`` (the output directory of ``model_load``) is set, routing uses the registry persisted there.
    """
    store = PredictionStore(
        spark, resolve_output_dir(spark, output_dir, "predictions"), service
    )
    store.history.continue_after(read_table(spark, data_dir, "prediction_history"))
    store.score(
        _read_requests(spark, data_dir),
        read_log(spark, data_dir, registry_dir),
        extractor,
    )
    return store.outcomes()


def request_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request volume, invalid requests and distinct texts by model and day, with subtotals."""
    return requests.build_usage_rollup(_read_requests(spark, data_dir))


def distinct_texts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct input texts per model to measure redundant inference."""
    return requests.estimate_distinct_texts(_read_requests(spark, data_dir))
