"""Model monitoring jobs based on the telemetry in ``prediction_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entloom.operators import monitoring
from entloom.sources.tables import read_table


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_runs")


def latency_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions by traffic, entity counts and exact latency percentiles."""
    return monitoring.version_report(_read_runs(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's median and tail latency."""
    return monitoring.estimate_percentiles(_read_runs(spark, data_dir))


def latency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of latency on input length per model, for capacity planning."""
    return monitoring.fit_latency_regression(_read_runs(spark, data_dir))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the predicted label distribution between consecutive versions of each model."""
    return monitoring.label_drift(_read_runs(spark, data_dir))
