"""Model monitoring metrics from telemetry: latency statistics and label drift between versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    percentile_approx,
    split,
    sqrt,
    try_divide,
    var_pop,
    when,
    window,
)

from entloom.frames import skew_aware_join
from entloom.functions.spans import NO_LABELS
from entloom.functions.text import parse_unsigned_int
from entloom.operators.ordering import with_running_values
from entloom.runtime import materialize


def _has_finite_latency() -> Column:
    # NaN sorts above infinity in Spark, so this excludes NaN too.
    return F.abs("latency_ms") < float("inf")


def filter_timed_runs(runs_df: DataFrame) -> DataFrame:
    """Return the runs that have a model name and a finite latency."""
    return runs_df.where(col("model_name").isNotNull() & _has_finite_latency())


def version_report(
    runs_df: DataFrame, percentiles: Sequence[int] = (50, 95)
) -> DataFrame:
    """Compute run counts, mean entity count and exact nearest-rank latency percentiles per model version.

    Percentiles come from a cumulative histogram, so no single task has to hold all of a version's latencies.
    """
    keys = ["model_name", "model_version"]
    histogram_df = materialize(
        runs_df.dropna(subset=keys)
        .groupBy(*keys, when(_has_finite_latency(), col("latency_ms")).alias("latency"))
        .agg(
            count("*").alias("runs"),
            F.sum("num_entities").alias("found"),
            count("num_entities").alias("counted"),
        )
    )
    timed_count = when(col("latency").isNotNull(), col("runs")).otherwise(0)
    ranked_df = with_running_values(
        histogram_df, keys, ["latency"], sums={"rank": timed_count}
    )
    with_totals_df = skew_aware_join(
        ranked_df, histogram_df.groupBy(*keys).agg(F.sum(timed_count).alias("n")), keys
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("rank") * 100 >= col("n") * percent, col("latency"))
        ).alias(f"p{percent}_ms")

    return with_totals_df.groupBy(*keys).agg(
        F.sum("runs").alias("runs"),
        F.sum(timed_count).alias("timed_runs"),
        try_divide(F.sum(col("latency") * col("runs")), F.sum(timed_count)).alias(
            "mean_ms"
        ),
        *map(percentile, percentiles),
        F.max("latency").alias("max_ms"),
        try_divide(F.sum("found"), F.sum("counted")).alias("mean_entities"),
    )


def estimate_percentiles(
    runs_df: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate each model's latency percentiles from one mergeable sketch, with a rank error of ``1 / accuracy``."""
    estimates = percentile_approx(
        "latency_ms", [percent / 100 for percent in percentiles], accuracy
    )
    approx_df = (
        filter_timed_runs(runs_df)
        .groupBy("model_name")
        .agg(count("*").alias("runs"), estimates.alias("latency_ms"))
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), "latency_ms")
    return approx_df.select("model_name", "runs", inline(pairs)).select(
        "model_name", "percentile", "runs", "latency_ms"
    )


def fit_latency_regression(
    runs_df: DataFrame, min_distinct_lengths: int = 3
) -> DataFrame:
    """Fit a least-squares regression of latency on input length for each model, and report its RMSE.

    The runs are scanned once and aggregated to a count, mean and variance per model and length, which is enough
    to compute both the fit and its residuals exactly. The coefficients and RMSE are null for a model with fewer
    than ``min_distinct_lengths`` distinct lengths.
    """
    n, x, y = col("n"), col("x"), col("y")
    length_stats_df = materialize(
        filter_timed_runs(runs_df)
        .dropna(subset="input_length")
        .groupBy("model_name", col("input_length").cast("double").alias("x"))
        .agg(
            count("*").alias("n"),
            avg("latency_ms").alias("y"),
            var_pop("latency_ms").alias("spread"),
        )
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    means_df = length_stats_df.groupBy("model_name").agg(
        weighted_mean(x).alias("mean_x"), weighted_mean(y).alias("mean_y")
    )
    with_means_df = skew_aware_join(length_stats_df, means_df, ["model_name"])
    dx, dy = x - col("mean_x"), y - col("mean_y")
    fitted_slope = when(
        count("*") >= min_distinct_lengths,
        try_divide(weighted_mean(dx * dy), weighted_mean(dx * dx)),
    )
    slopes_df = with_means_df.groupBy("model_name").agg(fitted_slope.alias("slope"))
    slope = col("slope")
    return (
        skew_aware_join(with_means_df, slopes_df, ["model_name"])
        .groupBy("model_name")
        .agg(
            F.sum(n).alias("runs"),
            F.max(col("mean_y") - slope * col("mean_x")).alias("intercept_ms"),
            F.max(slope).alias("ms_per_char"),
            sqrt(weighted_mean(col("spread") + (dy - slope * dx) ** 2)).alias(
                "rmse_ms"
            ),
        )
    )


def latency_windows(
    runs_df: DataFrame,
    window_duration: str = "60 minutes",
    slide: str = "15 minutes",
    slow_threshold_ms: float = 100.0,
) -> DataFrame:
    """Compute run count, slow run count and mean and max latency per model and sliding window. Supports streaming."""
    return (
        filter_timed_runs(runs_df)
        .groupBy(window("ts", window_duration, slide), "model_name")
        .agg(
            count("*").alias("runs"),
            count_if(col("latency_ms") > slow_threshold_ms).alias("slow_runs"),
            avg("latency_ms").alias("mean_ms"),
            F.max("latency_ms").alias("max_ms"),
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def label_drift(runs_df: DataFrame) -> DataFrame:
    """Compute the total variation distance between each version's label distribution and the previous version's.

    Label shares sum to one, so the increases and decreases cancel out: half the sum of absolute differences
    equals the sum of the increases, and only the labels of the newer version need to be compared.
    """
    version_keys = ["model_name", "version"]
    labelled_runs_df = (
        runs_df.withColumn(
            "version", parse_unsigned_int(col("model_version"), 9).cast("int")
        )
        .where(col("entity_labels") != NO_LABELS)
        .dropna(subset=version_keys)
    )
    labels_df = labelled_runs_df.select(
        *version_keys, explode(split("entity_labels", ",")).alias("label")
    )
    counts_df = materialize(
        labels_df.where(col("label") != "").groupBy(*version_keys, "label").count()
    )

    totals_df = counts_df.groupBy(*version_keys).agg(F.sum("count").alias("labels"))
    lag_columns = {"previous_version": col("version"), "previous_labels": col("labels")}
    versions_df = with_running_values(
        totals_df, ["model_name"], ["version"], previous=lag_columns
    )
    previous_df = counts_df.toDF(
        "model_name", "previous_version", "label", "previous_count"
    )
    joined_df = skew_aware_join(counts_df, versions_df, version_keys).join(
        previous_df, previous_df.columns[:3], "left"
    )

    share = col("count") / col("labels")
    previous_share = coalesce("previous_count", lit(0)) / col("previous_labels")
    share_increase = when(
        previous_share.isNotNull(), greatest(share - previous_share, lit(0.0))
    )
    drift = when(F.sum(share_increase) > 1, 1.0).otherwise(F.sum(share_increase))
    return joined_df.groupBy(*version_keys, "labels", "previous_version").agg(
        drift.alias("drift")
    )
