"""Lightweight ML on the catalog: clustering of builds and imputation of missing base experience."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when

from entloom.operators.analytics import total_strength
from entloom.operators.catalog import KEY
from entloom.runtime import materialize, materialize_with_metrics, map_concurrently


def assign_clusters(
    vectors_df: DataFrame, k: int = 8, num_starts: int = 3, max_iterations: int = 100
) -> DataFrame:
    """Fit k-means on all rows and replace each row's ``vector`` with its ``cluster_id``.

    A single initialization often merges two true clusters, so the lowest-cost model of ``num_starts`` runs is used.
    """
    points_df, count = materialize_with_metrics(
        vectors_df.withColumn("vector", array_to_vector(col("vector"))), F.count("*")
    )
    if not count:
        return points_df.withColumn("cluster_id", lit(0)).drop("vector")

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            featuresCol="vector",
            predictionCol="cluster_id",
            k=k,
            seed=seed,
            maxIter=max_iterations,
        )
        # The block solver fails when it finds fewer than k distinct centroids.
        return kmeans.setSolver("row").fit(points_df)

    models = map_concurrently(points_df.sparkSession, fit_kmeans, range(num_starts))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points_df)
        .drop("vector")
    )


def leave_one_out_regression(
    df: DataFrame, feature_col: str, target_col: str
) -> DataFrame:
    """Add ``predicted`` from a least-squares fit of ``target_col`` on ``feature_col`` over all other rows.

    Both columns must hold integers. Each row subtracts its own terms from exact totals, so a single pass
    fits every row's model without target leakage.
    """
    x = col(feature_col).cast("decimal(19,0)")
    y = col(target_col).cast("decimal(19,0)")
    terms = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    row_terms = {
        name: when(y.isNotNull(), term).otherwise(0) for name, term in terms.items()
    }
    totals = df.agg(
        struct(*[F.sum(term).alias(name) for name, term in row_terms.items()])
    ).scalar()
    loo_totals = {
        name: (col("_totals")[name] - term).cast("double")
        for name, term in row_terms.items()
    }
    means = {
        f"_{name}": try_divide(total, loo_totals["n"])
        for name, total in loo_totals.items()
    }

    mean_x, mean_y = col("_x"), col("_y")
    variance = col("_xx") - mean_x * mean_x
    slope = when(
        variance > 1e-12 * col("_xx"), (col("_xy") - mean_x * mean_y) / variance
    ).otherwise(0.0)
    predicted = mean_y + slope * (col(feature_col) - mean_x)
    return (
        df.withColumn("_totals", totals)
        .withColumns(means)
        .select(*df.columns, predicted.alias("predicted"))
    )


def impute_experience(creatures_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Return each creature's total strength, stored base experience (if any) and leave-one-out estimate of it."""
    experience_df = creatures_df.groupBy(KEY).agg(
        F.max("base_experience").alias("base_experience")
    )
    training_df = materialize(
        total_strength(stats_df).dropna().join(experience_df, KEY)
    )
    return leave_one_out_regression(training_df, "total_strength", "base_experience")
