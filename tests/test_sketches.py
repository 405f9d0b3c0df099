"""Check that approximate reports stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, floor, lit, sqrt, struct, when

from entloom.operators.entities import frequent_entities
from entloom.operators.requests import estimate_distinct_texts
from entloom.plans import entities, monitoring, prediction
from entloom.plans.shared_sql import MENTIONS_CTE
from tests.support import rows_of, fetch_sql_rows


def test_latency_percentiles_are_within_rank_error_bound(spark, any_data):
    latencies_sql = """
        SELECT model_name, list(latency_ms) FROM prediction_runs
        WHERE model_name IS NOT NULL AND isfinite(latency_ms) GROUP BY 1"""
    latencies = dict(fetch_sql_rows(latencies_sql, any_data))
    estimates = rows_of(monitoring.latency_quantiles_approx(spark, any_data))
    expected = [
        (model, percentile, len(values))
        for model, values in latencies.items()
        for percentile in (50, 95, 99)
    ]
    assert [row[:3] for row in estimates] == expected
    for model, percentile, run_count, estimate in estimates:
        assert estimate in latencies[model]
        assert (
            sum(value < estimate for value in latencies[model])
            <= (percentile / 100 + 0.002) * run_count + 1
        )
        assert (
            sum(value <= estimate for value in latencies[model])
            >= (percentile / 100 - 0.002) * run_count - 1
        )


def test_distinct_text_estimates_are_within_tolerance(spark, any_data):
    texts_by_model = defaultdict(set)
    for model, text in fetch_sql_rows(
        "SELECT model, text FROM predict_requests WHERE model IS NOT NULL", any_data
    ):
        if text and text.strip():
            texts_by_model[model].add(text.strip())
            texts_by_model[None].add(text.strip())
    estimates = dict(rows_of(prediction.distinct_texts_approx(spark, any_data)))
    assert estimates == pytest.approx(
        {model: len(texts) for model, texts in texts_by_model.items()}, rel=0.03
    )


def test_distinct_text_estimates_when_cardinality_exceeds_sketch_size(spark):
    text = (col("id") % 400_001).cast("string").alias("text")
    requests_df = spark.range(0, 1_000_000, 1, 8).select(
        (col("id") % 2).cast("string").alias("model"), text
    )
    estimates = dict(rows_of(estimate_distinct_texts(requests_df)))
    assert estimates == pytest.approx(
        {None: 400_001, "0": 400_001, "1": 400_001}, rel=0.03
    )


def assert_reports_heavy_hitters(reported, exact_counts: Counter):
    total = exact_counts.total()
    assert {row[:2] for row in reported} >= {
        entity for entity, count in exact_counts.items() if count >= 0.001 * total
    }
    for label, text, mentions, total_mentions in reported:
        assert exact_counts[label, text] >= 0.0008 * total
        assert abs(mentions - exact_counts[label, text]) <= 0.0001 * total
        assert total_mentions == total


def test_frequent_entities(spark, any_data):
    mentions_sql = f"WITH {MENTIONS_CTE} SELECT label, text FROM mentions WHERE label IS NOT NULL AND text IS NOT NULL"
    reported = rows_of(entities.frequent_entities_approx(spark, any_data))
    assert_reports_heavy_hitters(
        reported, Counter(fetch_sql_rows(mentions_sql, any_data))
    )


def test_frequent_entities_when_cardinality_exceeds_sketch_size(spark):
    permuted_id = col("id") * 7919 % 1_000_000
    text = (
        when(permuted_id < 400_000, floor(sqrt(permuted_id)))
        .otherwise(permuted_id)
        .cast("string")
    )
    output = array(struct(lit("ORG").alias("label"), text.alias("text")))
    reported = rows_of(
        frequent_entities(
            spark.range(0, 1_000_000, 1, 6).select(output.alias("output"))
        )
    )
    exact_counts = Counter(
        ("ORG", str(int(n**0.5) if n < 400_000 else n)) for n in range(1_000_000)
    )
    assert reported
    assert_reports_heavy_hitters(reported, exact_counts)
