"""Check that ordering operators return the same rows with or without group splitting, and that hot keys are split."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from entloom.frames import literal_table, skew_aware_join
from entloom.operators.ordering import (
    MAX_GROUP_ROWS_CONF_KEY,
    number_rows,
    with_running_values,
    collapse_state_periods,
    top_k,
    top_k_per_group,
)
from tests.support import get_final_plan, rows_of, settings


def generate_skewed_rows(count=600):
    rng = random.Random(7)
    keys = ["hot"] * 12 + [None] * 5 + list("abcdefgh")
    rows = [
        (rng.choice(keys), time, rng.choice([None, None, 1, 2]))
        for time in range(count)
    ]
    return rng.sample(rows, count)


def create_partitioned_df(spark, rows):
    return literal_table(spark, rows, "key string, time int, value int").repartition(5)


@pytest.mark.parametrize("split", [False, True])
def test_running_values_match_sequential_reference(spark, as_if_large, split):
    # A long run of nulls forces values to be carried forward across entire range partitions.
    rows = [
        (key, time, None if 100 < time < 500 else value)
        for key, time, value in generate_skewed_rows()
    ]
    totals, last_values, expected = {}, {}, []
    for key, time, value in sorted(rows, key=lambda row: row[1]):
        totals[key] = totals.get(key, 0) + (value or 0)
        expected.append((time, totals[key], last_values.get(key)))
        last_values[key] = value or last_values.get(key)

    value = col("value")
    result_df = with_running_values(
        create_partitioned_df(spark, rows),
        ["key"],
        ["time"],
        sums={"total": value},
        previous={"was": value},
        split=split,
    )
    assert rows_of(result_df, "time", "total", "was") == expected


def test_running_values_split_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(4000).select(lit("hot").alias("key"), "id")
    result_df = with_running_values(df, ["key"], ["id"], sums={"place": lit(1)})
    assert (
        max(
            count
            for _, count in rows_of(
                result_df.where("place > 0").groupBy(spark_partition_id()).count()
            )
        )
        < 2500
    )


@pytest.mark.parametrize("max_group_rows", ["2", "1000000"])
def test_state_periods_match_sequential_reference(spark, as_if_large, max_group_rows):
    rows = sorted(
        (key or "none", time, value or 0) for key, time, value in generate_skewed_rows()
    )
    expected = []
    for key, observations in groupby(rows, lambda row: row[0]):
        runs = [
            (state, [row[1] for row in run])
            for state, run in groupby(observations, lambda row: row[2])
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (key, n + 1, state, times[0], end_times[n], len(times))
            for n, (state, times) in enumerate(runs)
        ]

    with settings(spark, {MAX_GROUP_ROWS_CONF_KEY: max_group_rows}):
        periods_df = collapse_state_periods(
            create_partitioned_df(spark, rows).withColumnRenamed("value", "state"),
            ["key"],
            ["time"],
        )
        assert rows_of(periods_df) == expected


def test_rows_are_numbered_consecutively_across_partitions(spark, as_if_large):
    numbered = number_rows(
        create_partitioned_df(spark, generate_skewed_rows()),
        [desc("time")],
        "position",
        after=2**40,
    )
    assert numbered.total == 600
    assert numbered.rows.rdd.getNumPartitions() > 1
    rows_in_partition_order = [
        (row.position, row.time) for row in numbered.rows.collect()
    ]
    assert rows_in_partition_order == [(2**40 + 1 + n, 599 - n) for n in range(600)]


def test_row_numbers_and_running_values_are_correct_after_shuffle_output_loss(
    spark, as_if_large
):
    numbered_df = number_rows(
        spark.range(0, 30_000, 1, 6).withColumn("key", lit("hot")), ["id"], "position"
    ).rows
    result_df = with_running_values(
        numbered_df, ["key"], ["id"], sums={"place": lit(1)}
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert result_df.where("position = id + 1 AND place = position").count() == 30_000


def test_top_k_with_fewer_rows_than_k(spark):
    assert rows_of(top_k(spark.range(3), [desc("id")], 5)) == [(1, 2), (2, 1), (3, 0)]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    ranked_df = top_k_per_group(
        create_partitioned_df(spark, generate_skewed_rows()), ["key"], ["time"], 2
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_final_plan(ranked_df))


def test_skew_aware_join_lets_aqe_split_hot_key(spark, as_if_large):
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id"))
    facts_df = spark.range(0, 60_000, 1, 8).withColumn("key", skewed_key)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew_aware_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined_df)
        assert joined_df.where("count = 40001").count() == 40_001


def test_skew_aware_join_matches_int_to_bigint_keys_but_not_nulls(spark):
    facts_df = literal_table(spark, [(1,), (None,)], "key int")
    lookup_df = literal_table(
        spark, [(1, "one"), (None, "none")], "key bigint, name string"
    )
    assert rows_of(skew_aware_join(facts_df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
    ]
