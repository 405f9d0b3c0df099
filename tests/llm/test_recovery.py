"""Tests that multi-stage operators return the same rows after task failures and loss of shuffle output."""

import pytest
from pyspark import TaskContext

from entloom.llm.mixing import plan_mix
from entloom.llm.repeats import remove_repeats
from entloom.llm.sharding import assign_shards, record_size
from entloom.llm.similarity import JaccardJoin
from tests.llm.support import create_documents_df, apply_random_edits, generate_text

OPERATORS = {
    "mixing": lambda documents_df: plan_mix(documents_df, {"a": 1, "b": 4}),
    "repeats": remove_repeats,
    "sharding": lambda documents_df: assign_shards(
        documents_df, record_size("text"), 5
    ),
    "similarity": lambda documents_df: JaccardJoin.of(documents_df).components(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_unchanged_after_task_failures_and_shuffle_loss(spark, name):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    documents_df = create_documents_df(
        spark,
        [apply_random_edits(generate_text(n % 20, 150), n, 1) for n in range(60)],
        sources=list("aab" * 20),
    )
    result_df = OPERATORS[name](
        documents_df.mapInArrow(fail_on_first_attempt, documents_df.schema)
    )
    rows_before_loss = sorted(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        rows_before_loss
        == sorted(result_df.collect())
        == sorted(OPERATORS[name](documents_df).collect())
    )
