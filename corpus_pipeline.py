"""Pipeline from raw documents to training shards: filter toxic, duplicate and contaminated text, then mix and shard.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.

Null or empty text passes all three filters but is excluded from the mix. A null source is treated as its own
source, and a document without an id is never considered a duplicate. The second stage deduplicates identical
rows, and documents upsampled by the mix keep their original ids. Extra columns are passed through, and empty
input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from entloom.llm.decontamination import remove_leaks
from entloom.llm.jobs import NUM_SHARDS, alternating_weights
from entloom.llm.mixing import apply_mix, plan_mix
from entloom.llm.sharding import assign_shards, record_size
from entloom.llm.similarity import JaccardJoin, deduplicate_by_component
from entloom.llm.steps import materialize_and_clean_up
from entloom.llm.tables import read_documents, read_table
from entloom.llm.toxicity import ToxicityTagger


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a tagger on the labelled documents and drop every document in which it finds a toxic span."""
    return ToxicityTagger.train(docs, read_table(spark, sf_dir, "labels")).keep_clean(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return deduplicate_by_component(
        docs, materialize_and_clean_up(spark, lambda: JaccardJoin.of(docs).components())
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that each source reaches its target share of the word count."""
    return apply_mix(docs, plan_mix(docs, alternating_weights))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot, balancing the shards by size in bytes."""
    return assign_shards(docs, record_size("text"), NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
