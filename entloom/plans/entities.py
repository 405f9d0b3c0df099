"""Jobs that mine the spans in ``prediction_history``."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from entloom.frames import repartition_if_small
from entloom.operators import entities, network, tagger
from entloom.operators.inference import Extractor, WordListExtractor, explode_spans
from entloom.runtime import resolve_output_dir
from entloom.sources.tables import read_table
from entloom.stores.table_store import save_tables

logger = logging.getLogger(__name__)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_history")


def payment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the amount, currency, counterparty and date from each payment message's entities."""
    return entities.extract_payment_fields(_read_history(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of entity labels for each model."""
    return entities.label_distribution(_read_history(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` entities per label, ranked by the number of predictions that mention them."""
    return entities.top_entities(_read_history(spark, data_dir), k)


def frequent_entities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the entities that account for at least 0.1% of all mentions."""
    return entities.frequent_entities(_read_history(spark, data_dir))


def entity_comentions(
    spark: SparkSession, data_dir: str, min_records: int = 2
) -> DataFrame:
    """Find pairs of people and organisations that co-occur in at least ``min_records`` records."""
    return network.count_comentions(_read_history(spark, data_dir), min_records)


def person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the person co-mention graph."""
    return network.find_person_components(_read_history(spark, data_dir))


def entity_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Compute PageRank for people and organisations in the co-mention graph."""
    return network.compute_party_pagerank(_read_history(spark, data_dir), iterations)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise model agreement on the texts that both models have scored."""
    return entities.model_agreement(_read_history(spark, data_dir))


def history_rescore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extractor: Extractor | None = None,
) -> DataFrame:
    """Rescore the history with the current models, save the new spans and evaluate them against the stored ones."""
    models = read_table(spark, data_dir, "ner_models")
    records = (
        _read_history(spark, data_dir)
        .select(
            "prediction_id", "model", "input_text", col("output").alias("stored_output")
        )
        .dropna()
        .join(models.select(col("name").alias("model")), "model", "left_semi")
    )
    rescored = (
        (extractor or WordListExtractor(models)).extract(records).drop("input_text")
    )
    saved = save_tables(
        resolve_output_dir(spark, output_dir, "rescored"), rescored=rescored
    ).read("rescored")
    return entities.compare_spans(
        saved, col("stored_output"), col("output"), "model", "label"
    )


def span_tagger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_days: int = 14,
) -> DataFrame:
    """Train a tagger on older predictions and tag the most recent as a holdout set, saving the model and metrics."""
    root = resolve_output_dir(spark, output_dir, "tagger")
    train_df, test_df = tagger.split_train_test_by_time(
        _read_history(spark, data_dir), timedelta(days=held_out_days)
    )
    trained_tagger = tagger.SpanTagger.train(repartition_if_small(train_df))
    saved_tagger = tagger.SpanTagger(
        save_tables(root, votes=trained_tagger.votes).read("votes")
    )
    tagged = save_tables(
        root, tagged=saved_tagger.extract(tagger.with_true_spans(test_df))
    ).read("tagged")
    metrics = (
        save_tables(root, accuracy=tagger.accuracy(tagged)).read("accuracy").first()
    )
    logger.info(
        "Held-out precision %s, recall %s, F1 %s",
        metrics.span_precision,
        metrics.span_recall,
        metrics.f1,
    )
    return explode_spans(tagged, "prediction_id")
