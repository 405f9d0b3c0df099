"""Jobs that apply each corpus operator to a full table. Each job takes a SparkSession and the data directory."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from entloom.frames import literal_table
from entloom.llm import (
    decontamination,
    mixing,
    quality,
    repeats,
    secret_scan,
    sharding,
    toxicity,
    urls,
)
from entloom.llm.language import LanguageModel
from entloom.llm.similarity import JaccardJoin, SimilarityConfig
from entloom.llm.tables import read_documents, read_table
from entloom.llm.texts import encode_utf8

NUM_SHARDS = 24

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def alternating_weights(sources: list[str | None]) -> mixing.Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a corpus-sized mix, with at most three epochs per document."""
    plan_df = mixing.plan_mix(read_documents(spark, data_dir), alternating_weights)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    documents = read_documents(spark, data_dir)
    is_holdout = _assign_fold(4) == 2
    model = LanguageModel.train(documents.where(~is_holdout))
    predictions_df = documents.select(
        "doc_id", is_holdout.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document and benchmark item pairs where the document has at least 80% of the item's five-word shingles."""
    return decontamination.find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base, per-language and per-source rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality.evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("unusual", ",").alias("unusual"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic ``start:end`` spans, training without the 20% holdout labels."""
    documents = read_documents(spark, data_dir)
    is_holdout = _assign_fold(5) == 0
    tagger = toxicity.ToxicityTagger.train(
        documents, read_table(spark, data_dir, "labels").where(~is_holdout)
    )
    tagged_df = documents.select(
        "doc_id", is_holdout.alias("held_out"), tagger.tag("text").alias("found")
    )
    predicted = (col("found.score") >= toxicity.THRESHOLD).cast("int")
    spans = _format_spans(col("found.spans"), "start", "end")
    return tagged_df.select(
        "doc_id",
        "held_out",
        "found.score",
        predicted.alias("predicted"),
        spans.alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in duplicated 400-byte passages, and a hash of the remaining text.

    ``n_passage_words`` counts words in duplicated passages of over 50 words, including those too short to be removed.
    """
    return repeats.remove_repeats(
        read_documents(spark, data_dir), passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        aggregate(
            "passages.n_words", lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("n_passage_words"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, its most specific match in ``URL_RULES``, and whether it is allowed."""
    return urls.apply_url_rules(
        read_table(spark, data_dir, "pages"),
        literal_table(spark, URL_RULES, urls.RULES_SCHEMA),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose four-word shingles have at least 85% Jaccard similarity."""
    return JaccardJoin.of(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4, percent=85)
    ).components()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus counts and a hash of the base-rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    scanned_df = read_documents(spark, data_dir).select(
        "doc_id", secret_scan.find_secret_spans("text").alias("found")
    )
    return scanned_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(
            _format_spans(filter_spans(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("found"), "kind", "start", "end").alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in ``doc_id`` order, to 24 shards of approximately equal byte size."""
    sized_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(sized_df, col("size"), NUM_SHARDS).select(
        *sized_df.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *[span[name] for name in fields])),
        ",",
    )
