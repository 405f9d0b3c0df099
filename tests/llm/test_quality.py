"""Tests for quality counts, quantile sketches and adaptive thresholds. The low-quality texts are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from entloom.frames import literal_table
from entloom.llm import jobs, quantiles
from entloom.llm.quality import COUNT_COLUMNS, evaluate_quality, compute_quality_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    make_document_rows,
    generate_text,
    read_table_rows,
    table,
    split_words,
)
from tests.support import rows_of


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_hand_computed_values(spark):
    counts_df = compute_quality_counts(
        create_documents_df(spark, ["a b c é#\n \na b c é#\n \nA b <c>"])
    )
    assert rows_of(counts_df, *COUNT_COLUMNS) == [(11, 15, 4, 1, 8, 3, 1)]


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aaé#  \n\n\r\u00a0", k=rng.randint(0, 80)))
        for _ in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 150_000)]
    actual = rows_of(
        compute_quality_counts(create_documents_df(spark, texts)),
        "doc_id",
        *COUNT_COLUMNS[:5],
    )
    assert actual == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_merged_sketches_match_single_sketch_and_preserve_accuracy(spark):
    rng = random.Random(5)
    values = [0.0] * 100 + sorted(rng.lognormvariate(0, 3) for _ in range(900))
    values_df = literal_table(
        spark,
        [(rng.randrange(7), value) for value in [*values, None]],
        "day int, value double",
    )
    merged_df = quantiles.merge(
        quantiles.build_sketch(values_df, ["day"], col("value")), []
    )
    assert rows_of(merged_df) == rows_of(
        quantiles.build_sketch(values_df, [], col("value"))
    )
    ranks = {"a": 0.05, "b": 0.25, "c": 0.75, "d": 1.0}
    count, *estimates = quantiles.estimate_quantiles(merged_df, [], ranks).first()
    assert count == 1000
    assert estimates == pytest.approx(
        [values[math.ceil(1000 * rank) - 1] for rank in ranks.values()], rel=0.01
    )


def test_outlier_thresholds_adapt_per_source(spark, as_if_large):
    def generate_tabular_text(seed):
        return generate_text(seed, 80).replace(" ", "| ")

    texts = [
        *[generate_text(n, 80) for n in range(90)],
        *map(generate_tabular_text, range(20)),
        *[generate_tabular_text(99)] * 4,
    ]
    sources = ["news"] * 90 + [None] * 20 + [None, "news", "tiny", None]
    langs = ["en"] * 113 + [None]
    verdicts = rows_of(
        evaluate_quality(
            create_documents_df(spark, texts, langs, sources), min_documents=20
        ),
        "doc_id",
        "unusual",
        "kept",
    )
    assert verdicts == [(n, [], True) for n in range(111)] + [
        (n, ["symbols"], False) for n in (111, 112, 113)
    ]


def test_base_rules_at_boundary_values(spark):
    distinct_words = [f"word{n}" for n in range(50)]
    word_lists = [
        distinct_words,
        distinct_words[1:],
        distinct_words + ["again"] * 50,
        distinct_words + ["again"] * 51,
    ]
    verdicts_df = evaluate_quality(
        create_documents_df(spark, list(map(" ".join, word_lists)))
    )
    assert rows_of(verdicts_df, "doc_id", "base_failed") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_document_rows(EDGE_CASE_TEXTS) * 2 + [
        (None, generate_text(1, 60), None, None, None)
    ]
    verdicts = rows_of(
        evaluate_quality(table(spark, "documents", rows)), "doc_id", "kept"
    )
    assert verdicts == [(None, True), *sorted((row[0], False) for row in rows[:-1])]
    assert rows_of(
        evaluate_quality(create_documents_df(spark, [None])), "unusual", "kept"
    ) == [([], False)]
    assert evaluate_quality(create_documents_df(spark, [])).count() == 0


def test_sample_verdicts_agree_with_quality_labels(spark, sample_data):
    verdicts_by_id = collect_by_id(jobs.quality_verdicts(spark, sample_data))
    for document in read_table_rows(sample_data):
        assert tuple(verdicts_by_id[document["doc_id"]].values())[
            1:6
        ] == reference_quality_counts(document["text"])
    labelled_verdicts = [
        (label["quality"], verdicts_by_id[label["doc_id"]])
        for label in read_table_rows(sample_data, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labelled_verdicts
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]
